"""Lookup boundaries: literal search, paging, latest-load detail, limits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scholarlake.operators import lookup
from tests.builders import raw_df, raw_row, ts


@pytest.fixture(scope="module")
def raw(spark):
    rows = [raw_row(f"p{i:02d}", 2020, ["A"], ["x", "y"] if i % 2 else ["y"], title=f"Title {i}",
                    primary="x" if i % 3 else "y") for i in range(25)]
    rows[0]["title"] = "100% sure"
    rows[1]["title"] = "snake_case words"
    rows[2]["title"] = None
    rows[3]["abstract"] = "MIXED Case Text"
    old = raw_row("dup", 2020, ["A"], ["x"], batch="a", ingested=ts(2024, 1, 1), title="old")
    new = raw_row("dup", 2020, ["A"], ["x"], batch="b", ingested=ts(2024, 2, 1), title="new")
    return raw_df(spark, rows + [old, new])


def ids(df):
    return [r["arxiv_id"] for r in df.collect()]


def test_search_is_literal_and_case_insensitive(raw):
    assert ids(lookup.search_papers(raw, "%")) == ["p00"]
    assert ids(lookup.search_papers(raw, "_")) == ["p01"]
    assert ids(lookup.search_papers(raw, "mixed case")) == ["p03"]
    assert ids(lookup.search_papers(raw, "e_c")) == ["p01"]


def test_paging_is_stable(raw):
    seen = []
    for offset in range(0, 30, 7):
        seen += [(r["arxiv_id"], r["batch_id"]) for r in lookup.list_papers(raw, limit=7, offset=offset).collect()]
    assert seen == sorted(seen) and len(seen) == len(set(seen)) == 27
    assert ids(lookup.list_papers(raw, limit=5, offset=100)) == []


def test_category_views(raw):
    primary = ids(lookup.by_primary_category(raw, "y", limit=100))
    anywhere = ids(lookup.by_any_category(raw, "x", limit=100))
    assert all(int(i[1:]) % 3 == 0 for i in primary if i.startswith("p"))
    assert "p01" in anywhere and "p00" not in anywhere


def test_detail_prefers_latest_load(raw):
    row = lookup.paper_by_id(raw, F.lit("dup")).first()
    assert row["batch_id"] == "b" and row["title"] == "new"
    assert row["ingested_at"] == "2024-02-01T00:00:00"
    assert lookup.paper_by_id(raw, F.lit("missing")).count() == 0


def test_view_defaults_and_text_dates(raw):
    row = lookup.list_papers(raw, limit=1).first()
    assert row["published_date"] == "2020-03-01T00:00:00" and row["ingestion_date"] == "2024-06-01"


@pytest.mark.parametrize("call", [
    lambda raw: lookup.list_papers(raw, limit=0),
    lambda raw: lookup.list_papers(raw, limit=101),
    lambda raw: lookup.list_papers(raw, offset=-1),
    lambda raw: lookup.search_papers(raw, ""),
    lambda raw: lookup.search_papers(raw, "a", limit=51),
    lambda raw: lookup.by_primary_category(raw, "x", limit=0),
])
def test_arguments_are_checked(raw, call):
    with pytest.raises(ValueError):
        call(raw)
