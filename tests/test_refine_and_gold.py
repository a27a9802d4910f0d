"""Refinement, gold aggregates and the co-authorship graph on a worked example."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from scholarlake.operators import analytics, refine
from tests.builders import raw_df, raw_row, ts, worked_example


@pytest.fixture(scope="module")
def clean(spark):
    return refine.clean_papers(worked_example(spark)).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_one_row_per_paper_earliest_load_wins(clean):
    assert clean.count() == 5
    p1 = clean.filter("arxiv_id = 'p1'").first()
    assert p1["batch_id"] == "b1"


def test_trim_removes_spaces_only(spark):
    raw = raw_df(spark, [raw_row("t", 2020, ["A"], ["x"], title="\t Title \n ")])
    row = refine.clean_papers(raw).first()
    assert row["title"] == "\t Title \n"
    assert row["title_length"] == len("\t Title \n")


def test_null_text_and_lists_give_zero_sizes(spark):
    raw = raw_df(spark, [raw_row("n", None, None, None, None)])
    row = refine.clean_papers(raw).first()
    assert (row["abstract_length"], row["authors_count"], row["categories_count"]) == (0, 0, 0)
    assert row["publication_year"] is None


def test_survivor_prefers_non_null_ingested_at(spark):
    a = raw_row("q", 2020, ["A"], ["x"], batch="a")
    a["ingested_at"] = None
    b = raw_row("q", 2020, ["A"], ["x"], batch="b", ingested=ts(2030))
    assert refine.clean_papers(raw_df(spark, [a, b])).first()["batch_id"] == "b"


def test_silver_rows(clean, spark):
    silver = refine.silver_layer(refine.bronze_lineage(worked_example(spark)))
    assert silver.count() == 8
    assert refine.explode_authors(clean, keep_authorless=True).count() == 9


def test_bronze_hash_of_id_and_untrimmed_title(spark):
    untitled = raw_row("h2", 2020, ["A"], ["x"])
    untitled["title"] = None
    raw = raw_df(spark, [raw_row("h1", 2020, ["A"], ["x"], title=" T "), untitled])
    rows = {r["arxiv_id"]: r for r in refine.bronze_lineage(raw).collect()}
    import hashlib
    assert rows["h1"]["_record_hash"] == hashlib.md5("h1 T ".encode()).hexdigest()
    assert rows["h2"]["_record_hash"] == hashlib.md5(b"h2").hexdigest()
    assert rows["h1"]["_source_system"] == "cassandra_arxiv"


def test_papers_per_year_and_category(clean):
    assert as_dict(analytics.papers_per_year(clean), "publication_year", "num_papers") == {2021: 2, 2023: 2}
    assert as_dict(analytics.papers_per_category(clean), "category", "num_papers") == {"x": 3, "y": 2}
    assert as_dict(analytics.categories_distribution(clean), "category", "paper_count") == {"x": 4, "y": 2}


def test_growth_skips_missing_years(clean):
    rows = analytics.research_trends(analytics.category_trends(clean)).collect()
    got = {(r["category"], r["publication_year"]): r["growth_rate"] for r in rows}
    assert got[("x", 2021)] is None
    assert got[("x", 2023)] == -50.0
    assert got[("y", 2023)] == 0.0


def test_growth_example_counts(spark):
    trends = spark.createDataFrame([("c", 2020, 45), ("c", 2021, 67), ("c", 2022, 89), ("c", 2023, 12)],
                                   "category string, publication_year int, num_papers bigint")
    rates = [r["growth_rate"] for r in analytics.research_trends(trends).collect()]
    assert rates == [None, 48.89, 32.84, -86.52]


def test_top_authors_count_credits_or_papers(clean):
    assert analytics.top_authors(clean).first()["num_papers"] == 4
    assert analytics.top_authors_distinct(clean).first()["paper_count"] == 3


def test_papers_by_year_weights_author_rows(clean):
    got = {r["publication_year"]: (r["paper_count"], r["avg_abstract_length"])
           for r in analytics.papers_by_year(clean).collect()}
    assert got[2021] == (2, 16.0)
    assert got[2022] == (1, 50.0)
    assert got[2023][0] == 2 and got[2023][1] == pytest.approx(100 / 3)


def test_abstract_statistics(clean):
    got = as_dict(analytics.abstract_statistics(clean), "metric", "value")
    assert got["min"] == 10 and got["max"] == 50 and got["median"] == 20
    assert got["mean"] == pytest.approx(230 / 9)


def test_median_of_even_count_is_mean_of_middle(spark):
    raw = raw_df(spark, [raw_row(f"m{i}", 2020, ["A"], ["x"], n) for i, n in enumerate([10, 20, 30, 40])])
    got = as_dict(analytics.abstract_statistics(refine.clean_papers(raw)), "metric", "value")
    assert got["median"] == 25.0


def test_author_category_rows_law(clean):
    rows = analytics.author_category_rows(clean)
    expected = clean.select(F.sum(F.col("authors_count") * F.col("categories_count"))).first()[0]
    assert rows.count() == expected
