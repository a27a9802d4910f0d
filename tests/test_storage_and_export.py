"""Sinks: exports, CSV dumps, keyed upserts, change-feed merges, feeds."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from scholarlake.operators import export, merge, storage
from scholarlake.operators.refine import clean_papers
from scholarlake.plans import export as export_jobs
from scholarlake.sources import feeds
from tests.builders import raw_df, raw_row, ts


def odd_rows():
    rows = []
    for i in range(401):
        r = raw_row(f"e{i:04d}", 2020, ["Doe, J.", "Ann"], ["x"], 5)
        rows.append(r)
    rows[0]["title"] = "NULL"
    rows[1]["title"] = ""
    rows[2]["abstract"] = 'line one\nline "two"\r\n\tend'
    rows[3]["authors"] = []
    rows[4]["authors"] = None
    rows[5]["title"] = None
    rows[6]["published_date"] = ts(2021, 1, 2, 3, 4, 5, 120)
    rows[7]["title"] = "  padded  "
    return rows


@pytest.mark.parametrize("n,files", [(0, 0), (400, 1), (401, 2)])
def test_export_chunks(spark, tmp_dir, n, files):
    raw = raw_df(spark, odd_rows()[:n]).coalesce(1)
    out = os.path.join(tmp_dir, "export")
    back = export.export_parquet(raw, out, 400)
    assert sum(name.endswith(".parquet") for name in os.listdir(out)) == files
    summary = export.export_summary(back, out).first()
    assert summary["total_rows"] == n and summary["files_created"] == files and summary["status"] == "success"
    if n:
        per_file = back.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
        assert per_file <= 400


def test_export_text_forms(spark, tmp_dir):
    back = export.export_parquet(raw_df(spark, odd_rows()[:10]), os.path.join(tmp_dir, "x"))
    got = {r["arxiv_id"]: r for r in back.collect()}
    assert got["e0006"]["published_date"] == "2021-01-02T03:04:05.000120"
    assert got["e0007"]["published_date"] == "2020-03-01T00:00:00"
    assert got["e0000"]["authors"] == "Doe, J.,Ann"
    assert got["e0003"]["authors"] == "" and got["e0004"]["authors"] is None
    assert got["e0000"]["ingestion_date"] == "2024-06-01"
    assert got["e0000"]["title"] == "NULL"


def test_csv_round_trip_is_exact(spark, tmp_dir):
    raw = raw_df(spark, odd_rows()[:20])
    path = os.path.join(tmp_dir, "dump")
    export.write_csv_dump(raw, path)
    back = export.csv_dump_scan(spark, path)
    expected = export.render_csv_text(raw)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    lists = export.parse_list_columns(back.select("arxiv_id", "authors"), ["authors"])
    got = {r["arxiv_id"]: r["authors"] for r in lists.collect()}
    assert got["e0000"] == ["Doe, J.", "Ann"] and got["e0003"] == [] and got["e0004"] == []


def test_csv_dump_quotes_every_value(spark, tmp_dir):
    raw = raw_df(spark, [raw_row("a1", 2020, [], None, None, title='say "hi"')]).coalesce(1)
    export.write_csv_dump(raw, f"{tmp_dir}/dump")
    text = "".join(open(f"{tmp_dir}/dump/{name}").read() for name in os.listdir(f"{tmp_dir}/dump") if name.startswith("part"))
    assert text.startswith('batch_id,ingestion_date,arxiv_id,title,abstract,authors,categories,')
    assert '\n"b1","2024-06-01","a1","say ""hi""",,"[]",,' in text


def test_one_large_csv_file_in_many_blocks(spark, tmp_dir):
    # Made-up values of up to a thousand characters, full of quotes, commas and line breaks, over blocks of 300 bytes.
    texts = ["", "null", ' "\n', '\r\n,"",\n\n', "é\n" * 500, '"', "\n", "plain", "NONE", " null"]
    rows = [raw_row(f"{i:03d}", 2020, ["A\nB"], ["x"], title=texts[i % 10], batch=texts[i // 10]) for i in range(100)]
    export.write_csv_dump(raw_df(spark, rows).coalesce(1), f"{tmp_dir}/dump")
    expected = export.normalize_null_tokens(export.render_csv_text(raw_df(spark, rows))).collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        found = export_jobs.export_from_dump(spark, f"{tmp_dir}/dump", f"{tmp_dir}/out", chunk_size=7)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, expected), key=repr)
    assert max(r["count"] for r in found.groupBy(F.col("_metadata.file_path")).count().collect()) <= 7


def test_empty_dump_leaves_no_files(spark, tmp_dir):
    export.write_csv_dump(raw_df(spark, []), f"{tmp_dir}/dump")
    found = export_jobs.export_from_dump(spark, f"{tmp_dir}/dump", f"{tmp_dir}/out")
    assert found.count() == 0 and not found.inputFiles()


def test_parse_list_columns_tolerates_bad_text(spark):
    df = spark.createDataFrame([("a", '["x", null]'), ("b", "[1, 2]"), ("c", "not json"), ("d", None),
                                ("e", "[]"), ("f", '{"a": 1}')], "k string, v string")
    got = {r["k"]: r["v"] for r in export.parse_list_columns(df, ["v"]).collect()}
    assert got == {"a": ["x", None], "b": [], "c": [], "d": [], "e": [], "f": []}


def test_null_tokens(spark):
    df = spark.createDataFrame([("NULL", " null", "None", "", "  ", ["null"])],
                               "a string, b string, c string, d string, e string, l array<string>")
    assert tuple(export.normalize_null_tokens(df).first()) == (None, " null", None, None, "  ", ["null"])


def file_digests(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                with open(os.path.join(root, n), "rb") as fh:
                    out[os.path.relpath(os.path.join(root, n), folder)] = hashlib.md5(fh.read()).hexdigest()
    return out


def test_upsert_touches_only_its_batches_and_is_idempotent(spark, tmp_dir):
    table = os.path.join(tmp_dir, "raw")
    stored = raw_df(spark, [raw_row("a", 2020, ["A"], ["x"], batch="b1"), raw_row("b", 2020, ["A"], ["x"], batch="b1"),
                            raw_row("c", 2020, ["A"], ["x"], batch="b2")])
    storage.store_raw(stored, table)
    before = {k: v for k, v in file_digests(table).items() if k.startswith("batch_id=b1")}
    incoming = raw_df(spark, [raw_row("c", 2021, ["B"], ["y"], batch="b2", title="new"),
                              raw_row("d", 2021, ["B"], ["y"], batch="b3")])
    first = storage.upsert_batches(spark, table, incoming, os.path.join(tmp_dir, "work"))
    collected = first.collect()
    rows1 = sorted(tuple(r) for r in collected)
    after = {k: v for k, v in file_digests(table).items() if k.startswith("batch_id=b1")}
    assert before == after
    second = storage.upsert_batches(spark, table, incoming, os.path.join(tmp_dir, "work"))
    assert sorted(tuple(r) for r in second.collect()) == rows1
    keys = {(r["batch_id"], r["arxiv_id"]): r["title"] for r in collected}
    assert keys[("b2", "c")] == "new" and ("b3", "d") in keys and len(keys) == 4


def test_merge_latest_change_and_idempotence(spark):
    target = clean_papers(raw_df(spark, [raw_row("a", 2020, ["A"], ["x"], title="old"),
                                         raw_row("b", 2020, ["A"], ["x"], title="keep")]))
    changes = spark.createDataFrame([
        ("a", "t1", "x1", ts(2024, 1, 1), ts(2024, 1, 2), "api"),
        ("a", None, "x2", ts(2024, 2, 1), ts(2024, 3, 1), "api"),
        ("a", "late", "x0", ts(2023, 1, 1), ts(2024, 5, 1), "resync"),
        ("n", "new", "nx", ts(2024, 1, 1), ts(2024, 1, 1), "api"),
        ("n", "new", "nx", ts(2024, 1, 1), ts(2024, 1, 1), "api"),
    ], "arxiv_id string, title string, abstract string, _updated_at timestamp, received_at timestamp, source string")
    once = merge.incremental_merge(target, changes)
    got = {r["arxiv_id"]: (r["title"], r["abstract"], r["change"]) for r in once.collect()}
    assert got["a"] == (None, "x2", "updated")
    assert got["b"][2] == "unchanged" and got["n"] == ("new", "nx", "inserted")
    again = merge.incremental_merge(once.select("arxiv_id", "title", "abstract"), changes)
    assert {r["arxiv_id"]: r["title"] for r in again.collect()} == {k: v[0] for k, v in got.items()}


def test_feed_entry_mapping(spark, sf001):
    entries = spark.read.parquet(os.path.join(sf001, "feed_entries.parquet"))
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    papers = feeds.feed_entries_to_papers(entries, now)
    assert papers.count() == entries.count()
    row = papers.filter(F.col("pdf_url").isNotNull()).first()
    assert "/" not in row["arxiv_id"] and row["ingested_at"].year == 2025
    old = spark.createDataFrame([("http://x.org/abs/hep-th/0601001v1",)], "entry_id string")
    assert old.select(F.substring_index("entry_id", "/", -1)).first()[0] == "0601001v1"


def test_atom_xml_reader_keeps_lone_children_as_lists(spark, tmp_dir):
    # A made-up Atom feed with one author and one category per entry.
    xml = """<?xml version="1.0"?>
<feed xmlns="http://www.w3.org/2005/Atom" xmlns:arxiv="http://arxiv.org/schemas/atom">
<entry><id>http://x.org/abs/2401.00001v1</id><title>One</title><summary>S</summary>
<published>2024-01-01T00:00:00Z</published><updated>2024-01-02T00:00:00Z</updated>
<author><name>Ann</name></author>
<link href="http://x.org/pdf/2401.00001v1" rel="related" title="pdf" type="application/pdf"/>
<category term="cs.LG" scheme="s"/><arxiv:primary_category term="cs.LG" scheme="s"/></entry>
</feed>"""
    path = os.path.join(tmp_dir, "feed.xml")
    with open(path, "w") as fh:
        fh.write(xml)
    entries = feeds.read_atom_feed(spark, path, "cs.LG", dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc))
    paper = feeds.feed_entries_to_papers(entries).first()
    assert paper["authors"] == ["Ann"] and paper["categories"] == ["cs.LG"]
    assert paper["arxiv_id"] == "2401.00001v1" and paper["pdf_url"] == "http://x.org/pdf/2401.00001v1"
    assert paper["primary_category"] == "cs.LG"


def test_latest_per_category_ranks(spark):
    papers = spark.createDataFrame([
        ("a", ["c1", "c2"], ts(2024, 1, 3)), ("b", ["c1"], ts(2024, 1, 2)), ("c", ["c1"], None),
        ("a", ["c1", "c2"], ts(2024, 1, 3)), ("d", ["c3"], ts(2024, 1, 9)),
    ], "arxiv_id string, categories array<string>, published_date timestamp")
    got = [(r["category"], r["rank"], r["arxiv_id"]) for r in feeds.latest_per_category(papers, ["c1", "c2"], 2).collect()]
    assert got == [("c1", 1, "a"), ("c1", 2, "b"), ("c2", 1, "a")]


def test_loads_read_only_touched_batches(spark, tmp_dir):
    table = os.path.join(tmp_dir, "raw")
    stored = storage.store_raw(raw_df(spark, [raw_row("p1", 2020, ["A"], ["x"], batch=b) for b in ("001", "002")]), table)
    assert {r.batch_id for r in stored.collect()} == {"001", "002"}
    incoming = raw_df(spark, [raw_row("p2", 2020, ["A"], ["x"], batch="002")])
    merged = storage.merge_batches(stored, incoming)
    assert {(r.batch_id, r.arxiv_id) for r in merged.collect()} == {("002", "p1"), ("002", "p2")}
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id#\d+ = 002", plan)
