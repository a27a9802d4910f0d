"""Jobs without a SQL statement of their result, checked against brute force
or DuckDB with fixed parameters."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scholarlake.operators import star
from scholarlake.operators.refine import clean_papers
from scholarlake.plans import  streams

NOW = dt.datetime(2025, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc)

CLEAN_LINEAGE_SQL = """
WITH bronze AS (
    SELECT *, TIMESTAMPTZ '2025-02-03 04:05:06+00' AS _ingestion_timestamp, 'cassandra_arxiv' AS _source_system,
           md5(arxiv_id || coalesce(title, '')) AS _record_hash FROM papers_raw),
clean AS (
    SELECT arxiv_id, batch_id, ingestion_date, ingested_at, trim(title, ' ') AS title, trim(abstract, ' ') AS abstract,
           authors, categories, primary_category, published_date, updated_date, pdf_url,
           CAST(year(published_date AT TIME ZONE 'UTC') AS INTEGER) AS publication_year,
           CAST(coalesce(length(trim(title, ' ')), 0) AS INTEGER) AS title_length,
           CAST(coalesce(length(trim(abstract, ' ')), 0) AS INTEGER) AS abstract_length,
           CAST(coalesce(len(authors), 0) AS INTEGER) AS authors_count,
           CAST(coalesce(len(categories), 0) AS INTEGER) AS categories_count,
           _ingestion_timestamp, _source_system, _record_hash
    FROM bronze QUALIFY row_number() OVER (PARTITION BY arxiv_id ORDER BY ingested_at NULLS LAST, batch_id) = 1)
"""


def _strip(s):
    return s.strip() if isinstance(s, str) else s


def test_live_domain_counts_match_all_windows(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "paper_messages.parquet")).dropDuplicates(
        ["msg_partition", "msg_offset"]).collect()
    counts = Counter()
    for r in rows:
        try:
            v = json.loads(r["value"])
        except (TypeError, ValueError):
            continue
        if not isinstance(v, dict) or not v.get("paper") or not isinstance(v.get("timestamp"), str):
            continue
        try:
            t = dt.datetime.fromisoformat(v["timestamp"].replace("Z", "+00:00"))
        except ValueError:
            continue
        t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
        hour = t.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        counts[(hour, v.get("domain") if v.get("domain") is None else str(v.get("domain")))] += 1
    got = {(r["window_start"], r["domain"]): r["papers"] for r in streams.live_domain_counts(spark, sf001).collect()}
    assert got == counts


def test_star_schema_laws(spark, sf001, tmp_dir):
    papers = clean_papers(spark.read.parquet(os.path.join(sf001, "papers_raw.parquet")))
    counts = {r[0]: r[1] for r in star.write_star_schema(papers, tmp_dir).collect()}
    credits = papers.select(F.explode("authors").alias("a")).filter("a IS NOT NULL").count()
    assert counts["bridge_paper_author"] == credits
    assert counts["dim_paper"] == papers.count()
    assert counts["dim_author"] == papers.select(F.explode("authors").alias("a")).filter(
        "a IS NOT NULL").distinct().count()
    dim = spark.read.parquet(os.path.join(tmp_dir, "dim_author"))
    assert dim.select("author_key").distinct().count() == dim.count()


def _iso(v):
    if v is None:
        return None
    return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def test_envelopes_are_exact(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "papers_raw.parquet"))
    got = streams.encode_envelopes(spark, sf001, session_id="s9", now=NOW).collect()
    label = "BATCH-20250203-040506-s9"
    fields = ["arxiv_id", "title", "abstract", "authors", "categories", "primary_category", "published_date",
              "updated_date", "pdf_url", "raw_json", "ingested_at"]
    expected = []
    for r in raw.collect():
        r = r.asDict()
        if r["published_date"] is not None and r["published_date"].tzinfo is None:
            r = {k: (v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v) for k, v in r.items()}
        paper = {f: (_iso(r[f]) if f.endswith(("_date", "_at")) else r[f]) for f in fields}
        expected.append({"batch_id": label, "session_id": "s9", "domain": r["primary_category"],
                         "timestamp": "2025-02-03T04:05:06.000000+00:00", "paper": paper})
    assert all(g["batch_id"] == label for g in got)
    key = lambda e: json.dumps(e, sort_keys=True)
    assert sorted(map(key, (json.loads(g["value"]) for g in got))) == sorted(map(key, expected))


def test_publish_newest_per_domain(spark, sf001):
    papers = clean_papers(spark.read.parquet(os.path.join(sf001, "papers_raw.parquet"))).collect()
    got = streams.stream_publish(spark, sf001, domains=["cs.LG", "math.CO"], max_papers=7, now=NOW).collect()
    for domain in ["cs.LG", "math.CO"]:
        hits = [p for p in papers if p["categories"] and domain in p["categories"]]
        hits.sort(key=lambda p: (p["published_date"] is None,
                                 -(p["published_date"].timestamp() if p["published_date"] else 0), p["arxiv_id"]))
        assert sorted(r["arxiv_id"] for r in got if r["domain"] == domain) == sorted(p["arxiv_id"] for p in hits[:7])
