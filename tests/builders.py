"""Small hand-built tables in the stored shapes; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from scholarlake.schemas import RAW

UTC = dt.timezone.utc


def ts(y, m=1, d=1, h=0, mi=0, s=0, us=0):
    return dt.datetime(y, m, d, h, mi, s, us, tzinfo=UTC)


def raw_row(arxiv_id, year, authors, categories, abstract_len=10, batch="b1", primary=None,
            title=None, ingested=None, day=1):
    """A raw-table row with an abstract of ``abstract_len`` characters."""
    return {
        "batch_id": batch, "ingestion_date": dt.date(2024, 6, day), "arxiv_id": arxiv_id,
        "title": title if title is not None else f" Title {arxiv_id} ",
        "abstract": None if abstract_len is None else "a" * abstract_len,
        "authors": authors, "categories": categories,
        "primary_category": primary if primary is not None else (categories[0] if categories else None),
        "published_date": None if year is None else ts(year, 3, 1),
        "updated_date": None if year is None else ts(year, 3, 2),
        "pdf_url": f"https://example.org/pdf/{arxiv_id}", "raw_json": "{}",
        "ingested_at": ingested if ingested is not None else ts(2024, 6, day, 2),
    }


def raw_df(spark: SparkSession, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RAW.fields) for r in rows], RAW)


def worked_example(spark: SparkSession):
    """Five papers; p1 is stored in two batches; p5 has no authors."""
    rows = [
        raw_row("p1", 2021, ["Ann", "Bo"], ["x", "y"], 10, batch="b1"),
        raw_row("p1", 2021, ["Ann", "Bo"], ["x", "y"], 10, batch="b2", ingested=ts(2024, 6, 5), day=5),
        raw_row("p2", 2021, ["Ann", "Bo", "Cy"], ["x"], 20),
        raw_row("p3", 2023, ["Ann", "Ann"], ["x"], 30),
        raw_row("p4", 2023, ["Di"], ["y"], 40),
        raw_row("p5", 2022, [], ["x"], 50),
    ]
    return raw_df(spark, rows)
