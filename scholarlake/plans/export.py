"""Export jobs: flat Parquet export, its report, CSV dumps and a star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators import export, star
from scholarlake.operators.refine import clean_papers
from scholarlake.plans.common import raw_papers
from scholarlake.session import new_work_dir


def export_parquet(spark: SparkSession, root: str, chunk_size: int = 400) -> DataFrame:
    """Export the raw table as flat text columns in Parquet files of at most ``chunk_size`` rows."""
    out = new_work_dir(spark, "export")
    return export.export_parquet(raw_papers(spark, root), out, chunk_size)


def export_summary(spark: SparkSession, root: str, output_dir: str | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """Export the raw table and report rows, data files, folder, time and status."""
    out = output_dir or new_work_dir(spark, "export")
    return export.export_summary(export.export_parquet(raw_papers(spark, root), out), out, now)


def csv_dump_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Dump the raw table to headed CSV and read it back with every column as text."""
    out = new_work_dir(spark, "csv-dump")
    export.write_csv_dump(raw_papers(spark, root), out)
    return export.csv_dump_scan(spark, out)


def export_from_dump(spark: SparkSession, dump: str, out: str | None = None, chunk_size: int = 400) -> DataFrame:
    """Convert a headed CSV dump of the raw table into Parquet files of at most ``chunk_size`` rows.

    Values that spell out a null become nulls; all else stays the text it is.
    """
    rows = export.normalize_null_tokens(export.large_csv_scan(spark, dump))
    return export.write_chunks(rows, out or new_work_dir(spark, "export"), chunk_size)


def parse_list_columns(spark: SparkSession, root: str) -> DataFrame:
    """Read the list columns of a CSV dump back into lists."""
    text = csv_dump_roundtrip(spark, root)
    return export.parse_list_columns(text.select("batch_id", "arxiv_id", "authors", "categories"),
                                     ["authors", "categories"])


def star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write papers, authors and categories as dimensions with bridge tables;
    return (table_name, row_count) of every table written."""
    out = new_work_dir(spark, "star")
    return star.write_star_schema(clean_papers(raw_papers(spark, root)), out)
