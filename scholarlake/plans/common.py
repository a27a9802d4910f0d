"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators.refine import clean_papers
from scholarlake.session import read_table, use_utc


def raw_papers(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw table ``papers_raw``."""
    use_utc(spark)
    return read_table(spark, root, "papers_raw")


def clean(spark: SparkSession, root: str) -> DataFrame:
    """The paper-grain clean table of ``papers_raw``."""
    return clean_papers(raw_papers(spark, root))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table ``<root>/<name>.parquet``, read with the session in UTC."""
    use_utc(spark)
    return read_table(spark, root, name)
