"""Refinement: bronze lineage, paper-grain clean table and author-grain silver.

The clean table holds one row per paper. Deduplication is a hash aggregate
with ``min_by`` over a struct of the whole row: partial aggregation collapses
copies of a paper on the map side, so a paper repeated across many load
batches never lands whole in one task, unlike a window sort per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.dates import parse_landing_timestamp
from scholarlake.functions.text import char_length_or_zero, size_or_zero, strip_ws, trim_spaces

LINEAGE_COLUMNS = ["_ingestion_timestamp", "_source_system", "_record_hash"]

CLEAN_COLUMNS = [
    "arxiv_id", "batch_id", "ingestion_date", "ingested_at", "title", "abstract", "authors",
    "categories", "primary_category", "published_date", "updated_date", "pdf_url",
    "publication_year", "title_length", "abstract_length", "authors_count", "categories_count",
]

DEFAULT_SOURCE_SYSTEM = "cassandra_arxiv"


def now_literal(now: dt.datetime | None = None) -> Column:
    """One load time for a whole job, fixed on the driver (never per row)."""
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    return F.lit(now).cast("timestamp")


def bronze_lineage(raw: DataFrame, now: dt.datetime | None = None,
                   source_system: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Raw rows plus load time, source label and a record hash.

    The hash is the MD5 of ``arxiv_id`` immediately followed by the stored,
    untrimmed title; a null title contributes nothing.
    """
    return raw.withColumns({
        "_ingestion_timestamp": now_literal(now),
        "_source_system": F.lit(source_system),
        "_record_hash": F.md5(F.concat_ws("", F.col("arxiv_id"), F.col("title"))),
    })


def survivor_order() -> Column:
    """Earliest ``ingested_at`` first (nulls last), then smallest ``batch_id``."""
    return F.struct(F.col("ingested_at").isNull(), F.col("ingested_at"), F.col("batch_id"))


def dedupe_papers(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ``arxiv_id``: the survivor by :func:`survivor_order`.

    Each column is its own ``min_by`` over the same survivor key. The key is
    unique per paper (rows sharing ``batch_id`` and ``arxiv_id`` are
    copies), so all columns come from one row, and columns a query never
    reads are pruned from the aggregate and from the Parquet scan.
    """
    cols = [c for c in df.columns if c != "arxiv_id"] if keep is None else keep
    order = survivor_order()
    return df.groupBy("arxiv_id").agg(*[F.min_by(c, order).alias(c) for c in cols])


def clean_text(df: DataFrame, columns: list[str], whitespace: bool = False) -> DataFrame:
    """Trim text columns: U+0020 spaces only, or all Unicode whitespace."""
    trim = strip_ws if whitespace else trim_spaces
    return df.withColumns({c: trim(F.col(c)) for c in columns})


def parse_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Text date columns to timestamps; text that does not parse becomes null."""
    return df.withColumns({c: parse_landing_timestamp(F.col(c)) for c in columns})


def derive_metrics(df: DataFrame) -> DataFrame:
    """Trim title and abstract (spaces only) and add year, lengths and sizes."""
    return clean_text(df, ["title", "abstract"]).withColumns({
        "publication_year": F.year("published_date").cast("int"),
        "title_length": char_length_or_zero(F.col("title")),
        "abstract_length": char_length_or_zero(F.col("abstract")),
        "authors_count": size_or_zero(F.col("authors")),
        "categories_count": size_or_zero(F.col("categories")),
    })


def clean_papers(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Paper-grain refined table from the raw store.

    ``extra`` names further columns of the survivor to keep (the lineage
    columns when refining bronze).
    """
    extra = extra or []
    base = [c for c in CLEAN_COLUMNS[:12] if c != "arxiv_id"]
    deduped = dedupe_papers(raw.select("arxiv_id", *base, *extra), keep=base + extra)
    return derive_metrics(deduped).select(*CLEAN_COLUMNS, *extra)


def explode_authors(clean: DataFrame, keep_authorless: bool = False) -> DataFrame:
    """One row per element of ``authors`` as ``author``.

    Repeated names give repeated rows. A paper whose list is null or empty
    gives no row, or one row with a null author when ``keep_authorless``.
    """
    gen = F.explode_outer if keep_authorless else F.explode
    return clean.withColumn("author", gen("authors"))


def silver_layer(bronze: DataFrame) -> DataFrame:
    """Author-grain silver from bronze: deduplicated, cleaned, one row per credit."""
    return explode_authors(clean_papers(bronze, extra=LINEAGE_COLUMNS))


def with_authors(clean: DataFrame) -> DataFrame:
    """Papers that the author-grain silver holds: a non-empty author list."""
    return clean.filter(F.col("authors_count") > 0)


def paper_categories(clean: DataFrame) -> DataFrame:
    """Distinct ``(arxiv_id, publication_year, category)`` at paper grain.

    Repeats within a list count once and null elements are ignored; no
    shuffle is needed because each paper is already one row.
    """
    cats = F.array_distinct(F.filter("categories", lambda c: c.isNotNull()))
    return clean.select("arxiv_id", "publication_year", F.explode(cats).alias("category"))
