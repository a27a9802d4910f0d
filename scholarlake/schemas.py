"""Declared schemas of the stored and landing shapes."""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
STR_LIST = T.ArrayType(T.StringType())

# The stored raw table, keyed by (batch_id, arxiv_id).
RAW_COLUMNS = [
    "batch_id", "ingestion_date", "arxiv_id", "title", "abstract", "authors", "categories",
    "primary_category", "published_date", "updated_date", "pdf_url", "raw_json", "ingested_at",
]

RAW = T.StructType([
    T.StructField("batch_id", STR),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("arxiv_id", STR),
    T.StructField("title", STR),
    T.StructField("abstract", STR),
    T.StructField("authors", STR_LIST),
    T.StructField("categories", STR_LIST),
    T.StructField("primary_category", STR),
    T.StructField("published_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
    T.StructField("pdf_url", STR),
    T.StructField("raw_json", STR),
    T.StructField("ingested_at", T.TimestampType()),
])

# The eleven fields of one paper record, as a harvest or a message carries them.
PAPER_FIELDS = [
    "arxiv_id", "title", "abstract", "authors", "categories", "primary_category",
    "published_date", "updated_date", "pdf_url", "raw_json", "ingested_at",
]
TEXT_FIELDS = ["arxiv_id", "title", "abstract", "primary_category"]
LIST_FIELDS = ["authors", "categories"]
DATE_FIELDS = ["published_date", "updated_date", "ingested_at"]

# Landing records: every paper field nullable, dates still text.
LANDING_PAPER = T.StructType(
    [T.StructField(f, STR_LIST if f in LIST_FIELDS else STR) for f in PAPER_FIELDS]
)

MESSAGES = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_key", STR),
    T.StructField("value", STR),
])

# Atom feed entry after XML or Parquet landing.
FEED_ENTRY = T.StructType([
    T.StructField("entry_id", STR),
    T.StructField("feed_category", STR),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("title", STR),
    T.StructField("summary", STR),
    T.StructField("published", STR),
    T.StructField("updated", STR),
    T.StructField("authors", T.ArrayType(T.StructType([
        T.StructField("name", STR), T.StructField("affiliation", STR)]))),
    T.StructField("links", T.ArrayType(T.StructType([
        T.StructField("href", STR), T.StructField("rel", STR),
        T.StructField("title", STR), T.StructField("type", STR)]))),
    T.StructField("categories", T.ArrayType(T.StructType([
        T.StructField("term", STR), T.StructField("scheme", STR)]))),
    T.StructField("primary_category", T.StructType([
        T.StructField("term", STR), T.StructField("scheme", STR)])),
    T.StructField("comment", STR),
    T.StructField("journal_ref", STR),
    T.StructField("doi", STR),
])
