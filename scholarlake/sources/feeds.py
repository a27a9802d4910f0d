"""Atom feed entries: reading them and turning them into paper records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.functions.dates import parse_landing_timestamp
from scholarlake.operators.refine import now_literal

DEFAULT_CATEGORIES = ["cs.AI", "cs.LG", "cs.CV", "cs.CL", "stat.ML"]
# Columns that describe the feed fetch rather than the entry.
FETCH_COLUMNS = ["feed_category", "fetched_at"]

_S = T.StringType()
_TERM = T.StructType([T.StructField("_term", _S), T.StructField("_scheme", _S)])
# Atom <entry> elements as the XML reader sees them. Repeated children are
# declared as arrays, so an entry with a single author is still a list.
ATOM_ENTRY_XML = T.StructType([
    T.StructField("id", _S),
    T.StructField("title", _S),
    T.StructField("summary", _S),
    T.StructField("published", _S),
    T.StructField("updated", _S),
    T.StructField("author", T.ArrayType(T.StructType([
        T.StructField("name", _S), T.StructField("arxiv:affiliation", _S)]))),
    T.StructField("link", T.ArrayType(T.StructType([
        T.StructField("_href", _S), T.StructField("_rel", _S),
        T.StructField("_title", _S), T.StructField("_type", _S)]))),
    T.StructField("category", T.ArrayType(_TERM)),
    T.StructField("arxiv:primary_category", _TERM),
    T.StructField("arxiv:comment", _S),
    T.StructField("arxiv:journal_ref", _S),
    T.StructField("arxiv:doi", _S),
])


# A whole document: the feed's own category and fetch time, and its entries.
ATOM_FEED_XML = T.StructType([
    T.StructField("category", T.ArrayType(_TERM)),
    T.StructField("updated", _S),
    T.StructField("entry", T.ArrayType(ATOM_ENTRY_XML)),
    T.StructField("_corrupt_record", _S),
])
# White space is part of the text, so none is stripped.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false"}


def entry_fields(at: str = "") -> list[F.Column]:
    """The feed-entry columns of an XML entry, whose elements are columns below ``at``."""
    def element(name: str) -> F.Column:
        return F.col(f"{at}`{name}`")

    def term(category: F.Column) -> F.Column:
        return F.struct(category["_term"].alias("term"), category["_scheme"].alias("scheme"))

    return [
        element("id").alias("entry_id"), element("title"), element("summary"), element("published"), element("updated"),
        F.transform(element("author"), lambda a: F.struct(a["name"].alias("name"),
                                                          a.getField("arxiv:affiliation").alias("affiliation"))).alias("authors"),
        F.transform(element("link"), lambda lk: F.struct(lk["_href"].alias("href"), lk["_rel"].alias("rel"),
                                                         lk["_title"].alias("title"), lk["_type"].alias("type"))).alias("links"),
        F.transform(element("category"), term).alias("categories"),
        term(element("arxiv:primary_category")).alias("primary_category"),
        element("arxiv:comment").alias("comment"),
        element("arxiv:journal_ref").alias("journal_ref"),
        element("arxiv:doi").alias("doi"),
    ]


def read_atom_feed(spark: SparkSession, path: str, feed_category: str,
                   fetched_at: dt.datetime) -> DataFrame:
    """Read Atom XML files of one category feed fetch into feed-entry rows."""
    xml = spark.read.format("xml").options(rowTag="entry", **XML_OPTIONS).schema(ATOM_ENTRY_XML).load(path)
    entry_id, *others = entry_fields()
    return xml.select(entry_id, F.lit(feed_category).alias("feed_category"),
                      F.lit(fetched_at).cast("timestamp").alias("fetched_at"), *others)


def read_atom_documents(spark: SparkSession, path: str) -> DataFrame:
    """Whole Atom documents landed under ``path``, one row each.

    A document says itself which category it lists (``category``) and when it
    was fetched (``updated``). ``_corrupt_record`` has the text of a document
    that is no well-formed XML.
    """
    return spark.read.format("xml").options(rowTag="feed", **XML_OPTIONS).schema(ATOM_FEED_XML).load(path)


def document_entries(documents: DataFrame) -> DataFrame:
    """Feed-entry rows of whole documents."""
    entries = documents.select(F.get("category", 0)["_term"].alias("feed_category"),
                               parse_landing_timestamp(F.col("updated")).alias("fetched_at"), F.explode("entry").alias("entry"))
    entry_id, *others = entry_fields("entry.")
    return entries.select(entry_id, "feed_category", "fetched_at", *others)


def feed_entries_to_papers(entries: DataFrame, now: dt.datetime | None = None, keep: list[str] | None = None) -> DataFrame:
    """One landing paper per feed row.

    The id is the text after the last '/' of the entry URL, the summary is
    the abstract, the PDF link is the first link titled 'pdf', and the whole
    entry (its own fields, nulls included, not the fetch's category and
    time) is kept as JSON. ``keep`` names entry columns to carry along.
    """
    entry_cols = [c for c in entries.columns if c not in FETCH_COLUMNS]
    pdf = F.filter("links", lambda lk: lk["title"] == "pdf")
    return entries.select(
        "feed_category", "fetched_at",
        F.substring_index("entry_id", "/", -1).alias("arxiv_id"),
        "title",
        F.col("summary").alias("abstract"),
        F.transform("authors", lambda a: a["name"]).alias("authors"),
        F.transform("categories", lambda c: c["term"]).alias("categories"),
        F.col("primary_category.term").alias("primary_category"),
        parse_landing_timestamp(F.col("published")).alias("published_date"),
        parse_landing_timestamp(F.col("updated")).alias("updated_date"),
        F.get(pdf, 0)["href"].alias("pdf_url"),
        F.to_json(F.struct(*entry_cols), {"ignoreNullFields": "false"}).alias("raw_json"),
        now_literal(now).alias("ingested_at"), *(keep or []),
    )


def latest_per_category(papers: DataFrame, categories: list[str] | None = None, n: int = 100) -> DataFrame:
    """The newest ``n`` distinct papers listing each requested category.

    Requested categories are a short driver-side list, so the membership test
    is a literal array; the per-category top-n is a rank filter that Spark
    runs as a partial WindowGroupLimit ahead of the shuffle.
    """
    wanted = F.array(*[F.lit(c) for c in (categories or DEFAULT_CATEGORIES)])
    hits = papers.select("arxiv_id", "published_date",
                         F.explode(F.array_intersect(F.array_distinct("categories"), wanted)).alias("category"))
    per_paper = hits.groupBy("category", "arxiv_id").agg(F.max("published_date").alias("published_date"))
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("published_date"), F.asc("arxiv_id"))
    return (per_paper.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("category", F.col("rank").cast("int"), "arxiv_id", "published_date")
            .orderBy("category", "rank"))


def fetched_category_counts(papers: DataFrame, n: int = 5) -> DataFrame:
    """Category occurrences over all rows; the first ``n`` categories by name."""
    return (papers.select(F.explode("categories").alias("category"))
            .filter(F.col("category").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("occurrences"))
            .orderBy("category").limit(n))
