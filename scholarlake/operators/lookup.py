"""Lookups over the raw table: paged views, search, detail, statistics.

Each lookup is a filter, a stable order and a limit, so Spark pushes the
predicate into the Parquet scan and plans the page as a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.dates import date_text, export_text

VIEW_COLUMNS = [
    "arxiv_id", "title", "abstract", "authors", "categories", "primary_category",
    "published_date", "updated_date", "pdf_url", "ingestion_date", "batch_id",
]


def check_range(name: str, value: int, low: int, high: int | None = None) -> None:
    if not isinstance(value, int) or value < low or (high is not None and value > high):
        bound = f"{low} to {high}" if high is not None else f"at least {low}"
        raise ValueError(f"{name} must be {bound}, got {value!r}")


def paper_view(raw: DataFrame, detail: bool = False) -> DataFrame:
    """Public fields: lists default to [], dates rendered as export text."""
    empty = F.array().cast("array<string>")
    cols = [
        "arxiv_id", "title", "abstract",
        F.coalesce("authors", empty).alias("authors"),
        F.coalesce("categories", empty).alias("categories"),
        "primary_category",
        export_text(F.col("published_date")).alias("published_date"),
        export_text(F.col("updated_date")).alias("updated_date"),
        "pdf_url",
        date_text(F.col("ingestion_date")).alias("ingestion_date"),
        "batch_id",
    ]
    if detail:
        cols.append(export_text(F.col("ingested_at")).alias("ingested_at"))
    return raw.select(*cols)


def page(raw: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """Rows in (arxiv_id, batch_id) order; skip ``offset``, keep ``limit``."""
    ordered = raw.orderBy("arxiv_id", "batch_id")
    if offset:
        ordered = ordered.offset(offset)
    return paper_view(ordered.limit(limit))


def by_primary_category(raw: DataFrame, category: str, limit: int = 20) -> DataFrame:
    check_range("limit", limit, 1, 100)
    return page(raw.filter(F.col("primary_category") == F.lit(category)), limit)


def by_any_category(raw: DataFrame, category: str, limit: int = 20) -> DataFrame:
    check_range("limit", limit, 1, 100)
    return page(raw.filter(F.array_contains("categories", F.lit(category))), limit)


def search_papers(raw: DataFrame, q: str, limit: int = 10) -> DataFrame:
    """Case-insensitive literal substring match in title or abstract."""
    if not isinstance(q, str) or q == "":
        raise ValueError("search text must be non-empty")
    check_range("limit", limit, 1, 50)
    needle = F.lower(F.lit(q))
    hit = F.coalesce(F.lower("title").contains(needle), F.lit(False)) | F.coalesce(
        F.lower("abstract").contains(needle), F.lit(False))
    return page(raw.filter(hit), limit)


def list_papers(raw: DataFrame, limit: int = 10, offset: int = 0, category: str | None = None) -> DataFrame:
    check_range("limit", limit, 1, 100)
    check_range("offset", offset, 0)
    if category is not None:
        raw = raw.filter(F.col("primary_category") == F.lit(category))
    return page(raw, limit, offset)


def latest_load_first() -> list:
    return [F.desc_nulls_last("ingested_at"), F.asc("batch_id")]


def paper_by_id(raw: DataFrame, arxiv_id) -> DataFrame:
    """The detail row of one id: latest ``ingested_at`` wins, then smallest batch."""
    hits = raw.filter(F.col("arxiv_id") == arxiv_id)
    return paper_view(hits.orderBy(*latest_load_first()).limit(1), detail=True)


def corpus_stats(raw: DataFrame) -> DataFrame:
    """Raw rows, sorted distinct primary categories, latest load date, loads."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_papers"),
        F.sort_array(F.collect_set("primary_category")).alias("unique_categories"),
        date_text(F.max("ingestion_date")).alias("latest_ingestion_date"),
        F.count_distinct("batch_id").alias("ingestion_count"),
    )


def primary_category_counts(raw: DataFrame) -> DataFrame:
    return (raw.filter(F.col("primary_category").isNotNull()).groupBy("primary_category")
            .agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.desc("row_count"), "primary_category"))


def batch_history(raw: DataFrame) -> DataFrame:
    """Each load batch with its date, row count and sorted paper ids."""
    return (raw.groupBy("batch_id")
            .agg(F.min("ingestion_date").alias("ingestion_date"),
                 F.count(F.lit(1)).alias("paper_count"),
                 F.sort_array(F.collect_list("arxiv_id")).alias("arxiv_ids"))
            .orderBy("batch_id"))


def freshness_by_batch(raw: DataFrame) -> DataFrame:
    """Lag from publication to load per batch, and rows loaded after the batch date."""
    lag = F.when(F.col("ingested_at").isNotNull() & F.col("published_date").isNotNull(),
                 (F.unix_micros("ingested_at") - F.unix_micros("published_date")) / 1e6 / 86400.0)
    late = F.to_date("ingested_at") > F.col("ingestion_date")
    return (raw.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.avg(lag).alias("mean_lag_days"),
                 F.max(lag).alias("max_lag_days"), F.count_if(late).alias("late_rows"))
            .orderBy("batch_id"))


def column_profile(raw: DataFrame) -> DataFrame:
    """Completeness of every column plus length, size and date ranges, long form."""
    metrics: list[tuple[str, str, F.Column]] = []
    for c in raw.columns:
        metrics.append((c, "completeness", F.try_divide(F.count(c), F.count(F.lit(1)))))
    for c in ["title", "abstract"]:
        n = F.length(c)
        metrics += [(c, "min_length", F.min(n)), (c, "max_length", F.max(n)), (c, "mean_length", F.avg(n))]
    for c in ["authors", "categories"]:
        n = F.size(c)
        metrics += [(c, "min_size", F.min(n)), (c, "max_size", F.max(n)), (c, "mean_size", F.avg(n))]
    for c in ["published_date", "updated_date", "ingested_at"]:
        secs = F.unix_micros(c) / 1e6
        metrics += [(c, "min", F.min(secs)), (c, "max", F.max(secs))]
    wide = raw.agg(*[m.cast("double").alias(f"m{i}") for i, (_, _, m) in enumerate(metrics)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("metric"), F.col(f"m{i}").alias("value"))
        for i, (c, name, _) in enumerate(metrics)])
    return wide.select(F.inline(entries))
