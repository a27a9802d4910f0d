"""Lookup and raw-table statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators import lookup, ranked_search as ranking
from scholarlake.plans.common import clean, raw_papers
from scholarlake.session import new_work_dir

#: Searches answered when a caller names none.
SEARCHES = ("deep learning", "graph neural networks", "dark matter halo", "quantum entanglement", "language translation")


def by_primary_category(spark: SparkSession, root: str, category: str = "cs.LG", limit: int = 20) -> DataFrame:
    """One page of raw rows whose primary category equals ``category``."""
    return lookup.by_primary_category(raw_papers(spark, root), category, limit)


def by_any_category(spark: SparkSession, root: str, category: str = "cs.LG", limit: int = 20) -> DataFrame:
    """One page of raw rows listing ``category`` anywhere in their categories."""
    return lookup.by_any_category(raw_papers(spark, root), category, limit)


def search_papers(spark: SparkSession, root: str, q: str = "learning", limit: int = 10) -> DataFrame:
    """One page of raw rows whose title or abstract contains ``q``, ignoring case."""
    return lookup.search_papers(raw_papers(spark, root), q, limit)


def list_papers(spark: SparkSession, root: str, limit: int = 10, offset: int = 0,
                category: str | None = None) -> DataFrame:
    """One stable page of raw rows, optionally for one primary category."""
    return lookup.list_papers(raw_papers(spark, root), limit, offset, category)


def paper_by_id(spark: SparkSession, root: str, arxiv_id: str | None = None) -> DataFrame:
    """Detail of one paper; by default the id stored in the most load batches
    (ties by smallest id), found by a scalar subquery."""
    raw = raw_papers(spark, root)
    if arxiv_id is None:
        target = (raw.groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("n"))
                  .select(F.min_by("arxiv_id", F.struct(-F.col("n"), F.col("arxiv_id")))).scalar())
    else:
        target = F.lit(arxiv_id)
    return lookup.paper_by_id(raw, target)


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, primary categories, latest load date and number of loads."""
    return lookup.corpus_stats(raw_papers(spark, root))


def primary_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per primary category."""
    return lookup.primary_category_counts(raw_papers(spark, root))


def batch_history(spark: SparkSession, root: str) -> DataFrame:
    """Each load batch with its date, row count and sorted paper ids."""
    return lookup.batch_history(raw_papers(spark, root))


def freshness_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: publication-to-load lag and rows loaded after the batch date."""
    return lookup.freshness_by_batch(raw_papers(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Completeness, length, size and date ranges of the raw table, long form."""
    return lookup.column_profile(raw_papers(spark, root))


def ranked_search(spark: SparkSession, root: str, searches: tuple[str, ...] = SEARCHES, k: int = 10) -> DataFrame:
    """Best papers for each search by relevance, answered from an index written for all of them."""
    index = new_work_dir(spark, "search-index")
    ranking.build_index(clean(spark, root), index)
    return ranking.search(spark, index, list(searches), k)
