"""Change-feed merge into the paper table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.operators.storage import newest_per_key


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per id the change with the latest ``_updated_at``, then ``received_at``,
    then greatest title and abstract (nulls lowest). Repeats are harmless."""
    order = [F.col("_updated_at"), F.col("received_at"), F.col("title").isNotNull(), F.col("title"),
             F.col("abstract").isNotNull(), F.col("abstract")]
    return newest_per_key(changes.select("arxiv_id", "title", "abstract", "_updated_at", "received_at"),
                          ["arxiv_id"], order)


def incremental_merge(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes: matched ids take the change's title, abstract and time,
    unknown ids are inserted, other rows keep theirs with a null time.

    One full outer join on the id; both sides hold one row per id, so no key
    is skewed. Applying the same changes twice gives the same table.
    """
    t = target.select("arxiv_id", F.col("title").alias("_t_title"), F.col("abstract").alias("_t_abstract"),
                      F.lit(True).alias("_in_target"))
    c = latest_changes(changes).select("arxiv_id", "title", "abstract", "_updated_at",
                                       F.lit(True).alias("_in_changes"))
    joined = t.join(c, "arxiv_id", "full_outer")
    changed = F.coalesce(F.col("_in_changes"), F.lit(False))
    status = (F.when(changed & F.coalesce(F.col("_in_target"), F.lit(False)), "updated")
              .when(changed, "inserted").otherwise("unchanged"))
    return joined.select(
        "arxiv_id",
        F.when(changed, F.col("title")).otherwise(F.col("_t_title")).alias("title"),
        F.when(changed, F.col("abstract")).otherwise(F.col("_t_abstract")).alias("abstract"),
        F.when(changed, F.col("_updated_at")).alias("_updated_at"),
        status.alias("change"),
    )
