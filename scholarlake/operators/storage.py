"""Table sinks: replace, keyed upsert by batch partition, partitioned layers.

Tables are Parquet folders. A replaced table is written whole in one job,
and Spark's commit protocol publishes it only when every task succeeded, so
a lost executor leaves no partial table behind. The raw table is stored
partitioned by ``batch_id``; an upsert rewrites only the batches it
touches (dynamic partition overwrite), leaving every other batch's files
untouched.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.schemas import RAW, RAW_COLUMNS
from scholarlake.session import remove_own_folder


def by_partition(df: DataFrame, columns: list[str]) -> DataFrame:
    """Lay rows out by partition columns before a partitioned write.

    The rebalance hint lets adaptive execution merge small partitions and
    split skewed ones, so each partition folder gets few files and a hot
    value (one batch holding a large share of rows) is still written by
    several tasks.
    """
    return df.hint("rebalance", *columns)


@contextmanager
def files_side_by_side(spark: SparkSession, most: int = 64):
    """Partitioned writes inside keep up to ``most`` files open in a task instead of sorting its rows first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def overwrite_table(df: DataFrame, path: str, order: list | None = None,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    writer = (by_partition(df, partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    if partition_by:
        back = back.select(*df.columns)
    return back.orderBy(*order) if order else back


def layer_overwrite(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the named layer table below ``root``; a rerun leaves one copy."""
    return overwrite_table(df, f"{root.rstrip('/')}/{name}")


def batch_stamp(papers: DataFrame, batch_id: str, ingestion_date) -> DataFrame:
    """Give every row of one load the same batch id and ingestion date."""
    return papers.withColumns({"batch_id": F.lit(batch_id), "ingestion_date": F.lit(ingestion_date).cast("date")})


def of_batches(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Stored rows of the batches that ``load`` touches.

    The ids, one per load batch, become a literal filter: that prunes a
    batch-partitioned table to the touched folders before it is read.
    """
    touched = [row.batch_id for row in load.select("batch_id").distinct().collect()]
    return stored.filter(F.col("batch_id").isin(touched))


def load_summary(attempted: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch: rows handed to a load (repeats counted), those whose key is
    stored afterwards, and the difference."""
    keys = of_batches(stored, attempted).select("batch_id", "arxiv_id").distinct().withColumn("_stored", F.lit(True))
    report = (attempted.join(keys, ["batch_id", "arxiv_id"], "left")
              .groupBy("batch_id")
              .agg(F.min("ingestion_date").alias("ingestion_date"),
                   F.count(F.lit(1)).alias("total"), F.count("_stored").alias("inserted")))
    return report.withColumn("failed", F.col("total") - F.col("inserted")).orderBy("batch_id")


def raw_layout(raw: DataFrame) -> DataFrame:
    """Raw rows laid out for a batch-partitioned write, sorted by id within
    each file so Parquet min/max statistics let id lookups skip row groups."""
    return by_partition(raw.select(*RAW_COLUMNS), ["batch_id"]).sortWithinPartitions("batch_id", "arxiv_id")


def store_raw(raw: DataFrame, path: str) -> DataFrame:
    """Write a raw table partitioned by ``batch_id`` and return it read back."""
    raw_layout(raw).write.mode("overwrite").partitionBy("batch_id").parquet(path)
    return read_raw(raw.sparkSession, path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW).parquet(path).select(*RAW_COLUMNS)


def newest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the greatest by ``order`` (a hash aggregate with
    ``max_by``, so copies of a hot key are combined map-side)."""
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, "_row.*").select(*df.columns)


def merge_batches(stored: DataFrame, incoming: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Rows of the batches ``incoming`` touches after merging it in.

    ``incoming`` holds one row per key. Stored rows of those batches whose
    key is not incoming are kept unchanged; incoming rows replace the rest.
    """
    key = key or ["batch_id", "arxiv_id"]
    kept = of_batches(stored, incoming).join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def upsert_batches(spark: SparkSession, table: str, incoming: DataFrame, staging_root: str) -> DataFrame:
    """Upsert ``incoming`` (one row per key) into the raw table at ``table``.

    The merged rows of the touched batches are written to a fresh staging
    folder first, because Spark cannot overwrite a table it is reading; the
    staged batches then replace their partitions by dynamic overwrite.
    """
    stored = read_raw(spark, table)
    merged = merge_batches(stored, incoming.select(*RAW_COLUMNS))
    staging = f"{staging_root.rstrip('/')}/staging-{uuid.uuid4().hex}"
    raw_layout(merged).write.mode("overwrite").partitionBy("batch_id").parquet(staging)
    (read_raw(spark, staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))
    remove_own_folder(spark, staging)
    return read_raw(spark, table)


def partition_counts(spark: SparkSession, path: str, column: str, layer: str) -> DataFrame:
    """Rows per partition folder of a partitioned table, the value as its
    folder text (``yyyy-MM-dd`` for dates; null for the null partition).

    The partition column is declared as text when reading, so no value is
    reinterpreted as a number or a date.
    """
    inferred = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == column else f
                           for f in inferred.fields])
    df = spark.read.schema(schema).parquet(path)
    return (df.groupBy(F.col(column).alias("partition_value")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(layer).alias("layer"), "partition_value", "row_count"))
