"""Exactly-once loading of the message stream into the raw table.

Each micro-batch is merged into the raw table by ``foreachBatch``. The merge
is idempotent: the winning message per key (latest ``msg_time``, then
partition, then offset) is recomputed from the stored winners of the touched
batches plus the new messages, so replaying a micro-batch after a failure,
restarting from the checkpoint or redelivering messages gives the same table.
Only the touched batch partitions are rewritten, through a staging folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators.storage import by_partition, of_batches, read_raw, upsert_batches
from scholarlake.operators.validation import REASONS, check_papers
from scholarlake.schemas import PAPER_FIELDS, RAW_COLUMNS
from scholarlake.session import remove_own_folder
from scholarlake.streaming.decode import MESSAGE_KEY

LOAD_COLUMNS = [*RAW_COLUMNS, "msg_time", "msg_partition", "msg_offset", "first_seen"]
KEY = ["batch_id", "arxiv_id"]


def batch_label_date(batch_id: F.Column) -> F.Column:
    return F.try_to_date(F.regexp_extract(batch_id, r"^BATCH-(\d{8})-", 1), "yyyyMMdd")


def classify(decoded: DataFrame) -> DataFrame:
    """Decoded messages with the strict checks applied and ``reason``: the first
    of 'malformed', 'empty', 'no_batch', 'invalid' that applies, else null."""
    checked = check_papers(decoded)
    reason = (F.when(F.col("status") == "malformed", "malformed")
              .when(F.col("status") == "empty", "empty")
              .when(F.col("batch_id").isNull(), "no_batch")
              .when(F.size(REASONS) > 0, "invalid"))
    return checked.withColumn("reason", reason)


def loadable(classified: DataFrame) -> DataFrame:
    """Messages that load, as raw rows plus their message coordinates."""
    return (classified.filter(F.col("reason").isNull())
            .select("batch_id", F.lit(None).cast("date").alias("ingestion_date"), *PAPER_FIELDS,
                    "msg_time", "msg_partition", "msg_offset", F.col("msg_time").alias("first_seen")))


def dead_letters(classified: DataFrame) -> DataFrame:
    """Messages that do not load, with the reason.

    Not a filter: Spark would move one below the decoding and decode every message once for each mention of a field.
    """
    letter = F.struct(*MESSAGE_KEY, "msg_time", "value", "reason")
    return classified.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(letter))))


def winners(loads: DataFrame) -> DataFrame:
    """One row per key: the latest message wins; ``first_seen`` is the earliest."""
    others = [c for c in LOAD_COLUMNS if c not in KEY and c != "first_seen"]
    order = F.struct("msg_time", "msg_partition", "msg_offset")
    return (loads.groupBy(*KEY)
            .agg(F.max_by(F.struct(*others), order).alias("_w"), F.min("first_seen").alias("first_seen"))
            .select(*KEY, "_w.*", "first_seen"))


def with_batch_dates(loads: DataFrame) -> DataFrame:
    """``ingestion_date``: the label's date, else the UTC date of the earliest
    message of the batch."""
    first = loads.groupBy("batch_id").agg(F.min("first_seen").alias("_batch_first"))
    return (loads.join(first, "batch_id")
            .withColumn("ingestion_date", F.coalesce(batch_label_date(F.col("batch_id")),
                                                     F.to_date("_batch_first")))
            .drop("_batch_first").select(*LOAD_COLUMNS))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_micro_batch(spark: SparkSession, decoded: DataFrame, table: str, loads_path: str,
                      dead_path: str, work: str, epoch: int) -> None:
    """Merge one decoded micro-batch into the raw table; divert dead letters."""
    if decoded.isEmpty():
        return
    classified = classify(decoded).persist()
    try:
        dead_letters(classified).write.mode("overwrite").parquet(f"{dead_path}/epoch={epoch}")
        new = loadable(classified)
        if new.isEmpty():
            return
        if _exists(spark, loads_path):
            stored = spark.read.schema(new.schema).parquet(loads_path).select(*LOAD_COLUMNS)
            candidates = of_batches(stored, new).unionByName(new)
        else:
            candidates = new
        merged = with_batch_dates(winners(candidates))
        stage = f"{work}/loads-{epoch}-{uuid.uuid4().hex}"
        by_partition(merged, ["batch_id"]).write.mode("overwrite").partitionBy("batch_id").parquet(stage)
        merged = spark.read.schema(new.schema).parquet(stage).select(*LOAD_COLUMNS)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(loads_path))
        upsert_batches(spark, table, merged.select(*RAW_COLUMNS), work)
        remove_own_folder(spark, stage)
    finally:
        classified.unpersist()


def start_ingest(spark: SparkSession, messages: DataFrame, table: str, state_root: str,
                 checkpoint: str, trigger: dict | None = None):
    """Start the ingest stream. ``messages`` must already be decoded and free
    of redelivered copies. Returns the running query."""
    loads_path, dead_path = f"{state_root}/loads", f"{state_root}/dead_letters"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        merge_micro_batch(batch.sparkSession, batch, table, loads_path, dead_path, f"{state_root}/work", epoch)

    writer = messages.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_dead_letters(spark: SparkSession, state_root: str) -> DataFrame:
    """Dead letters written so far, one row per message."""
    path = f"{state_root}/dead_letters"
    if not _exists(spark, path):
        return spark.createDataFrame([], "msg_partition int, msg_offset bigint, msg_time timestamp, value string, "
                                         "reason string")
    return (spark.read.parquet(path).select(*MESSAGE_KEY, "msg_time", "value", "reason")
            .dropDuplicates(MESSAGE_KEY))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return read_raw(spark, table)
