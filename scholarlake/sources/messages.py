"""Message streams: files landed in a folder, or a Kafka topic.

Both give the message shape (msg_partition, msg_offset, msg_time, msg_key,
value), and both bound the intake of each trigger so a backlog is consumed
in steady micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.schemas import MESSAGES


def file_messages(spark: SparkSession, path: str, max_bytes_per_trigger: int = 128 << 20,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files under ``path`` (a folder or a glob).

    A trigger takes files up to ``max_bytes_per_trigger`` together, so that many
    small files do not cost a micro-batch each, or else ``max_files_per_trigger`` of them.
    """
    bound = (("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger
             else ("maxBytesPerTrigger", max_bytes_per_trigger))
    return spark.readStream.schema(MESSAGES).option(*bound).parquet(path)


def kafka_messages(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int = 100,
                   starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Messages of a Kafka topic, read from ``starting_offsets`` with at most
    ``max_offsets_per_trigger`` records per trigger."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets)
           .option("maxOffsetsPerTrigger", max_offsets_per_trigger).options(**(options or {})).load())
    return raw.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_time"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))
