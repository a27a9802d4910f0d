"""Streaming jobs over ``paper_messages`` and producer jobs over the papers.

The message table is read as a file stream, a bounded number of bytes per
trigger, with a checkpoint in a fresh shared folder; ``availableNow`` runs
the stream until everything present has been consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators.refine import clean_papers
from scholarlake.operators.storage import read_raw, store_raw
from scholarlake.plans.common import raw_papers, table
from scholarlake.session import accept_repeated_keys, new_work_dir, stream_glob, use_utc
from scholarlake.sources import messages
from scholarlake.streaming import decode, ingest, publish, stats


def raw_message_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``paper_messages`` as a file stream, a bounded number of bytes or else of files per trigger."""
    use_utc(spark)
    accept_repeated_keys(spark)
    return messages.file_messages(spark, stream_glob(root, "paper_messages"),
                                  max_files_per_trigger=max_files_per_trigger)


def message_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``paper_messages`` as a stream of distinct messages."""
    return decode.distinct_messages(raw_message_stream(spark, root, max_files_per_trigger))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stored(stream: DataFrame, work: str) -> DataFrame:
    """Run a stream into a Parquet sink and return the sink's rows."""
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start(f"{work}/rows"))
    _run(q)
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{work}/rows")


def stream_decode(spark: SparkSession, root: str) -> DataFrame:
    """The message stream decoded, one row per distinct message, written by a file sink."""
    return _stored(decode.decode_messages(message_stream(spark, root)), new_work_dir(spark, "decode"))


def with_value(spark: SparkSession, root: str) -> DataFrame:
    """Decoded distinct messages that still carry their raw ``value``."""
    return decode.decode_messages(message_stream(spark, root), keep_value=True)


def _ingest(spark: SparkSession, root: str, work: str, raw_table: str | None) -> str:
    """Load the message stream into the raw table; returns the table's path.

    A named batch-partitioned table is loaded in place; without one, the
    stored ``papers_raw`` is copied into the run's work folder first.
    """
    target = raw_table
    if target is None:
        target = f"{work}/raw"
        store_raw(raw_papers(spark, root), target)
    q = ingest.start_ingest(spark, with_value(spark, root), target, f"{work}/state", f"{work}/checkpoint")
    _run(q)
    return target


def stream_ingest(spark: SparkSession, root: str, raw_table: str | None = None) -> DataFrame:
    """The raw table after loading the whole message stream."""
    work = new_work_dir(spark, "stream-ingest")
    return read_raw(spark, _ingest(spark, root, work, raw_table))


def stream_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Messages the stream ingest does not load, with the reason."""
    return _stored(ingest.dead_letters(_classified(spark, root)), new_work_dir(spark, "dead-letters"))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return ingest.classify(with_value(spark, root))


def _complete(spark: SparkSession, agg: DataFrame, work: str) -> DataFrame:
    """Run a streaming aggregate, keeping its latest complete result in Parquet."""
    out = f"{work}/result"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (agg.writeStream.outputMode("complete").foreachBatch(on_batch)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(out)


def consumer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of the stream consumer after all messages."""
    work = new_work_dir(spark, "consumer-stats")
    return _complete(spark, stats.consumer_totals(_classified(spark, root)), work)


def stream_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per producer batch: message counts, valid papers, rate and level on the stream."""
    work = new_work_dir(spark, "stream-quality")
    per_batch = _complete(spark, stats.batch_quality(_classified(spark, root)), work)
    return stats.with_rate(per_batch).orderBy("batch_id")


def live_domain_counts(spark: SparkSession, root: str, delay: str = "2 hours") -> DataFrame:
    """Hourly papers per domain by envelope time, all hours and late papers included.

    ``late_papers`` of them came more than ``delay`` behind the newest envelope of earlier files.
    """
    file = F.struct(F.col("_metadata.file_modification_time").alias("time"), F.col("_metadata.file_path").alias("path"))
    arrived = raw_message_stream(spark, root).withColumn("arrival", file)
    events = decode.decode_messages(arrived, keep=["arrival"]).select(*decode.MESSAGE_KEY, "arrival", "status", "envelope_ts", "domain")
    return stats.hourly_domain_counts(_stored(events, new_work_dir(spark, "live-domains")), delay).orderBy("window_start", "domain")


def encode_envelopes(spark: SparkSession, root: str, session_id: str = "scholarlake",
                     now: dt.datetime | None = None) -> DataFrame:
    """One JSON envelope per raw row, stamped with one batch label."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return publish.encode_envelopes(raw_papers(spark, root), session_id, now)


def stream_publish(spark: SparkSession, root: str, domains: list[str] | None = None, max_papers: int = 50,
                   session_id: str = "scholarlake", now: dt.datetime | None = None,
                   sink: str | None = None) -> DataFrame:
    """Publish one run of envelopes to a text sink and return what it holds."""
    now = now or dt.datetime.now(dt.timezone.utc)
    sink = sink or f"{new_work_dir(spark, 'publish')}/messages"
    papers = clean_papers(raw_papers(spark, root), extra=["raw_json"])
    batch = publish.publish_batch(papers, domains, max_papers, session_id, now)
    publish.write_messages(batch, sink)
    return publish.read_published(spark, sink).orderBy("domain", "arxiv_id")


def producer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per producer batch: sent and failed messages, domains and status."""
    return publish.producer_stats(table(spark, root, "send_log"))


def topic_peek(spark: SparkSession, root: str) -> DataFrame:
    """The first three messages of each stream partition, summarised."""
    return publish.topic_peek(table(spark, root, "paper_messages"))


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per producer batch: papers sent, delivered, missing and unexpected."""
    messages = decode.distinct_messages(table(spark, root, "paper_messages"))
    return publish.delivery_reconciliation(table(spark, root, "send_log"), decode.decode_messages(messages))
