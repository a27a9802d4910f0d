"""Producing the message stream: envelopes, publishing and producer reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions import json as J
from scholarlake.functions.dates import iso_micros
from scholarlake.schemas import DATE_FIELDS, PAPER_FIELDS

DEFAULT_DOMAINS = ["cs.AI", "cs.LG", "cs.CV", "stat.ML", "math.CO"]


def batch_label(now: dt.datetime, session_id: str) -> str:
    """``BATCH-yyyyMMdd-HHmmss-<session>`` from the UTC send time."""
    return f"BATCH-{now.astimezone(dt.timezone.utc):%Y%m%d-%H%M%S}-{session_id}"


def envelope(papers: DataFrame, batch_id: str, session_id: str, now: dt.datetime, domain: Column) -> Column:
    """JSON text of one envelope; nulls are written, timestamps carry microseconds."""
    paper = F.struct(*[
        (iso_micros(F.col(f)) if f in DATE_FIELDS else F.col(f)).alias(f) for f in PAPER_FIELDS])
    env = F.struct(F.lit(batch_id).alias("batch_id"), F.lit(session_id).alias("session_id"),
                   domain.alias("domain"),
                   F.lit(now.astimezone(dt.timezone.utc).isoformat(timespec="microseconds")).alias("timestamp"),
                   paper.alias("paper"))
    return F.to_json(env, {"ignoreNullFields": "false"})


def encode_envelopes(raw: DataFrame, session_id: str, now: dt.datetime) -> DataFrame:
    """One envelope per raw row, its domain the primary category."""
    label = batch_label(now, session_id)
    return raw.select(F.lit(label).alias("batch_id"), "arxiv_id",
                      envelope(raw, label, session_id, now, F.col("primary_category")).alias("value"))


def newest_per_domain(clean: DataFrame, domains: list[str], max_papers: int) -> DataFrame:
    """Per domain, the newest ``max_papers`` papers listing it (ties by id)."""
    wanted = F.array(*[F.lit(d) for d in domains])
    hits = clean.withColumn("domain", F.explode(F.array_intersect(F.array_distinct("categories"), wanted)))
    w = Window.partitionBy("domain").orderBy(F.desc_nulls_last("published_date"), F.asc("arxiv_id"))
    return hits.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= max_papers).drop("_rank")


def publish_batch(clean: DataFrame, domains: list[str] | None, max_papers: int, session_id: str,
                  now: dt.datetime) -> DataFrame:
    """The envelopes of one publishing run: (domain, arxiv_id, value)."""
    chosen = newest_per_domain(clean, domains or DEFAULT_DOMAINS, max_papers)
    label = batch_label(now, session_id)
    return chosen.select("domain", "arxiv_id",
                         envelope(chosen, label, session_id, now, F.col("domain")).alias("value"))


def write_messages(envelopes: DataFrame, sink: str, fmt: str = "text", options: dict | None = None) -> None:
    """Append envelopes to a text folder (one JSON line each) or a Kafka topic."""
    if fmt == "kafka":
        (envelopes.select(F.col("arxiv_id").alias("key"), "value").write.format("kafka")
         .options(**(options or {})).save())
    else:
        envelopes.select("value").write.mode("append").text(sink)


def publish_on_interval(spark, make_batch, sink: str, checkpoint: str, interval: str = "1 hour",
                        fmt: str = "text", options: dict | None = None):
    """Run a publishing job once per ``interval`` as a streaming query.

    A rate source ticks the query; each micro-batch calls ``make_batch()``
    for a fresh batch of envelopes and writes it to the sink. Returns the
    running query; stop it to end publishing.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def on_tick(tick: DataFrame, epoch: int) -> None:
        write_messages(make_batch(), sink, fmt, options)

    return (ticks.writeStream.foreachBatch(on_tick).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


def read_published(spark, sink: str) -> DataFrame:
    """Rows in a text sink, with domain and paper id read from each envelope."""
    text = spark.read.text(sink)
    v = J.parse(F.col("value"))
    return text.select(J.text_field(v, "$.domain").alias("domain"),
                       J.text_field(v, "$.paper.arxiv_id").alias("arxiv_id"), "value")


def producer_stats(send_log: DataFrame) -> DataFrame:
    """Per producer batch: sent and failed messages, domains and a status."""
    log = send_log.dropDuplicates()
    per = log.groupBy("batch_id").agg(
        F.count_if(F.col("outcome") == "sent").alias("messages_sent"),
        F.count_if(F.col("outcome") == "failed").alias("messages_failed"),
        F.count_distinct("domain").alias("domains_processed"))
    return (per.select("batch_id", F.col("messages_sent").alias("total_papers"), "domains_processed",
                       "messages_sent", "messages_failed",
                       F.when(F.col("messages_failed") == 0, "success").otherwise("partial").alias("status"))
            .orderBy("batch_id"))


def topic_peek(messages: DataFrame, per_partition: int = 3) -> DataFrame:
    """The first messages of each partition, summarised, with the partition size."""
    distinct = messages.dropDuplicates(["msg_partition", "msg_offset"])
    sizes = distinct.groupBy("msg_partition").agg(F.count(F.lit(1)).alias("partition_messages"))
    w = Window.partitionBy("msg_partition").orderBy("msg_offset")
    first = distinct.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_partition)
    v = J.parse(F.col("value"))
    na = F.lit("N/A")
    return (first.select("msg_partition", "msg_offset",
                         F.coalesce(J.text_field(v, "$.batch_id"), na).alias("batch_id"),
                         F.coalesce(J.text_field(v, "$.domain"), na).alias("domain"),
                         F.coalesce(F.substring(J.text_field(v, "$.paper.arxiv_id"), 1, 20), na).alias("paper_id"))
            .join(sizes, "msg_partition").orderBy("msg_partition", "msg_offset"))


def delivery_reconciliation(send_log: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per producer batch: papers sent, delivered, missing and unexpected."""
    sent = (send_log.filter((F.col("outcome") == "sent") & F.col("arxiv_id").isNotNull())
            .select("batch_id", "arxiv_id").distinct().withColumn("_sent", F.lit(True)))
    got = (decoded.filter((F.col("status") == "ok") & F.col("batch_id").isNotNull() & F.col("arxiv_id").isNotNull())
           .select("batch_id", "arxiv_id").distinct().withColumn("_got", F.lit(True)))
    both = sent.join(got, ["batch_id", "arxiv_id"], "full_outer")
    s, g = F.coalesce("_sent", F.lit(False)), F.coalesce("_got", F.lit(False))
    counts = both.groupBy("batch_id").agg(
        F.count_if(s).alias("sent_papers"), F.count_if(g).alias("delivered_papers"),
        F.count_if(s & ~g).alias("missing_papers"), F.count_if(g & ~s).alias("unexpected_papers"))
    batches = (send_log.select("batch_id")
               .unionByName(decoded.filter(F.col("batch_id").isNotNull()).select("batch_id")).distinct())
    zero = F.lit(0).cast("long")
    return (batches.join(counts, "batch_id", "left")
            .select("batch_id", *[F.coalesce(c, zero).alias(c) for c in
                                  ["sent_papers", "delivered_papers", "missing_papers", "unexpected_papers"]])
            .orderBy("batch_id"))
