"""Running counters over the decoded message stream.

The counters are streaming aggregations: their state holds one row per key
(one row in all for the consumer totals, one per producer batch), never the
messages themselves. Hourly counts are made from the stored event times of all messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.dates import parse_landing_timestamp
from scholarlake.operators.quality import percent, quality_level
from scholarlake.streaming.decode import MESSAGE_KEY


def consumer_totals(classified: DataFrame) -> DataFrame:
    """Messages received, papers inserted and skipped, batches seen, errors.

    A message with no batch id counts as one batch value: the set holds
    one-field structs, and a struct with a null field is still an element.
    """
    status, reason = F.col("status"), F.col("reason")
    return classified.agg(
        F.count_if(status == "ok").alias("messages_received"),
        F.count_if(reason.isNull()).alias("papers_inserted"),
        F.count_if((status == "empty") | ((status == "ok") & reason.isNotNull())).alias("papers_skipped"),
        F.size(F.collect_set(F.when(status != "malformed", F.struct(F.col("batch_id").alias("b")))))
        .cast("long").alias("batches"),
        F.count_if(status == "malformed").alias("errors"),
    )


def batch_quality(classified: DataFrame) -> DataFrame:
    """Per producer batch: messages, ok and empty ones, valid papers, rate, level."""
    status = F.col("status")
    valid = (status == "ok") & (F.size("_reasons") == 0)
    return (classified.filter(F.col("batch_id").isNotNull()).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("total_messages"), F.count_if(status == "ok").alias("ok_messages"),
                 F.count_if(status == "empty").alias("empty_messages"), F.count_if(valid).alias("valid_papers")))


def with_rate(per_batch: DataFrame) -> DataFrame:
    rate = percent(F.col("valid_papers"), F.col("ok_messages"))
    return per_batch.withColumn("validation_rate", rate).withColumn("quality_level", quality_level(rate))


def hourly_domain_counts(decoded: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Papers per domain and hour of the envelope's event time, each message once however often it came.

    ``arrival`` orders the files that brought the messages. The watermark of a
    file lies ``delay`` behind the latest event time of all earlier files.
    Papers behind it count in their hour and once more as ``late_papers``.
    """
    timed = (decoded.filter(F.col("status") == "ok").withColumn("event_time", parse_landing_timestamp(F.col("envelope_ts")))
             .filter(F.col("event_time").isNotNull()))
    first = (timed.groupBy(*MESSAGE_KEY).agg(F.min(F.struct("arrival", "event_time", "domain")).alias("m")).select("m.*"))
    # One row per file, so a single task can put them in order.
    earlier = Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    marks = (timed.groupBy("arrival").agg(F.max("event_time").alias("newest"))
             .select("arrival", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark")))
    return (first.join(F.broadcast(marks), "arrival").groupBy(F.window("event_time", "1 hour"), F.col("domain"))
            .agg(F.count(F.lit(1)).alias("papers"), F.count_if(F.col("event_time") < F.col("watermark")).alias("late_papers"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "domain", "papers", "late_papers"))
