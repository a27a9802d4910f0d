"""Application log rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.functions import json as J


def run_log_rollup(logs: DataFrame) -> DataFrame:
    """Lines, failures and mean duration per (event, error_type).

    Lines that are not JSON objects are skipped and copies of a (file, line)
    count once. A duration counts only when it is a JSON number.
    """
    lines = logs.dropDuplicates(["log_file", "line_no"])
    v = J.parse(F.col("line"))
    parsed = lines.select(v.alias("v")).filter(J.is_object(F.col("v")))
    dur = J.field(F.col("v"), "$.duration_seconds")
    seconds = F.when(J.is_number(dur), F.try_variant_get(dur, "$", "double"))
    return (parsed.select(J.text_field(F.col("v"), "$.event").alias("event"),
                          J.text_field(F.col("v"), "$.error_type").alias("error_type"),
                          seconds.alias("seconds"))
            .groupBy("event", "error_type")
            .agg(F.count(F.lit(1)).alias("line_count"), F.avg("seconds").alias("mean_duration_seconds"))
            .orderBy("event", "error_type"))
