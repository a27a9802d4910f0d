"""Batch quality scoring of landing records under the lenient check.

The lenient check looks only at id, title, abstract and authors, and the
first failure wins. Verdicts are a narrow projection; every report below is
one aggregation keyed by ``batch_id``. First-n samples use a row-number
filter, which Spark executes as a partial WindowGroupLimit before the
shuffle, so even a batch holding a large share of all rows sends only its
first n candidates per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.text import is_blank
from scholarlake.operators.validation import REASONS, check_papers

LENIENT_FIELDS = ["arxiv_id", "title", "abstract", "authors"]
CRITICAL_RATE = 80.0
WARNING_RATE = 95.0


def quality_verdicts(landing: DataFrame) -> DataFrame:
    """Per record: ``valid`` and, when invalid, the first error with its kind and field."""
    branches: list[tuple[Column, str, str, str]] = []
    for f in LENIENT_FIELDS:
        branches.append((F.col(f).isNull(), f"Missing required field: {f}", "null_fields", f))
        if f != "authors":
            branches.append((is_blank(F.col(f)), f"Empty field: {f}", "null_fields", f))
    branches.append((F.size("authors") == 0, "Authors must be non-empty list", "invalid_fields", "authors"))

    def chain(pick: int) -> Column:
        expr = None
        for cond, *vals in branches:
            expr = F.when(cond, F.lit(vals[pick])) if expr is None else expr.when(cond, F.lit(vals[pick]))
        return expr

    return landing.select(
        "record_seq", "batch_id", chain(0).alias("error"), chain(1).alias("kind"), chain(2).alias("field")
    ).select("record_seq", "batch_id", F.col("error").isNull().alias("valid"), "error", "kind", "field")


def first_occurrences(landing: DataFrame, key: str = "arxiv_id", order: str = "record_seq") -> DataFrame:
    """Per (batch, key) the first ``order`` value; null keys equal each other.

    A hash aggregate, so a hot key is combined on the map side.
    """
    return landing.groupBy("batch_id", key).agg(F.min(order).alias("_first"))


def duplicate_flags(landing: DataFrame, key: str = "arxiv_id", order: str = "record_seq") -> DataFrame:
    """Landing rows with ``_dup``: the key occurred earlier in the same batch.

    The join back uses null-safe equality on the key.
    """
    firsts = first_occurrences(landing, key, order).withColumnRenamed(key, "_k").withColumnRenamed("batch_id", "_b")
    cond = (landing["batch_id"] == firsts["_b"]) & landing[key].eqNullSafe(firsts["_k"])
    return (landing.join(firsts, cond, "inner")
            .withColumn("_dup", F.col(order) > F.col("_first")).drop("_k", "_b", "_first"))


def duplicate_counts(landing: DataFrame, key: str = "arxiv_id") -> DataFrame:
    """Per batch, occurrences of a key after its first: (rows per key - 1)
    summed. Two hash aggregates, so a hot key is combined map-side; null
    keys form one group, so null equals null."""
    per_key = landing.groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("batch_id").agg(F.sum(F.col("_n") - 1).cast("long").alias("duplicate_records"))


def first_n(df: DataFrame, n: int, group: str, order: str, value: Column, name: str) -> DataFrame:
    """Per group, the first ``n`` values of ``value`` in ``order``, as a list."""
    w = Window.partitionBy(group).orderBy(order)
    top = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return top.groupBy(group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("_rn"), value.alias("_v")))),
                    lambda s: s["_v"]).alias(name))


def duplicate_records(landing: DataFrame, sample: int = 5) -> DataFrame:
    """Per batch: occurrences of an id after its first, and the first ``sample`` of them."""
    flagged = duplicate_flags(landing)
    counts = duplicate_counts(landing)
    samples = first_n(flagged.filter("_dup"), sample, "batch_id", "record_seq", F.col("arxiv_id"), "sample_ids")
    return (counts.join(samples, "batch_id", "left")
            .select("batch_id", "duplicate_records",
                    F.coalesce("sample_ids", F.array().cast("array<string>")).alias("sample_ids"))
            .orderBy("batch_id"))


def quality_level(rate: Column, critical: float = CRITICAL_RATE, warning: float = WARNING_RATE) -> Column:
    return F.when(rate < critical, "CRITICAL").when(rate < warning, "WARNING").otherwise("GOOD")


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100``, 0 when ``whole`` is 0."""
    return F.coalesce(F.try_divide(part, whole) * 100, F.lit(0.0)).cast("double")


def quality_metrics(landing: DataFrame) -> DataFrame:
    """Per batch: totals, valid and rejected records, duplicates, rate and level."""
    verdicts = quality_verdicts(landing)
    counts = verdicts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if("valid").alias("valid_records"))
    dups = duplicate_counts(landing)
    rate = percent(F.col("valid_records"), F.col("total_records"))
    return (counts.join(dups, "batch_id", "left")
            .select("batch_id", "total_records", "valid_records",
                    (F.col("total_records") - F.col("valid_records")).alias("rejected_records"),
                    F.coalesce("duplicate_records", F.lit(0)).alias("duplicate_records"),
                    rate.alias("validation_rate"))
            .withColumn("quality_level", quality_level(F.col("validation_rate")))
            .orderBy("batch_id"))


def quality_field_issues(landing: DataFrame) -> DataFrame:
    """Rejected records per (batch, issue kind, field); each counts once."""
    return (quality_verdicts(landing).filter(~F.col("valid"))
            .groupBy("batch_id", "kind", "field").agg(F.count(F.lit(1)).alias("issue_count"))
            .orderBy("batch_id", "kind", "field"))


def quality_error_counts(landing: DataFrame) -> DataFrame:
    """Rejected records per (batch, error message)."""
    return (quality_verdicts(landing).filter(~F.col("valid"))
            .groupBy("batch_id", "error").agg(F.count(F.lit(1)).alias("error_count"))
            .orderBy("batch_id", "error"))


def quality_alerts(metrics: DataFrame, critical: float = 80, warning: float = 95,
                   max_duplicates: int = 5) -> DataFrame:
    """At most one alert per batch: critical rate, warning rate, then duplicates."""
    rate = F.col("validation_rate")
    rate_text = F.format_number(rate, 2)
    rate_text = F.regexp_replace(rate_text, ",", "")
    severity = (F.when(rate < critical, "CRITICAL").when(rate < warning, "WARNING")
                .when(F.col("duplicate_records") > max_duplicates, "WARNING"))
    message = (
        F.when(rate < critical, F.format_string(f"Validation rate %s%% below critical threshold {critical}%%", rate_text))
        .when(rate < warning, F.format_string(f"Validation rate %s%% below warning threshold {warning}%%", rate_text))
        .when(F.col("duplicate_records") > max_duplicates,
              F.format_string(f"Found %d duplicates (threshold: {max_duplicates})", F.col("duplicate_records"))))
    return (metrics.select("batch_id", severity.alias("severity"), message.alias("alert_message"),
                           "validation_rate", "duplicate_records")
            .filter(F.col("severity").isNotNull()).orderBy("batch_id"))


def quality_summary(landing: DataFrame, sample: int = 10) -> DataFrame:
    """Per batch: counters, level, total errors and the first ``sample`` errors."""
    metrics = quality_metrics(landing)
    rejected = quality_verdicts(landing).filter(~F.col("valid"))
    samples = first_n(rejected, sample, "batch_id", "record_seq",
                      F.struct(F.col("record_seq"), F.col("error")), "sample_errors")
    empty = F.array().cast("array<struct<record_seq:bigint,error:string>>")
    return (metrics.join(samples, "batch_id", "left")
            .select("batch_id", "total_records", "valid_records", "rejected_records", "validation_rate",
                    "quality_level", F.col("rejected_records").alias("total_errors"),
                    F.coalesce("sample_errors", empty).alias("sample_errors"))
            .orderBy("batch_id"))


FORMAT_RULE = r"^(bad_date:|bad_url)"


def quality_score(landing: DataFrame) -> DataFrame:
    """Valid percentage less 5 per duplicate and 10 per format violation, in 0..1.

    Validity is the strict rule set. Duplicates compare ids as received. A
    format violation is a record whose only broken rules are bad dates or a
    bad URL.
    """
    checked = check_papers(landing.withColumn("_raw_id", F.col("arxiv_id")))
    only_format = (F.size(REASONS) > 0) & F.forall(REASONS, lambda r: r.rlike(FORMAT_RULE))
    agg = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.size(REASONS) == 0).alias("valid"),
        (F.count_distinct("_raw_id") + F.max(F.col("_raw_id").isNull().cast("int"))).alias("_ids"),
        F.count_if(only_format).alias("schema_violations"))
    raw_score = (percent(F.col("valid"), F.col("total")) - 5 * F.col("duplicate_records")
                 - 10 * F.col("schema_violations"))
    score = F.least(F.greatest(raw_score, F.lit(0.0)), F.lit(100.0)) / 100
    return (agg.withColumn("duplicate_records", F.col("total") - F.col("_ids"))
            .select("batch_id", "total", "valid", "duplicate_records", "schema_violations",
                    score.cast("double").alias("quality_score"))
            .withColumn("is_healthy", (F.col("quality_score") >= 0.95) & (F.col("duplicate_records") == 0)
                        & (F.col("schema_violations") == 0))
            .orderBy("batch_id"))
