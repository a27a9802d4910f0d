"""Strict validation of landing records against the paper schema.

Every rule is a column expression; the broken rules of a record are
collected in one array, so valid rows, rejects with reasons and dropout
counts all come from a single narrow pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.functions.dates import parse_landing_timestamp
from scholarlake.functions.text import is_blank, strip_ws
from scholarlake.functions.urls import normalize_http_url
from scholarlake.schemas import DATE_FIELDS, LIST_FIELDS, PAPER_FIELDS, TEXT_FIELDS

VALID_COLUMNS = ["record_seq", "batch_id", *PAPER_FIELDS]
REASONS = "_reasons"


def _as_timestamp(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.col(name).cast("timestamp")
    return parse_landing_timestamp(F.col(name))


def check_papers(landing: DataFrame) -> DataFrame:
    """Landing rows with normalised paper fields and the array of broken rules.

    Rule names: ``missing:<field>``, ``blank:<field>``, ``empty_list:<field>``,
    ``null_element:<field>``, ``bad_date:<field>`` and ``bad_url``. A null
    field breaks only its ``missing`` rule. Date columns may arrive as text
    (parsed here) or already typed.
    """
    normal: dict[str, Column] = {}
    rules: list[Column] = []
    for f in PAPER_FIELDS:
        c = F.col(f)
        missing = c.isNull()
        rules.append(F.when(missing, F.lit(f"missing:{f}")))
        if f in TEXT_FIELDS:
            rules.append(F.when(~missing & is_blank(c), F.lit(f"blank:{f}")))
            normal[f] = strip_ws(c)
        elif f in LIST_FIELDS:
            rules.append(F.when(~missing & (F.size(c) == 0), F.lit(f"empty_list:{f}")))
            rules.append(F.when(~missing & F.exists(c, lambda x: x.isNull()), F.lit(f"null_element:{f}")))
        elif f in DATE_FIELDS:
            ts = _as_timestamp(landing, f)
            rules.append(F.when(~missing & ts.isNull(), F.lit(f"bad_date:{f}")))
            normal[f] = ts
        elif f == "pdf_url":
            url = normalize_http_url(c)
            rules.append(F.when(~missing & url.isNull(), F.lit("bad_url")))
            normal[f] = url
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))
    return landing.withColumn(REASONS, reasons).withColumns(normal)


def validate_papers(landing: DataFrame, on_invalid: str = "drop", keep: list[str] | None = None) -> DataFrame:
    """Valid records, typed and normalised, with ``record_seq`` and ``batch_id``.

    ``on_invalid="drop"`` (default) removes invalid records; ``"raise"``
    fails the job on the first invalid record instead. ``keep`` names extra
    landing columns to carry along.
    """
    checked = check_papers(landing)
    keep = [c for c in VALID_COLUMNS if c in landing.columns] + list(keep or [])
    if on_invalid == "raise":
        guard = F.when(F.size(REASONS) > 0, F.raise_error(F.concat(
            F.lit("invalid paper record: "), F.array_join(REASONS, ","))))
        # A filter keeps the guard in the plan; an unused column would be pruned.
        return checked.filter(guard.isNull()).select(*keep)
    if on_invalid != "drop":
        raise ValueError("on_invalid must be 'drop' or 'raise'")
    return checked.filter(F.size(REASONS) == 0).select(*keep)


def validation_rejects(landing: DataFrame) -> DataFrame:
    """Records failing the strict schema, id as received, with every broken rule."""
    checked = check_papers(landing.withColumn("_raw_id", F.col("arxiv_id")))
    return (checked.filter(F.size(REASONS) > 0)
            .select("record_seq", "batch_id", F.col("_raw_id").alias("arxiv_id"),
                    F.col(REASONS).alias("reasons")))


def validate_lengths(landing: DataFrame, min_id: int = 5, min_title: int = 5, max_title: int = 1000,
                     min_abstract: int = 10) -> DataFrame:
    """Strict validation plus length limits on the stripped id, title and abstract."""
    valid = validate_papers(landing)
    return valid.filter(
        (F.length("arxiv_id") >= min_id)
        & F.length("title").between(min_title, max_title)
        & (F.length("abstract") >= min_abstract))


def validation_dropout(landing: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Per batch: records dropped by strict validation and a flag above ``threshold`` percent."""
    checked = check_papers(landing)
    valid = F.count_if(F.size(REASONS) == 0)
    out = checked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("total_records"), valid.alias("valid_records"))
    rate = F.coalesce(F.try_divide(F.col("dropped_records"), F.col("total_records")) * 100, F.lit(0.0))
    return (out.withColumn("dropped_records", F.col("total_records") - F.col("valid_records"))
            .withColumn("dropout_rate", rate.cast("double"))
            .withColumn("high_dropout", F.col("dropout_rate") > threshold)
            .orderBy("batch_id"))
