"""Decoding JSON envelopes: status labels, envelope fields and the paper."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.functions import json as J
from scholarlake.schemas import LIST_FIELDS, PAPER_FIELDS

MESSAGE_KEY = ["msg_partition", "msg_offset"]
ENVELOPE_FIELDS = ["batch_id", "session_id", "domain"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies: one row per (msg_partition, msg_offset).

    A message counts however late it arrives, so a stream keeps the key of
    every message it has seen in its state.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def status_of(v: Column) -> Column:
    paper = J.field(v, "$.paper")
    empty = paper.isNull() | F.coalesce(F.is_variant_null(paper), F.lit(False)) | J.is_empty_object(paper)
    return F.when(~J.is_object(v), "malformed").when(empty, "empty").otherwise("ok")


def decode_messages(messages: DataFrame, keep_value: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Label each message ok, empty or malformed and unwrap envelope and paper.

    Envelope fields come from any JSON object; paper fields only for ok
    messages, text as received (a number becomes its JSON text), lists as
    arrays and dates as text. ``keep_value`` keeps the message text too,
    and ``keep`` names further columns to carry along.
    """
    texts = {f: f"$.{f}" for f in ENVELOPE_FIELDS} | {"envelope_ts": "$.timestamp"}
    paper = {f: f"$.paper.{f}" for f in PAPER_FIELDS}
    numbers = [*texts.values(), *(path for f, path in paper.items() if f not in LIST_FIELDS)]
    # Columns of their own, so that each message is parsed once and not once per field.
    v, quoted, status = F.col("_json"), F.col("_quoted"), F.col("status")
    parsed = (messages.withColumn("_json", J.parse(F.col("value")))
              .withColumn("_quoted", J.quoted_numbers(F.col("value"), v, numbers)).withColumn("status", status_of(v)))
    cols: list[Column] = [F.col(c) for c in ["msg_partition", "msg_offset", "msg_time", "status"]]
    cols += [J.received_text(v, quoted, path).alias(f) for f, path in texts.items()]
    for f, path in paper.items():
        value = F.try_variant_get(v, path, "array<string>") if f in LIST_FIELDS else J.received_text(v, quoted, path)
        cols.append(F.when(status == "ok", value).alias(f))
    if keep_value:
        cols.append(F.col("value"))
    return parsed.select(*cols, *(keep or []))
