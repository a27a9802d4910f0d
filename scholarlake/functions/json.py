"""JSON expressions built on Spark's VARIANT type.

VARIANT keeps the JSON types, so a check can tell an object from an array,
a number from its text, and ``{}`` from ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(col: Column) -> Column:
    """Parse JSON text as a VARIANT; malformed text gives null."""
    return F.try_parse_json(col)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """A field as VARIANT, null when absent."""
    return F.try_variant_get(v, path, "variant")


def text_field(v: Column, path: str) -> Column:
    """A field as text: strings as they are, numbers and booleans as their
    JSON text, objects and arrays as JSON; null when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


# From the end of the last match, all that is no number, strings as a whole, and then a number.
NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[0-9.eE+-]*+)'


def quoted_numbers(text: Column, v: Column, paths: list[str]) -> Column:
    """The JSON ``text`` parsed with every number in quotes, or null if no field of ``paths`` is a number.

    Parsing turns 1.50 into 1.5; in this copy a number keeps its digits as written.
    """
    wanted = F.lit(False)
    for path in paths:
        wanted = wanted | is_number(field(v, path))
    return F.when(wanted, parse(F.regexp_replace(text, NUMBER, '$1"$2"')))


def received_text(v: Column, quoted: Column, path: str) -> Column:
    """A field of the parsed JSON ``v``, a number exactly as written, from ``quoted_numbers`` of the same text."""
    return F.when(is_number(field(v, path)), text_field(quoted, path)).otherwise(text_field(v, path))


def is_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return F.coalesce(
        kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"), F.lit(False)
    )


def is_string_list(v: Column) -> Column:
    """True for a JSON array whose elements are all strings or nulls."""
    kind = F.schema_of_variant(v)
    return F.coalesce(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))


def string_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<string>")


def is_empty_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "OBJECT<>", F.lit(False))
