"""Date and timestamp expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 calendar date, optionally followed by a time of day and a zone, in the form Spark parses.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?\z"
# The other ISO-8601 forms: without separators, hours only, a comma before the fraction, a short zone.
ISO_OTHER = (r"^(\d{4})(-?)(\d{2})\2(\d{2})"
             r"(?:[T ](\d{2})(?:(:?)(\d{2})(?:\6(\d{2})(?:[.,](\d{1,6})\d*)?)?)?(?:(Z)|([+-]\d{2})(?::?(\d{2}))?)?)?\z")
# All-digit text is read as Unix seconds, up to the last second a timestamp can hold.
EPOCH_SECONDS = r"^\d+\z"
LAST_SECOND = (2**63 - 1) // 1_000_000


def plain_iso(col: Column) -> Column:
    """A date-time of any ISO-8601 form rewritten with all its separators and parts."""
    def part(group: int, default: str = "") -> Column:
        found = F.regexp_extract(col, ISO_OTHER, group)
        return F.when(found == "", default).otherwise(found) if default else found

    zone = F.when(part(11) == "", "Z").otherwise(F.concat(part(11), F.lit(":"), part(12, "00")))
    return F.concat(part(1), F.lit("-"), part(3), F.lit("-"), part(4), F.lit("T"), part(5, "00"), F.lit(":"),
                    part(7, "00"), F.lit(":"), part(8, "00"), F.lit("."), part(9, "0"), zone)


def parse_landing_timestamp(col: Column) -> Column:
    """Parse landing text as a timestamp, or null when it does not parse.

    Accepts an ISO-8601 date or date-time (no zone means UTC when the session
    runs in UTC) and all-digit Unix seconds. Impossible dates give null.
    """
    seconds = col.try_cast("long")
    return (
        F.when(col.rlike(EPOCH_SECONDS), F.when(seconds <= LAST_SECOND, F.timestamp_seconds(seconds)))
        .when(col.rlike(ISO_DATE_TIME), F.try_to_timestamp(col))
        .when(col.rlike(ISO_OTHER), F.try_to_timestamp(plain_iso(col)))
    )


def export_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in the session zone (UTC), with ``.ffffff``
    only when the fraction of a second is not zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))
    )


def date_text(d: Column) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return F.date_format(d, "yyyy-MM-dd")


def iso_micros(ts: Column) -> Column:
    """ISO-8601 UTC text with microseconds, as Python's ``isoformat`` writes
    an aware UTC datetime: ``2024-01-02T03:04:05.000000+00:00``."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
