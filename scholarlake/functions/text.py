"""Text expressions: whitespace stripping, blank tests, tokenising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII whitespace, the
# information separators U+001C-U+001F, NEL, no-break space and the Unicode
# space separators, line and paragraph separators, ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as a Java regular-expression class, for splitting.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip``).

    ``btrim`` looks only at the two ends of the text, so long abstracts are
    not scanned in full.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True when the text is empty after stripping whitespace (null stays null)."""
    return F.length(strip_ws(col)) == 0


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and newlines stay."""
    return F.trim(col)


def char_length_or_zero(col: Column) -> Column:
    """Number of Unicode code points, 0 for null."""
    return F.coalesce(F.length(col), F.lit(0)).cast("int")


def size_or_zero(col: Column) -> Column:
    """List size counting repeats, 0 for a null list."""
    return F.coalesce(F.size(col), F.lit(0)).cast("int")


def whitespace_tokens(col: Column) -> Column:
    """Lower-cased tokens split at runs of whitespace; empty tokens dropped.

    A null text gives an empty list.
    """
    parts = F.split(F.lower(col), f"{WHITESPACE_CLASS}+")
    return F.coalesce(F.filter(parts, lambda t: F.length(t) > 0), F.array().cast("array<string>"))


def distinct_non_null(col: Column) -> Column:
    """Distinct non-null elements of a list, first occurrence order."""
    return F.array_distinct(F.filter(col, lambda x: x.isNotNull()))
