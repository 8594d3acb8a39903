"""Blank tests and trimming with explicit white-space rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.isspace() treat as white space:
# \t \n \v \f \r, the separators U+001C..U+001F, space, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_SPACE_CLASS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

# JSON's own insignificant white space: space, tab, line feed, carriage return.
JSON_SPACE_CLASS = "[ \\t\\n\\r]"


def is_unicode_blank(col: Column) -> Column:
    """True when the string is empty after removing all Unicode white space; null stays null."""
    return F.regexp_like(col, F.lit(f"^{UNICODE_SPACE_CLASS}*$"))


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Python's ``str.strip``)."""
    return F.regexp_replace(col, F.lit(f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"), F.lit(""))


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col, F.lit(" "))


def is_space_blank(col: Column) -> Column:
    """Null, or empty after removing leading and trailing U+0020 spaces."""
    return col.isNull() | (trim_spaces(col) == F.lit(""))


def is_empty(col: Column) -> Column:
    """Null or the empty string."""
    return col.isNull() | (col == F.lit(""))


def nonempty_or_null(col: Column) -> Column:
    """The value, or null when it is null or empty."""
    return F.when(col != F.lit(""), col)
