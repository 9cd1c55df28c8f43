"""String helpers that reproduce Python's text rules with built-in Spark expressions.

Everything here returns a Column, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's str.strip() and str.isspace() treat as white space:
# Unicode White_Space plus the four information separators U+001C..U+001F.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A Java regex class for the same characters ((?U) turns \s into Unicode White_Space).
WS_CLASS = r"[\s\x1c-\x1f]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space the way Python's str.strip() does."""
    return F.btrim(col_of(c), F.lit(STRIP_CHARS))


def collapse_spaces(c: Column | str) -> Column:
    """Turn every run of white space into one space and strip both ends."""
    return strip(F.regexp_replace(col_of(c), "(?U)" + WS_CLASS + "+", " "))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or all-white-space strings."""
    s = col_of(c)
    return s.isNull() | (strip(s) == "")


def non_blank_or_null(c: Column | str) -> Column:
    """The stripped value, or null when the value is null or blank."""
    s = strip(c)
    return F.when(s != "", s)


def distinct_words(*texts: str) -> Column:
    """Every longest run of letters and decimal digits in the texts, lower-cased, each once. Nulls hold none."""
    found = [F.regexp_extract_all(F.coalesce(F.col(t), F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)) for t in texts]
    return F.array_distinct(F.transform(F.flatten(F.array(*found)), F.lower))
