"""Column expressions that turn feed text into typed values.

All rules are plain Spark SQL expressions so they stay inside whole-stage
code generation; junk never raises, it becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodscope.schema import FALSE_TOKENS, NULL_TOKENS, TRUE_TOKENS

# White space as Python's str.isspace() sees it: ASCII controls, the
# Unicode space separators, no-break and ideographic spaces.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A day, optionally followed by a space or T and HH:mm or HH:mm:ss.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included
    (a character-set trim, no regular expression)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE_CHARS))


def null_tokens(stripped: Column) -> Column:
    """Stripped province text; empty text and missing-value tokens give NULL.

    Letter case is kept, so ``Nan`` stays a name while ``nan`` is missing.
    """
    return F.when((stripped == "") | stripped.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(stripped)


def clean_province(c: str | Column) -> Column:
    return null_tokens(strip_outer(c))


def number_candidate(c: str | Column) -> Column:
    """Double of decimal text, possibly padded; NaN/infinity not yet removed.

    Unpadded text, by far the common case, skips the trim.
    """
    raw = _col(c).cast("string")
    trimmed = strip_outer(raw)
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double")).when(
        trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double")
    )


def finite(v: Column) -> Column:
    """NULL for NaN and infinities (NaN compares above every number)."""
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_number(c: str | Column) -> Column:
    """Finite double from decimal text; anything else gives NULL."""
    return finite(number_candidate(c))


def flag_candidate(c: str | Column) -> Column:
    """Numeric value of the flood flag text, true/false tokens included."""
    raw = _col(c).cast("string")
    stripped = strip_outer(raw)
    return (
        F.when(stripped.isin(*TRUE_TOKENS), F.lit(1.0))
        .when(stripped.isin(*FALSE_TOKENS), F.lit(0.0))
        .otherwise(number_candidate(raw))
    )


def binarize(v: Column) -> Column:
    """1 at or above 1, else 0; NULL (and NaN/infinity) stay NULL."""
    v = finite(v)
    return F.when(v >= 1, F.lit(1)).when(v.isNotNull(), F.lit(0))


def parse_flag(c: str | Column) -> Column:
    """0/1 flood flag: numbers at or above 1 and true tokens give 1."""
    return binarize(flag_candidate(c))


def parse_timestamp(c: str | Column) -> Column:
    """Wall-clock reading time as TIMESTAMP_NTZ; other text and impossible
    dates give NULL, and a date alone means midnight."""
    s = _col(c).cast("string")
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("timestamp_ntz"))


def parse_day(c: str | Column) -> Column:
    """Day of the reading time (snapshot profile)."""
    return F.to_date(parse_timestamp(c))


def parse_iso_date(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` text as a date; other text gives NULL."""
    s = _col(c).cast("string")
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), s.try_cast("date"))


def parse_iso_instant(c: str | Column) -> Column:
    """ISO 8601 timestamp text with an offset as a UTC timestamp; without one it
    names no instant and gives NULL."""
    s = _col(c).cast("string")
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}[0-9:.]*(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"), s.try_cast("timestamp")
    )


def base_name(c: str | Column) -> Column:
    """Last path component."""
    return F.regexp_extract(_col(c), r"([^/\\]*)$", 1)
