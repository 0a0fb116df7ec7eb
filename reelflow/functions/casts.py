"""Lenient typed casts for raw viewing data.

Raw tables arrive as text (or, for the stream landing, partly typed). Every
cast here turns malformed input into NULL instead of failing the job, and
gives the same answer whether or not the session runs in ANSI mode, because
only ``try_*`` built-ins and guarded branches are used. All of them are
JVM-side Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Integer text: optional sign, digits, optional fraction, white space around.
INT_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*\z"
# Decimal or exponent text, white space around; no NaN, Infinity, hex or suffixes.
FLOAT_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# Words read as true and as false, compared after trimming, in any case.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]
# A date is yyyy, yyyy-m or yyyy-m-d, optionally followed by a space or T and anything.
DATE_TEXT = r"(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?\z"
# The calendar part of such a date.
DATE_PREFIX = r"^(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?)"
# Characters trimmed around boolean words.
WHITESPACE = " \t\n\r\f\u000b"
# A timestamp is such a date plus an optional h:m[:s] time after a space or T.
TIMESTAMP_TEXT = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?\z"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _is_text(dtype: DataType | None) -> bool:
    return dtype is None or isinstance(dtype, StringType)


def to_int(c: Column, dtype: DataType | None = None) -> Column:
    """Integer part toward zero; NULL for bad text, NaN or values beyond 32 bits."""
    if _is_text(dtype):
        whole = F.regexp_extract(c, INT_TEXT, 1)
        return F.when(whole != "", whole.try_cast(IntegerType()))
    if isinstance(dtype, (FloatType, DoubleType)):
        d = c.cast(DoubleType())
        ok = ~F.isnan(d) & (d > F.lit(float(_INT_MIN) - 1.0)) & (d < F.lit(float(_INT_MAX) + 1.0))
        return F.when(ok, d.try_cast(IntegerType()))
    if isinstance(dtype, NumericType):
        return c.try_cast(IntegerType())
    if isinstance(dtype, BooleanType):
        return F.when(c.isNotNull(), c.cast(IntegerType()))
    return F.lit(None).cast(IntegerType())


def to_float(c: Column, dtype: DataType | None = None) -> Column:
    """Nearest 32-bit float of decimal or exponent text; numbers are narrowed."""
    if _is_text(dtype):
        return F.when(c.rlike(FLOAT_TEXT), F.trim(c).try_cast(FloatType()))
    if isinstance(dtype, NumericType):
        return c.cast(FloatType())
    return F.lit(None).cast(FloatType())


def to_bool(c: Column, dtype: DataType | None = None) -> Column:
    """t/true/y/yes/1 and f/false/n/no/0 in any case after trimming; else NULL."""
    if isinstance(dtype, BooleanType):
        return c
    if _is_text(dtype):
        word = F.lower(F.btrim(c, F.lit(WHITESPACE)))
        return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))
    if isinstance(dtype, NumericType):
        return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))
    return F.lit(None).cast(BooleanType())


def _ymd(c: Column, pattern: str) -> tuple[Column, Column, Column]:
    year = F.regexp_extract(c, pattern, 1)
    month = F.regexp_extract(c, pattern, 2)
    day = F.regexp_extract(c, pattern, 3)
    month = F.when(month == "", F.lit("1")).otherwise(month)
    day = F.when(day == "", F.lit("1")).otherwise(day)
    return year, month, day


def to_date(c: Column, dtype: DataType | None = None) -> Column:
    """Calendar date of yyyy, yyyy-m or yyyy-m-d text; impossible dates are NULL."""
    if isinstance(dtype, DateType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    if not _is_text(dtype):
        return F.lit(None).cast(DateType())
    # Spark's own date parsing reads yyyy, yyyy-m and yyyy-m-d (missing parts are 1)
    # and gives NULL for impossible dates; the guard keeps it to exactly that grammar.
    return F.when(c.rlike(DATE_TEXT), F.regexp_extract(c, DATE_PREFIX, 1).try_cast(DateType()))


def to_timestamp_utc(c: Column, dtype: DataType | None = None) -> Column:
    """Instant of a date with an optional h:m[:s] time, read as UTC; bare dates are midnight."""
    if isinstance(dtype, TimestampType):
        return c
    if not _is_text(dtype):
        return F.lit(None).cast(TimestampType())
    p = TIMESTAMP_TEXT
    year, month, day = _ymd(c, p)
    hour = F.regexp_extract(c, p, 4)
    minute = F.regexp_extract(c, p, 5)
    second = F.regexp_extract(c, p, 6)
    hour = F.when(hour == "", F.lit("0")).otherwise(hour)
    minute = F.when(minute == "", F.lit("0")).otherwise(minute)
    second = F.when(second == "", F.lit("0")).otherwise(second)
    ts = F.try_make_timestamp(
        year.cast("int"), month.cast("int"), day.cast("int"),
        hour.cast("int"), minute.cast("int"), second.cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(c.rlike(p) & (second.cast("int") < 60), ts)


def to_text(c: Column, dtype: DataType | None = None) -> Column:
    """Plain string form, so that differently typed sources can be combined."""
    if _is_text(dtype):
        return c
    return c.cast(StringType())
