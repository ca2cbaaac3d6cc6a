"""Lenient parsing of text columns into dates and numbers (null on failure)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional time after a date: "12:00", "12:00:00", "T12:00:00.5Z", "12:00:00+02:00".
TIME_PATTERN = r"(?:[ T]+\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*(?:Z|[+-]\d{2}:?\d{2})?)?"
YMD_PATTERN = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})" + TIME_PATTERN + r"$"
MDY_PATTERN = r"^(\d{1,2})[-/](\d{1,2})[-/](\d{4})" + TIME_PATTERN + r"$"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _make_date(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "y-M-d")


def lenient_date(c: Column) -> Column:
    """Year-month-day or month-day-year with '-' or '/', optionally with a time.

    Text that is neither, or names an impossible day, becomes null.
    """
    t = F.trim(c)
    ymd = _make_date(F.regexp_extract(t, YMD_PATTERN, 1), F.regexp_extract(t, YMD_PATTERN, 2),
                     F.regexp_extract(t, YMD_PATTERN, 3))
    mdy = _make_date(F.regexp_extract(t, MDY_PATTERN, 3), F.regexp_extract(t, MDY_PATTERN, 1),
                     F.regexp_extract(t, MDY_PATTERN, 2))
    return (F.when(t.rlike(YMD_PATTERN), ymd)
            .when(t.rlike(MDY_PATTERN), mdy)
            .otherwise(F.lit(None).cast("date")))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def lenient_double(c: Column) -> Column:
    """Trimmed text read as a decimal; unreadable, NaN or infinite is null."""
    text = F.trim(c)
    # A cast alone would also read "12d" and hexadecimal forms.
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def lenient_int(c: Column) -> Column:
    """Text read as a number with the fraction dropped toward zero; else null."""
    d = lenient_double(c)
    return F.when(F.abs(d) < 2147483648.0, d.cast("int")).otherwise(F.lit(None).cast("int"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
