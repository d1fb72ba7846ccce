"""Column functions for review records.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewhouse.functions.common import as_col

# Date status values of ``review_date_status``.
DATE_OK = "ok"
DATE_IMPOSSIBLE = "impossible"
DATE_INCOMPLETE = "incomplete"

# An empty month token is read as June.
DEFAULT_MONTH = "06"


def rating_to_int(overall: Column | str) -> Column:
    """Truncate a star rating toward zero; NULL and NaN give NULL, no range check."""
    return as_col(overall).try_cast("int")


def helpful_to_string(helpful: Column | str) -> Column:
    """Render the helpful-vote list as text, e.g. ``[2, 3]``; NULL stays NULL."""
    return as_col(helpful).cast("string")


def strip_nul(text: Column | str) -> Column:
    """Remove every U+0000 character; NULL stays NULL."""
    return F.translate(as_col(text), "\x00", "")


def _token(text: Column, n: int) -> Column:
    """The ``n``-th (1-based) single-space-separated token of ``text``."""
    return F.substring_index(F.substring_index(text, " ", n), " ", -1) if n > 1 else F.substring_index(text, " ", 1)


def review_date_complete(review_time: Column | str) -> Column:
    """True when the date text is not NULL and splits on single spaces into at
    least three tokens (that is, holds at least two spaces)."""
    rt = as_col(review_time)
    # Text before the second space differs from the whole text iff there is one.
    return F.coalesce(F.substring_index(rt, " ", 2) != rt, F.lit(False))


def review_date_parts(review_time: Column | str, default_month: str = DEFAULT_MONTH):
    """(year, month, day) text of ``MM d, yyyy``: the month is the first token
    (empty becomes ``default_month``), the day the second without commas, the
    year the third. Tokens are cut with byte-level string functions, which is
    much cheaper than a regular-expression split."""
    rt = as_col(review_time)
    month = _token(rt, 1)
    month = F.when(month == "", F.lit(default_month)).otherwise(month)
    day = F.translate(_token(rt, 2), ",", "")
    year = _token(rt, 3)
    return year, month, day


def _digits(text: Column, min_len: int, max_len: int) -> Column:
    return (F.length(text) >= min_len) & (F.length(text) <= max_len) & (F.translate(text, "0123456789", "") == "")


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a month in the proleptic Gregorian calendar (integer arithmetic only)."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def review_date(review_time: Column | str, default_month: str = DEFAULT_MONTH) -> Column:
    """The repaired review date, or NULL when the text names no real date.

    A valid text has a four-digit year and a one- or two-digit month and day
    forming a real calendar date (month 1..12, day within the month). The
    check is integer arithmetic, so no row pays for a failed parse.
    """
    rt = as_col(review_time)
    year, month, day = review_date_parts(rt, default_month)
    shaped = review_date_complete(rt) & _digits(year, 4, 4) & _digits(month, 1, 2) & _digits(day, 1, 2)
    y, m, d = year.try_cast("int"), month.try_cast("int"), day.try_cast("int")
    real = (m >= 1) & (m <= 12) & (d >= 1) & (d <= days_in_month(y, m)) & (y >= 1)
    return F.when(shaped & real, F.make_date(y, m, d))


def review_date_status(review_time: Column | str, default_month: str = DEFAULT_MONTH) -> Column:
    """Classify a date text as ``ok``, ``impossible`` or ``incomplete``."""
    rt = as_col(review_time)
    return (
        F.when(~review_date_complete(rt), F.lit(DATE_INCOMPLETE))
        .when(review_date(rt, default_month).isNull(), F.lit(DATE_IMPOSSIBLE))
        .otherwise(F.lit(DATE_OK))
    )


def date_defect(review_time: Column | str, default_month: str = DEFAULT_MONTH) -> Column:
    """What is wrong with an impossible date: the first defect that applies."""
    rt = as_col(review_time)
    year, month, day = review_date_parts(rt, default_month)
    digits = lambda text: text.rlike("^[0-9]+$")
    number = lambda text: text.try_cast("decimal(38,0)")
    day_limit = days_in_month(number(year), number(month))
    return (
        F.when((_token(rt, 2) == "") & ~year.rlike("^[0-9]{4}$"), F.lit("shifted_tokens"))
        .when(day == "", F.lit("empty_day"))
        .when(digits(month) & ~F.coalesce(number(month).between(1, 12), F.lit(False)), F.lit("month_out_of_range"))
        .when(year.rlike("^[0-9]{4}$") & digits(month) & digits(day) & F.coalesce(number(day) > day_limit, F.lit(True)), F.lit("day_beyond_month_end"))
        .otherwise(F.lit("other"))
    )


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(as_col(seconds) / F.lit(86400)).cast("int"))


def utc_date_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return utc_date_of_seconds(F.unix_seconds(as_col(ts)))


def utc_month_start_of_timestamp(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date_of_timestamp(ts), "month")


def helpful_votes(helpful: Column | str) -> Column:
    """First element of the helpful list; a NULL list or element gives 0."""
    return F.coalesce(F.get(as_col(helpful), 0), F.lit(0).cast("bigint"))


def total_votes(helpful: Column | str) -> Column:
    """Second element of the helpful list; a NULL list or element gives 0."""
    return F.coalesce(F.get(as_col(helpful), 1), F.lit(0).cast("bigint"))
