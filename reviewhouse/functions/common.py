"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``trim_space``: ASCII white space.
WHITESPACE = " \t\n\r\f\x0b"


def as_col(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return c if isinstance(c, Column) else F.col(c)


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def empty_to_null(c: Column | str) -> Column:
    """NULL where the text is empty."""
    return F.nullif(as_col(c), F.lit(""))


def truncate_label(c: Column | str, length: int) -> Column:
    """The first ``length`` characters of a value's text, as chart labels show it."""
    return F.substring(as_col(c).cast("string"), 1, length)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
