"""Generic cleaning steps, usable on any record set."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewhouse.operators.reviews import strip_nul_bytes


def drop_null_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Drop rows where any key column is NULL (or NaN). Repeated keys are kept."""
    return df.dropna(how="any", subset=list(keys))


def drop_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row. NULLs compare equal, and so do NaNs.

    The aggregate is partial: copies within a task collapse before the shuffle,
    so a large group of copies never reaches one task whole.
    """
    return df.distinct()


def generic_clean(
    df: DataFrame,
    nul_columns: tuple[str, ...] = (),
    null_keys: tuple[str, ...] = (),
    drop: tuple[str, ...] = (),
    distinct: bool = False,
) -> DataFrame:
    """Optional cleaning steps in a fixed order.

    U+0000 removal from ``nul_columns``, then dropping rows with NULL
    ``null_keys``, then dropping columns, then full-row distinct -- which
    therefore compares only the surviving columns.
    """
    if nul_columns:
        df = strip_nul_bytes(df, nul_columns)
    if null_keys:
        df = drop_null_keys(df, null_keys)
    if drop:
        df = drop_columns(df, drop)
    if distinct:
        df = distinct_rows(df)
    return df
