"""Column functions for product metadata records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewhouse.functions.common import as_col, empty_to_null, trim_space


def joined_category_path(categories: Column | str) -> Column:
    """All labels of all category paths, in order, joined with ``,``.

    Repeats are kept and NULL labels skipped. A NULL or empty list, or one that
    holds a NULL path, gives the empty text.
    """
    return F.concat_ws(",", F.flatten(as_col(categories)))


def category_text(categories: Column | str) -> Column:
    """The joined path trimmed of surrounding white space; ``""`` when missing."""
    return trim_space(joined_category_path(categories))


def category_or_null(categories: Column | str) -> Column:
    """The trimmed joined path, NULL when it is empty (as the product dimension stores it)."""
    return empty_to_null(category_text(categories))


def joined_list(values: Column | str) -> Column:
    """A list joined with ``,``; NULL elements skipped, a NULL list gives ``""``."""
    return F.concat_ws(",", as_col(values))


def sales_rank_map(sales_rank: Column | str) -> Column:
    """The sales-rank object as a map of category to integer rank.

    NULL when the text is NULL or is not an object whose values are all
    integers. Keys keep the order in which they are written.
    """
    ranks = F.from_json(as_col(sales_rank), "map<string,bigint>", {"allowSingleQuotes": "true"})
    whole = lambda m: F.when(~F.exists(F.map_values(m), lambda v: v.isNull()), m)
    return F.get(F.transform(F.array(ranks), whole), F.lit(0))


def sales_rank_type(sales_rank: Column | str) -> Column:
    """First key of the sales-rank object; NULL when there is none."""
    return F.get(F.map_keys(sales_rank_map(sales_rank)), 0)


def sales_rank_pos(sales_rank: Column | str) -> Column:
    """Integer rank of the first key of the sales-rank object."""
    return F.get(F.map_values(sales_rank_map(sales_rank)), 0)


def top_level_category(categories: Column | str) -> Column:
    """First label of the first category path, trimmed."""
    return trim_space(F.get(F.get(as_col(categories), 0), 0))
