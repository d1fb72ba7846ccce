"""Column-level building blocks (``Column -> Column``)."""

from reviewhouse.functions.common import (
    as_col,
    empty_to_null,
    trim_space,
    truncate_label,
)
from reviewhouse.functions.products import (
    category_or_null,
    category_text,
    joined_category_path,
    joined_list,
    sales_rank_map,
    sales_rank_pos,
    sales_rank_type,
    top_level_category,
)
from reviewhouse.functions.reviews import (
    DATE_IMPOSSIBLE,
    DATE_INCOMPLETE,
    DATE_OK,
    date_defect,
    helpful_to_string,
    helpful_votes,
    rating_to_int,
    review_date,
    review_date_complete,
    review_date_status,
    strip_nul,
    total_votes,
    utc_date_of_seconds,
    utc_date_of_timestamp,
    utc_month_start_of_timestamp,
)

__all__ = [
    "as_col",
    "date_defect",
    "empty_to_null",
    "trim_space",
    "truncate_label",
    "category_or_null",
    "category_text",
    "joined_category_path",
    "joined_list",
    "sales_rank_map",
    "sales_rank_pos",
    "sales_rank_type",
    "top_level_category",
    "DATE_IMPOSSIBLE",
    "DATE_INCOMPLETE",
    "DATE_OK",
    "helpful_to_string",
    "helpful_votes",
    "rating_to_int",
    "review_date",
    "review_date_complete",
    "review_date_status",
    "strip_nul",
    "total_votes",
    "utc_date_of_seconds",
    "utc_date_of_timestamp",
    "utc_month_start_of_timestamp",
]
