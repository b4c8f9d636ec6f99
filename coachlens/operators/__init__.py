"""Reusable DataFrame operators: projections, filters, joins, aggregates, windows."""

from coachlens.operators.aggregates import (
    first_per_key,
    group_count_distinct,
    group_count_true,
    group_sum,
)
from coachlens.operators.copies import collapse_copies, expand_copies
from coachlens.operators.filters import (
    drop_empty_rows,
    filter_equals,
    filter_in,
    filter_since,
    filter_trailing_days,
    mask_rows,
)
from coachlens.operators.joins import (
    align_on_key,
    checked_broadcast,
    enrich,
    join_inner,
    hot_keys,
    merge_outer,
    salted_join,
)
from coachlens.operators.projection import (
    drop_column_range,
    drop_columns,
    insert_column,
    rename_columns,
    select_columns,
    with_constants,
)
from coachlens.operators.row_index import with_row_index
from coachlens.operators.windows import order_by_key, with_group_max

__all__ = [
    "align_on_key",
    "checked_broadcast",
    "collapse_copies",
    "drop_column_range",
    "drop_columns",
    "drop_empty_rows",
    "enrich",
    "expand_copies",
    "filter_equals",
    "filter_in",
    "filter_since",
    "filter_trailing_days",
    "first_per_key",
    "group_count_distinct",
    "group_count_true",
    "group_sum",
    "insert_column",
    "join_inner",
    "mask_rows",
    "hot_keys",
    "merge_outer",
    "salted_join",
    "order_by_key",
    "rename_columns",
    "select_columns",
    "with_constants",
    "with_group_max",
    "with_row_index",
]
