"""Grouped aggregates.

All are combinable aggregates, so Spark pre-aggregates on the map side and a
hot key never sends its raw rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _keyed(df: DataFrame, keys: Sequence[str], drop_null_keys: bool) -> DataFrame:
    if not drop_null_keys:
        return df
    cond = F.lit(True)
    for k in keys:
        cond = cond & _q(k).isNotNull()
    return df.where(cond)


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
              drop_null_keys: bool = True) -> DataFrame:
    """Sum measures per key, skipping nulls; an all-null group sums to 0."""
    aggs = [F.coalesce(F.sum(_q(c)), F.lit(0)).alias(c) for c in cols]
    return _keyed(df, keys, drop_null_keys).groupBy(*[_q(k) for k in keys]).agg(*aggs)


def group_count_distinct(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                         drop_null_keys: bool = True) -> DataFrame:
    """Exact count of distinct non-null values per key."""
    aggs = [F.count_distinct(_q(c)).alias(c) for c in cols]
    return _keyed(df, keys, drop_null_keys).groupBy(*[_q(k) for k in keys]).agg(*aggs)


def group_count_true(df: DataFrame, keys: Sequence[str], flag: str,
                     drop_null_keys: bool = True) -> DataFrame:
    """Count the rows where ``flag`` is true."""
    return (_keyed(df, keys, drop_null_keys).groupBy(*[_q(k) for k in keys])
            .agg(F.count_if(F.coalesce(_q(flag), F.lit(False))).alias(flag)))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  nulls_last: bool = True) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` order.

    Implemented as ``min_by`` over a struct of the ordering columns, which is
    a combinable aggregate, rather than a window that would sort a hot key's
    rows in one task.  With ``nulls_last`` a null ordering value sorts after
    every value.  Ties on all ordering columns pick an arbitrary row.
    """
    order_parts = []
    for c in order_by:
        if nulls_last:
            order_parts.append(_q(c).isNull().alias(f"__null_{c}"))
        order_parts.append(_q(c).alias(f"__ord_{c}"))
    order = F.struct(*order_parts)
    row = F.struct(*[_q(c) for c in df.columns])
    picked = df.groupBy(*[_q(k) for k in keys]).agg(F.min_by(row, order).alias("__row"))
    return picked.select(*[F.col("__row")[c].alias(c) for c in df.columns])
