"""Row filters.  A null predicate drops the row, as in SQL."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlens.functions.columns import as_midnight


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column equals its value exactly; null fails."""
    cond = F.lit(True)
    for name, value in conditions.items():
        cond = cond & (_q(name) == F.lit(value))
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Iterable[object] | DataFrame,
              values_col: str | None = None) -> DataFrame:
    """Keep rows whose value is on a list, exactly; a roster table gives a semi-join."""
    if isinstance(values, DataFrame):
        other = values_col or col
        right = values.select(_q(other).alias("__in_value")).where(F.col("__in_value").isNotNull())
        return df.join(right, _q(col) == F.col("__in_value"), "left_semi")
    return df.where(_q(col).isin(list(values)))


def mask_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Null every cell of the rows failing ``cond``; the row count is unchanged."""
    keep = F.coalesce(cond, F.lit(False))
    return df.select(*[F.when(keep, _q(c)).alias(c) for c in df.columns])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every cell is null."""
    any_value = F.lit(False)
    for c in df.columns:
        any_value = any_value | _q(c).isNotNull()
    return df.where(any_value)


def filter_since(df: DataFrame, col: str, since: dt.date | str,
                 until: dt.date | str | None = None) -> DataFrame:
    """Keep rows on or after midnight of ``since`` and, if given, before midnight of ``until``."""
    cond = _q(col) >= as_midnight(since)
    if until is not None:
        cond = cond & (_q(col) < as_midnight(until))
    return df.where(cond)


def filter_trailing_days(df: DataFrame, col: str, as_of: dt.date | str, days: int = 14,
                         bounded: bool = False) -> DataFrame:
    """Keep rows from midnight ``days`` days before the run date onward.

    The window has no upper bound unless ``bounded``, which closes it at the
    end of the run date.
    """
    day = dt.date.fromisoformat(str(as_of))
    cond = _q(col) >= as_midnight(day - dt.timedelta(days=days))
    if bounded:
        cond = cond & (_q(col) < as_midnight(day + dt.timedelta(days=1)))
    return df.where(cond)
