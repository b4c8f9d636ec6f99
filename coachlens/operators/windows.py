"""Per-group values attached to every row of the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlens.operators.copies import COPIES, DEFAULT_CHUNK, PIECE, collapse_copies, expand_copies
from coachlens.operators.joins import DEFAULT_HOT_ROWS, salted_join


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def with_group_max(df: DataFrame, key: str, col: str, name: str,
                   hot_rows: int = DEFAULT_HOT_ROWS, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Put the group's maximum of ``col`` on every row; a null key gives null.

    No step holds a large group in one task, even when a third of all rows
    share one key or are exact copies of one row: copies are collapsed into
    pieces (:mod:`coachlens.operators.copies`), the per-key maximum is a
    combinable aggregate over the pieces, the pieces are joined to the
    maxima with a salted join weighted by the copies they stand for, and
    each piece is expanded back to its copies.
    """
    cols = df.columns
    pieces = collapse_copies(df, chunk)
    maxima = (pieces.where(_q(key).isNotNull())
              .groupBy(_q(key).alias("__gm_key"))
              .agg(F.max(_q(col)).alias(name)))
    joined = salted_join(pieces, maxima, key, "__gm_key", "left",
                         salt_by=cols + [PIECE], hot_rows=hot_rows, weight=COPIES)
    return expand_copies(joined, cols + [name])


def order_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order output by key, nulls last, just before a sink."""
    return df.orderBy(*[F.asc_nulls_last(f"`{k}`") for k in keys])
