"""Column-level reshaping: select, rename, drop, insert, constants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*[_q(c) for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once; names not in ``df`` are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop columns by name; a name that is not there is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop missing columns {missing}")
    return df.select(*[_q(c) for c in df.columns if c not in set(cols)])


def drop_column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Drop every column from ``first`` to ``last`` inclusive, in schema order."""
    cols = df.columns
    if first not in cols or last not in cols:
        raise KeyError(f"range {first!r}..{last!r} not in {cols}")
    i, j = cols.index(first), cols.index(last)
    if i > j:
        raise ValueError(f"{first!r} comes after {last!r}")
    return df.select(*[_q(c) for c in cols[:i] + cols[j + 1:]])


def insert_column(df: DataFrame, pos: int, name: str, expr: Column) -> DataFrame:
    """Add a computed column at position ``pos``.

    A duplicate name or a position past the end is an error.
    """
    cols = df.columns
    if name in cols:
        raise ValueError(f"column {name!r} already exists")
    if pos < 0 or pos > len(cols):
        raise IndexError(f"position {pos} outside 0..{len(cols)}")
    return df.select(*[_q(c) for c in cols[:pos]], expr.alias(name), *[_q(c) for c in cols[pos:]])


def with_constants(df: DataFrame, values: Mapping[str, object],
                   types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Add constant columns; ``None`` with a type in ``types`` gives an all-null column."""
    types = types or {}
    cols = {}
    for name, value in values.items():
        lit = F.lit(value)
        cols[name] = lit.cast(types[name]) if name in types else lit
    return df.withColumns(cols)
