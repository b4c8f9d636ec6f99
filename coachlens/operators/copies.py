"""Exact copies of a row, moved between tasks as one row with a count.

A group of identical rows cannot be split by hashing its content, because
every copy hashes alike.  Collapsing the copies first (a combinable count,
pre-aggregated on the map side) and cutting large counts into pieces of at
most ``chunk`` copies gives rows that salted joins can spread over tasks;
expanding the pieces afterwards restores every copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of exact copies one row stands for while it moves between
# tasks; bigger groups of copies are cut into pieces of this size.
DEFAULT_CHUNK = 10_000

PIECE = "__piece"
COPIES = "__n"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def collapse_copies(df: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per piece of identical rows: the columns, ``__piece`` and ``__n`` copies."""
    cols = df.columns
    counted = df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("__copies"))
    starts = F.sequence(F.lit(0), F.col("__copies") - 1, F.lit(chunk))
    pieces = counted.select(*[_q(c) for c in cols], "__copies",
                            F.posexplode(starts).alias(PIECE, "__start"))
    return pieces.select(*[_q(c) for c in cols], PIECE,
                         F.least(F.lit(chunk), F.col("__copies") - F.col("__start")).alias(COPIES))


def expand_copies(pieces: DataFrame, cols: list[str]) -> DataFrame:
    """Turn each piece back into its copies, keeping ``cols``."""
    expanded = pieces.select(*[_q(c) for c in cols],
                             F.explode(F.sequence(F.lit(1), F.col(COPIES))).alias("__copy"))
    return expanded.select(*[_q(c) for c in cols])
