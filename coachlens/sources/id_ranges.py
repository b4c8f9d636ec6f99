"""Even ranges of a text key, for reading a database table in parallel.

Spark splits a database read by itself only along numbers and dates.  For a
text key the ranges are found on a copy of the table (the previous extract,
say) and handed to the database as conditions that cover every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Expected number of ids, per range, that the limits are chosen from.
IDS_PER_RANGE = 500

Range = tuple[str | None, str | None]


def id_ranges(df: DataFrame, key: str, count: int) -> list[Range]:
    """``count`` ranges of ``key`` as (lower, upper) limits, lower included, with open ends.

    The limits come from ids picked by a hash, about ``IDS_PER_RANGE`` for
    each range at any table size, so they are the same in every run.  With
    fewer ids than ranges some ranges are empty.
    """
    ids = df.where(F.col(key).isNotNull())
    step = max(1, ids.count() // (count * IDS_PER_RANGE))
    picked = ids.where(F.pmod(F.xxhash64(key), F.lit(step)) == 0).select(key).distinct()
    ordered = sorted((row[0] for row in picked.collect()), key=lambda text: text.encode()) or [""]
    limits = [ordered[i * len(ordered) // count] for i in range(1, count)]
    return list(zip([None, *limits], [*limits, None]))


def range_condition(limits: Range, key: str) -> str:
    """The SQL condition for a range; the first range takes null keys too.

    ``key`` is the column as the database must compare it: by code point and
    case-sensitive, such as ``id COLLATE "C"``.
    """
    lower, upper = (None if text is None else "'" + text.replace("'", "''") + "'" for text in limits)
    if lower is None:
        return "1 = 1" if upper is None else f"({key} < {upper} OR {key} IS NULL)"
    return f"{key} >= {lower}" + ("" if upper is None else f" AND {key} < {upper}")


def range_sizes(df: DataFrame, key: str, count: int) -> DataFrame:
    """``range_no, lower_id, upper_id, rows`` for even ranges of ``key``, in one pass over the table."""
    ranges = id_ranges(df, key, count)
    sizes = df.agg(*[F.count_if(F.expr(range_condition(r, f"`{key}`"))).alias(f"rows_{i}")
                     for i, r in enumerate(ranges, 1)])
    rows = [F.struct(F.lit(i).alias("range_no"), F.lit(lower).cast("string").alias("lower_id"),
                     F.lit(upper).cast("string").alias("upper_id"), F.col(f"rows_{i}").alias("rows"))
            for i, (lower, upper) in enumerate(ranges, 1)]
    return sizes.select(F.inline(F.array(*rows)))
