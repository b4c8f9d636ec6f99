"""Dense 0-based row numbers that follow the keys, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are dealt into key ranges and sorted there; a row's number is its
place in its range plus the number of rows in earlier ranges.  That table has
one row per range, so it is safe to broadcast.  The sorted rows are saved once,
since another run could choose other ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlens.session import checkpoint_dir

_PLACE = "__row_place"
_RANGE = "__row_range"
_BEFORE = "__row_before"
#: ``monotonically_increasing_id`` has the partition above this bit and the place below it.
_PLACE_BITS = 33


def with_row_index(df: DataFrame, name: str, order_by: list[str],
                   buckets: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows 0 to n-1 in order of the keys, leading the other columns.

    Null keys come first; rows with equal keys are ordered by a hash of all
    their columns.  ``buckets`` is the number of key ranges.  The rows lie in
    this order, so a writer needs no further sort.
    """
    if not order_by:
        raise ValueError("with_row_index needs ordering keys")
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [*[F.col(f"`{k}`") for k in order_by], F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
    checkpoint_dir(df.sparkSession)
    return number_in_place(df.repartitionByRange(buckets, *keys).sortWithinPartitions(*keys).checkpoint(), name)


def number_in_place(saved: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` numbering the rows of a checkpointed table 0 to n-1 as they lie, leading the other columns.

    Filters, projections and broadcast joins may follow the checkpoint; a
    shuffle after it would deal the rows out anew at every read.
    """
    columns = [F.col(f"`{c}`") for c in saved.columns]
    checkpoint_dir(saved.sparkSession)
    placed = (saved.select("*", F.monotonically_increasing_id().alias(_PLACE))
              .withColumn(_RANGE, F.shiftright(_PLACE, _PLACE_BITS)))
    sizes = placed.groupBy(_RANGE).count()
    before = F.sum("count").over(Window.orderBy(_RANGE)) - F.col("count")
    offsets = F.broadcast(sizes.select(_RANGE, before.alias(_BEFORE)).checkpoint())
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return placed.join(offsets, _RANGE).select((F.col(_BEFORE) + place).alias(name), *columns)
