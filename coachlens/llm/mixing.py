"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled; a document's virtual finish time is the
number of words its source has sent when the document ends, divided by the
source's target.  Taking documents in order of finish time until the total
budget is used gives every source its target share.  DataFrame operations
only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlens.llm.shared import checkpointed

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Documents that one bucket of a source holds on average.
BUCKET_ROWS = 5_000


def word_count(column: str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``.

    The sources, in code-point order with null last, take the weights in turn
    and share the sum of all sizes.  No target exceeds ``max_repeats`` times
    its source's size; what is cut off is shared by weight among the others.
    Taken in order of capacity per unit of weight, the sources at their limit
    come first, so one pass over this small table finds them.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn - 1, F.lit(len(weights))) + 1)
    rows = sources.withColumn("weight", weight.cast("double")).withColumn(
        "limit", (F.col("source_size") * max_repeats).cast("double"))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select(
        "*",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))).alias("budget"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("weights"))
    rows = rows.withColumn("full", F.col("limit") * F.col("weights") <= F.col("budget") * F.col("weight"))
    open_budget = F.max(F.when(~F.col("full"), F.col("budget"))).over(everything)
    open_weights = F.max(F.when(~F.col("full"), F.col("weights"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * open_budget / open_weights)
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column | None = None, id_column: str = "doc_id",
                source_column: str = "source", weights: Sequence[int] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, ``size``, ``source_size``,
    ``target`` and ``repeats`` (0 to ``max_repeats``).  The order within a
    source comes from a hash of id and ``seed``, so runs agree.  A null
    source is a source of its own; null text has size 0; an empty table gives
    an empty result.  Each source ends within about one document of its
    target.
    """
    sized = checkpointed(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        (word_count("text") if size is None else size).alias("size"),
        (F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 11) / F.lit(float(2**53))).alias("place")))
    buckets = max(1, sized.count() // BUCKET_ROWS)
    sized = sized.withColumn("bucket", F.floor(F.col("place") * buckets))

    # Words that a source has sent before each of its buckets: the buckets bound what one task sorts.
    segments = sized.groupBy("source", "bucket").agg(F.sum("size").alias("segment"))
    targets = source_targets(segments.groupBy("source").agg(F.sum("segment").alias("source_size")),
                             weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("source", "bucket", F.coalesce(F.sum("segment").over(earlier), F.lit(0)).alias("start"))
    starts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("from_source"), F.col("bucket").alias("from_bucket"), "start", "source_size", "target")
    within = Window.partitionBy("source", "bucket").orderBy("place", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = checkpointed(
        sized.join(starts, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("bucket") == F.col("from_bucket")))
        .withColumn("sent", F.col("start") + F.sum("size").over(within))
        .select("id", "size", "source_size", "target", "sent"))

    def finish(repeat: Column) -> Column:
        return F.try_divide(repeat * F.col("source_size") + F.col("sent"), F.col("target"))

    # The last finish time within the budget: first its range of times, then the place in that range.
    sends = (queued.where((F.col("size") > 0) & (F.col("target") > 0))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("repeat"))
             .select("size", finish(F.col("repeat")).alias("finish"))
             .withColumn("range", F.floor(F.col("finish") * buckets)))
    budget = sized.agg(F.sum("size")).first()[0] or 0
    ranges = sends.groupBy("range").agg(F.sum("size").alias("words"))
    passed = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    edge = (ranges.withColumn("total", F.sum("words").over(passed)).where(F.col("total") > budget)
            .orderBy("range").select("range", F.col("total") - F.col("words")).first())
    if edge is None:
        last = float("inf")
    else:
        order = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
        last = (sends.where(F.col("range") == edge[0]).withColumn("total", edge[1] + F.sum("size").over(order))
                .where(F.col("total") <= budget).agg(F.max("finish")).first()[0])
        if last is None:
            last = sends.where(F.col("range") < edge[0]).agg(F.max("finish")).first()[0] or 0.0
    repeats = sum((F.when(finish(F.lit(r)) <= last, 1).otherwise(0) for r in range(max_repeats)), F.lit(0))
    return queued.select(F.col("id").alias(id_column), "size", "source_size", "target",
                         F.when((F.col("size") > 0) & (F.col("target") > 0), repeats).otherwise(0).alias("repeats"))
