"""Exact duplicates by deterministic block naming.

Each text is cut into fixed-size blocks.  Sorting the blocks gives every
distinct block an integer name; adjacent names are then paired and the pairs
sorted into new names, until one name per document is left.  Two documents of
the same length end with the same name exactly when their bytes are equal:
contents are compared, never digests.  Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlens.llm.shared import checkpointed, text_bytes

BLOCK_BYTES = 1024
#: A value that makes up more than this fraction of all rows is named apart.
#: There can be at most ``1 / HOT_SHARE`` such values, which bounds the broadcast.
HOT_SHARE = 1 / 5_000
#: Rows that one sorted bucket holds on average.
BUCKET_ROWS = 2_000


def integer_names(rows: DataFrame, value: Sequence[str], total: int, spread: Sequence[str]) -> DataFrame:
    """Replace the ``value`` columns by a long ``name``, equal exactly for equal values.

    Values are dealt into buckets by hash and sorted there; the name is the
    bucket number and the value's rank.  Values that are frequent enough to
    overload a bucket are found by a combined count and named from a small
    sorted table; their rows are dealt out by the ``spread`` columns instead.
    Nulls are equal to each other.
    """
    digest = F.xxhash64(*value)
    counts = rows.groupBy(digest.alias("digest")).count()
    frequent = [r.digest for r in counts.where(F.col("count") > max(100, total * HOT_SHARE)).collect()]
    buckets = F.lit(max(1, total // BUCKET_ROWS))
    name = F.lit(None).cast("long")
    if frequent:
        hot = (rows.where(digest.isin(frequent)).select(*[F.col(c).alias(f"hot_{c}") for c in value]).distinct()
               .withColumn("hot_name", -F.row_number().over(
                   Window.orderBy(*[f"hot_{c}" for c in value])).cast("long")))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"hot_{c}")) for c in value])
        rows = rows.join(F.broadcast(checkpointed(hot)), same, "left")
        name = F.col("hot_name")
    cold = name.isNull()
    dealt = rows.select(
        *[c for c in rows.columns if c not in value and not c.startswith("hot_")],
        name.alias("hot_name"),
        F.pmod(F.when(cold, digest).otherwise(F.xxhash64(*spread)), buckets).alias("bucket"),
        *[F.when(cold, F.col(c)).alias(c) for c in value])
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*value))
    sorted_name = F.shiftleft(F.col("bucket"), 32) + rank
    return (dealt.withColumn("name", F.coalesce("hot_name", sorted_name))
            .drop("hot_name", "bucket", *value))


def document_names(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per distinct (id, text): ``id, text_hash, n_bytes, copies, name``.

    Equal ``(n_bytes, name)`` means equal text.  ``text_hash`` only tells rows
    with a repeated id apart; ``copies`` counts rows repeating id and text.
    """
    size = F.octet_length(F.coalesce(F.col(text_column), F.lit(""))).cast("long")
    blocks_of = F.greatest(F.ceil(F.col("n_bytes") / block_bytes), F.lit(1)).cast("int")
    total, longest = docs.select(size.alias("n_bytes")).agg(F.sum(blocks_of), F.max(blocks_of)).first()
    # The bytes are bound to a lambda variable so that cutting a long text copies it once.
    cut = F.transform(
        F.array(text_bytes(text_column)),
        lambda data: F.transform(F.sequence(F.lit(0), blocks_of - 1),
                                 lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes))))[0]
    rows = (docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                        size.alias("n_bytes"), F.col(text_column))
            .select("id", "text_hash", "n_bytes", F.posexplode(cut).alias("pos", "block")))
    document = ["id", "text_hash", "n_bytes"]
    named = checkpointed(integer_names(rows, ["block"], total or 0, [*document, "pos"])
                         .groupBy(*document, "pos").agg(F.first("name").alias("name"), F.count("*").alias("copies")))
    done, width = [], 1
    while True:
        left = F.ceil(blocks_of / width)
        done.append(named.where(left == 1))
        if width >= (longest or 1):
            break
        half = F.pmod("pos", F.lit(2))
        pairs = (named.where(left > 1)
                 .groupBy(*document, F.shiftright("pos", 1).alias("pos"))
                 .agg(F.max(F.when(half == 0, F.col("name"))).alias("first"),
                      F.max(F.when(half == 1, F.col("name"))).alias("second"),
                      F.first("copies").alias("copies")))
        pairs = checkpointed(pairs)
        named = checkpointed(integer_names(pairs, ["first", "second"], pairs.count(), [*document, "pos"]))
        width *= 2
    return reduce(DataFrame.unionByName, done).drop("pos")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     carry: Sequence[Column] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark, in each group of equal texts, the row with the largest id as kept.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and the ``carry`` expressions over the input.  Null text equals
    empty text.  Rows that repeat both id and text all count in
    ``group_size`` and share one decision.  A null id is never the largest.
    An empty table gives an empty result.
    """
    names = document_names(docs, id_column, text_column, block_bytes)
    groups = checkpointed(names.groupBy("n_bytes", "name").agg(
        F.max("id").alias("keep_id"), F.sum("copies").alias("group_size")))
    # The groups stand in a table of their own, so adaptive execution can split a large group's partition.
    decided = names.join(groups, ["n_bytes", "name"]).select("id", "text_hash", "keep_id", "group_size")
    rows = docs.select(F.col(id_column).alias("row_id"), F.xxhash64(text_column).alias("row_hash"), *carry)
    return (rows.join(decided, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")))
            .withColumn(id_column, F.col("row_id"))
            .select(id_column, "keep_id", "group_size",
                    F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    *[c for c in rows.columns if c not in ("row_id", "row_hash", id_column)]))
