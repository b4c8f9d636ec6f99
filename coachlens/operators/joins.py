"""Joins.

Broadcasts happen only behind an explicit row-count check.  Keys with very many
rows, the null key of an outer merge among them, are cut into blocks that
several tasks join instead of the one that owns the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlens.session import checkpoint_dir

DEFAULT_BROADCAST_ROWS = 10_000
DEFAULT_HOT_ROWS = 1_000_000
#: Pairs of rows with equal keys that one task of an outer merge makes.
PAIRS_PER_TASK = 5_000_000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    A larger side is returned unchanged and joins by shuffle, with adaptive
    execution free to choose its strategy.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join; rows with a null or unmatched key drop out."""
    return left.join(right, _q(left_key) == right[f"`{right_key}`"], "inner")


def _suffixed(df: DataFrame, key: str, others: set[str], suffix: str, key_alias: str) -> DataFrame:
    cols = []
    for c in df.columns:
        if c == key:
            cols.append(_q(c).alias(key_alias))
        elif c in others:
            cols.append(_q(c).alias(c + suffix))
        else:
            cols.append(_q(c))
    return df.select(*cols)


def hot_keys(big: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS,
             weight: str | None = None, max_keys: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Keys of ``big`` with more than ``hot_rows`` rows, and how many splits each needs.

    A combinable count per key (map-side pre-aggregated), so computing it
    never moves a hot key's rows into one task.  With ``weight`` each row
    counts as that many rows (a row standing for several copies).
    ``__salts`` is the number of pieces of at most ``hot_rows`` rows the
    key is cut into.  Only the ``max_keys`` most frequent keys can be in the
    table, which bounds its size; any other key then has at most one
    ``max_keys``-th of all rows.  The table is computed once and saved, so
    several joins of a run can share it.
    """
    size = F.sum(_q(weight)) if weight else F.count(F.lit(1))
    counts = (big.where(_q(key).isNotNull())
              .groupBy(_q(key).alias("__hot_key")).agg(size.alias("__hot_n")))
    hot = (counts.where(F.col("__hot_n") > F.lit(hot_rows))
           .orderBy(F.desc("__hot_n"), "__hot_key").limit(max_keys))
    checkpoint_dir(big.sparkSession)
    return hot.select("__hot_key", F.ceil(F.col("__hot_n") / F.lit(hot_rows)).cast("int").alias("__salts")).checkpoint()


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                how: str = "inner", salt_by: list[str] | None = None,
                hot_rows: int = DEFAULT_HOT_ROWS, weight: str | None = None,
                hot: DataFrame | None = None) -> DataFrame:
    """Equi-join a large table to one with at most one row per key, splitting hot keys.

    Keys of ``big`` with more than ``hot_rows`` rows are cut into pieces of
    about ``hot_rows`` rows: each row of such a key gets a salt from a hash
    of ``salt_by`` (default: all its columns), and the matching ``small``
    row is copied once per salt value, so the join spreads a hot key over
    as many tasks as it needs, whatever runs after it.  Other keys keep salt
    0.  ``hot`` is the table of :func:`hot_keys`, computed here unless given.
    A stream cannot be counted beforehand: give it the hot keys of the
    records so far, or it joins without splitting.  ``weight`` names a column
    of ``big`` giving how many rows each row stands for.  Output columns:
    ``big``'s, then ``small``'s (only ``big``'s for semi and anti joins).
    """
    if hot is None:
        if big.isStreaming:
            return big.join(small, _q(big_key) == small[f"`{small_key}`"], how)
        hot = hot_keys(big, big_key, hot_rows, weight)
    hot = F.broadcast(hot)
    by = [_q(c) for c in (salt_by or big.columns)]
    big_s = big.join(hot, _q(big_key) == F.col("__hot_key"), "left").select(
        *[_q(c) for c in big.columns],
        F.when(F.col("__salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(*by), F.col("__salts"))).cast("int").alias("__salt_l"))
    small_s = small.join(hot, small[f"`{small_key}`"] == F.col("__hot_key"), "left").select(
        *[small[f"`{c}`"] for c in small.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1)).alias("__salt_r"))
    cond = (big_s[f"`{big_key}`"] == small_s[f"`{small_key}`"]) & (F.col("__salt_l") == F.col("__salt_r"))
    joined = big_s.join(small_s, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.drop("__salt_l")
    return joined.drop("__salt_l", "__salt_r")


def enrich(detail: DataFrame, summary: DataFrame, key: str, suffixes: tuple[str, str] = ("key_df", "key_x"),
           salt_by: list[str] | None = None, hot_rows: int = DEFAULT_HOT_ROWS,
           hot: DataFrame | None = None) -> DataFrame:
    """Attach the columns of ``summary``, one row per key, to every ``detail`` row (left join).

    Clashing column names get the two suffixes.  Keys with very many detail
    rows are split as in :func:`salted_join`, which explains the other parameters.
    """
    clash = (set(detail.columns) & set(summary.columns)) - {key}
    left = _suffixed(detail, key, clash, suffixes[0], key)
    right = _suffixed(summary, key, clash, suffixes[1], "__enrich_key")
    return salted_join(left, right, key, "__enrich_key", "left", salt_by, hot_rows, hot=hot).drop("__enrich_key")


def merge_outer(left: DataFrame, right: DataFrame, key: str,
                suffixes: tuple[str, str] = ("_x", "_y"), match_nulls: bool = True,
                hot_rows: int = DEFAULT_HOT_ROWS, task_pairs: int = PAIRS_PER_TASK) -> DataFrame:
    """Full outer merge on ``key`` with one shared key column.

    Every pair of a left and a right row with equal keys gives one row, so
    repeated keys multiply; a row without a partner appears once with the
    other side's columns null.  With ``match_nulls`` null keys count as
    equal, so every left null-key row pairs with every right one; without it
    they never match.  Columns: the key, the other left columns, the other
    right columns; clashing names take ``suffixes``.

    Spark cannot split a hot key of a full outer join, so a key with more than
    ``hot_rows`` rows on a side, or more than ``task_pairs`` pairs, is cut into
    blocks of left and of right rows, and every two blocks meet in a task of
    their own.  Each side is read twice: to count its keys and to join.  Rows
    of a hot key are dealt out in the order they are read, so an input must
    come in the same order when a lost task is repeated, as tables do.
    """
    clash = (set(left.columns) & set(right.columns)) - {key}
    lcols = [c + suffixes[0] if c in clash else c for c in left.columns if c != key]
    rcols = [c + suffixes[1] if c in clash else c for c in right.columns if c != key]
    ldf = _suffixed(left, key, clash, suffixes[0], "__merge_key")
    rdf = _suffixed(right, key, clash, suffixes[1], "__merge_key")
    rdf = rdf.withColumn("__merge_key", F.col("__merge_key").cast(ldf.schema["__merge_key"].dataType))
    hot = F.broadcast(_merge_blocks(ldf, rdf, match_nulls, hot_rows, task_pairs))

    def placed(df: DataFrame, side: str, own: str, other: str) -> DataFrame:
        group = F.when(F.col("__merge_key").isNull() & F.lit(not match_nulls), F.lit(side)).otherwise(F.lit(""))
        named = df.withColumn("__merge_group", group)
        same = named["__merge_key"].eqNullSafe(hot["__hot_key"]) & (named["__merge_group"] == hot["__hot_group"])
        one = F.lit(1).cast("long")
        dealt = named.join(hot, same, "left").select(
            *[_q(c) for c in named.columns], F.coalesce("__hot_both", F.lit(False)).alias(f"__{side}_both"),
            F.pmod(F.monotonically_increasing_id(), F.coalesce(own, one)).alias(own), F.coalesce(other, one).alias("__n"))
        dealt = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n") - 1)).alias(other)).drop("__n")
        return dealt.withColumnsRenamed({c: f"__{side}{c}" for c in JOINED_ON})

    lrows = placed(ldf, "l", "__left_block", "__right_block")
    rrows = placed(rdf, "r", "__right_block", "__left_block")
    same = reduce(Column.__and__, [lrows[f"__l{c}"].eqNullSafe(rrows[f"__r{c}"]) for c in JOINED_ON])
    alone = F.col("__l__left_block").isNull() | F.col("__r__left_block").isNull()
    # A row of a key that both sides have is alone only where the other side's block happens to be empty.
    found = lrows.join(rrows, same, "full").where(~(alone & F.coalesce("__l_both", "__r_both")))
    return found.select(F.coalesce("__l__merge_key", "__r__merge_key").alias(key),
                        *[_q(c) for c in lcols], *[_q(c) for c in rcols])


#: What rows of an outer merge have in common when they meet.
JOINED_ON = ("__merge_key", "__merge_group", "__left_block", "__right_block")


def _merge_blocks(left: DataFrame, right: DataFrame, match_nulls: bool, hot_rows: int, task_pairs: int) -> DataFrame:
    """The keys that one task should not merge alone, and into how many blocks each side's rows are cut.

    Keys are counted before they move, so a hot key costs one row per task.
    The most frequent ``DEFAULT_BROADCAST_ROWS`` keys at most are returned.
    """
    def counted(df: DataFrame, side: str) -> DataFrame:
        group = F.when(F.col("__merge_key").isNull() & F.lit(not match_nulls), F.lit(side)).otherwise(F.lit(""))
        return df.select(F.col("__merge_key").alias("__hot_key"), group.alias("__hot_group"),
                         *[F.lit(int(side == s)).alias(s) for s in ("l", "r")])

    sizes = (counted(left, "l").unionByName(counted(right, "r")).groupBy("__hot_key", "__hot_group")
             .agg(F.sum("l").alias("l"), F.sum("r").alias("r")))
    right_blocks = F.greatest(F.ceil(F.col("r") / hot_rows), F.lit(1))
    pairs = F.col("l").cast("double") * F.col("r") / F.col("__right_block")
    left_blocks = F.greatest(F.ceil(F.col("l") / hot_rows), F.ceil(pairs / task_pairs), F.lit(1))
    hot = (sizes.withColumn("__right_block", right_blocks.cast("long"))
           .withColumn("__left_block", left_blocks.cast("long"))
           .where("__left_block * __right_block > 1")
           .orderBy(F.desc(F.greatest("l", "r")), "__hot_key").limit(DEFAULT_BROADCAST_ROWS))
    checkpoint_dir(left.sparkSession)
    return hot.select("__hot_key", "__hot_group", "__left_block", "__right_block",
                      ((F.col("l") > 0) & (F.col("r") > 0)).alias("__hot_both")).checkpoint()


def align_on_key(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Put keyed results side by side over the union of their keys.

    Each frame has at most one row per key.  The frames are stacked and
    grouped once, so any number of them takes one shuffle.  Null is a key like
    others; a key that a frame lacks has null in its columns.
    """
    names = [[c for c in frame.columns if c != key] for frame in frames]
    rows = [frame.select(_q(key), F.struct(*map(_q, own)).alias(f"__frame_{i}"))
            for i, (frame, own) in enumerate(zip(frames, names))]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    held = [f"__frame_{i}" for i in range(len(frames))]
    grouped = stacked.groupBy(_q(key)).agg(*[F.first(c, ignorenulls=True).alias(c) for c in held])
    return grouped.select(_q(key), *[F.col(c)[column].alias(column) for c, own in zip(held, names) for column in own])
