"""Operators against brute-force versions on small rows built here."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from coachlens.functions import recode, threshold_flag
from coachlens.operators import (
    align_on_key,
    drop_column_range,
    drop_columns,
    first_per_key,
    insert_column,
    merge_outer,
    with_group_max,
    with_row_index,
)


def test_drop_column_range_and_errors(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert drop_column_range(df, "b", "c").columns == ["a", "d"]
    with pytest.raises(ValueError):
        drop_column_range(df, "c", "b")
    with pytest.raises(KeyError):
        drop_columns(df, ["zz"])


def test_insert_column_positions(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert insert_column(df, 1, "x", F.lit(0)).columns == ["a", "x", "b"]
    with pytest.raises(ValueError):
        insert_column(df, 0, "a", F.lit(0))
    with pytest.raises(IndexError):
        insert_column(df, 3, "y", F.lit(0))


def test_threshold_flag_treats_nan_and_null_as_zero(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (None,), (float("nan"),)], "x double")
    assert [r.f for r in df.select(threshold_flag("x").alias("f")).collect()] == [0, 1, 1, 0, 0]


def test_recode_passes_unmapped_values(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    out = [r.y for r in df.select(recode("x", {"a": "A"}).alias("y")).collect()]
    assert out == ["A", "b", None]


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_row_index_is_dense_with_ties_and_nulls(spark, buckets):
    rows = [(i % 7 if i % 5 else None, f"n{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "k int, name string")
    out = with_row_index(df, "row_number", ["k"], buckets=buckets)
    assert out.columns == ["row_number", "k", "name"]
    got = out.collect()
    assert sorted(r.row_number for r in got) == list(range(200))
    assert sorted((r.k is None, r.k, r.name) for r in got) == sorted((k is None, k, n) for k, n in rows)
    keys = [r.k for r in sorted(got, key=lambda r: r.row_number)]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))  # numbers follow the keys, nulls first


def _brute_merge(left, right, match_nulls):
    out = []
    used_r = set()
    for lk, lv in left:
        partners = [(j, rv) for j, (rk, rv) in enumerate(right)
                    if (lk == rk and lk is not None) or (match_nulls and lk is None and rk is None)]
        if partners:
            for j, rv in partners:
                used_r.add(j)
                out.append((lk, lv, rv))
        else:
            out.append((lk, lv, None))
    for j, (rk, rv) in enumerate(right):
        if j not in used_r:
            out.append((rk, None, rv))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("match_nulls", [True, False])
@pytest.mark.parametrize("hot_rows", [1_000_000, 2])
def test_merge_outer_matches_brute_force(spark, seed, match_nulls, hot_rows):
    rnd = random.Random(seed)

    def side(n):
        return [(rnd.choice([None, 1, 2, 3, 4, 5]), f"v{rnd.randint(0, 9)}") for _ in range(n)]

    left, right = side(rnd.randint(0, 12)), side(rnd.randint(0, 12))
    ldf = spark.createDataFrame(left, "k long, a string")
    rdf = spark.createDataFrame(right, "k long, b string")
    got = merge_outer(ldf, rdf, "k", match_nulls=match_nulls, hot_rows=hot_rows,
                      task_pairs=3 * hot_rows).collect()
    assert sorted(map(tuple, got), key=str) == _brute_merge(left, right, match_nulls)


def test_merge_outer_splits_a_key_hot_on_both_sides(spark):
    """Copies of one row on each side, which no hash of their content could spread."""
    ldf = spark.createDataFrame([(1, "l")] * 60 + [(2, "l")] * 30 + [(None, "l")] * 9, "k long, a string")
    rdf = spark.createDataFrame([(1, "r")] * 50 + [(3, "r")] * 30 + [(None, "r")] * 9, "k long, b string")
    merged = merge_outer(ldf, rdf, "k", hot_rows=10)
    counts = {tuple(r)[:3]: r["count"] for r in merged.groupBy("k", "a", "b").count().collect()}
    assert counts == {(1, "l", "r"): 3000, (2, "l", None): 30, (3, None, "r"): 30, (None, "l", "r"): 81}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tasks = merge_outer(ldf, rdf, "k", hot_rows=10).where("k = 1").groupBy(spark_partition_id()).count().collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 2000


def test_merge_outer_reads_each_side_twice(spark, scratch_dir):
    sides = []
    for name in ("a", "b"):
        spark.range(20).selectExpr("id % 7 AS k", f"id AS {name}").write.parquet(f"{scratch_dir}/{name}")
        sides.append(spark.read.parquet(f"{scratch_dir}/{name}"))
    merged = merge_outer(*sides, "k", hot_rows=2)  # has counted the keys of both sides
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_aligned_results_take_one_shuffle(spark):
    frames = [spark.createDataFrame(rows, f"k string, {name} long") for name, rows in (
        ("a", [("x", 1), ("y", 2)]), ("b", [("y", 3), (None, 4)]), ("c", [("z", None)]))]
    aligned = align_on_key(frames, "k")
    assert sorted(map(tuple, aligned.collect()), key=str) == sorted(
        [("x", 1, None, None), ("y", 2, 3, None), (None, None, 4, None), ("z", None, None, None)], key=str)
    assert aligned._jdf.queryExecution().sparkPlan().toString().count("Union") == 1


def test_merge_outer_suffixes_clashing_columns(spark):
    ldf = spark.createDataFrame([(1, "l")], "k long, v string")
    rdf = spark.createDataFrame([(1, "r")], "k long, v string")
    assert merge_outer(ldf, rdf, "k").columns == ["k", "v_x", "v_y"]


def test_first_per_key_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 4), rnd.choice([None, 1, 2, 3]), f"{rnd.randint(0, 99):02d}") for _ in range(100)]
    df = spark.createDataFrame(rows, "g int, t int, id string")
    got = {r.g: (r.t, r.id) for r in first_per_key(df, ["g"], ["t", "id"]).collect()}
    want = {}
    for g, t, i in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2])):
        want.setdefault(g, (t, i))
    assert got == want


def test_group_max_gives_null_for_null_keys(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (None, 9), (2, None)], "k int, v int")
    got = sorted(((r.k, r.v, r.m) for r in with_group_max(df, "k", "v", "m").collect()), key=str)
    assert got == sorted([(1, 5, 7), (1, 7, 7), (None, 9, None), (2, None, None)], key=str)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_join_matches_plain_join(spark, how):
    from coachlens.operators import salted_join
    rnd = random.Random(11)
    big_rows = [(i, rnd.choice([None, "a", "a", "a", "a", "b", "c", "z"]), rnd.random()) for i in range(300)]
    big = spark.createDataFrame(big_rows, "id long, k string, v double")
    small = spark.createDataFrame([("a", 1), ("b", 2), ("c", None), ("d", 4)], "key string, w int")
    plain = big.join(small, big.k == small.key, how)
    salted = salted_join(big, small, "k", "key", how, salt_by=["id"], hot_rows=20)
    assert salted.columns == plain.columns
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


@pytest.mark.parametrize("hot_rows,chunk", [(1_000_000, 10_000), (3, 2), (1, 1)])
def test_group_max_with_copies_and_hot_keys(spark, hot_rows, chunk):
    rows = [(1, 5)] * 7 + [(1, 9), (2, None), (None, 4), (None, 4), (3, 1)] + [(3, 2)] * 5
    df = spark.createDataFrame(rows, "k int, v int")
    got = with_group_max(df, "k", "v", "m", hot_rows=hot_rows, chunk=chunk).collect()
    maxima = {}
    for k, v in rows:
        if k is not None and v is not None:
            maxima[k] = max(maxima.get(k, v), v)
    want = sorted(((k, v, maxima.get(k) if k is not None else None) for k, v in rows), key=str)
    assert sorted(map(tuple, got), key=str) == want
