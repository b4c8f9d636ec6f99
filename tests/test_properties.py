"""Equivalences the reports rely on."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from coachlens.functions import any_present, bool_to_int, days_since, prorated_target, row_total, status_in
from coachlens.operators import (
    align_on_key,
    enrich,
    filter_equals,
    filter_in,
    filter_since,
    filter_trailing_days,
    group_count_distinct,
    group_count_true,
    group_sum,
    order_by_key,
    rename_columns,
    select_columns,
    with_constants,
)
from coachlens.plans import meetings as mt
from coachlens.sources import load_table
from tests.conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _clean(spark, folder="sf0.01"):
    path = os.path.join(data_root(), folder)
    tables = [load_table(spark, path, n) for n in ("crm_meetings", "crm_customers", "coaches")]
    return mt.clean_meetings(*tables)


def test_master_by_window_equals_master_by_join(spark):
    clean = _clean(spark)
    by_join = mt.mission_master(clean)
    w = Window.partitionBy("customer_c")
    sums = clean.select("*", *[F.coalesce(F.sum(o).over(w), F.lit(0)).alias(f"sum_{o}") for o in mt.OUTCOMES])
    by_window = mt.category_flags(sums).select(*mt.CLEAN_COLUMNS, *mt.FLAG_COLUMNS)
    assert _rows(by_join) == _rows(by_window)


def test_master_by_enrich_matches(spark):
    clean = _clean(spark)
    flags = mt.customer_mission_flags(clean).select("customer_c", *mt.FLAG_COLUMNS)
    enriched = enrich(clean, flags, "customer_c")
    assert _rows(enriched.select(*mt.CLEAN_COLUMNS, *mt.FLAG_COLUMNS)) == _rows(mt.mission_master(clean))


def test_scorecard_from_operators(spark):
    clean = _clean(spark, "odd")
    master = mt.mission_master(clean)
    sums = group_sum(master, ["coach"], list(mt.OUTCOMES))
    distinct = group_count_distinct(master, ["coach"], ["customer_c", "id"])
    achieving = group_count_true(master, ["coach"], "achieved")
    aligned = align_on_key([sums, achieving, distinct], "coach").select(
        "coach", *mt.OUTCOMES, row_total(*mt.OUTCOMES).alias("total_outcomes"),
        F.col("achieved").alias("achieving_mission"), F.col("customer_c").alias("total_customers"),
        F.col("id").alias("total_meetings"))
    card = mt.coach_scorecard(clean)
    assert _rows(aligned.select(*[F.col(c).cast("long") if c != "coach" else F.col(c)
                                   for c in card.columns])) == _rows(card)
    for r in card.collect():
        assert r.total_outcomes == sum(r[o] for o in mt.OUTCOMES)


def test_repartitioning_changes_nothing(spark):
    path = os.path.join(data_root(), "sf0.01")
    meetings, customers, coaches = [load_table(spark, path, n) for n in ("crm_meetings", "crm_customers", "coaches")]
    card = mt.coach_scorecard(mt.clean_meetings(meetings, customers, coaches))
    shuffled = mt.coach_scorecard(mt.clean_meetings(meetings.repartition(13), customers.repartition(5), coaches))
    assert _rows(card) == _rows(shuffled)


def test_small_operators(spark):
    df = spark.createDataFrame(
        [("a", True, 1, None), ("b", False, None, 2), ("c", None, 3, 3)], "k string, f boolean, x int, y int")
    assert _rows(filter_equals(df, {"f": False})) == [("b", False, None, 2)]
    assert [r.k for r in filter_in(df, "k", ["a", "c"]).collect()] == ["a", "c"]
    roster = spark.createDataFrame([("c",), (None,)], "v string")
    assert [r.k for r in filter_in(df, "k", roster, "v").collect()] == ["c"]
    assert rename_columns(df, {"k": "key", "zz": "q"}).columns == ["key", "f", "x", "y"]
    assert select_columns(df, ["y", "k"]).columns == ["y", "k"]
    consts = with_constants(df, {"z": 0, "n": None}, {"n": "double"})
    assert consts.schema["n"].dataType.simpleString() == "double"
    out = df.select(bool_to_int("f").alias("b"), any_present("x", "y").alias("p"),
                    row_total("x", "y").alias("t"), status_in("k", ["a"]).alias("s")).collect()
    assert [tuple(r) for r in out] == [(1, True, 1, True), (0, True, 2, False), (None, True, 6, False)]
    assert [r.k for r in order_by_key(df.where("k <> 'a'").union(spark.createDataFrame(
        [(None, None, None, None)], df.schema)), ["k"]).collect()] == ["b", "c", None]


def test_date_filters_and_days(spark):
    df = spark.createDataFrame([
        (dt.datetime(2018, 3, 1, 0, 0),), (dt.datetime(2018, 2, 28, 23, 59, 59),),
        (dt.datetime(2018, 3, 20, 9, 0),), (None,)], "t timestamp_ntz")
    assert filter_trailing_days(df, "t", dt.date(2018, 3, 15)).count() == 2
    assert filter_trailing_days(df, "t", dt.date(2018, 3, 15), bounded=True).count() == 1
    assert filter_since(df, "t", dt.date(2018, 3, 1), dt.date(2018, 3, 2)).count() == 1
    got = [r.d for r in df.select(days_since("t", dt.date(2018, 3, 2)).alias("d")).collect()]
    assert got[0] == 1.0 and got[3] is None and got[2] < 0
    target = spark.range(1).select(prorated_target(365, dt.date(2018, 1, 1), dt.date(2018, 3, 15))).first()[0]
    assert target == 73.0
