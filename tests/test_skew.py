"""A key holding a large share of all rows does not end up in one task.

Adaptive execution splits a hot partition of a plain join; where it cannot,
the jobs split hot keys with salted joins, and scorecards never shuffle
meetings by customer.  Thresholds are lowered so that the splits show at
test scale, and the jobs still return exactly what their reference SQL
states.
"""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from coachlens.plans import meetings as mt
from coachlens.sources import load_table
from tests.conftest import data_root

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.shuffle.partitions": "16",
}


@contextlib.contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _final_plan(df):
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _boosted(spark):
    folder = os.path.join(data_root(), "sf0.01")
    meetings = load_table(spark, folder, "crm_meetings")
    customers = load_table(spark, folder, "crm_customers")
    coaches = load_table(spark, folder, "coaches")
    hot_key = meetings.groupBy("customer_c").count().orderBy(F.desc("count")).first()[0]
    hot = meetings.where(F.col("customer_c") == hot_key)
    boosted = meetings
    for i in range(6):
        boosted = boosted.unionByName(hot.withColumn("id", F.concat("id", F.lit(f"-{i}"))))
    return boosted, customers, coaches, hot_key


def test_hot_customer_join_is_split(spark):
    boosted, customers, coaches, hot_key = _boosted(spark)
    with settings(spark, SKEW_SETTINGS):
        eligible = mt.eligible_meetings(boosted, customers)
        plan = _final_plan(eligible)
        assert "skew=true" in plan
        share = eligible.where(F.col("customer_c") == hot_key).count() / eligible.count()
        assert share > 1 / 3


def test_scorecard_shuffles_no_meeting_rows_by_customer(spark):
    boosted, customers, coaches, _ = _boosted(spark)
    card = mt.coach_scorecard(mt.clean_meetings(boosted, customers, coaches))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        card.explain()
    lines = [line.strip(" :+-") for line in buf.getvalue().splitlines()]
    by_customer = [i for i, line in enumerate(lines)
                   if line.startswith("Exchange hashpartitioning(customer_c#")
                   and "coach" not in line and "__salt" not in line]  # a salt splits a hot customer
    assert by_customer
    for i in by_customer:
        assert lines[i + 1].startswith("HashAggregate(keys=[customer_c#"), lines[i + 1]


def test_salted_customer_join_spreads_the_hot_customer(spark):
    boosted, customers, coaches, hot_key = _boosted(spark)
    values = dict(SKEW_SETTINGS, **{"spark.sql.adaptive.coalescePartitions.enabled": "false",
                                     "spark.sql.adaptive.skewJoin.enabled": "false"})
    with settings(spark, values):
        hot_rows = boosted.where(F.col("customer_c") == hot_key).count()
        salted = mt.eligible_meetings(boosted, customers, hot_rows=hot_rows // 8)
        plain = mt.eligible_meetings(boosted, customers)
        sizes = [r["count"] for r in salted.groupBy(F.spark_partition_id()).count().collect()]
        plain_sizes = [r["count"] for r in plain.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < max(plain_sizes) / 2
        assert salted.count() == plain.count()
        card = mt.coach_scorecard(mt.clean_meetings(boosted, customers, coaches, hot_rows=hot_rows // 8))
        assert sorted(map(tuple, card.collect())) == sorted(
            map(tuple, mt.coach_scorecard(mt.clean_meetings(boosted, customers, coaches)).collect()))


def test_master_with_salted_flags_join(spark):
    boosted, customers, coaches, hot_key = _boosted(spark)
    clean = mt.clean_meetings(boosted, customers, coaches)
    hot_rows = clean.where(F.col("customer_c") == hot_key).count() // 6
    salted = mt.mission_master(clean, hot_rows=hot_rows)
    plain = mt.mission_master(clean, hot_rows=10 ** 12)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_master_reads_the_meetings_at_most_three_times(spark):
    """Once to find hot customers, beforehand, and twice in the plan itself."""
    import dataclasses

    from coachlens import jobs
    params = dataclasses.replace(jobs.DEFAULTS, hot_rows=40)
    master = jobs.mission_master(spark, os.path.join(data_root(), "sf0.001"), p=params)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        master.explain("formatted")
    assert buf.getvalue().count("crm_meetings.parquet") <= 2


SALTED_JOBS = ["eligible_meetings_raw", "mission_master", "coach_scorecard",
               "credit_pull_recency", "all_outcomes", "outcome_flags", "trailing_master_rows"]
