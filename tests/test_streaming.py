"""Streaming reports reach the batch result whatever the arrival order,
batching, stops and restarts."""

import os
import random

import pytest

from coachlens.functions.columns import days_since
from coachlens.plans import credit_pulls as cp
from coachlens.plans import meetings as mt
from coachlens.sources import latest_version, load_table
from coachlens.streaming import meetings as st
from coachlens.streaming.upsert import TABLE, merge_changes, upsert
from tests.conftest import data_root

import datetime as dt


def _land(df, landing, prefix, parts, seed):
    """Split ``df`` into ``parts`` files landing in random order; returns writer callables."""
    chunks = df.randomSplit([1.0] * parts, seed=seed)
    order = list(range(parts))
    random.Random(seed).shuffle(order)

    def land(i):
        chunks[order[i]].coalesce(1).write.parquet(os.path.join(landing, f"{prefix}-{i:03d}.parquet"))
    return land


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_clean_meetings_and_scorecard_survive_restarts(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    meetings = load_table(spark, folder, "crm_meetings")
    customers = load_table(spark, folder, "crm_customers")
    coaches = load_table(spark, folder, "coaches")
    landing = os.path.join(scratch_dir, "landing")
    land = _land(meetings, landing, "crm_meetings", 5, seed=3)
    pattern = os.path.join(landing, "crm_meetings*.parquet", "*.parquet")
    out, ckpt = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "clean_ckpt")
    card_out, card_ckpt = os.path.join(scratch_dir, "card"), os.path.join(scratch_dir, "card_ckpt")
    land(0)
    land(1)
    for start in range(3):
        stream = st.record_stream(spark, pattern, "crm_meetings", max_files_per_trigger=1)
        st.clean_meetings(stream, customers, coaches, out, ckpt).awaitTermination()
        stream = st.record_stream(spark, pattern, "crm_meetings", max_files_per_trigger=1)
        st.coach_scorecard(stream, customers, coaches, card_out, card_ckpt).awaitTermination()
        if start == 0:
            land(2)
        if start == 1:
            land(3)
            land(4)
    batch_clean = mt.clean_meetings(meetings, customers, coaches)
    assert _rows(spark.read.parquet(out)) == _rows(batch_clean)
    assert _rows(spark.read.parquet(card_out)) == _rows(mt.coach_scorecard(batch_clean))


def test_last_pull_upserts_to_the_batch_result(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    touchpoints = load_table(spark, folder, "touchpoints")
    coaches = load_table(spark, folder, "coaches")
    landing = os.path.join(scratch_dir, "landing")
    land = _land(touchpoints, landing, "touchpoints", 3, seed=9)
    pattern = os.path.join(landing, "touchpoints*.parquet", "*.parquet")
    out, ckpt = os.path.join(scratch_dir, "last"), os.path.join(scratch_dir, "last_ckpt")
    as_of = dt.date(2019, 6, 21)
    for i in range(3):
        land(i)
        stream = st.record_stream(spark, pattern, "touchpoints")
        st.last_pull(stream, coaches, out, ckpt).awaitTermination()
    for day in (as_of, as_of + dt.timedelta(days=30)):
        want = cp.last_pull_per_participant(touchpoints, coaches, day)
        got = merge_changes(spark, out, ["participant_id"]).withColumn(
            "days_since_last_pull", days_since("last_pull_date", day))
        assert _rows(got.select(*want.columns)) == _rows(want)


def test_upsert_replaces_and_inserts_by_key(spark, scratch_dir):
    out = os.path.join(scratch_dir, "table")
    upsert(spark.createDataFrame([(i, i * 10) for i in range(100)], "k long, v long"), out, 0)
    upsert(spark.createDataFrame([(1, -1), (500, 5)], "k long, v long"), out, 1)
    assert merge_changes(spark, out, ["k"]).count() == 101
    for _ in range(2):  # a batch that is replayed after a stop changes nothing
        upsert(spark.createDataFrame([(1, -2), (2, None)], "k long, v long"), out, 10)
    want = {i: i * 10 for i in range(100)}
    want.update({1: -2, 500: 5, 2: None})
    assert {r.k: r.v for r in merge_changes(spark, out, ["k"]).collect()} == want
    assert latest_version(spark, out, TABLE)[0].count() == len(want)


def test_a_stop_before_publishing_loses_nothing(spark, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "table")
    upsert(spark.createDataFrame([(1, 1), (2, 2)], "k long, v long"), out, 0)
    merge_changes(spark, out, ["k"])
    upsert(spark.createDataFrame([(2, 5), (3, 3)], "k long, v long"), out, 1)

    def stopped(df, base, stage, **facts):
        df.write.parquet(f"{base}/{stage}/unpublished")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr("coachlens.streaming.upsert.snapshot", stopped)
        merge_changes(spark, out, ["k"])
    assert _rows(latest_version(spark, out, TABLE)[0]) == [(1, 1), (2, 2)]
    assert _rows(merge_changes(spark, out, ["k"])) == [(1, 1), (2, 5), (3, 3)]
