"""Readers and writers: schema checks and exact round trips."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from coachlens import schemas
from coachlens.sources import (
    SchemaMismatchError,
    conform,
    load_table,
    read_export,
    snapshot,
    write_bundle,
    write_csv,
)
from coachlens.sources.exports import CSV_READ_OPTIONS
from coachlens.sources.id_ranges import id_ranges, range_condition, range_sizes
from tests.builders import table, ts
from tests.conftest import data_root


def test_load_keeps_stored_order_and_repeats(spark):
    folder = os.path.join(data_root(), "odd")
    df = load_table(spark, folder, "outcome_sheet")
    assert df.columns == [f.name for f in schemas.OUTCOME_SHEET.fields]
    assert df.count() == spark.read.parquet(os.path.join(folder, "outcome_sheet.parquet")).count()


def test_missing_or_mistyped_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "subject_id long, subject_name string")
    with pytest.raises(SchemaMismatchError, match="missing column 'date_taken'"):
        conform(df, schemas.CASH_VALUE_SHEET)
    bad = spark.createDataFrame([("1",)], "participant_id string")
    with pytest.raises(SchemaMismatchError, match="participant_id"):
        conform(bad, T.StructType([T.StructField("participant_id", T.LongType())]))


# Made-up touchpoint rows with awkward text: leading and trailing spaces, quotes,
# commas, an empty string and Unicode letters.
AWKWARD = [
    {"participant_id": 1, "name": '  O"Brien, Ann ', "coach": "Brandell , Kofi",
     "monthly_wages": 1200.5, "monthly_nonearned_income": None,
     "meeting_date": ts("2018-01-02 00:00:00"), "credit_status": "Not pulled"},
    {"participant_id": None, "name": "Juhász Mateo", "coach": None, "monthly_wages": 0.0,
     "monthly_nonearned_income": 3.25, "meeting_date": ts("2018-03-13 12:34:56.123456"),
     "credit_status": "Credit pull scheduled"},
]


def test_csv_round_trip_with_raw_headers(spark, scratch_dir):
    df = table(spark, "touchpoints", AWKWARD)
    raw = df.toDF(*[{v: k for k, v in schemas.TOUCHPOINT_EXPORT_HEADERS.items()}[c] for c in df.columns])
    path = os.path.join(scratch_dir, "export")
    write_csv(raw, path)
    back = read_export(spark, path, schemas.TOUCHPOINTS, headers=schemas.TOUCHPOINT_EXPORT_HEADERS)
    assert back.columns == df.columns
    got = sorted(map(tuple, back.collect()), key=str)
    want = sorted(map(tuple, df.collect()), key=str)
    assert got == want


def test_csv_reads_empty_text_as_null(spark, scratch_dir):
    df = table(spark, "touchpoints", [dict(AWKWARD[0], credit_status="")])
    path = os.path.join(scratch_dir, "empty")
    write_csv(df, path)
    back = read_export(spark, path, schemas.TOUCHPOINTS).collect()
    assert back[0].credit_status is None


def test_csv_header_mismatch_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "wrong")
    spark.createDataFrame([(1,)], "other long").write.options(header="true").csv(path)
    with pytest.raises(Exception):
        read_export(spark, path, schemas.TOUCHPOINTS,
                    headers=schemas.TOUCHPOINT_EXPORT_HEADERS).collect()


def test_snapshot_and_bundle_round_trip(spark, scratch_dir):
    df = table(spark, "touchpoints", AWKWARD)
    saved = snapshot(df, scratch_dir, "stage")
    assert sorted(map(tuple, saved.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    write_bundle({"a": df, "b": df.limit(1)}, os.path.join(scratch_dir, "bundle"))
    assert spark.read.parquet(os.path.join(scratch_dir, "bundle", "b")).count() == 1
    write_bundle({"a": df}, os.path.join(scratch_dir, "bundle"))
    assert spark.read.parquet(os.path.join(scratch_dir, "bundle", "a")).count() == 2


def test_written_csv_preserves_spaces(spark, scratch_dir):
    df = table(spark, "touchpoints", AWKWARD[:1])
    path = os.path.join(scratch_dir, "plain")
    write_csv(df, path)
    back = spark.read.options(**dict(CSV_READ_OPTIONS, enforceSchema="true")).schema(
        schemas.TOUCHPOINTS).csv(path).collect()
    assert back[0].name == '  O"Brien, Ann ' and back[0].meeting_date == dt.datetime(2018, 1, 2)


def test_export_without_a_declared_column_fails(spark, scratch_dir):
    headers = {v: k for k, v in schemas.TOUCHPOINT_EXPORT_HEADERS.items()}
    df = table(spark, "touchpoints", AWKWARD).drop("coach")
    path = os.path.join(scratch_dir, "short")
    write_csv(df.toDF(*[headers[c] for c in df.columns]), path)
    with pytest.raises(SchemaMismatchError, match="missing column 'coach'"):
        read_export(spark, path, schemas.TOUCHPOINTS, headers=schemas.TOUCHPOINT_EXPORT_HEADERS)


# Made-up ids: shared prefixes, both cases, quotes and a repeated id.
@pytest.mark.parametrize("ids", [
    [f"0C5{chr(65 + i % 26)}{chr(122 - i % 17)}{i}" for i in range(900)] + [None, None], ["a'b", "a'b", "B"], []])
def test_id_ranges_cover_every_row_once(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    ranges = id_ranges(df, "id", 16)
    assert len(ranges) == 16 and ranges[0][0] is None and ranges[-1][1] is None
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    sizes = [df.where(range_condition(r, "id")).count() for r in ranges]
    assert sum(sizes) == len(ids)
    assert [r.rows for r in range_sizes(df, "id", 16).orderBy("range_no").collect()] == sizes
    if len(ids) > 100:
        assert len(ids) / 32 <= min(sizes) and max(sizes) <= len(ids) / 8
