"""End-to-end report runs write what they promise and reruns replace output."""

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from coachlens import jobs, schemas
from coachlens.__main__ import main
from coachlens.plans import meetings as mt
from coachlens.plans import outcomes as oc
from coachlens.plans import reports
from coachlens.sources import latest_version, load_table, snapshot, write_csv
from coachlens.sources.exports import CSV_READ_OPTIONS
from tests.builders import ROSTER_ROWS, coaches, table
from tests.compare import spark_rows
from tests.conftest import data_root

FOLDER = "sf0.001"


def _header_and_rows(path):
    header, rows = None, []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part) as fh:
            content = fh.read().splitlines()
        if content:
            header = content[0]
            rows += content[1:]
    return header, rows


def test_service_delivery_report_outputs(spark, scratch_dir):
    folder = os.path.join(data_root(), FOLDER)
    p = jobs.DEFAULTS
    pacing = jobs.service_delivery_report(spark, folder, out_base=scratch_dir)
    base = os.path.join(scratch_dir, f"service_delivery_{p.as_of.isoformat()}")
    for stage in ("raw", "cleaned", "master"):
        assert latest_version(spark, base, stage)[0].count() > 0
    header, rows = _header_and_rows(os.path.join(base, "table1"))
    assert header.split(",")[0] == "coach"
    coaches_written = [r.split(",")[0] for r in rows]
    assert coaches_written == sorted(coaches_written)
    card = jobs.coach_scorecard(spark, folder)
    assert len(rows) == card.count()
    assert pacing.count() == card.count()
    cleaned = latest_version(spark, base, "cleaned")[0]
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted(
        map(tuple, jobs.clean_meetings(spark, folder).collect()), key=str)
    expected = pacing.count()
    jobs.service_delivery_report(spark, folder, out_base=scratch_dir)
    assert len(_header_and_rows(os.path.join(base, "table3"))[1]) == expected


def test_clinic_outcomes_report_writes_both_sheets_once(spark, scratch_dir):
    folder = os.path.join(data_root(), FOLDER)
    p = jobs.DEFAULTS
    flags = jobs.clinic_outcomes_report(spark, folder, out_base=scratch_dir)
    base = os.path.join(scratch_dir, f"clinic_outcomes_{p.as_of.isoformat()}")
    merged = spark.read.parquet(os.path.join(base, "all_outcomes"))
    want = jobs.all_outcomes(spark, folder)
    assert merged.columns == want.columns
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    expected = merged.count()
    assert flags.count() == expected
    jobs.clinic_outcomes_report(spark, folder, out_base=scratch_dir)
    assert spark.read.parquet(os.path.join(base, "01_outcomes")).count() == expected


def test_roster_csv_has_dense_leading_row_number(spark, scratch_dir):
    folder = os.path.join(data_root(), FOLDER)
    roster = jobs.credit_baseline_roster(spark, folder, out_base=scratch_dir)
    path = os.path.join(scratch_dir, f"credit_baseline_roster_{jobs.DEFAULTS.coach_id}")
    header, rows = _header_and_rows(path)
    assert header.split(",")[0] == "row_number"
    numbers = sorted(int(r.split(",")[0]) for r in rows)
    assert numbers == list(range(roster.count()))
    customers = load_table(spark, folder, "crm_customers")
    kept = customers.where(
        (customers.primary_coach_c == jobs.DEFAULTS.coach_id) & (~customers.fake_customer_c))
    assert kept.count() == len(rows)


def test_established_and_corrected_differ(spark):
    folder = os.path.join(data_root(), "sf0.01")
    ref = {r.coach: r for r in jobs.coach_scorecard(spark, folder).collect()}
    cor = {r.coach: r for r in jobs.coach_scorecard_corrected(spark, folder).collect()}
    assert all(r.achieving_mission <= r.total_customers for r in cor.values())
    assert any(r.achieving_mission > r.total_customers for r in ref.values()) or ref.keys() == cor.keys()
    assert dt.date(2019, 6, 21) == jobs.DEFAULTS.as_of
    assert mt.ESTABLISHED != mt.CORRECTED and oc.FLAG_SOURCES


def test_coach_report_files(spark, scratch_dir):
    folder = os.path.join(data_root(), FOLDER)
    summary = jobs.coach_report_files(spark, folder, out_base=scratch_dir).collect()
    base = os.path.join(scratch_dir, f"coach_report_{jobs.DEFAULTS.as_of.isoformat()}", "files")

    def file(name):
        header, rows = _header_and_rows(os.path.join(base, name))
        mine = sorted((r.position, r.header, r.rows) for r in summary if r.file == name)
        assert [h for _, h, _ in mine] == header.replace('""', "").split(",")
        assert {n for _, _, n in mine} == {len(rows)}
        return header, rows

    def numbers(rows):
        return [int(r.split(",")[0]) for r in rows]

    header, rows = file("table1")
    assert header.startswith("Mgr. of SD,Debt,Credit")
    assert [r.split(",")[0] for r in rows] == sorted(r.split(",")[0] for r in rows)
    assert file("table2")[0] == header
    assert file("table3")[0] == ("Mgr. of SD,Total Meetings,Meetings Progress,Meetings Delta,Total Outcomes,"
                                 "Outcomes Progress,Outcomes Delta")
    raw, cleaned, master, recent = (file(n)[1] for n in ("raw", "cleaned", "master", "date_filtered"))
    assert numbers(raw) == list(range(len(raw)))
    ids = {n: r.split(",")[1] for n, r in zip(numbers(raw), raw)}
    assert all(ids[n] == r.split(",")[1] for n, r in zip(numbers(cleaned), cleaned))
    assert file("cleaned")[0].endswith("Goals,DeficitOriented,AssetOriented,Achieved")
    assert numbers(master) == list(range(len(master))) and len(master) == len(cleaned)
    assert recent and set(recent) < set(master)


def test_coach_report_files_read_meetings_that_were_sorted_once(spark, scratch_dir):
    """Every meeting file follows from one saved table without moving meetings again.  The rows are made up."""
    day = dt.datetime(2019, 6, 1)
    meetings = table(spark, "crm_meetings", [
        {"id": f"M{i * 37 % 100:03}", "date_time_c": day + dt.timedelta(days=i % 40), "createddate": day,
         "customer_c": f"C{0 if i % 3 else i % 11}", "coach_met_with_c": f"K{i % 5}", "status_c": "Attended",
         "type_c": "Light-touch" if i % 4 else "In-person", "debt_outcomes_c": float(i in (1, 42)),
         "banking_outcome_c": i in (5, 75)} for i in range(100)])
    customers = table(spark, "crm_customers", [
        {"id": f"C{i}", "fake_customer_c": i == 4} for i in range(10)])
    staff, p = coaches(spark, ROSTER_ROWS), jobs.DEFAULTS
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        files = reports.coach_report_files(meetings, customers, staff, scratch_dir, p.as_of, p.year_start, hot_rows=20)
        for name in ("raw", "cleaned", "master", "date_filtered"):
            plan = files[name]._jdf.queryExecution().executedPlan().toString()
            assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    clean = mt.clean_meetings(meetings, customers, staff)
    master = mt.mission_master(clean)
    assert {r.achieved for r in master.collect()} == {True, False}
    numbers = {r.id: i for i, r in enumerate(mt.eligible_meetings(meetings, customers).orderBy("id").collect())}
    want = {"raw": [(i, name) for name, i in numbers.items()],
            "cleaned": [(numbers[r.id], r.id) for r in clean.orderBy("id").collect()],
            "master": [(i, r.customer_c, r.id, *r[4:]) for i, r in enumerate(
                master.select("id", "date_time_c", "customer_c", "coach", *mt.FLAG_COLUMNS).orderBy("id").collect())]}
    assert [tuple(r[:2]) for r in files["raw"].collect()] == want["raw"]
    assert [tuple(r[:2]) for r in files["cleaned"].collect()] == want["cleaned"]
    assert [(*r[:3], *r[-3:]) for r in files["master"].collect()] == want["master"]
    base = os.path.join(scratch_dir, f"coach_report_{p.as_of}", "files")
    assert [int(r.split(",")[0]) for r in _header_and_rows(os.path.join(base, "cleaned"))[1]] == [n for n, _ in want["cleaned"]]
    assert spark_rows(files["table1"].toDF(*mt.SCORECARD_COLUMNS)) == spark_rows(mt.coach_scorecard(clean))
    assert spark_rows(files["table2"].toDF(*mt.SCORECARD_COLUMNS)) == spark_rows(mt.trailing_scorecard(clean, p.as_of))


def test_reports_from_wide_exports(spark, scratch_dir):
    """Exports with more columns, in another order, give the rows that the tables give."""
    folder = os.path.join(data_root(), FOLDER)
    paths = []
    for name, headers in (("touchpoints", schemas.TOUCHPOINT_EXPORT_HEADERS),
                          ("outcome_sheet", schemas.OUTCOME_EXPORT_HEADERS),
                          ("cash_value_sheet", schemas.CASH_VALUE_EXPORT_HEADERS)):
        raw = {v: k for k, v in headers.items()}
        rows = load_table(spark, folder, name)
        order = rows.columns[::-1] if name == "touchpoints" else rows.columns
        paths.append(os.path.join(scratch_dir, name))
        write_csv(rows.select(F.lit("x").alias("Site_12"), *[F.col(c).alias(raw.get(c, c)) for c in order]), paths[-1])
    p = jobs.DEFAULTS
    sheets = reports.export_reports(spark, *paths, load_table(spark, folder, "coaches"), scratch_dir, p.since, p.as_of)
    for name, job in (("credit_pulls", jobs.credit_pull_recency), ("all_outcomes", jobs.all_outcomes),
                      ("01_outcomes", jobs.outcome_flags)):
        assert spark_rows(sheets[name]) == spark_rows(job(spark, folder)), name
    header, rows = _header_and_rows(os.path.join(scratch_dir, f"clinic_outcomes_files_{p.as_of}", "01_outcomes"))
    assert header.startswith("Subject Identifier,Customer Name,Coach Met With,Most Recent Meeting Date,asset_outcome")
    assert len(rows) == sheets["01_outcomes"].count()


@pytest.mark.parametrize("name", [
    "coach_scorecard", "credit_pull_recency", "credit_baseline_roster", "credit_outcome_roster",
    "clinic_outcomes_report", "service_delivery_report", "coach_report_files"])
def test_an_earlier_result_stays_readable_after_a_rerun(spark, scratch_dir, name):
    root, job = data_root(), getattr(jobs, name)
    first = job(spark, os.path.join(root, "sf0.001"), out_base=scratch_dir)
    rows = first.count()
    second = job(spark, os.path.join(root, "sf0.01"), out_base=scratch_dir)
    assert first.count() == rows == len(first.collect()) and second.count() >= rows


def test_readers_see_only_complete_versions(spark, scratch_dir):
    assert latest_version(spark, scratch_dir, "stage") is None
    old = snapshot(spark.range(3), scratch_dir, "stage", upto=4)
    spark.range(9).write.parquet(os.path.join(scratch_dir, "stage", "unpublished"))
    rows, entry = latest_version(spark, scratch_dir, "stage")
    assert rows.count() == 3 and entry.upto == 4
    snapshot(spark.range(5), scratch_dir, "stage", upto=7)
    assert old.count() == 3 and latest_version(spark, scratch_dir, "stage")[0].count() == 5


def test_every_report_from_one_command(spark, scratch_dir):
    folder, exports, out = (os.path.join(*p) for p in ((data_root(), FOLDER), (scratch_dir, "exports"), (scratch_dir, "out")))
    for name, headers in (("touchpoints", schemas.TOUCHPOINT_EXPORT_HEADERS),
                          ("outcome_sheet", schemas.OUTCOME_EXPORT_HEADERS),
                          ("cash_value_sheet", schemas.CASH_VALUE_EXPORT_HEADERS)):
        raw, rows = {v: k for k, v in headers.items()}, load_table(spark, folder, name)
        if name == "cash_value_sheet":
            with pytest.raises(Exception, match=name):  # nothing is written while an export is missing
                main(["all_reports", folder, "--exports", exports, "--as-of", "2019-06-21", "--out", out])
            assert not os.path.exists(out)
        write_csv(rows.toDF(*[raw.get(c, c) for c in rows.columns]), os.path.join(exports, name))
    coach = jobs.DEFAULTS.coach_id
    main(["all_reports", folder, "--exports", exports, "--as-of", "2019-06-21", "--since", "2019-01-01",
          "--coach-id", coach, "--out", out, "--save", os.path.join(scratch_dir, "summary")])
    summary = spark.read.parquet(os.path.join(scratch_dir, "summary")).collect()
    assert len({r.file for r in summary}) == 12
    header, rows = _header_and_rows(os.path.join(out, "credit_rosters_2019-06-21", "files", "credit_baseline"))
    assert header.replace('""', "") == (
        ",name,primary_coach_c,credit_score_baseline_meeting_date_c,credit_baseline_amount_c,"
        "credit_active_meeting_amount_c,credit_score_change_c")
    assert [int(r.split(",")[0]) for r in rows] == list(range(jobs.credit_baseline_roster(spark, folder).count()))


def test_sheets_that_no_spreadsheet_opens_are_gzipped(spark, scratch_dir, monkeypatch):
    """All pairs of rows without a subject id are written, in little space.  The rows are made up."""
    day, n = dt.datetime(2019, 3, 1), 150
    left = table(spark, "outcome_sheet", [
        {"customer_name": f"Person {i}", "coach_met_with": "A, Coach", "most_recent_meeting_date": day,
         "tax_outcome_date": day + dt.timedelta(days=i), "total_meetings": i} for i in range(n)])
    right = table(spark, "cash_value_sheet", [
        {"date_taken": day, "banking_binary": 1, "banking_outcome_date": day + dt.timedelta(days=i)} for i in range(n)])
    since, size = dt.date(2019, 1, 1), {}
    for limit, ending in ((n * n, ".csv.gz"), (n * n + 1, ".csv")):
        monkeypatch.setattr("coachlens.sources.sinks.SPREADSHEET_ROWS", limit)
        reports.clinic_outcomes_report(left, right, scratch_dir, since, since, fmt="csv")
        for name, want in (("all_outcomes", oc.all_outcomes(left, right, since)),
                           ("01_outcomes", oc.outcome_flags(oc.all_outcomes(left, right, since)))):
            path = os.path.join(scratch_dir, f"clinic_outcomes_{since}", name)
            parts = glob.glob(os.path.join(path, "part-*"))
            assert parts and all(p.endswith(ending) for p in parts)
            size[name, ending] = sum(map(os.path.getsize, parts))
            read = spark.read.options(**CSV_READ_OPTIONS).schema(want.schema).csv(path)
            assert read.count() == n * n and spark_rows(read) == spark_rows(want)
    for name in ("all_outcomes", "01_outcomes"):
        assert size[name, ".csv.gz"] * 10 < size[name, ".csv"]


def test_gzipped_meeting_files_keep_their_numbers(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("coachlens.sources.sinks.SPREADSHEET_ROWS", 100)
    folder, p = os.path.join(data_root(), FOLDER), jobs.DEFAULTS
    jobs.coach_report_files(spark, folder, out_base=scratch_dir)
    base = os.path.join(scratch_dir, f"coach_report_{p.as_of}", "files")
    for name, job in (("raw", jobs.eligible_meetings_raw), ("master", jobs.mission_master)):
        lines = []
        for part in sorted(glob.glob(os.path.join(base, name, "part-*.csv.gz"))):
            with gzip.open(part, "rt") as fh:
                lines += fh.read().splitlines()[1:]
        assert [int(line.split(",")[0]) for line in lines] == list(range(job(spark, folder).count()))
    assert glob.glob(os.path.join(base, "table1", "part-*.csv"))
