"""End-to-end report runs: read, compute, write.

Each run takes its run date and parameters explicitly (the date is fixed
once per run, never read from the clock) and replaces the report files of an
earlier run for the same date.  CSV files with more rows than a spreadsheet
program opens are gzipped.  Intermediate stages are saved as new versions
of Parquet snapshots and later stages continue from the saved copy, which keeps
an audit trail, cuts the lineage a lost executor would have to replay, and
leaves the tables that an earlier run returned readable.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens import labels, schemas
from coachlens.labels import labelled
from coachlens.plans import credit_pulls as cp
from coachlens.plans import meetings as mt
from coachlens.plans import outcomes as oc
from coachlens.plans import rosters as rs
from coachlens.operators.joins import DEFAULT_HOT_ROWS
from coachlens.operators.row_index import number_in_place, with_row_index
from coachlens.sources.exports import read_export
from coachlens.sources.sinks import dated_path, snapshot, write_bundle, write_csv, write_dated

ROW_NUMBER = "row_number"


def service_delivery_report(meetings: DataFrame, customers: DataFrame, coaches: DataFrame,
                            out_base: str, as_of: dt.date, year_start: dt.date,
                            meetings_target: float = 640, outcomes_target: float = 235,
                            days: int = 14, hot_rows: int = DEFAULT_HOT_ROWS) -> dict[str, DataFrame]:
    """The biweekly coach report, established semantics throughout.

    Writes under ``{out_base}/service_delivery_{as_of}``: Parquet snapshots
    ``raw``, ``cleaned`` and ``master``; CSV ``table1`` (all-time scorecard),
    ``date_filtered`` (trailing master rows), ``table2`` (trailing
    scorecard) and ``table3`` (pacing), with the coach first and scorecards
    ordered by coach.  Returns every stage by name; ``pacing`` is the result.
    """
    base = dated_path(out_base, "service_delivery", as_of)
    stages = _service_delivery(meetings, customers, coaches, base, as_of, year_start, meetings_target,
                               outcomes_target, days, hot_rows)
    write_csv(stages["coach_scorecard"].orderBy("coach"), f"{base}/table1")
    write_csv(stages["trailing_master_rows"].orderBy("date_time_c", "id"), f"{base}/date_filtered")
    write_csv(stages["trailing_scorecard"].orderBy("coach"), f"{base}/table2")
    write_csv(stages["pacing"].orderBy("coach"), f"{base}/table3")
    return stages


def _service_delivery(meetings, customers, coaches, base: str, as_of: dt.date, year_start: dt.date,
                      meetings_target: float, outcomes_target: float, days: int,
                      hot_rows: int) -> dict[str, DataFrame]:
    raw = snapshot(mt.eligible_meetings(meetings, customers, hot_rows=hot_rows), base, "raw")
    cleaned = snapshot(mt.clean_from_eligible(raw, coaches), base, "cleaned")
    master = snapshot(mt.mission_master(cleaned, hot_rows=hot_rows), base, "master")
    card = snapshot(mt.coach_scorecard(cleaned), base, "scorecard")
    return {"eligible_meetings_raw": raw, "clean_meetings": cleaned, "mission_master": master,
            "coach_scorecard": card, "trailing_master_rows": mt.trailing_master_rows(master, as_of, days),
            "trailing_scorecard": mt.trailing_scorecard(cleaned, as_of, days),
            "pacing": mt.pacing(card, as_of, year_start, meetings_target, outcomes_target)}


def coach_report_files(meetings: DataFrame, customers: DataFrame, coaches: DataFrame,
                       out_base: str, as_of: dt.date, year_start: dt.date,
                       meetings_target: float = 640, outcomes_target: float = 235,
                       days: int = 14, hot_rows: int = DEFAULT_HOT_ROWS) -> dict[str, DataFrame]:
    """The biweekly coach report as seven CSV files with the headers its readers know.

    The files lie under ``{out_base}/coach_report_{as_of}/files``.  Meeting
    files lead with a row number under an empty header: ``raw`` and ``master``
    are numbered from 0 without gaps, ``cleaned`` rows keep their number from
    ``raw`` and ``date_filtered`` rows theirs from ``master``.  Meetings are
    sorted and saved once, with their customers' mission flags, and all four
    files are read from there in that order.  Returns the written rows by file
    name.
    """
    base = dated_path(out_base, "coach_report", as_of)
    flagged = with_row_index(mt.eligible_with_flags(meetings, customers, coaches, hot_rows=hot_rows), ROW_NUMBER, ["id"])
    clean = mt.clean_from_eligible(flagged, coaches, (ROW_NUMBER, *mt.FLAG_COLUMNS), in_place=True)
    card = snapshot(mt.coach_scorecard(clean), base, "scorecard")
    outcomes = ["coach", *mt.OUTCOMES]
    unset = [F.lit(None).cast("boolean").alias(name) for name in labels.UNSET_FLAGS]
    master = number_in_place(clean.drop(ROW_NUMBER), ROW_NUMBER).select(
        ROW_NUMBER, "customer_c", "id", "date_time_c", *outcomes, *mt.FLAG_COLUMNS)
    files = {
        "raw": flagged.drop(*mt.FLAG_COLUMNS),
        "cleaned": clean.select(ROW_NUMBER, "id", "date_time_c", "customer_c", *outcomes, *unset),
        "master": master, "date_filtered": mt.trailing_master_rows(master, as_of, days), "table1": card,
        "table2": snapshot(mt.trailing_scorecard(clean, as_of, days), base, "trailing_scorecard"),
        "table3": mt.pacing(card, as_of, year_start, meetings_target, outcomes_target),
    }
    names = labels.SERVICE_DELIVERY | {ROW_NUMBER: ""}
    for name, rows in files.items():
        ordered = rows if ROW_NUMBER in rows.columns else rows.orderBy("coach")
        files[name] = rows.toDF(*[names.get(c, c) for c in rows.columns])
        write_csv(ordered.toDF(*files[name].columns), f"{base}/files/{name}", saved=ROW_NUMBER in rows.columns)
    return files


def column_summary(sheets: dict[str, DataFrame], name: str, empty_text_counts: bool) -> DataFrame:
    """One row per sheet and column: its position, header, and how many rows the sheet has and the column fills."""
    parts = []
    for sheet, rows in sheets.items():
        plain = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
        filled = [F.count(F.col(c) if empty_text_counts or kind != "string" else F.nullif(F.col(c), F.lit("")))
                  for c, kind in plain.dtypes]
        totals = plain.agg(F.count(F.lit(1)).alias("rows"), *[f.alias(f"c{i}") for i, f in enumerate(filled)])
        parts.append(totals.select(F.lit(sheet).alias(name), F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(header).alias("header"), F.col("rows"),
                     F.col(f"c{i}").alias("filled")) for i, header in enumerate(rows.columns)]))))
    return reduce(DataFrame.unionByName, parts)


def export_reports(spark: SparkSession, touchpoints: str, outcomes: str, cash_values: str, coaches: DataFrame,
                   out_base: str, since: dt.date, as_of: dt.date,
                   hot_rows: int = DEFAULT_HOT_ROWS) -> dict[str, DataFrame]:
    """The credit pull and outcome reports, from raw CSV exports to CSV files with their readers' headers.

    The first three paths are folders of CSV files with the headers of the
    case-management system.  Returns the written rows by sheet name.
    """
    pulls = credit_pull_report(
        read_export(spark, touchpoints, schemas.TOUCHPOINTS, headers=schemas.TOUCHPOINT_EXPORT_HEADERS),
        coaches, out_base, as_of, headers=True, hot_rows=hot_rows)
    merged = snapshot(oc.all_outcomes(
        read_export(spark, outcomes, schemas.OUTCOME_SHEET, headers=schemas.OUTCOME_EXPORT_HEADERS),
        read_export(spark, cash_values, schemas.CASH_VALUE_SHEET, headers=schemas.CASH_VALUE_EXPORT_HEADERS),
        since, hot_rows=hot_rows), dated_path(out_base, "clinic_outcomes_table", as_of), "rows")
    sheets = {"all_outcomes": labelled(merged, labels.CLINIC_OUTCOMES),
              "01_outcomes": labelled(oc.outcome_flags(merged), labels.CLINIC_OUTCOMES)}
    write_bundle(sheets, dated_path(out_base, "clinic_outcomes_files", as_of), "csv", saved=True)
    return {"credit_pulls": labelled(pulls, labels.CREDIT_PULLS)} | sheets


def all_reports(spark: SparkSession, exports: str, meetings: DataFrame, customers: DataFrame, coaches: DataFrame,
                out_base: str, as_of: dt.date, year_start: dt.date, since: dt.date, coach_id: str,
                meetings_target: float = 640, outcomes_target: float = 235, days: int = 14,
                hot_rows: int = DEFAULT_HOT_ROWS) -> dict[str, DataFrame]:
    """Every report file of the programme, each as CSV under the headers its readers know.

    ``exports`` holds the folders ``touchpoints``, ``outcome_sheet`` and
    ``cash_value_sheet`` with the raw CSV exports; a missing one, or one
    without a declared column, fails by name before anything is written.
    Besides the coach report's files and the export reports' sheets there are
    one coach's ``credit_baseline`` and ``credit_outcome`` rosters, numbered
    from 0 under an empty header.  Returns the written rows by file name.
    """
    paths = [f"{exports.rstrip('/')}/{name}" for name in ("touchpoints", "outcome_sheet", "cash_value_sheet")]
    for path, (schema, headers) in zip(paths, (
            (schemas.TOUCHPOINTS, schemas.TOUCHPOINT_EXPORT_HEADERS),
            (schemas.OUTCOME_SHEET, schemas.OUTCOME_EXPORT_HEADERS),
            (schemas.CASH_VALUE_SHEET, schemas.CASH_VALUE_EXPORT_HEADERS))):
        read_export(spark, path, schema, headers=headers)
    files = coach_report_files(meetings, customers, coaches, out_base, as_of, year_start, meetings_target,
                               outcomes_target, days, hot_rows)
    files |= export_reports(spark, *paths, coaches, out_base, since, as_of, hot_rows)
    rosters = {"credit_baseline": rs.credit_baseline_roster, "credit_outcome": rs.credit_outcome_roster}
    folder = dated_path(out_base, "credit_rosters", as_of)
    for name, roster in rosters.items():
        rows = snapshot(roster(customers, coaches, coach_id), f"{folder}/tables", name)
        headers = labels.CREDIT_ROSTERS | {ROW_NUMBER: ""}
        files[name] = rows.toDF(*[headers.get(c, c) for c in rows.columns])
        write_csv(rows.orderBy(ROW_NUMBER).toDF(*files[name].columns), f"{folder}/files/{name}", saved=True)
    return files


def clinic_outcomes_report(outcome_sheet: DataFrame, cash_value_sheet: DataFrame,
                           out_base: str, since: dt.date, as_of: dt.date,
                           until: dt.date | None = None, fmt: str = "parquet",
                           hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The outcome workbook: sheets ``all_outcomes`` and ``01_outcomes`` as two
    datasets under ``{out_base}/clinic_outcomes_{as_of}``.

    The merge is computed once and saved; both sheets are derived from the
    saved copy.  Returns the flag sheet.
    """
    merged = snapshot(oc.all_outcomes(outcome_sheet, cash_value_sheet, since, until, hot_rows=hot_rows),
                      dated_path(out_base, "clinic_outcomes_table", as_of), "rows")
    flags = oc.outcome_flags(merged)
    write_bundle({"all_outcomes": merged, "01_outcomes": flags}, dated_path(out_base, "clinic_outcomes", as_of), fmt,
                 saved=True)
    return flags


def coach_scorecard_report(clean: DataFrame, out_base: str) -> DataFrame:
    """The all-time coach scorecard, written as CSV ordered by coach."""
    card = snapshot(mt.coach_scorecard(clean), out_base, "coach_scorecard_table")
    write_csv(card, f"{out_base.rstrip('/')}/coach_scorecard", order_by=["coach"])
    return card


def credit_pull_report(touchpoints: DataFrame, coaches: DataFrame, out_base: str,
                       as_of: dt.date, headers: bool = False,
                       hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every credit pull with its participant's last pull age, written as
    CSV named after the run date (no row number)."""
    pulls = snapshot(cp.credit_pull_recency(touchpoints, coaches, as_of, hot_rows),
                     dated_path(out_base, "credit_pulls_table", as_of), "rows")
    write_dated(labelled(pulls, labels.CREDIT_PULLS if headers else None), out_base,
                "credit_pulls", as_of, saved=True)
    return pulls


def credit_baseline_roster_report(customers: DataFrame, coaches: DataFrame, coach_id: str,
                                  out_base: str, headers: bool = False) -> DataFrame:
    """The baseline roster of one coach, written as CSV with a leading row number."""
    roster = snapshot(rs.credit_baseline_roster(customers, coaches, coach_id), out_base,
                      f"credit_baseline_table_{coach_id}")
    write_csv(labelled(roster, labels.CREDIT_ROSTERS if headers else None),
              f"{out_base.rstrip('/')}/credit_baseline_roster_{coach_id}")
    return roster


def credit_outcome_roster_report(customers: DataFrame, coaches: DataFrame, coach_id: str,
                                 out_base: str, headers: bool = False) -> DataFrame:
    """The credit outcome roster of one coach, written as CSV with a leading row number."""
    roster = snapshot(rs.credit_outcome_roster(customers, coaches, coach_id), out_base,
                      f"credit_outcome_table_{coach_id}")
    write_csv(labelled(roster, labels.CREDIT_ROSTERS if headers else None),
              f"{out_base.rstrip('/')}/credit_outcome_roster_{coach_id}")
    return roster
