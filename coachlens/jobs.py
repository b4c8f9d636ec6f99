"""Ready-to-run jobs: each takes a session and a folder holding the input
tables (one Parquet file per table) and returns its result DataFrame.

Parameters default to ``DEFAULTS``; every job also accepts them as keyword
arguments.  Jobs that write report files put them under ``out_base``,
which defaults to a ``reports`` folder below the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.functions.columns import days_since
from coachlens.operators.joins import DEFAULT_HOT_ROWS, hot_keys
from coachlens.plans import analysis as an
from coachlens.plans import approx as ap
from coachlens.plans import credit_pulls as cp
from coachlens.plans import customers as cu
from coachlens.plans import meetings as mt
from coachlens.plans import outcomes as oc
from coachlens.plans import programme as pg
from coachlens.plans import quality as qa
from coachlens.plans import reports as rp
from coachlens.plans import rosters as rs
from coachlens.session import shared_path
from coachlens.streaming import meetings as st
from coachlens.streaming.upsert import merge_changes
from coachlens.sources.id_ranges import range_sizes
from coachlens.sources.tables import load_table


@dataclass(frozen=True)
class RunParameters:
    """Run date, reporting year, outcome cutoff, single-coach roster, targets,
    and the number of rows one customer may have before its joins are split."""

    as_of: dt.date = dt.date(2019, 6, 21)
    year_start: dt.date = dt.date(2019, 1, 1)
    since: dt.date = dt.date(2019, 1, 1)
    coach_id: str = "0C508rChimX8qYnCCJ"
    meetings_target: float = 640
    outcomes_target: float = 235
    window_days: int = 14
    stale_months: int = 6
    hot_rows: int = DEFAULT_HOT_ROWS


DEFAULTS = RunParameters()


def _load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, folder, n) for n in names]


def _clean(spark, folder, semantics=mt.ESTABLISHED, p: RunParameters = DEFAULTS,
           hot: DataFrame | None = None) -> DataFrame:
    meetings, customers, coaches = _load(spark, folder, "crm_meetings", "crm_customers", "coaches")
    return mt.clean_meetings(meetings, customers, coaches, semantics, hot_rows=p.hot_rows, hot=hot)


def _master(spark, folder, semantics=mt.ESTABLISHED, p: RunParameters = DEFAULTS) -> DataFrame:
    hot = _hot_customers(spark, folder, p)
    return mt.mission_master(_clean(spark, folder, semantics, p, hot), semantics,
                             hot_rows=p.hot_rows, hot=hot)


def _hot_customers(spark, folder, p: RunParameters = DEFAULTS) -> DataFrame:
    return hot_keys(load_table(spark, folder, "crm_meetings"), "customer_c", p.hot_rows)


def _out(spark, out_base):
    return out_base or shared_path(spark, "reports")


# Loads -------------------------------------------------------------------

def touchpoints_export_load(spark, folder):
    """The touchpoint export with its declared schema and stored column order; repeats kept."""
    return load_table(spark, folder, "touchpoints")


def outcome_sheet_load(spark, folder):
    """The outcome export with its declared schema and stored column order, which the range drops rely on."""
    return load_table(spark, folder, "outcome_sheet")


def cash_value_sheet_load(spark, folder):
    """The banking outcome export with its declared schema and stored column order."""
    return load_table(spark, folder, "cash_value_sheet")


# Service delivery --------------------------------------------------------

def eligible_meetings_raw(spark, folder, p: RunParameters = DEFAULTS):
    """Meetings joined to existing customers and kept by the established eligibility predicate."""
    meetings, customers = _load(spark, folder, "crm_meetings", "crm_customers")
    return mt.eligible_meetings(meetings, customers, hot_rows=p.hot_rows)


def clean_meetings(spark, folder, p: RunParameters = DEFAULTS):
    """Eligible meetings of roster coaches with 0/1 outcome columns and coach names."""
    return _clean(spark, folder, p=p)


def clean_meetings_corrected(spark, folder, p: RunParameters = DEFAULTS):
    """Cleaned meetings under the corrected eligibility: attended, one of six types, real customer."""
    return _clean(spark, folder, mt.CORRECTED, p)


def customer_mission_flags(spark, folder, p: RunParameters = DEFAULTS):
    """Per-customer outcome sums and mission flags (an outcome counts when its sum is exactly one)."""
    return mt.customer_mission_flags(_clean(spark, folder, p=p))


def customer_mission_flags_corrected(spark, folder, p: RunParameters = DEFAULTS):
    """Per-customer outcome sums and mission flags where reaching an outcome at least once counts."""
    return mt.customer_mission_flags(_clean(spark, folder, mt.CORRECTED, p), mt.CORRECTED)


def mission_master(spark, folder, p: RunParameters = DEFAULTS):
    """Cleaned meetings, each with its customer's all-time mission flags."""
    return _master(spark, folder, p=p)


def mission_master_corrected(spark, folder, p: RunParameters = DEFAULTS):
    """Corrected cleaned meetings, each with its customer's at-least-once mission flags."""
    return _master(spark, folder, mt.CORRECTED, p)


def coach_scorecard(spark, folder, p: RunParameters = DEFAULTS, out_base=None):
    """All-time coach scorecard: outcome totals, meetings of achieving customers, customers, meetings.

    Writes a CSV ordered by coach."""
    return rp.coach_scorecard_report(_clean(spark, folder, p=p), _out(spark, out_base))


def coach_scorecard_corrected(spark, folder, p: RunParameters = DEFAULTS):
    """All-time coach scorecard counting distinct achieving customers."""
    return mt.coach_scorecard(_clean(spark, folder, mt.CORRECTED, p), mt.CORRECTED)


def coach_scorecard_by_month(spark, folder, p: RunParameters = DEFAULTS):
    """The coach scorecard per calendar month, for trends over the whole history."""
    return mt.coach_scorecard_by_month(_clean(spark, folder, p=p))


def trailing_master_rows(spark, folder, p: RunParameters = DEFAULTS):
    """Mission-master rows from midnight fourteen days before the run date onward."""
    return mt.trailing_master_rows(_master(spark, folder, p=p), p.as_of, p.window_days)


def trailing_scorecard(spark, folder, p: RunParameters = DEFAULTS):
    """The coach scorecard over meetings from fourteen days before the run date onward."""
    return mt.trailing_scorecard(_clean(spark, folder, p=p), p.as_of, p.window_days)


def trailing_scorecard_bounded(spark, folder, p: RunParameters = DEFAULTS):
    """The trailing scorecard closed at the end of the run date."""
    return mt.trailing_scorecard(_clean(spark, folder, p=p), p.as_of, p.window_days, bounded=True)


def trailing_scorecard_corrected(spark, folder, p: RunParameters = DEFAULTS):
    """The corrected scorecard over the trailing fourteen-day window."""
    return mt.trailing_scorecard(_clean(spark, folder, mt.CORRECTED, p), p.as_of, p.window_days,
                                 semantics=mt.CORRECTED)


def target_pacing(spark, folder, p: RunParameters = DEFAULTS):
    """All-time meetings and outcomes per coach against prorated annual targets."""
    return mt.target_pacing(_clean(spark, folder, p=p), p.as_of, p.year_start,
                            p.meetings_target, p.outcomes_target)


def target_pacing_corrected(spark, folder, p: RunParameters = DEFAULTS):
    """Pacing computed from the corrected scorecard."""
    return mt.target_pacing(_clean(spark, folder, mt.CORRECTED, p), p.as_of, p.year_start,
                            p.meetings_target, p.outcomes_target, semantics=mt.CORRECTED)


def target_pacing_year_to_date(spark, folder, p: RunParameters = DEFAULTS):
    """Pacing that compares only this year's meetings and outcomes with the prorated targets."""
    return mt.target_pacing_year_to_date(_clean(spark, folder, p=p), p.as_of, p.year_start,
                                         p.meetings_target, p.outcomes_target)


def service_delivery_report(spark, folder, p: RunParameters = DEFAULTS, out_base=None):
    """The biweekly coach report end to end; writes every stage and returns the pacing table."""
    meetings, customers, coaches = _load(spark, folder, "crm_meetings", "crm_customers", "coaches")
    stages = rp.service_delivery_report(
        meetings, customers, coaches, _out(spark, out_base), p.as_of, p.year_start,
        p.meetings_target, p.outcomes_target, p.window_days, hot_rows=p.hot_rows)
    return stages["pacing"]


def _clean_with_goals(spark, folder, p: RunParameters) -> DataFrame:
    return mt.with_goal_outcomes(_clean(spark, folder, p=p), load_table(spark, folder, "goals"))


def goal_outcomes_from_goals(spark, folder, p: RunParameters = DEFAULTS):
    """The coach scorecard with goal outcomes from the goal records instead of the zero placeholder."""
    return mt.coach_scorecard(_clean_with_goals(spark, folder, p))


def biweekly_report_restatement(spark, folder, p: RunParameters = DEFAULTS):
    """How meetings entered late changed each past biweekly coach report after it went out."""
    tables = _load(spark, folder, "crm_meetings", "crm_customers", "coaches")
    clean = mt.clean_meetings(*tables, hot_rows=p.hot_rows, carry=("createddate",))
    return pg.biweekly_report_restatement(clean, p.as_of, p.window_days)


# Programme-wide views ----------------------------------------------------

def coach_outcomes_across_systems(spark, folder, p: RunParameters = DEFAULTS):
    """People reaching each outcome this year per coach, from the CRM and the exports together."""
    return pg.coach_outcomes_across_systems(
        _clean_with_goals(spark, folder, p), *_load(spark, folder, "coaches", "outcome_sheet", "cash_value_sheet"),
        p.year_start, p.as_of)


def customer_retention_by_cohort(spark, folder, p: RunParameters = DEFAULTS):
    """Share of the customers who started in a month that still attend in later months."""
    return pg.customer_retention_by_cohort(_clean(spark, folder, mt.CORRECTED, p), p.as_of)


def participant_financial_change(spark, folder, p: RunParameters = DEFAULTS):
    """Each participant's change in income and debt, and whether they reached a banking outcome."""
    tables = _load(spark, folder, "touchpoints", "outcome_sheet", "cash_value_sheet")
    return pg.participant_financial_change(*tables, p.as_of)


def text_id_extract_ranges(spark, folder, ranges: int = 16):
    """Even id ranges of both CRM tables, for extracting them from their database in parallel."""
    first, second = (range_sizes(load_table(spark, folder, name), "id", ranges)
                     .select(F.lit(name).alias("table_name"), "*") for name in ("crm_customers", "crm_meetings"))
    return first.unionByName(second)


def coach_report_files(spark, folder, p: RunParameters = DEFAULTS, out_base=None):
    """Deliver the coach report's seven CSV files with their readers' headers; returns each file's columns."""
    files = rp.coach_report_files(
        *_load(spark, folder, "crm_meetings", "crm_customers", "coaches"), _out(spark, out_base), p.as_of,
        p.year_start, p.meetings_target, p.outcomes_target, p.window_days, hot_rows=p.hot_rows)
    return rp.column_summary(files, "file", empty_text_counts=True)


def all_reports(spark, folder, p: RunParameters = DEFAULTS, out_base=None, exports=None):
    """Build every report file from the CRM tables and the raw CSV exports; returns each file's columns.

    ``exports`` is the folder of the exports, by default ``exports`` beside the tables."""
    files = rp.all_reports(
        spark, exports or f"{folder.rstrip('/')}/exports", *_load(spark, folder, "crm_meetings", "crm_customers", "coaches"),
        _out(spark, out_base), p.as_of, p.year_start, p.since, p.coach_id, p.meetings_target, p.outcomes_target,
        p.window_days, hot_rows=p.hot_rows)
    return rp.column_summary(files, "file", empty_text_counts=False)


def coach_overview(spark, folder, p: RunParameters = DEFAULTS):
    """Each active coach's caseload, recent work, no-shows, pacing, late entries and overdue credit pulls."""
    meetings, customers, coaches, touchpoints = _load(
        spark, folder, "crm_meetings", "crm_customers", "coaches", "touchpoints")
    return pg.coach_overview(_clean(spark, folder, p=p), meetings, customers, coaches, touchpoints, p.as_of,
                             p.year_start, p.meetings_target, p.outcomes_target, p.window_days, p.stale_months)


# Figures for planning ----------------------------------------------------

def months_to_mission(spark, folder, p: RunParameters = DEFAULTS):
    """How many months customers take to achieve mission, allowing for those who started recently."""
    return an.months_to_mission(_clean(spark, folder, mt.CORRECTED, p), p.as_of)


def credit_gain_per_meeting(spark, folder, p: RunParameters = DEFAULTS):
    """Credit score points that go with each further attended meeting, per primary coach."""
    return an.credit_gain_per_meeting(*_load(spark, folder, "crm_customers", "crm_meetings", "coaches"), p.as_of)


def unduplicated_people_by_coach(spark, folder, p: RunParameters = DEFAULTS):
    """The fewest and most different people each coach can have served this year, in both systems."""
    return an.unduplicated_people_by_coach(
        _clean(spark, folder, mt.CORRECTED, p), *_load(spark, folder, "crm_customers", "coaches", "touchpoints"),
        p.year_start, p.as_of)


def year_end_forecast_by_coach(spark, folder, p: RunParameters = DEFAULTS):
    """Each coach's expected meetings and outcomes for the whole year, with last year's forecast beside it."""
    tables = _load(spark, folder, "crm_meetings", "crm_customers", "coaches")
    clean = mt.clean_meetings(*tables, hot_rows=p.hot_rows, carry=("createddate",))
    return an.year_end_forecast_by_coach(clean, p.as_of, p.meetings_target, p.outcomes_target)


# Customer views ----------------------------------------------------------

def achieving_customers(spark, folder, p: RunParameters = DEFAULTS):
    """Customers flagged as achieving mission, with their record details and coaching breadth."""
    customers = load_table(spark, folder, "crm_customers")
    return cu.achieving_customers(_clean(spark, folder, p=p), customers)


def first_outcome_dates(spark, folder, p: RunParameters = DEFAULTS):
    """Per customer, the first meeting time at which each outcome was reached."""
    return cu.first_outcome_dates(_clean(spark, folder, p=p))


def first_meeting_per_customer(spark, folder, p: RunParameters = DEFAULTS):
    """Each customer's earliest cleaned meeting."""
    return cu.first_meeting_per_customer(_clean(spark, folder, p=p))


def mission_achieved_date(spark, folder, p: RunParameters = DEFAULTS):
    """For each achieving customer, the meeting by which both kinds of outcome had occurred."""
    return cu.mission_achieved_date(_clean(spark, folder, mt.CORRECTED, p))


def customers_shared_across_coaches(spark, folder, p: RunParameters = DEFAULTS):
    """Customers whose cleaned meetings involve two or more coaches."""
    return cu.customers_shared_across_coaches(_clean(spark, folder, p=p))


def customers_without_eligible_meetings(spark, folder, p: RunParameters = DEFAULTS):
    """Real customers of roster coaches without any cleaned meeting: a follow-up list."""
    customers, coaches = _load(spark, folder, "crm_customers", "coaches")
    return cu.customers_without_eligible_meetings(customers, coaches, _clean(spark, folder, p=p))


def inactive_customers(spark, folder, p: RunParameters = DEFAULTS):
    """Real customers of roster coaches whose last attended meeting is over 90 days old."""
    meetings, customers, coaches = _load(spark, folder, "crm_meetings", "crm_customers", "coaches")
    return cu.inactive_customers(meetings, customers, coaches, p.as_of)


def rolling_14_day_meetings(spark, folder, p: RunParameters = DEFAULTS):
    """Per coach and day of the year so far, meetings and customers in the fourteen days ending that day."""
    return cu.rolling_meetings(_clean(spark, folder, p=p), p.year_start, p.as_of, p.window_days)


# Rosters -----------------------------------------------------------------

def credit_baseline_roster(spark, folder, p: RunParameters = DEFAULTS, out_base=None):
    """One coach's real customers with credit baseline fields; writes a numbered CSV."""
    customers, coaches = _load(spark, folder, "crm_customers", "coaches")
    return rp.credit_baseline_roster_report(customers, coaches, p.coach_id, _out(spark, out_base))


def credit_outcome_roster(spark, folder, p: RunParameters = DEFAULTS, out_base=None):
    """One coach's real customers who reached the credit outcome; writes a numbered CSV."""
    customers, coaches = _load(spark, folder, "crm_customers", "coaches")
    return rp.credit_outcome_roster_report(customers, coaches, p.coach_id, _out(spark, out_base))


def credit_baseline_roster_all_coaches(spark, folder):
    """The credit baseline roster for every coach on the staff list, with a baselined flag."""
    return rs.credit_baseline_roster_all_coaches(*_load(spark, folder, "crm_customers", "coaches"))


def credit_outcome_roster_all_coaches(spark, folder):
    """The credit outcome roster for every coach on the staff list."""
    return rs.credit_outcome_roster_all_coaches(*_load(spark, folder, "crm_customers", "coaches"))


def caseload_by_primary_coach(spark, folder):
    """Per staff-list coach id, caseload size and credit progress of real customers."""
    return rs.caseload_by_primary_coach(*_load(spark, folder, "crm_customers", "coaches"))


def approx_credit_change_quantiles(spark, folder):
    """Approximate median and 90th percentile of stored credit score change per roster coach."""
    return rs.roster_credit_change_quantiles(*_load(spark, folder, "crm_customers", "coaches"))


# Credit pulls ------------------------------------------------------------

def credit_pull_recency(spark, folder, p: RunParameters = DEFAULTS, out_base=None):
    """Every credit pull by an active coach with the participant's last pull and its age; writes a dated CSV."""
    touchpoints, coaches = _load(spark, folder, "touchpoints", "coaches")
    return rp.credit_pull_report(touchpoints, coaches, _out(spark, out_base), p.as_of,
                                 hot_rows=p.hot_rows)


def active_coach_touchpoints(spark, folder):
    """Touchpoints whose coach is active, unchanged."""
    return cp.active_coach_touchpoints(*_load(spark, folder, "touchpoints", "coaches"))


def last_pull_per_participant(spark, folder, p: RunParameters = DEFAULTS):
    """Per participant: latest credit pull by an active coach, pull rows, age at the run date."""
    return cp.last_pull_per_participant(*_load(spark, folder, "touchpoints", "coaches"), p.as_of)


def stale_credit_pulls(spark, folder, p: RunParameters = DEFAULTS):
    """Participants whose latest credit pull is more than six months old."""
    return cp.stale_credit_pulls(*_load(spark, folder, "touchpoints", "coaches"), p.as_of,
                                 p.stale_months)


def participants_never_pulled(spark, folder):
    """Participants seen by active coaches whose touchpoints never record a pull."""
    return cp.participants_never_pulled(*_load(spark, folder, "touchpoints", "coaches"))


def approx_pull_age_quantiles(spark, folder, p: RunParameters = DEFAULTS):
    """Approximate median, 90th and 99th percentile of days since each participant's last pull."""
    return ap.approx_pull_age_quantiles(last_pull_per_participant(spark, folder, p))


# Outcome exports ---------------------------------------------------------

def recent_outcome_subjects(spark, folder, p: RunParameters = DEFAULTS):
    """Outcome export rows whose latest meeting is on or after the cutoff, trimmed."""
    return oc.recent_outcome_subjects(load_table(spark, folder, "outcome_sheet"), p.since)


def recent_banking_outcomes(spark, folder, p: RunParameters = DEFAULTS):
    """Banking export rows taken on or after the cutoff, trimmed."""
    return oc.recent_banking_outcomes(load_table(spark, folder, "cash_value_sheet"), p.since)


def all_outcomes(spark, folder, p: RunParameters = DEFAULTS):
    """Full outer merge of the trimmed exports on subject; null subject ids pair with each other."""
    return oc.all_outcomes(*_load(spark, folder, "outcome_sheet", "cash_value_sheet"), p.since,
                           hot_rows=p.hot_rows)


def all_outcomes_sql_nulls(spark, folder, p: RunParameters = DEFAULTS):
    """The outcome merge with SQL key semantics: null subject ids never match."""
    return oc.all_outcomes(*_load(spark, folder, "outcome_sheet", "cash_value_sheet"), p.since,
                           match_nulls=False, hot_rows=p.hot_rows)


def all_outcomes_in_year(spark, folder, p: RunParameters = DEFAULTS):
    """The outcome merge with the cutoff closed at the end of the year."""
    until = dt.date(p.since.year + 1, 1, 1)
    return oc.all_outcomes(*_load(spark, folder, "outcome_sheet", "cash_value_sheet"), p.since,
                           until, hot_rows=p.hot_rows)


def outcome_flags(spark, folder, p: RunParameters = DEFAULTS):
    """The merged outcomes with outcome dates replaced by true/false flags."""
    return oc.outcome_flags(all_outcomes(spark, folder, p))


def outcome_totals_by_coach(spark, folder, p: RunParameters = DEFAULTS):
    """Per coach named in the export, merged rows reaching each outcome."""
    return oc.outcome_totals_by_coach(outcome_flags(spark, folder, p))


def duplicate_subject_keys(spark, folder):
    """Subject ids on more than one outcome export row, and how many rows are distinct."""
    return oc.duplicate_subject_keys(load_table(spark, folder, "outcome_sheet"))


def clinic_outcomes_report(spark, folder, p: RunParameters = DEFAULTS, out_base=None):
    """The outcome workbook end to end: writes both sheets and returns the flag sheet."""
    outcome_sheet, cash_values = _load(spark, folder, "outcome_sheet", "cash_value_sheet")
    return rp.clinic_outcomes_report(outcome_sheet, cash_values, _out(spark, out_base),
                                     p.since, p.as_of, hot_rows=p.hot_rows)


# Data quality ------------------------------------------------------------

def orphan_meetings(spark, folder):
    """Meetings the customer join drops: null customer or a customer that does not exist."""
    return qa.orphan_meetings(*_load(spark, folder, "crm_meetings", "crm_customers"))


def touchpoint_duplicate_rows(spark, folder):
    """Exactly repeated touchpoint rows and how often each occurs."""
    return qa.touchpoint_duplicate_rows(load_table(spark, folder, "touchpoints"))


def late_logged_meetings(spark, folder, p: RunParameters = DEFAULTS):
    """Meetings entered more than fourteen days after they took place."""
    return qa.late_logged_meetings(load_table(spark, folder, "crm_meetings"), p.window_days)


def meeting_mix_by_coach(spark, folder):
    """Meeting counts per stored coach id, status and type, with the coach's name."""
    return qa.meeting_mix_by_coach(*_load(spark, folder, "crm_meetings", "coaches"))


def no_show_rate_by_coach(spark, folder, p: RunParameters = DEFAULTS):
    """Per roster coach, real customers' attended and no-show meetings up to the run date and the no-show share."""
    return qa.no_show_rate_by_coach(*_load(spark, folder, "crm_meetings", "crm_customers", "coaches"), p.as_of)


def unrostered_coach_meetings(spark, folder):
    """Eligible meetings the roster filter drops, per coach id."""
    coaches = load_table(spark, folder, "coaches")
    return qa.unrostered_coach_meetings(eligible_meetings_raw(spark, folder), coaches)


def noncanonical_picklist_values(spark, folder):
    """Picklist values that miss an exact-match rule only by case or surrounding spaces."""
    return qa.noncanonical_picklist_values(*_load(spark, folder, "crm_meetings", "touchpoints"))


def approx_customers_by_coach(spark, folder, p: RunParameters = DEFAULTS):
    """Approximate distinct customers per coach over the cleaned meetings."""
    return ap.approx_customers_by_coach(_clean(spark, folder, p=p))


# Streaming ---------------------------------------------------------------

# Version of the streaming output and checkpoint layout; a new layout gets
# fresh folders instead of resuming state written in an older one.
STREAM_LAYOUT = "v4"


def _stream_paths(spark, name: str, folder: str) -> tuple[str, str]:
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    base = shared_path(spark, "streams", STREAM_LAYOUT, f"{name}_{tag}")
    return f"{base}/output", f"{base}/checkpoint"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def streaming_clean_meetings(spark, folder):
    """The cleaned meeting table maintained from a stream of meeting files."""
    customers, coaches = _load(spark, folder, "crm_customers", "coaches")
    output, checkpoint = _stream_paths(spark, "clean_meetings", folder)
    stream = st.record_stream(spark, f"{folder.rstrip('/')}/crm_meetings*.parquet", "crm_meetings")
    _finish(st.clean_meetings(stream, customers, coaches, output, checkpoint,
                              hot=_hot_customers(spark, folder)))
    return spark.read.parquet(output)


def streaming_coach_scorecard(spark, folder):
    """The all-time coach scorecard kept current from a stream of meeting files."""
    customers, coaches = _load(spark, folder, "crm_customers", "coaches")
    output, checkpoint = _stream_paths(spark, "coach_scorecard", folder)
    stream = st.record_stream(spark, f"{folder.rstrip('/')}/crm_meetings*.parquet", "crm_meetings")
    _finish(st.coach_scorecard(stream, customers, coaches, output, checkpoint,
                               hot=_hot_customers(spark, folder)))
    return spark.read.parquet(output)


def streaming_daily_meetings_by_coach(spark, folder):
    """Per coach and day, cleaned meetings and outcomes kept current from a stream."""
    customers, coaches = _load(spark, folder, "crm_customers", "coaches")
    output, checkpoint = _stream_paths(spark, "daily_meetings_by_coach", folder)
    stream = st.record_stream(spark, f"{folder.rstrip('/')}/crm_meetings*.parquet", "crm_meetings")
    _finish(st.daily_meetings_by_coach(stream, customers, coaches, output, checkpoint,
                                       hot=_hot_customers(spark, folder)))
    return merge_changes(spark, output, ["coach", "day"]).select("coach", "day", "meetings", "outcomes")


def streaming_last_pull(spark, folder, p: RunParameters = DEFAULTS):
    """Each participant's latest credit pull kept current from a stream of touchpoint files."""
    coaches = load_table(spark, folder, "coaches")
    output, checkpoint = _stream_paths(spark, "last_pull", folder)
    stream = st.record_stream(spark, f"{folder.rstrip('/')}/touchpoints*.parquet", "touchpoints")
    _finish(st.last_pull(stream, coaches, output, checkpoint))
    return merge_changes(spark, output, ["participant_id"]).select(
        "participant_id", "last_pull_date", "pulls",
        days_since("last_pull_date", p.as_of).alias("days_since_last_pull"))


def credit_outcome_propensity(spark, folder, p: RunParameters = DEFAULTS):
    """Each real customer's modelled chance of reaching the credit outcome within a year."""
    from coachlens.plans import propensity
    customers, meetings = _load(spark, folder, "crm_customers", "crm_meetings")
    return propensity.credit_outcome_propensity(customers, meetings, p.as_of)


def credit_change_mismatches(spark, folder):
    """Customers whose stored credit score change disagrees with their scores."""
    return qa.credit_change_mismatches(load_table(spark, folder, "crm_customers"))


def meeting_rollup_reconciliation(spark, folder):
    """Each customer's stored meeting roll-up beside the meetings on record."""
    return qa.meeting_rollup_reconciliation(*_load(spark, folder, "crm_customers", "crm_meetings"))
