"""Reports over a few rows each, with results worked out by hand."""

import datetime as dt

import pytest

from coachlens.plans import customers as cu
from coachlens.plans import meetings as mt
from coachlens.plans import outcomes as oc
from coachlens.plans import programme as pg
from coachlens.plans import quality as qa
from coachlens.plans import rosters as rs
from tests.builders import ROSTER_ROWS, cleaned, coaches, table, ts

AS_OF, YEAR_START = dt.date(2019, 6, 21), dt.date(2019, 1, 1)
NAN = float("nan")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_achieving_customers_reach_one_outcome_of_each_kind_exactly_once(spark):
    clean = cleaned(spark, [
        ("both", "Coach A", "2019-01-01", ("debt",), None), ("both", "Coach C", "2019-02-01", ("assets",), None),
        ("twice", "Coach A", "2019-01-01", ("debt",), None), ("twice", "Coach A", "2019-02-01", ("debt", "taxes"), None),
        ("one", "Coach A", "2019-01-01", ("debt", "credit"), None)])
    people = table(spark, "crm_customers", [{"id": k, "name": k.upper(), "primary_coach_c": "K0"} for k in ("both", "twice", "one")])
    assert rows(cu.achieving_customers(clean, people)) == [("both", "BOTH", "K0", 2, 2)]


def test_first_outcome_dates(spark):
    clean = cleaned(spark, [
        ("a", "Coach A", "2019-03-01", ("debt", "taxes"), None), ("a", "Coach A", "2019-01-01", (), None),
        ("a", "Coach C", "2019-02-01", ("debt",), None), ("undated", "Coach A", None, ("debt",), None)])
    assert rows(cu.first_outcome_dates(clean)) == [("a", ts("2019-02-01"), None, None, None, ts("2019-03-01"))]


def test_retention_by_starting_month(spark):
    clean = cleaned(spark, [(who, "Coach A", day, (), None) for who, day in [
        ("a", "2019-01-05"), ("a", "2019-03-15 23:00:00"), ("b", "2019-01-31"), ("b", "2019-01-02"), ("c", "2019-02-01"),
        ("d", "2019-03-16")]])
    january, february = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    assert rows(pg.customer_retention_by_cohort(clean, dt.date(2019, 3, 15))) == [
        (january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5), (february, 0, 1, 1, 1.0), (february, 1, 1, 0, 0.0)]


def test_participants_change_in_income_and_debt(spark):
    def touch(who, day, wages, other=None):
        return {"participant_id": who, "meeting_date": ts(day), "monthly_wages": wages, "monthly_nonearned_income": other}

    points = table(spark, "touchpoints", [
        touch(1, "2019-02-01", 150.0, 50.0), touch(1, "2019-01-01", 100.0), touch(1, "2019-03-01", None), touch(1, "2019-07-01", 999.0),
        touch(2, "2019-01-01", NAN), touch(None, "2019-01-01", 5.0)])

    def debt(day, before, after):
        return {"participant_id": 1, "subject_id": 7, "most_recent_meeting_date": ts(day), "debt_baseline_amount": before,
                "debt_active_amount": after}

    sheet = table(spark, "outcome_sheet", [debt("2019-01-01", 900.0, 800.0), debt("2019-02-01", 1000.0, 400.0), debt("2019-03-01", 1.0, None)])
    banked = table(spark, "cash_value_sheet", [{"subject_id": 7, "banking_outcome_date": ts("2018-01-01")}, {"subject_id": 8}])
    assert rows(pg.participant_financial_change(points, sheet, banked, AS_OF)) == [
        (1, 100.0, 200.0, 100.0, -600.0, True), (2, None, None, None, None, False)]


def test_rosters_and_caseloads_hold_real_customers(spark):
    def customer(key, coach="K0", fake=False, outcome=None, baseline=None, change=None):
        return {"id": key, "name": f"N{key}", "primary_coach_c": coach, "fake_customer_c": fake, "credit_outcome_c": outcome,
                "credit_score_baseline_meeting_date_c": baseline, "credit_score_change_c": change}

    people = table(spark, "crm_customers", [
        customer("2", outcome=True, baseline=YEAR_START, change=10.0), customer("1", outcome=True), customer("3", outcome=False),
        customer("4", fake=True, outcome=True, change=90.0), customer("5", fake=None, outcome=True), customer("6", "K9", outcome=True),
        customer("7", "X", outcome=True), customer("8", None, outcome=True)])
    staff = coaches(spark, ROSTER_ROWS)
    assert rows(rs.credit_outcome_roster(people, staff, "K0"), "row_number", "name", "primary_coach") == [
        (0, "N1", "Coach A"), (1, "N2", "Coach A")]
    assert rows(rs.credit_outcome_roster_all_coaches(people, staff), "id", "primary_coach") == [
        ("1", "Coach A"), ("2", "Coach A"), ("6", "Coach Z")]
    assert rows(rs.credit_baseline_roster_all_coaches(people, staff), "id", "primary_coach", "baselined") == [
        ("1", "Coach A", False), ("2", "Coach A", True), ("3", "Coach A", False), ("6", "Coach Z", False)]
    assert rows(rs.caseload_by_primary_coach(people, staff)) == [
        ("K0", "Coach A", 3, 2, 1, 2, 10.0), *[(f"K{i}", f"Coach {c}", 0, 0, 0, 0, None) for i, c in ((1, "B"), (2, "C"), (3, "C"))],
        ("K9", "Coach Z", 1, 0, 0, 1, None)]


def test_monthly_scorecard_flags_customers_by_their_whole_history(spark):
    clean = cleaned(spark, [
        ("x", "Coach A", "2019-01-31 23:59:59", ("debt",), None), ("x", "Coach A", "2019-02-01", ("assets",), None),
        ("y", "Coach A", "2019-02-02", ("debt",), None), ("y", "Coach A", None, (), None)])
    found = mt.coach_scorecard_by_month(clean)
    assert rows(found, "month", "debt", "assets", "total_outcomes", "achieving_mission", "total_customers", "total_meetings") == [
        (dt.date(2019, 1, 1), 1, 0, 1, 1, 1, 1), (dt.date(2019, 2, 1), 1, 1, 2, 1, 2, 2)]


def test_pacing_of_this_year_only(spark):
    clean = cleaned(spark, [("x", "Coach A", day, ("debt",), None) for day in (
        "2018-12-31 23:59:59", "2019-01-01", "2019-06-21 23:59:59", "2019-06-22")])
    [row] = rows(mt.target_pacing_year_to_date(clean, AS_OF, YEAR_START, 10, 4))
    share = 171 / 365
    assert row[1:] == pytest.approx((2, 2 / (10 * share), 2 / (10 * share) - 1, 2, 2 / (4 * share), 2 / (4 * share) - 1))


def test_goal_records_of_a_meeting_add_up(spark):
    clean = cleaned(spark, [("x", "Coach A", "2019-01-01", (), None)] * 4)
    goals = table(spark, "goals", [{"meeting_c": m, "goal_outcomes_c": n} for m, n in [
        ("M00000", 0.5), ("M00000", 0.5), ("M00000", NAN), ("M00001", NAN), ("M00002", 0.5), ("other", 2.0), (None, 2.0)]])
    assert rows(mt.with_goal_outcomes(clean, goals), "id", "goals") == [("M00000", 1), ("M00001", 0), ("M00002", 0), ("M00003", 0)]


def test_late_entries_restate_past_reports(spark):
    clean = cleaned(spark, [
        ("x", "Coach A", "2019-06-10", ("debt", "taxes"), "2019-06-22"), ("x", "Coach A", "2019-06-07 12:00:00", ("debt",), None)])
    assert rows(pg.biweekly_report_restatement(clean, AS_OF)) == [
        ("Coach A", dt.date(2019, 6, 21), 1, 2, 1, 3), ("Coach A", dt.date(2019, 6, 7), 1, 1, 1, 1)]


def test_people_reaching_outcomes_across_systems(spark):
    clean = cleaned(spark, [
        ("x", "Coach A", "2019-01-01", ("debt",), None), ("x", "Coach A", "2019-02-01", ("debt",), None), ("y", "Coach A", "2019-06-22", ("debt",), None)])

    def subject(key, coach="A, Coach", **dates):
        return {"subject_id": key, "coach_met_with": coach} | {k: ts(day) for k, day in dates.items()}

    sheet = table(spark, "outcome_sheet", [
        subject(1, debt_outcome_date="2019-01-01"), subject(1, debt_outcome_date="2019-01-01"), subject(2, debt_outcome_date="2018-12-31"),
        subject(3, saved_twice_date="2019-05-01"), subject(None, debt_outcome_date="2019-01-01"), subject(4, "A, Coach ", debt_outcome_date="2019-01-01")])
    banked = table(spark, "cash_value_sheet", [{"subject_id": k, "banking_outcome_date": ts(day)} for k, day in (
        (3, "2019-03-01"), (2, "2018-03-01"))])
    found = pg.coach_outcomes_across_systems(clean, coaches(spark, ROSTER_ROWS), sheet, banked, YEAR_START, AS_OF)
    assert rows(found.where("people > 0")) == [
        ("Coach A", "assets", 0, 1, 1), ("Coach A", "banking", 0, 1, 1), ("Coach A", "debt", 1, 1, 2)]
    assert found.count() == 18


def test_outcomes_of_one_year_and_totals_per_coach(spark):
    def subject(key, coach, day, **dates):
        return {"subject_id": key, "coach_met_with": coach, "most_recent_meeting_date": ts(day)} | {k: ts(d) for k, d in dates.items()}

    sheet = table(spark, "outcome_sheet", [
        subject(1, "A", "2019-12-31 23:59:59", debt_outcome_date="2015-01-01"), subject(2, "A", "2020-01-01"),
        subject(3, "A", "2018-12-31"), subject(4, None, "2019-01-01", autodeduction_date="2019-01-01")])
    banked = table(spark, "cash_value_sheet", [
        {"subject_id": 1, "date_taken": ts(day), "banking_outcome_date": ts("2019-02-01")} for day in ("2019-02-01", "2019-03-01", "2020-01-01")])
    merged = oc.all_outcomes(sheet, banked, YEAR_START, dt.date(2020, 1, 1))
    assert rows(merged, "subject_id") == [(1,), (1,), (4,)]
    totals = oc.outcome_totals_by_coach(oc.outcome_flags(merged))
    assert rows(totals, "coach_met_with", "rows", "debt_outcomes", "banking_outcomes", "asset_outcomes") == [
        ("A", 2, 2, 2, 0), (None, 1, 0, 0, 1)]


def test_stored_roll_ups_beside_the_meetings_on_record(spark):
    people = table(spark, "crm_customers", [{"id": "a", "total_meetings_c": 3}, {"id": "b"}])
    held = table(spark, "crm_meetings", [{"id": str(i), "customer_c": who, "status_c": status} for i, (who, status) in enumerate(
        [("a", "Attended"), ("a", "No-show"), (None, "Attended"), ("c", "Attended")])])
    assert rows(qa.meeting_rollup_reconciliation(people, held)) == [("a", None, 3, 2, 1, 2), ("b", None, None, 0, 0, None)]


def test_picklist_values_that_miss_by_case_or_spaces(spark):
    held = table(spark, "crm_meetings", [{"id": str(i), "status_c": status, "type_c": kind} for i, (status, kind) in enumerate(
        [("attended ", "Taxes"), ("attended ", "TAXES"), ("Attended", "Attended"), ("Attended!", None)])])
    assert rows(qa.noncanonical_picklist_values(held, table(spark, "touchpoints", []))) == [
        ("crm_meetings.status_c", "attended ", "Attended", 2), ("crm_meetings.type_c", "TAXES", "Taxes", 1)]


def test_meetings_of_coaches_off_the_roster(spark):
    held = table(spark, "crm_meetings", [{"id": str(i), "coach_met_with_c": c} for i, c in enumerate(["K0", "K9", "K9", "X", None])])
    assert rows(qa.unrostered_coach_meetings(held, coaches(spark, ROSTER_ROWS))) == [("K9", 2, True), ("X", 1, False), (None, 1, False)]
