"""Data-quality reports on small tables whose results are worked out by hand."""

import datetime as dt

from coachlens.plans import outcomes, quality
from tests.builders import ROSTER_ROWS, coaches, table, ts


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_orphan_meetings_have_no_known_customer(spark):
    customers = table(spark, "crm_customers", [{"id": "C1"}])
    meetings = table(spark, "crm_meetings", [
        {"id": "M1", "customer_c": "C1"}, {"id": "M2", "customer_c": "c1"}, {"id": "M3"}])
    assert rows(quality.orphan_meetings(meetings, customers), "id", "reason") == [
        ("M2", "unknown_customer"), ("M3", "null_customer")]


def test_repeated_touchpoints_count_nulls_as_equal(spark):
    points = table(spark, "touchpoints", [
        {"participant_id": 1}, {"participant_id": 1}, {"participant_id": 1, "coach": "A"}, {}, {}, {}])
    assert rows(quality.touchpoint_duplicate_rows(points), "participant_id", "copies") == [(1, 2), (None, 3)]


def test_late_meetings_are_entered_strictly_after_the_limit(spark):
    held = ts("2019-01-01 12:00:00")
    meetings = table(spark, "crm_meetings", [
        {"id": "limit", "date_time_c": held, "createddate": held + dt.timedelta(days=14)},
        {"id": "late", "date_time_c": held, "createddate": held + dt.timedelta(days=14, microseconds=1)},
        {"id": "early", "date_time_c": held, "createddate": held - dt.timedelta(days=20)},
        {"id": "undated", "createddate": held}, {"id": "unentered", "date_time_c": held}])
    assert rows(quality.late_logged_meetings(meetings), "id") == [("late",)]


def test_meeting_mix_keeps_stored_spellings_and_unknown_coaches(spark):
    meetings = table(spark, "crm_meetings", [
        {"coach_met_with_c": "K0", "status_c": "Attended"}, {"coach_met_with_c": "K0", "status_c": "Attended"},
        {"coach_met_with_c": "K0", "status_c": "attended "}, {"coach_met_with_c": "X"}, {}])
    mix = quality.meeting_mix_by_coach(meetings, coaches(spark, ROSTER_ROWS))
    assert rows(mix, "coach", "status_c", "meetings") == [
        ("Coach A", "Attended", 2), ("Coach A", "attended ", 1), (None, None, 1), (None, None, 1)]


def test_no_show_rate_ends_with_the_run_date_and_counts_real_customers(spark):
    def meeting(coach, status, when, customer="real"):
        return {"coach_met_with_c": coach, "status_c": status, "date_time_c": ts(when), "customer_c": customer}

    customers = table(spark, "crm_customers", [
        {"id": "real", "fake_customer_c": False}, {"id": "fake", "fake_customer_c": True}, {"id": "unsure"}])
    day = "2019-01-01 09:00:00"
    meetings = table(spark, "crm_meetings", [
        meeting("K0", "Attended", "2019-01-02 23:59:59"), meeting("K0", "No-show", day),
        meeting("K0", "No-show", "2019-01-03 00:00:00"), meeting("K1", "Cancelled", day),
        meeting("K2", "No-show", day), meeting("K3", "Attended", day),
        *[meeting("K0", "Attended", day, who) for who in ("fake", "unsure", "unknown", None)]])
    rates = quality.no_show_rate_by_coach(meetings, customers, coaches(spark, ROSTER_ROWS), dt.date(2019, 1, 2))
    assert rows(rates, *rates.columns) == [
        ("Coach A", 1, 1, 0.5), ("Coach B", 0, 0, None), ("Coach C", 1, 1, 0.5)]
    others = meetings.where("customer_c is null or customer_c <> 'real'")
    assert quality.no_show_rate_by_coach(others, customers, coaches(spark, ROSTER_ROWS), dt.date(2019, 1, 2)).count() == 0


def test_credit_changes_that_disagree_with_the_scores(spark):
    def customer(key, before, after, change):
        return {"id": key, "credit_baseline_amount_c": before, "credit_active_meeting_amount_c": after,
                "credit_score_change_c": change}

    customers = table(spark, "crm_customers", [
        customer("right", 600.0, 650.0, 50.0), customer("wrong", 600.0, 650.0, -50.0),
        customer("no score", None, 650.0, 50.0), customer("no change", 600.0, 650.0, None)])
    assert rows(quality.credit_change_mismatches(customers), "id", "computed_change", "difference") == [
        ("wrong", 50.0, -100.0)]


def test_repeated_subjects_count_exact_copies_apart(spark):
    sheet = table(spark, "outcome_sheet", [
        {"subject_id": 1}, {"subject_id": 1}, {"subject_id": 1, "customer_name": "A"}, {"subject_id": 2}, {}, {}])
    repeated = outcomes.duplicate_subject_keys(sheet)
    assert rows(repeated, "subject_id", "rows", "distinct_rows") == [(1, 3, 2)]
