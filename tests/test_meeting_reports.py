"""Hand-worked meeting cases: eligibility, roster, flags, scorecards, pacing."""

import datetime as dt

import pytest

from coachlens.plans import customers as cu
from coachlens.plans import meetings as mt
from tests.builders import ROSTER_ROWS, coaches, table, ts

AS_OF = dt.date(2018, 3, 15)
YEAR_START = dt.date(2018, 1, 1)


def _meeting(i, when, customer, coach, status, kind, debt, credit, banking, assets, taxes):
    return {"id": str(i), "date_time_c": ts(when) if when else None, "customer_c": customer,
            "coach_met_with_c": coach, "status_c": status, "type_c": kind,
            "debt_outcomes_c": debt, "credit_outcome_c": credit, "banking_outcome_c": banking,
            "assets_outcome_c": assets, "taxes_outcomes_c": taxes,
            "createddate": ts(when) if when else ts("2018-01-01 00:00:00")}


MEETINGS = [
    _meeting(1, "2018-01-10 10:00:00", "1", "K0", "Attended", "In-person", 1.0, False, False, False, 0.0),
    _meeting(2, "2018-03-01 00:00:00", "1", "K1", "Attended", "Phone Call", 0.0, False, True, False, 0.0),
    _meeting(3, "2018-03-20 09:00:00", "1", "K1", "No-show", "Workshop", None, None, False, False, None),
    _meeting(4, "2018-02-01 10:00:00", "2", "K2", "Attended", "In-person", 2.0, False, False, False, 0.0),
    _meeting(5, "2018-02-28 23:59:59", "2", "K3", "Attended", "Taxes", 1.0, False, False, False, 1.0),
    _meeting(6, "2018-03-05 10:00:00", "3", "K0", "Attended", "Inquiry", 0.0, True, False, True, 0.0),
    _meeting(7, "2018-03-06 10:00:00", "3", "K0", "Attended", "Light-touch", 1.0, False, False, False, 0.0),
    _meeting(8, "2018-03-07 10:00:00", "4", "K0", "No-show", "In-person", 1.0, False, False, False, 0.0),
    _meeting(9, "2018-03-08 10:00:00", "4", "K5", "Attended", "In-person", 1.0, False, True, False, 0.0),
    _meeting(10, "2018-03-09 10:00:00", "99", "K0", "Attended", "In-person", 1.0, False, False, False, 0.0),
]
CUSTOMERS = [
    {"id": "1", "name": "One", "fake_customer_c": False},
    {"id": "2", "name": "Two", "fake_customer_c": False},
    {"id": "3", "name": "Three", "fake_customer_c": True},
    {"id": "4", "name": "Four", "fake_customer_c": False},
]


@pytest.fixture()
def inputs(spark):
    return (table(spark, "crm_meetings", MEETINGS), table(spark, "crm_customers", CUSTOMERS),
            coaches(spark, ROSTER_ROWS))


def _by_coach(df):
    return {r["coach"]: r.asDict() for r in df.collect()}


def test_established_cleaning_keeps_no_shows_and_fake_customers(inputs):
    clean = mt.clean_meetings(*inputs)
    assert sorted(int(r.id) for r in clean.collect()) == [1, 2, 3, 4, 5, 6]
    rows = {r.id: r for r in clean.collect()}
    assert rows["4"].debt == 1 and rows["3"].debt == 0 and rows["3"].credit is None
    assert rows["5"].coach == "Coach C" and rows["5"].taxes == 1 and rows["5"].goals == 0


def test_corrected_cleaning(inputs):
    clean = mt.clean_meetings(*inputs, semantics=mt.CORRECTED)
    assert sorted(int(r.id) for r in clean.collect()) == [1, 2, 4, 5]


def test_established_scorecard(inputs):
    card = _by_coach(mt.coach_scorecard(mt.clean_meetings(*inputs)))
    expect = {
        "Coach A": (1, 1, 0, 1, 0, 0, 3, 2, 2, 2),
        "Coach B": (0, 0, 1, 0, 0, 0, 1, 2, 1, 2),
        "Coach C": (2, 0, 0, 0, 1, 0, 3, 0, 1, 2),
    }
    cols = mt.SCORECARD_COLUMNS[1:]
    assert {k: tuple(v[c] for c in cols) for k, v in card.items()} == expect


def test_trailing_scorecard_has_no_upper_bound(inputs):
    card = _by_coach(mt.trailing_scorecard(mt.clean_meetings(*inputs), AS_OF))
    cols = mt.SCORECARD_COLUMNS[1:]
    assert {k: tuple(v[c] for c in cols) for k, v in card.items()} == {
        "Coach A": (0, 1, 0, 1, 0, 0, 2, 1, 1, 1),
        "Coach B": (0, 0, 1, 0, 0, 0, 1, 2, 1, 2),
    }
    bounded = _by_coach(mt.trailing_scorecard(mt.clean_meetings(*inputs), AS_OF, bounded=True))
    assert bounded["Coach B"]["total_meetings"] == 1


def test_corrected_scorecard_counts_distinct_achievers(inputs):
    clean = mt.clean_meetings(*inputs, semantics=mt.CORRECTED)
    card = _by_coach(mt.coach_scorecard(clean, mt.CORRECTED))
    cols = mt.SCORECARD_COLUMNS[1:]
    assert {k: tuple(v[c] for c in cols) for k, v in card.items()} == {
        "Coach A": (1, 0, 0, 0, 0, 0, 1, 1, 1, 1),
        "Coach B": (0, 0, 1, 0, 0, 0, 1, 1, 1, 1),
        "Coach C": (2, 0, 0, 0, 1, 0, 3, 1, 1, 2),
    }


def test_pacing_against_prorated_targets(inputs):
    pacing = _by_coach(mt.target_pacing(mt.clean_meetings(*inputs), AS_OF, YEAR_START))
    for coach in pacing.values():
        assert coach["meetings_progress"] == pytest.approx(0.015625)
        assert coach["meetings_delta"] == pytest.approx(-0.984375)
    assert pacing["Coach A"]["outcomes_progress"] == pytest.approx(3 / 47)
    assert pacing["Coach B"]["outcomes_delta"] == pytest.approx(1 / 47 - 1)


def test_pacing_on_the_first_day_is_null(inputs):
    pacing = mt.target_pacing(mt.clean_meetings(*inputs), YEAR_START, YEAR_START).collect()
    assert all(r.meetings_progress is None and r.outcomes_delta is None for r in pacing)


def test_master_keeps_row_count_and_flags(inputs):
    clean = mt.clean_meetings(*inputs)
    master = mt.mission_master(clean)
    assert master.count() == clean.count()
    flags = {r.customer_c: r.achieved for r in master.collect()}
    assert flags == {"1": True, "2": False, "3": True}


def test_mission_achieved_date(inputs):
    clean = mt.clean_meetings(*inputs, semantics=mt.CORRECTED)
    got = {r.customer_c: (r.meeting_id, r.coach) for r in cu.mission_achieved_date(clean).collect()}
    assert got == {"1": ("2", "Coach B"), "2": ("5", "Coach C")}


def test_first_meeting_puts_undated_rows_last(spark):
    rows = [
        _meeting(3, None, "1", "K0", "Attended", "In-person", 1.0, False, False, False, 0.0),
        _meeting(2, "2018-02-01 00:00:00", "1", "K0", "Attended", "In-person", 1.0, False, False, False, 0.0),
        _meeting(1, "2018-02-01 00:00:00", "1", "K0", "Attended", "In-person", 1.0, False, False, False, 0.0),
        _meeting(4, None, "2", "K0", "Attended", "In-person", 1.0, False, False, False, 0.0),
    ]
    clean = mt.clean_meetings(table(spark, "crm_meetings", rows),
                              table(spark, "crm_customers", CUSTOMERS), coaches(spark, ROSTER_ROWS))
    got = {r.customer_c: r.id for r in cu.first_meeting_per_customer(clean).collect()}
    assert got == {"1": "1", "2": "4"}


def test_rolling_meetings_fill_empty_days(inputs):
    clean = mt.clean_meetings(*inputs)
    rolling = cu.rolling_meetings(clean, dt.date(2018, 3, 1), dt.date(2018, 3, 15))
    rows = {(r.coach, r.day): (r.meetings, r.customers) for r in rolling.collect()}
    assert len(rows) == 3 * 15
    assert rows[("Coach A", dt.date(2018, 3, 5))] == (1, 1)
    assert rows[("Coach A", dt.date(2018, 3, 1))] == (0, 0)
    assert rows[("Coach C", dt.date(2018, 3, 1))] == (1, 1)
    assert rows[("Coach C", dt.date(2018, 3, 13))] == (1, 1)
    assert rows[("Coach C", dt.date(2018, 3, 14))] == (0, 0)
