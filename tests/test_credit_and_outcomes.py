"""Hand-worked credit-pull and outcome-merge cases."""

import datetime as dt

import pytest

from coachlens.plans import credit_pulls as cp
from coachlens.plans import outcomes as oc
from tests.builders import ROSTER_ROWS, coaches, table, ts

OBTAINED, THIN = cp.PULLED_STATUSES


def _touch(pid, coach, status, when):
    return {"participant_id": pid, "name": f"P{pid}", "coach": coach, "monthly_wages": 1.0,
            "monthly_nonearned_income": 0.0, "meeting_date": ts(when), "credit_status": status}


TOUCHPOINTS = [
    _touch(1, "A, Coach", OBTAINED, "2018-01-01 00:00:00"),
    _touch(1, "A, Coach", THIN, "2018-03-13 12:00:00"),
    _touch(1, "Z, Coach", OBTAINED, "2018-03-14 00:00:00"),
    _touch(2, "A, Coach", None, "2018-03-01 00:00:00"),
    _touch(3, "C , Coach", OBTAINED, "2018-03-15 06:00:00"),
    _touch(None, "B, Coach", OBTAINED, "2018-02-01 00:00:00"),
    _touch(4, "B, Coach", OBTAINED.lower(), "2018-02-01 00:00:00"),
    _touch(4, "C, Coach", THIN + " ", "2018-02-01 00:00:00"),
]


@pytest.fixture()
def pulls_input(spark):
    return table(spark, "touchpoints", TOUCHPOINTS), coaches(spark, ROSTER_ROWS)


def test_credit_pull_recency(pulls_input):
    rows = cp.credit_pull_recency(*pulls_input, dt.date(2018, 3, 15)).collect()
    got = sorted((r.participant_id or 0, str(r.pull_date), r.days_since_last_pull) for r in rows)
    assert got == [
        (0, "2018-02-01 00:00:00", None),
        (1, "2018-01-01 00:00:00", 1.5),
        (1, "2018-03-13 12:00:00", 1.5),
        (3, "2018-03-15 06:00:00", -0.25),
    ]


def test_mask_then_drop_equals_semi_join(pulls_input):
    from coachlens.operators import drop_empty_rows, mask_rows
    touchpoints, staff = pulls_input
    names = [r.export_name for r in staff.where("active").collect()]
    masked = drop_empty_rows(mask_rows(touchpoints, touchpoints.coach.isin(names)))
    semi = cp.active_coach_touchpoints(touchpoints, staff)
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(map(tuple, semi.collect()), key=str)


def test_last_pull_and_staleness(pulls_input):
    last = {r.participant_id: (r.pulls, r.days_since_last_pull)
            for r in cp.last_pull_per_participant(*pulls_input, dt.date(2018, 3, 15)).collect()}
    assert last == {1: (2, 1.5), 3: (1, -0.25)}
    stale = cp.stale_credit_pulls(*pulls_input, dt.date(2018, 9, 14)).collect()
    assert [r.participant_id for r in stale] == [1]
    never = {r.participant_id: r.touchpoints for r in cp.participants_never_pulled(*pulls_input).collect()}
    assert never == {2: 1, 4: 2}


def _outcome(subject, when, **dates):
    row = {"subject_id": subject, "customer_name": f"S{subject}", "coach_met_with": "A, Coach",
           "most_recent_meeting_date": ts(when), "attributed_staff_name": "x", "total_meetings": 1}
    row.update({k: ts(v) for k, v in dates.items()})
    return row


def _cash(subject, when):
    return {"subject_id": subject, "subject_name": f"S{subject}", "date_taken": ts(when),
            "banking_binary": 1, "banking_outcome_min_date": ts(when), "banking_outcome_date": ts(when)}


@pytest.fixture()
def exports(spark):
    outcomes = table(spark, "outcome_sheet", [
        _outcome(1, "2018-02-01 00:00:00", credit_outcome_date="2016-05-01 00:00:00"),
        _outcome(2, "2019-01-05 00:00:00", saved_twice_date="2019-01-05 00:00:00"),
        _outcome(3, "2017-06-01 00:00:00", debt_outcome_date="2017-06-01 00:00:00"),
        _outcome(None, "2018-04-01 00:00:00"),
    ])
    cash = table(spark, "cash_value_sheet", [
        _cash(1, "2018-03-01 00:00:00"), _cash(1, "2018-04-01 00:00:00"),
        _cash(3, "2018-05-01 00:00:00"), _cash(None, "2018-06-01 00:00:00"),
    ])
    return outcomes, cash


def test_outcome_merge_and_flags(exports):
    merged = oc.all_outcomes(*exports, dt.date(2018, 1, 1))
    flags = oc.outcome_flags(merged).collect()
    got = sorted((r.subject_id or 0, r.customer_name, r.asset_outcome, r.credit_outcome,
                  r.debt_outcome, r.banking_outcome) for r in flags)
    assert got == [
        (0, "SNone", False, False, False, True),
        (1, "S1", False, True, False, True),
        (1, "S1", False, True, False, True),
        (2, "S2", True, False, False, False),
        (3, None, False, False, False, True),
    ]


def test_sql_null_semantics_keep_null_keys_apart(exports):
    merged = oc.all_outcomes(*exports, dt.date(2018, 1, 1), match_nulls=False)
    nulls = [r for r in merged.collect() if r.subject_id is None]
    assert len(nulls) == 2
    assert sorted(r.customer_name is None for r in nulls) == [False, True]


def test_null_keys_multiply(spark, exports):
    outcomes, cash = exports
    more = cash.unionByName(cash.where("subject_id IS NULL"))
    merged = oc.all_outcomes(outcomes.unionByName(outcomes.where("subject_id IS NULL")), more,
                             dt.date(2018, 1, 1))
    assert merged.where("subject_id IS NULL").count() == 4


def test_null_key_rows_without_partner(spark, exports):
    outcomes, cash = exports
    merged = oc.all_outcomes(outcomes, cash.where("subject_id IS NOT NULL"), dt.date(2018, 1, 1))
    nulls = merged.where("subject_id IS NULL").collect()
    assert len(nulls) == 1 and nulls[0].banking_outcome_date is None
    merged = oc.all_outcomes(outcomes.where("subject_id IS NOT NULL"), cash, dt.date(2018, 1, 1))
    nulls = merged.where("subject_id IS NULL").collect()
    assert len(nulls) == 1 and nulls[0].customer_name is None
