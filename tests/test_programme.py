"""The director's overview on small tables whose figures are worked out by hand."""

import datetime as dt

from coachlens.plans import meetings, programme
from tests.builders import ROSTER_ROWS, coaches, table, ts

PULLED = "Pulled credit report and obtained TU FICO 4 score"


def test_coach_overview(spark):
    staff = coaches(spark, ROSTER_ROWS)
    customers = table(spark, "crm_customers", [
        {"id": "C1", "fake_customer_c": False, "primary_coach_c": "K2"},
        {"id": "C2", "fake_customer_c": False, "primary_coach_c": "K3"},
        {"id": "C3", "fake_customer_c": True, "primary_coach_c": "K0"}])

    def meeting(key, coach, status, day, entered, **outcomes):
        return {"id": key, "customer_c": "C1", "coach_met_with_c": coach, "status_c": status, "type_c": "In-person",
                "date_time_c": ts(day), "createddate": ts(entered)} | outcomes

    held = table(spark, "crm_meetings", [
        meeting("M1", "K2", "Attended", "2019-06-20", "2019-06-20", debt_outcomes_c=1.0),
        meeting("M2", "K3", "Attended", "2019-02-01", "2019-03-01"),
        meeting("M3", "K3", "No-show", "2019-02-02", "2019-02-02"),
        meeting("M4", "K9", "Attended", "2019-02-01", "2019-03-01")])
    points = table(spark, "touchpoints", [
        {"participant_id": 1, "coach": "C, Coach", "credit_status": PULLED, "meeting_date": ts("2018-01-05")},
        {"participant_id": 1, "coach": "C , Coach", "credit_status": PULLED, "meeting_date": ts("2018-01-05")},
        {"participant_id": 1, "coach": "B, Coach", "credit_status": PULLED, "meeting_date": ts("2018-01-05")},
        {"participant_id": 1, "coach": "A, Coach", "credit_status": PULLED, "meeting_date": ts("2017-01-05")},
        {"participant_id": 2, "coach": "A, Coach", "credit_status": PULLED, "meeting_date": ts("2019-06-01")}])
    clean = meetings.clean_meetings(held, customers, staff)
    found = programme.coach_overview(clean, held, customers, staff, points, dt.date(2019, 6, 21), dt.date(2019, 1, 1))
    got = {r.coach: tuple(r)[1:] for r in found.collect()}
    assert got["Coach A"] == (0, 0, 0, 0.0, 0.0, None, 0, 0)
    assert got["Coach B"] == (0, 0, 0, 0.0, 0.0, None, 0, 1)
    year = 171 / 365
    expected = (2, 1, 1, 2 / (year * 640), 1 / (year * 235), 1 / 3, 1, 1)
    assert all(abs(a - b) < 1e-9 for a, b in zip(got["Coach C"], expected)) and len(got) == 3
