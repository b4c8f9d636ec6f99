"""Customer reports on small tables whose results are worked out by hand."""

import datetime as dt

from coachlens.plans import customers as reports
from tests.builders import ROSTER_ROWS, coaches, table, ts


def customer(key, coach="K0", fake=False):
    return {"id": key, "primary_coach_c": coach, "fake_customer_c": fake}


def test_inactive_customers_by_last_attended_meeting(spark):
    def meeting(who, when, status="Attended"):
        return {"customer_c": who, "date_time_c": ts(when), "status_c": status}

    people = table(spark, "crm_customers", [
        customer("old"), customer("limit"), customer("missed"), customer("later"), customer("never"),
        customer("fake", fake=True), customer("unsure", fake=None), customer("other", coach="K9")])
    old = "2019-03-22 23:59:59"
    meetings = table(spark, "crm_meetings", [
        *[meeting(who, old) for who in ("old", "limit", "missed", "later", "fake", "unsure", "other")],
        meeting("limit", "2019-03-23 00:00:00"),
        meeting("missed", "2019-06-01 09:00:00", "No-show"),
        meeting("later", "2019-06-22 00:00:00")])
    found = reports.inactive_customers(meetings, people, coaches(spark, ROSTER_ROWS), dt.date(2019, 6, 21))
    assert sorted(r.id for r in found.collect()) == ["later", "missed", "old"]


def test_customers_without_eligible_meetings(spark):
    people = table(spark, "crm_customers", [
        customer("seen"), customer("unseen"), customer("fake", fake=True), customer("other", coach="K9"),
        customer("uncoached", coach=None)])
    clean = spark.createDataFrame([("seen",), (None,)], "customer_c string")
    found = reports.customers_without_eligible_meetings(people, coaches(spark, ROSTER_ROWS), clean)
    assert [(r.id, r.primary_coach) for r in found.collect()] == [("unseen", "Coach A")]


def test_shared_customers_have_two_coach_names(spark):
    clean = spark.createDataFrame(
        [("one", "Coach C"), ("one", "Coach C"), ("two", "Coach A"), ("two", "Coach C"), ("two", "Coach C")],
        "customer_c string, coach string")
    found = reports.customers_shared_across_coaches(clean)
    assert [(r.customer_c, r.coaches, r.meetings) for r in found.collect()] == [("two", 2, 3)]
