"""Planning figures on small tables whose results are worked out by hand."""

import datetime as dt
import os

import numpy as np
import pytest

from coachlens import jobs
from coachlens.plans import analysis
from tests.builders import ROSTER_ROWS, cleaned, coaches, table, ts
from tests.conftest import data_root

AS_OF = dt.date(2019, 6, 21)


def test_months_to_mission_follow_each_customer_as_long_as_possible(spark):
    rows = cleaned(spark, [
        ("at once", "A", "2019-01-31", ("debt", "taxes"), None),
        ("later", "A", "2019-01-31", ("debt",), None), ("later", "A", "2019-03-01", ("assets",), None),
        ("new", "A", "2019-05-01", (), None),
        ("never", "A", "2019-02-01", ("debt",), None), ("never", "A", "2019-06-22", ("taxes",), None),
        ("undated", "A", None, ("debt", "taxes"), None)])
    found = {r.month: tuple(r)[1:] for r in analysis.months_to_mission(rows, AS_OF).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4]
    assert [found[m][:2] for m in range(5)] == [(4, 1), (3, 0), (2, 1), (1, 0), (1, 0)]
    assert [found[m][2] for m in range(5)] == pytest.approx([0.25, 0.25, 0.625, 0.625, 0.625])
    assert analysis.months_to_mission(rows.limit(0), AS_OF).count() == 0


def test_credit_gain_is_the_least_squares_slope(spark):
    """Counts only attended meetings from the baseline to the run date; too few or too like customers give no slope."""
    people, held, points = [], [], []

    def customer(key, coach, start, end, count, **other):
        people.append({"id": key, "fake_customer_c": False, "primary_coach_c": coach, "credit_baseline_amount_c": start,
                       "credit_score_baseline_meeting_date_c": dt.date(2019, 1, 10), "credit_active_meeting_amount_c": end} | other)
        held.extend({"id": f"{key}-{i}", "customer_c": key, "status_c": "Attended", "date_time_c": ts("2019-01-10")}
                    for i in range(count))

    for i, (start, gain, count) in enumerate([(500., 10., 1), (550., 45., 4), (610., 20., 2), (700., 5., 3), (640., 60., 6)]):
        customer(f"C{i}", ("K2", "K3")[i % 2], start, start + gain, count)
        points.append((1., count, start, gain))
    for i in range(3):
        customer(f"few{i}", "K0", 500. + i, 510., i * i)
    for i in range(5):
        customer(f"like{i}", "K1", 500. + i * i, 520., 2)
    odd = {"fake": {"fake_customer_c": True}, "unsure": {"fake_customer_c": None}, "nan": {"credit_baseline_amount_c": float("nan")},
           "none": {"credit_active_meeting_amount_c": None}, "walk-in": {"name": analysis.WALK_INS},
           "future": {"credit_score_baseline_meeting_date_c": dt.date(2019, 6, 22)}}
    for key, other in odd.items():
        customer(key, "K2", 500., 800., 1, **other)
    held += [{"id": f"x{i}", "customer_c": "C0", "status_c": status, "date_time_c": ts(day)} for i, (status, day) in enumerate(
        [("No-show", "2019-02-01"), ("Attended", "2019-01-09 23:59:59"), ("Attended", "2019-06-22")])]
    found = {r.coach: r for r in analysis.credit_gain_per_meeting(
        table(spark, "crm_customers", people), table(spark, "crm_meetings", held), coaches(spark, ROSTER_ROWS), AS_OF).collect()}

    design, gain = np.array(points)[:, :3], np.array(points)[:, 3]
    fit, rest = np.linalg.lstsq(design, gain)[:2]
    error = np.sqrt(rest[0] / 2 * np.linalg.inv(design.T @ design)[1, 1])
    assert tuple(found["Coach C"])[1:] == pytest.approx((5, 28.0, fit[1], error))
    assert tuple(found["Coach A"])[1:] == pytest.approx((3, 9.0, None, None))
    assert found["Coach B"].customers == 5 and found["Coach B"].points_per_meeting is None and len(found) == 3


def test_people_with_equal_names_may_be_one(spark):
    """Names match whatever their case, spacing and accent encoding; a participant goes by the latest name."""
    customers = table(spark, "crm_customers", [
        {"id": "C1", "name": "  JOSÉ  Ruiz "}, {"id": "C2", "name": "José Ruiz"}, {"id": "C3", "name": "Ann Lee"},
        {"id": "C4", "name": None}, {"id": "C5", "name": " "}, {"id": "C6", "name": "Bo"}])
    meetings = cleaned(spark, [(f"C{i}", "Coach A", "2019-02-01", (), None) for i in (1, 1, 2, 3, 4, 5)]
                     + [("C6", "Coach A", "2018-12-31", (), None)])

    def touch(who, name, day="2019-03-01", coach="A, Coach"):
        return {"participant_id": who, "name": name, "meeting_date": ts(day), "coach": coach}

    points = table(spark, "touchpoints", [
        touch(1, "josé ruiz"), touch(2, "Jose Ruiz"), touch(3, "Ann Lee"), touch(3, "Ann Day", "2019-03-02"),
        touch(3, " ", "2019-03-03"), touch(4, None), touch(5, "Bo"), touch(None, "Ann Lee"), touch(6, "Ann Lee", "2019-06-22"),
        touch(7, "ann  lee"), touch(7, "zoe"), touch(8, "Ann Lee", coach="A,  Coach")])
    found = analysis.unduplicated_people_by_coach(
        meetings, customers, coaches(spark, ROSTER_ROWS), points, dt.date(2019, 1, 1), AS_OF)
    assert {tuple(r) for r in found.collect()} == {
        ("Coach A", 5, 6, 2, 9, 11), ("Coach B", 0, 0, 0, 0, 0), ("Coach C", 0, 0, 0, 0, 0)}


def test_steady_coach_is_forecast_to_go_on(spark):
    """Two meetings a day, one of them with an outcome, and half of all meetings entered ten days late."""
    first, rows = dt.date(2017, 1, 1), []
    for i in range((AS_OF - first).days + 1):
        day = first + dt.timedelta(days=i)
        rows += [("C", "steady", str(day), ("debt",), None), ("C", "steady", str(day), (), str(day + dt.timedelta(days=10)))]
    rows += [("C", "gone", "2017-02-01", ("debt",), None), ("C", "future", "2019-06-22", (), "2019-06-01")]
    found = {(str(r.as_of), r.coach): r for r in analysis.year_end_forecast_by_coach(cleaned(spark, rows), AS_OF, 700, 400).collect()}
    assert sorted(found) == [(f"{year}-06-21", coach) for year in (2018, 2019) for coach in ("gone", "steady")]
    for year in ("2018", "2019"):
        steady = found[f"{year}-06-21", "steady"]
        assert (steady.meetings_so_far, steady.outcomes_so_far) == (2 * 172 - 10, 172)
        assert steady.meetings_forecast == pytest.approx(730, rel=0.01) and steady.meetings_on_target
        assert steady.outcomes_forecast == pytest.approx(365, rel=0.01) and not steady.outcomes_on_target
        assert tuple(found[f"{year}-06-21", "gone"])[2:6] == (0, 0, 0, 0)


def test_last_years_forecast_comes_close(spark):
    """Summed over coaches, the forecast of June 2018 misses the year's figures by less than a tenth."""
    folder = os.path.join(data_root(), "sf0.1")
    forecast = jobs.year_end_forecast_by_coach(spark, folder).where("as_of = '2018-06-21'").toPandas().set_index("coach")
    actual = jobs.clean_meetings(spark, folder).where("year(date_time_c) = 2018").groupBy("coach").agg({"*": "count"}).toPandas()
    actual = actual.set_index("coach").iloc[:, 0]
    assert (forecast.meetings_forecast - actual).abs().sum() < 0.1 * actual.sum()
