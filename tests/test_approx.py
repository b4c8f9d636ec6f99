"""Approximate figures stay within their stated error of the exact ones."""

import os

import pytest

from coachlens import jobs
from tests.conftest import data_root


def _rank_fraction_ok(values, picked, q, tol=0.01):
    n = len(values)
    below = sum(v < picked for v in values)
    at_or_below = sum(v <= picked for v in values)
    return below / n - tol <= q <= at_or_below / n + tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_customers_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {r.coach: r.total_customers for r in jobs.coach_scorecard(spark, path).collect()}
    approx = {r.coach: r.approx_customers for r in jobs.approx_customers_by_coach(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for coach, n in exact.items():
        assert abs(approx[coach] - n) <= max(1, round(0.05 * n))


def test_pull_age_quantiles(spark):
    path = os.path.join(data_root(), "sf0.01")
    values = [r.days_since_last_pull for r in jobs.last_pull_per_participant(spark, path).collect()]
    rows = {r.q: r for r in jobs.approx_pull_age_quantiles(spark, path).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99]
    for q, r in rows.items():
        assert r.participants == len(values)
        assert _rank_fraction_ok(values, r.days, q)


def test_credit_change_quantiles(spark):
    path = os.path.join(data_root(), "sf0.01")
    roster = {r.coach_id: r.full_name for r in
              spark.read.parquet(os.path.join(path, "coaches.parquet")).where("active").collect()}
    customers = spark.read.parquet(os.path.join(path, "crm_customers.parquet")).where(
        "fake_customer_c = false AND credit_score_change_c IS NOT NULL").collect()
    by_coach = {}
    for c in customers:
        if c.primary_coach_c in roster:
            by_coach.setdefault(roster[c.primary_coach_c], []).append(c.credit_score_change_c)
    rows = {r.coach: r for r in jobs.approx_credit_change_quantiles(spark, path).collect()}
    assert rows.keys() == by_coach.keys()
    for coach, values in by_coach.items():
        assert rows[coach].customers == len(values)
        assert _rank_fraction_ok(values, rows[coach].median_change, 0.5)
        assert _rank_fraction_ok(values, rows[coach].p90_change, 0.9)
