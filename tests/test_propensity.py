"""The credit-outcome propensity model predicts outcomes of a later year and never looks ahead."""

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from coachlens.plans import propensity
from coachlens.sources import load_table
from tests.builders import table, ts
from tests.conftest import data_root

AS_OF = dt.date(2019, 6, 21)


def test_predicts_the_following_year(spark):
    """Fitted on outcomes up to June 2018, the model ranks those of the next year better than chance (0.5)."""
    folder = os.path.join(data_root(), "sf0.1")
    tables = [load_table(spark, folder, name) for name in ("crm_customers", "crm_meetings")]
    model = propensity.fit_propensity(propensity.customer_features(*tables, dt.date(2017, 6, 21)).cache())
    later = model.transform(propensity.customer_features(*tables, dt.date(2018, 6, 21)).where("label is not null"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(later)
    assert auc > 0.6


def test_features_hold_only_what_was_known(spark):
    day, later = dt.date(2018, 6, 21), dt.date(2018, 6, 22)

    def customer(key, outcome, on, baseline=day, fake=False):
        return {"id": key, "fake_customer_c": fake, "credit_outcome_c": outcome, "credit_outcome_meeting_date_c": on,
                "credit_score_baseline_meeting_date_c": baseline, "credit_baseline_amount_c": 600.0}

    customers = table(spark, "crm_customers", [
        customer("soon", True, later), customer("late", True, dt.date(2019, 6, 22)), customer("done", True, day),
        customer("not", False, None), customer("unsure", None, None), customer("unmet", True, later, later),
        customer("fake", True, later, fake=True)])
    meetings = table(spark, "crm_meetings", [
        {"id": f"M{i}", "customer_c": "soon", "date_time_c": ts(held), "createddate": ts(entered), "debt_outcomes_c": 1.0}
        for i, (held, entered) in enumerate([("2018-06-21 23:59:59", "2018-06-21"), ("2018-06-22", "2018-06-01"),
                                             ("2018-06-01", "2018-06-22")])])
    rows = {r.id: r for r in propensity.customer_features(customers, meetings, day).collect()}
    assert {k: r.label for k, r in rows.items()} == {
        "soon": 1.0, "late": 0.0, "done": None, "not": 0.0, "unsure": None, "unmet": None}
    assert [k for k, r in rows.items() if r.reached] == ["done"]
    assert (rows["soon"].meetings, rows["soon"].debt_outcomes, rows["unmet"].baseline_amount) == (1.0, 1.0, 0.0)


def test_scores_every_real_customer(spark):
    folder = os.path.join(data_root(), "odd")
    customers = load_table(spark, folder, "crm_customers")
    out = propensity.credit_outcome_propensity(customers, load_table(spark, folder, "crm_meetings"), AS_OF)
    real = customers.where(F.col("fake_customer_c") == F.lit(False)).count()
    rows = out.collect()
    assert len(rows) == real
    assert all(0.0 <= r.propensity <= 1.0 for r in rows)
    assert {r.propensity == 1.0 for r in rows if r.credit_outcome} == {True}
