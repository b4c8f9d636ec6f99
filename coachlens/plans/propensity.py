"""Credit-outcome propensity: how likely each real customer is to reach the
credit outcome within a year, from credit baseline fields and meeting history.

The model learns from what was known a year before the run date and from who
reached the outcome since, so nothing that follows an outcome can predict it.
Features are combinable aggregates (one row per customer), and Spark ML fits
the logistic regression by distributed gradient aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.functions.columns import as_midnight, days_between, threshold_flag
from coachlens.session import checkpoint_dir

FEATURES = (
    "baselined", "baseline_amount", "baseline_meeting_number", "days_since_baseline", "meetings", "attended",
    "no_shows", "in_person", "distinct_coaches", "debt_outcomes", "banking_outcomes",
    "assets_outcomes", "taxes_outcomes", "tenure_days",
)
#: Days within which the outcome is to be reached.
OUTLOOK_DAYS = 365


def customer_features(customers: DataFrame, meetings: DataFrame, as_of: dt.date,
                      outlook_days: int = OUTLOOK_DAYS) -> DataFrame:
    """One row per real customer: id, primary coach, whether the outcome was reached, label and features.

    Features hold only what had happened and been entered by the end of
    ``as_of``.  ``label`` is 1.0 for customers who reached the credit outcome
    in the ``outlook_days`` after it, else 0.0; it is null for those who had
    reached it already, whose outcome is unknown, or whom the programme had
    not met by then.
    """
    end = as_midnight(as_of + dt.timedelta(days=1))
    known = F.col("customer_c").isNotNull() & (F.col("date_time_c") < end) & (F.col("createddate") < end)
    history = meetings.where(known).groupBy("customer_c").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("status_c") == "Attended").alias("attended"),
        F.count_if(F.col("status_c") == "No-show").alias("no_shows"),
        F.count_if(F.col("type_c") == "In-person").alias("in_person"),
        F.count_distinct("coach_met_with_c").alias("distinct_coaches"),
        F.sum(threshold_flag("debt_outcomes_c")).alias("debt_outcomes"),
        F.count_if(F.col("banking_outcome_c")).alias("banking_outcomes"),
        F.count_if(F.col("assets_outcome_c")).alias("assets_outcomes"),
        F.sum(threshold_flag("taxes_outcomes_c")).alias("taxes_outcomes"),
        F.min("date_time_c").alias("__first"), F.max("date_time_c").alias("__last"),
    )
    real = customers.where(F.col("fake_customer_c") == F.lit(False))
    joined = real.join(history, F.col("id") == F.col("customer_c"), "left")

    baseline, outcome, day = F.col("credit_score_baseline_meeting_date_c"), F.col("credit_outcome_meeting_date_c"), F.lit(as_of)
    baselined = F.coalesce(baseline <= day, F.lit(False))
    reached = F.coalesce(F.col("credit_outcome_c") & (outcome <= day), F.lit(False))
    soon = F.col("credit_outcome_c") & F.coalesce(outcome <= F.date_add(day, outlook_days), F.lit(False))
    eligible = ~reached & F.col("credit_outcome_c").isNotNull() & (baselined | F.col("meetings").isNotNull())
    no_amount = F.lit(None).cast("double")
    values = {
        "baselined": baselined,
        "baseline_amount": F.when(baselined, F.nanvl("credit_baseline_amount_c", no_amount)),
        "baseline_meeting_number": F.when(baselined, F.col("credit_score_baseline_meeting_c")),
        "days_since_baseline": F.when(baselined, F.datediff(day, baseline)),
        "tenure_days": days_between("__first", "__last"),
    }
    return joined.select(
        "id", "primary_coach_c", reached.alias("reached"),
        F.when(eligible, soon.cast("double")).alias("label"),
        *[F.coalesce(values.get(n, F.col(n)).cast("double"), F.lit(0.0)).alias(n) for n in FEATURES])


def fit_propensity(features: DataFrame, reg_param: float = 0.01,
                   max_iter: int = 50) -> PipelineModel:
    """Fit the scaler and logistic regression on rows with a known label."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features"),
        LogisticRegression(featuresCol="__features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ])
    return pipeline.fit(features.where(F.col("label").isNotNull()))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every row's chance of the credit outcome; 1 where it has been reached."""
    chance = vector_to_array("probability")[1]
    return model.transform(features).select(
        "id", "primary_coach_c", F.col("reached").alias("credit_outcome"),
        F.when(F.col("reached"), F.lit(1.0)).otherwise(chance).alias("propensity"))


def credit_outcome_propensity(customers: DataFrame, meetings: DataFrame, as_of: dt.date) -> DataFrame:
    """Learn from the year up to ``as_of`` and score every real customer for the year after it.

    The training rows are checkpointed to the shared checkpoint folder once,
    so fitting reads them instead of aggregating the meetings each time.
    """
    checkpoint_dir(customers.sparkSession)
    before = customer_features(customers, meetings, as_of - dt.timedelta(days=OUTLOOK_DAYS)).checkpoint()
    return score(fit_propensity(before), customer_features(customers, meetings, as_of))
