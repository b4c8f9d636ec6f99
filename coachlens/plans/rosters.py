"""Credit rosters and caseloads from the CRM customer table.

A roster lists a coach's real customers (``fake_customer_c`` false; null is
not false) with their credit fields, the coach id replaced by the coach's
name.  The coach list is the staff roster, bounded in size and checked
before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.operators.joins import checked_broadcast
from coachlens.operators.row_index import with_row_index
from coachlens.plans.meetings import roster_map


def _baseline_fields():
    return [
        F.col("credit_score_baseline_meeting_date_c").alias("baseline_date"),
        F.col("credit_baseline_amount_c").alias("baseline_amount"),
        F.col("credit_active_meeting_amount_c").alias("active_amount"),
        F.col("credit_score_change_c").alias("score_change"),
    ]


def _outcome_fields():
    return [
        F.col("credit_outcome_c").alias("credit_outcome"),
        F.col("credit_outcome_meeting_number_c").alias("credit_outcome_meeting_number"),
        F.col("credit_outcome_meeting_date_c").alias("credit_outcome_meeting_date"),
        F.col("credit_score_baseline_meeting_c").alias("baseline_meeting_number"),
        F.col("credit_active_meeting_amount_c").alias("active_amount"),
        F.col("total_meetings_c").alias("total_meetings"),
    ]


def _real(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("fake_customer_c") == F.lit(False))


def _named(kept: DataFrame, coaches: DataFrame, how: str) -> DataFrame:
    names = checked_broadcast(coaches.select(
        F.col("coach_id").alias("__coach_id"), F.col("full_name").alias("__full_name")))
    joined = kept.join(names, F.col("primary_coach_c") == F.col("__coach_id"), how)
    return joined.withColumn(
        "primary_coach", F.coalesce(F.col("__full_name"), F.col("primary_coach_c")))


def credit_baseline_roster(customers: DataFrame, coaches: DataFrame, coach_id: str) -> DataFrame:
    """One coach's real customers with credit baseline fields and a 0-based row number.

    No baseline filter: a null baseline date (never baselined) stays.
    """
    kept = _real(customers).where(F.col("primary_coach_c") == F.lit(coach_id))
    named = _named(kept, coaches, "left").select(
        "id", "name", "primary_coach", *_baseline_fields())
    return with_row_index(named, "row_number", ["id"]).drop("id")


def credit_outcome_roster(customers: DataFrame, coaches: DataFrame, coach_id: str) -> DataFrame:
    """One coach's real customers who reached the credit outcome, with a row number."""
    kept = _real(customers).where(
        (F.col("primary_coach_c") == F.lit(coach_id)) & (F.col("credit_outcome_c") == F.lit(True)))
    named = _named(kept, coaches, "left").select("id", "name", "primary_coach", *_outcome_fields())
    return with_row_index(named, "row_number", ["id"]).drop("id")


def credit_baseline_roster_all_coaches(customers: DataFrame, coaches: DataFrame) -> DataFrame:
    """The baseline roster for every coach on the staff list at once, with a baselined flag."""
    named = _named(_real(customers), coaches, "inner")
    return named.select(
        "id", "name", "primary_coach_c", "primary_coach", *_baseline_fields(),
        F.col("credit_score_baseline_meeting_date_c").isNotNull().alias("baselined"))


def credit_outcome_roster_all_coaches(customers: DataFrame, coaches: DataFrame) -> DataFrame:
    """The credit outcome roster for every coach on the staff list at once."""
    kept = _real(customers).where(F.col("credit_outcome_c") == F.lit(True))
    named = _named(kept, coaches, "inner")
    return named.select("id", "primary_coach_c", "name", "primary_coach", *_outcome_fields())


def caseload_by_primary_coach(customers: DataFrame, coaches: DataFrame) -> DataFrame:
    """Per staff-list coach id, caseload size and credit progress of real customers.

    Customers are aggregated per coach id first (map-side), so only one row
    per coach id meets the staff list.
    """
    real = F.col("fake_customer_c") == F.lit(False)
    per = customers.where(F.col("primary_coach_c").isNotNull()).groupBy("primary_coach_c").agg(
        F.count_if(real).alias("customers"),
        F.count_if(~F.coalesce(real, F.lit(False))).alias("fake_or_unknown"),
        F.count_if(real & F.col("credit_score_baseline_meeting_date_c").isNotNull()).alias("baselined"),
        F.count_if(real & (F.col("credit_outcome_c") == F.lit(True))).alias("credit_outcomes"),
        F.avg(F.when(real, F.col("credit_score_change_c"))).alias("mean_score_change"),
    )
    joined = coaches.join(per, F.col("coach_id") == F.col("primary_coach_c"), "left")
    return joined.select(
        "coach_id", "full_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("customers", "fake_or_unknown", "baselined", "credit_outcomes")],
        "mean_score_change")


def roster_credit_change_quantiles(customers: DataFrame, coaches: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of stored credit score change
    per roster coach name, over real customers with a stored change."""
    roster = checked_broadcast(roster_map(coaches))
    kept = _real(customers).where(F.col("credit_score_change_c").isNotNull())
    mine = kept.join(roster, F.col("primary_coach_c") == F.col("coach_id"), "inner")
    q = F.percentile_approx("credit_score_change_c", [0.5, 0.9], accuracy)
    per = mine.groupBy("coach").agg(F.count(F.lit(1)).alias("customers"), q.alias("__q"))
    return per.select("coach", "customers", F.col("__q")[0].alias("median_change"),
                      F.col("__q")[1].alias("p90_change"))
