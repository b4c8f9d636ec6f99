"""Credit-report pulls recorded in the touchpoint export.

A touchpoint is a pull when its credit status is one of two exact picklist
values; only touchpoints updated by active coaches count.  Coaches appear in
the export as "Last, First" and are matched exactly and untrimmed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.functions.columns import days_since, status_in
from coachlens.operators.joins import DEFAULT_HOT_ROWS, checked_broadcast
from coachlens.operators.windows import with_group_max

# Credit-history statuses that mean a credit report was pulled.
PULLED_STATUSES = (
    "Pulled credit report and obtained TU FICO 4 score",
    "Pulled credit report and file too thin to generate TU FICO 4 score",
)

PULL_COLUMNS = (
    "participant_id", "name", "coach", "monthly_wages", "monthly_nonearned_income",
    "pull_date", "last_pull_date", "days_since_last_pull",
)
LAST_PULL_COLUMNS = ("participant_id", "last_pull_date", "pulls", "days_since_last_pull")


def active_export_names(coaches: DataFrame) -> DataFrame:
    """Export spellings ("Last, First") of the active coaches."""
    return coaches.where(F.col("active") == F.lit(True)).select(
        F.col("export_name").alias("__active_name")).distinct()


def active_coach_touchpoints(touchpoints: DataFrame, coaches: DataFrame) -> DataFrame:
    """Touchpoints whose coach is active, all columns unchanged, repeats kept.

    Emptying the other rows and dropping all-empty rows keeps exactly the
    rows whose coach is on the list, so this is a semi-join against the
    (size-checked, broadcast) list of active names.
    """
    names = checked_broadcast(active_export_names(coaches))
    return touchpoints.join(names, F.col("coach") == F.col("__active_name"), "left_semi")


def credit_pulls(touchpoints: DataFrame, coaches: DataFrame) -> DataFrame:
    """Touchpoints by active coaches that record a credit pull."""
    return active_coach_touchpoints(touchpoints, coaches).where(
        status_in("credit_status", PULLED_STATUSES))


def credit_pull_recency(touchpoints: DataFrame, coaches: DataFrame, as_of: dt.date,
                        hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every pull with the participant's latest pull date and its age in days.

    Age is measured to midnight of ``as_of`` in fractional days, negative
    for pulls after that instant.  A null participant gets a null last pull.
    """
    pulls = credit_pulls(touchpoints, coaches)
    with_last = with_group_max(pulls, "participant_id", "meeting_date", "last_pull_date",
                               hot_rows=hot_rows)
    return with_last.select(
        "participant_id", "name", "coach", "monthly_wages", "monthly_nonearned_income",
        F.col("meeting_date").alias("pull_date"), "last_pull_date",
        days_since("last_pull_date", as_of).alias("days_since_last_pull"))


def last_pull_per_participant(touchpoints: DataFrame, coaches: DataFrame,
                              as_of: dt.date) -> DataFrame:
    """One row per participant: latest pull, number of pull rows, age in days."""
    pulls = credit_pulls(touchpoints, coaches).where(F.col("participant_id").isNotNull())
    per = pulls.groupBy("participant_id").agg(
        F.max("meeting_date").alias("last_pull_date"), F.count(F.lit(1)).alias("pulls"))
    return per.select(*LAST_PULL_COLUMNS[:3],
                      days_since("last_pull_date", as_of).alias("days_since_last_pull"))


def stale_credit_pulls(touchpoints: DataFrame, coaches: DataFrame, as_of: dt.date,
                       months: int = 6) -> DataFrame:
    """Participants whose latest pull is before midnight ``months`` calendar months before ``as_of``."""
    cutoff = F.add_months(F.lit(as_of.isoformat()).cast("date"), -months).cast("timestamp_ntz")
    return last_pull_per_participant(touchpoints, coaches, as_of).where(
        F.col("last_pull_date") < cutoff)


def participants_never_pulled(touchpoints: DataFrame, coaches: DataFrame) -> DataFrame:
    """Participants seen by active coaches whose touchpoints never record a pull."""
    rows = active_coach_touchpoints(touchpoints, coaches).where(
        F.col("participant_id").isNotNull())
    per = rows.groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("touchpoints"),
        F.max("meeting_date").alias("last_meeting_date"),
        F.count_if(status_in("credit_status", PULLED_STATUSES)).alias("__pulls"))
    return per.where(F.col("__pulls") == 0).select(
        "participant_id", "touchpoints", "last_meeting_date")
