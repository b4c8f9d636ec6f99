"""Data-quality views: rows the reports drop or double-count, and why.

Each is a grouped aggregate or an anti-join, so it scales with the tables
and never compares rows pairwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.functions.columns import as_midnight, days_between
from coachlens.operators.joins import checked_broadcast
from coachlens.plans.credit_pulls import PULLED_STATUSES
from coachlens.plans.meetings import MEETING_TYPES, roster_map

MICROS_PER_DAY = 86_400_000_000


def orphan_meetings(meetings: DataFrame, customers: DataFrame) -> DataFrame:
    """Meetings the customer join drops: null customer or a customer that does not exist."""
    ids = customers.select(F.col("id").alias("__customer_id"))
    lost = meetings.join(ids, F.col("customer_c") == F.col("__customer_id"), "left_anti")
    reason = F.when(F.col("customer_c").isNull(), F.lit("null_customer")).otherwise(
        F.lit("unknown_customer"))
    return lost.select("id", "customer_c", "coach_met_with_c", "date_time_c", reason.alias("reason"))


def touchpoint_duplicate_rows(touchpoints: DataFrame) -> DataFrame:
    """Distinct touchpoint rows (nulls equal) that occur two or more times."""
    cols = [F.col(f"`{c}`") for c in touchpoints.columns]
    copies = touchpoints.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2)


def late_logged_meetings(meetings: DataFrame, days: int = 14) -> DataFrame:
    """Meetings entered more than ``days`` days (strictly) after they took place."""
    lag = F.timestamp_diff("MICROSECOND", "date_time_c", "createddate")
    late = meetings.where(F.col("date_time_c").isNotNull() & (lag > F.lit(days * MICROS_PER_DAY)))
    return late.select("id", "coach_met_with_c", "date_time_c", "createddate",
                       days_between("date_time_c", "createddate").alias("lag_days"))


def meeting_mix_by_coach(meetings: DataFrame, coaches: DataFrame) -> DataFrame:
    """Meeting counts per stored (coach id, status, type), with the coach's name where known."""
    mix = meetings.groupBy("coach_met_with_c", "status_c", "type_c").agg(
        F.count(F.lit(1)).alias("meetings"))
    names = checked_broadcast(coaches.select(
        F.col("coach_id").alias("__coach_id"), F.col("full_name").alias("coach")))
    return (mix.join(names, F.col("coach_met_with_c") == F.col("__coach_id"), "left")
            .select("coach_met_with_c", "coach", "status_c", "type_c", "meetings"))


def no_show_rate_by_coach(meetings: DataFrame, customers: DataFrame, coaches: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Per roster coach, attended and no-show meetings of real customers up to the end of ``as_of``.

    Meetings of null, unknown and fake customers do not count, nor those of
    customers not known to be real.  Meetings are counted per customer and
    coach before they meet the customers, so a customer with very many
    meetings costs one row per coach.
    """
    roster = checked_broadcast(roster_map(coaches))
    upto = meetings.where(F.col("date_time_c") < as_midnight(as_of + dt.timedelta(days=1)))
    per_customer = upto.join(roster, F.col("coach_met_with_c") == F.col("coach_id"), "inner").groupBy(
        "customer_c", "coach").agg(
        F.count_if(F.col("status_c") == "Attended").alias("attended"),
        F.count_if(F.col("status_c") == "No-show").alias("no_shows"))
    real = customers.where(F.col("fake_customer_c") == F.lit(False)).select(F.col("id").alias("__customer_id"))
    per = per_customer.join(real, F.col("customer_c") == F.col("__customer_id"), "left_semi").groupBy("coach").agg(
        F.sum("attended").alias("attended"), F.sum("no_shows").alias("no_shows"))
    rate = F.try_divide(F.col("no_shows").cast("double"),
                        (F.col("attended") + F.col("no_shows")).cast("double"))
    return per.select("coach", "attended", "no_shows", rate.alias("no_show_rate"))


def unrostered_coach_meetings(eligible: DataFrame, coaches: DataFrame) -> DataFrame:
    """Eligible meetings the roster filter drops, per coach id (null its own group).

    ``in_coaches`` tells whether the id is on the staff list at all (an
    inactive coach) or unknown.
    """
    roster = checked_broadcast(roster_map(coaches).select(F.col("coach_id").alias("__rid")))
    dropped = eligible.join(roster, F.col("coach_met_with_c") == F.col("__rid"), "left_anti")
    per = dropped.groupBy("coach_met_with_c").agg(F.count(F.lit(1)).alias("meetings"))
    ids = checked_broadcast(coaches.select(F.col("coach_id").alias("__cid")).distinct())
    return (per.join(ids, F.col("coach_met_with_c") == F.col("__cid"), "left")
            .select("coach_met_with_c", "meetings", F.col("__cid").isNotNull().alias("in_coaches")))


# Values the exact-match rules accept, per source column.
CANONICAL_VALUES = {
    "crm_meetings.status_c": ("Attended",),
    "crm_meetings.type_c": MEETING_TYPES,
    "touchpoints.credit_status": PULLED_STATUSES,
}


def _near_misses(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Near-miss values of several columns of one table, from one scan.

    ``columns`` maps column name to source label.  The columns are stacked
    into (source, value) pairs, counted per distinct value, and looked up in
    a map from source and lower-cased canonical value to the canonical value.
    """
    pairs = []
    for source in columns.values():
        for value in CANONICAL_VALUES[source]:
            pairs += [F.lit(f"{source}|{value.lower()}"), F.lit(value)]
    lookup = F.create_map(*pairs)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(source).alias("source"), F.col(col).alias("value"))
        for col, source in columns.items()])).alias("__v")).select("__v.*")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("source", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    key = F.concat(F.col("source"), F.lit("|"), F.lower(F.trim(F.col("value"))))
    canonical = F.try_element_at(lookup, key)
    return (counts.select("source", "value", canonical.alias("canonical"), "rows")
            .where(F.col("canonical").isNotNull() & (F.col("value") != F.col("canonical"))))


def noncanonical_picklist_values(meetings: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Picklist values that miss an exact-match rule only by case or surrounding spaces."""
    return (_near_misses(meetings, {"status_c": "crm_meetings.status_c",
                                    "type_c": "crm_meetings.type_c"})
            .unionByName(_near_misses(touchpoints, {"credit_status": "touchpoints.credit_status"})))


def credit_change_mismatches(customers: DataFrame) -> DataFrame:
    """Customers whose stored credit score change disagrees with their scores.

    Over customers with a baseline score, an active-meeting score and a
    stored change, the rows where the stored change is not the active score
    minus the baseline score, with both values and their difference.
    """
    computed = F.col("credit_active_meeting_amount_c") - F.col("credit_baseline_amount_c")
    stored = F.col("credit_score_change_c")
    complete = customers.where(stored.isNotNull() & computed.isNotNull())
    return complete.where(stored != computed).select(
        "id", "name", "primary_coach_c",
        F.col("credit_baseline_amount_c").alias("baseline_amount"),
        F.col("credit_active_meeting_amount_c").alias("active_amount"),
        stored.alias("stored_change"), computed.alias("computed_change"),
        (stored - computed).alias("difference"))


def meeting_rollup_reconciliation(customers: DataFrame, meetings: DataFrame) -> DataFrame:
    """Each customer's stored meeting roll-up beside the meetings on record.

    The CRM keeps ``total_meetings_c`` as a stored roll-up that is not
    recomputed; this lists, per customer, the stored value, the meeting rows
    that point at the customer and how many of them were attended, so drift
    between the roll-up and the records is visible.  Meetings are counted
    per customer first (map-side), then joined to the customers.
    """
    counts = meetings.where(F.col("customer_c").isNotNull()).groupBy("customer_c").agg(
        F.count(F.lit(1)).alias("meeting_rows"),
        F.count_if(F.col("status_c") == "Attended").alias("attended_meetings"))
    joined = customers.join(counts, F.col("id") == F.col("customer_c"), "left")
    return joined.select(
        "id", "primary_coach_c", F.col("total_meetings_c").alias("stored_total_meetings"),
        F.coalesce("meeting_rows", F.lit(0)).alias("meeting_rows"),
        F.coalesce("attended_meetings", F.lit(0)).alias("attended_meetings"),
        (F.col("total_meetings_c") - F.coalesce("attended_meetings", F.lit(0)))
        .alias("stored_minus_attended"))
