"""Customer-level views over the cleaned meetings: achievers, first outcomes,
shared customers, follow-up lists and rolling activity.

Per-customer results are combinable aggregates (min, max, count, sum), so a
customer with a very large share of meetings is reduced on the map side and
never sorted in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.functions.columns import as_midnight, days_since
from coachlens.operators.aggregates import first_per_key
from coachlens.operators.joins import checked_broadcast
from coachlens.plans.meetings import (
    ASSET_OUTCOMES,
    CLEAN_COLUMNS,
    DEFICIT_OUTCOMES,
    OUTCOMES,
    ESTABLISHED,
    category_flags,
    roster_map,
)

FIRST_OUTCOMES = ("debt", "credit", "banking", "assets", "taxes")


def achieving_customers(clean: DataFrame, customers: DataFrame,
                        semantics: str = ESTABLISHED) -> DataFrame:
    """Customers flagged as achieving mission, with record details and breadth.

    ``meetings`` counts the customer's cleaned meetings, ``coaches`` the
    distinct coach names among them.  Outcome sums, meeting count and coach
    breadth come from one aggregation over the cleaned meetings.
    """
    per = clean.groupBy("customer_c").agg(
        *[F.coalesce(F.sum(o), F.lit(0)).alias(f"sum_{o}") for o in OUTCOMES],
        F.count(F.lit(1)).alias("meetings"), F.count_distinct("coach").alias("coaches"))
    achievers = category_flags(per, semantics).where(F.col("achieved"))
    details = customers.select(F.col("id").alias("customer_c"), "name", "primary_coach_c")
    return (achievers.join(details, "customer_c")
            .select("customer_c", "name", "primary_coach_c", "meetings", "coaches"))


def first_outcome_dates(clean: DataFrame) -> DataFrame:
    """Per customer, the earliest meeting time at which each outcome was reached."""
    dated = clean.where(F.col("date_time_c").isNotNull())
    return dated.groupBy("customer_c").agg(*[
        F.min(F.when(F.col(o) == 1, F.col("date_time_c"))).alias(f"first_{o}")
        for o in FIRST_OUTCOMES])


def first_meeting_per_customer(clean: DataFrame) -> DataFrame:
    """Each customer's earliest cleaned meeting; ties by smallest id, undated last."""
    return first_per_key(clean, ["customer_c"], ["date_time_c", "id"]).select(*CLEAN_COLUMNS)


def mission_achieved_date(clean: DataFrame) -> DataFrame:
    """For each achieving customer, the first meeting by which both a deficit
    and an asset outcome had occurred (in date, then id, order), and its coach.

    That meeting is the later of the first deficit-outcome meeting and the
    first asset-outcome meeting, so two combinable minima replace a running
    window over the customer's history.
    """
    dated = clean.where(F.col("date_time_c").isNotNull())
    row = F.struct("date_time_c", "id", "coach")
    deficit = F.lit(False)
    for o in DEFICIT_OUTCOMES:
        deficit = deficit | F.coalesce(F.col(o) == 1, F.lit(False))
    asset = F.lit(False)
    for o in ASSET_OUTCOMES:
        asset = asset | F.coalesce(F.col(o) == 1, F.lit(False))
    firsts = dated.groupBy("customer_c").agg(
        F.min(F.when(deficit, row)).alias("d"), F.min(F.when(asset, row)).alias("a"))
    reached = firsts.where(F.col("d").isNotNull() & F.col("a").isNotNull())
    at = F.greatest(F.col("d"), F.col("a"))
    return reached.select(
        "customer_c", at["date_time_c"].alias("achieved_at"), at["id"].alias("meeting_id"),
        at["coach"].alias("coach"))


def customers_shared_across_coaches(clean: DataFrame) -> DataFrame:
    """Customers whose cleaned meetings involve two or more coach names."""
    per = clean.groupBy("customer_c").agg(
        F.count_distinct("coach").alias("coaches"), F.count(F.lit(1)).alias("meetings"))
    return per.where(F.col("coaches") >= 2)


def customers_without_eligible_meetings(customers: DataFrame, coaches: DataFrame,
                                        clean: DataFrame) -> DataFrame:
    """Real customers of roster coaches with no cleaned meeting at all.

    The customers seen in the cleaned meetings are deduplicated (map-side)
    before the anti-join, so a customer with a huge number of meetings does
    not pile up in one task.
    """
    roster = checked_broadcast(roster_map(coaches))
    real = customers.where(F.col("fake_customer_c") == F.lit(False))
    mine = real.join(roster, F.col("primary_coach_c") == F.col("coach_id"), "inner")
    seen = clean.select(F.col("customer_c").alias("__seen")).distinct()
    return (mine.join(seen, F.col("id") == F.col("__seen"), "left_anti")
            .select("id", "name", F.col("coach").alias("primary_coach")))


def rolling_meetings(clean: DataFrame, year_start: dt.date, as_of: dt.date,
                     days: int = 14) -> DataFrame:
    """Per coach and day from ``year_start`` to ``as_of``, meetings and distinct
    customers in the ``days`` days ending that day; days without meetings
    give zero rows for every coach that appears in ``clean``.

    One pass over the meetings: each dated meeting is expanded to the at most
    ``days`` report days it falls in (a bounded, linear expansion); any other
    meeting yields a single row without a day, which only records its coach.
    After counting per (coach, day), each coach's counts are gathered into a
    day-keyed map - at most one entry per day of the reporting range, a
    bound set by the parameters, not the data - and the full day sequence is
    exploded against it, so no cross join or second scan is needed.
    """
    first_day = F.lit(year_start.isoformat()).cast("date")
    last_day = F.lit(as_of.isoformat()).cast("date")
    met = F.col("date_time_c").cast("date")
    start = F.greatest(met, first_day)
    end = F.least(F.date_add(met, days - 1), last_day)
    report_days = F.when(met.isNotNull() & (start <= end), F.sequence(start, end))
    expanded = clean.select("coach", "customer_c", F.explode_outer(report_days).alias("day"))
    counts = expanded.groupBy("coach", "day").agg(
        F.count(F.lit(1)).alias("meetings"), F.count_distinct("customer_c").alias("customers"))
    entry = F.when(F.col("day").isNotNull(),
                   F.struct("day", F.struct("meetings", "customers").alias("n")))
    per_coach = counts.groupBy("coach").agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_day"))
    filled = per_coach.select(
        "coach", "by_day", F.explode(F.sequence(first_day, last_day)).alias("day"))
    found = F.element_at(F.col("by_day"), F.col("day"))
    return filled.select(
        "coach", "day",
        F.coalesce(found["meetings"], F.lit(0)).cast("long").alias("meetings"),
        F.coalesce(found["customers"], F.lit(0)).cast("long").alias("customers"))


def inactive_customers(meetings: DataFrame, customers: DataFrame, coaches: DataFrame,
                       as_of: dt.date, days: int = 90) -> DataFrame:
    """Real customers of roster coaches whose last attended meeting is old.

    A follow-up list: customers whose primary coach is on the roster, who
    attended at least one meeting (with any coach) by the end of ``as_of``,
    and whose latest such meeting lies before midnight ``days`` days before
    ``as_of``.  ``days_since`` is the fractional days from that meeting to
    midnight of ``as_of``.  Meetings are reduced to one row per customer
    (map-side) before the join.
    """
    upto = meetings.where((F.col("status_c") == "Attended")
                          & (F.col("date_time_c") < as_midnight(as_of + dt.timedelta(days=1)))
                          & F.col("customer_c").isNotNull())
    last = upto.groupBy(F.col("customer_c").alias("__last_customer")).agg(
        F.max("date_time_c").alias("last_attended"))
    roster = checked_broadcast(roster_map(coaches))
    mine = (customers.where(F.col("fake_customer_c") == F.lit(False))
            .join(roster, F.col("primary_coach_c") == F.col("coach_id"), "inner"))
    joined = mine.join(last, F.col("id") == F.col("__last_customer"), "inner")
    stale = joined.where(F.col("last_attended") < as_midnight(as_of - dt.timedelta(days=days)))
    return stale.select("id", "name", F.col("coach").alias("primary_coach"), "last_attended",
                        days_since("last_attended", as_of).alias("days_since"))
