"""Figures for planning: time to mission, credit gain per meeting, people
served across systems, and the year-end forecast.

Records are counted per person or per day first, so a busy customer or coach
costs no single task.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from coachlens.functions.columns import as_midnight, days_since
from coachlens.operators.joins import checked_broadcast
from coachlens.plans.customers import mission_achieved_date
from coachlens.plans.meetings import OUTCOMES, roster_map

#: The placeholder customer that collects group attendance.
WALK_INS = "Walk-In Attendee, Group Sessions"
#: Days after which practically every meeting has been entered.
SETTLED_DAYS = 180
#: Days of history that the forecast's rates and trend come from.
TREND_DAYS = 365


def _after(day: dt.date) -> Column:
    """Midnight at the end of ``day``."""
    return as_midnight(day + dt.timedelta(days=1))


def months_to_mission(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of customers expected to achieve mission within each number of months.

    Customers who started recently could not be followed for long, so each
    month's rate is taken over those still ``waiting`` whose month has come,
    and the rates are multiplied up (the Kaplan-Meier estimate).  ``clean``
    are cleaned meetings; a customer's first one starts month 0.
    """
    def month_number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    dated = clean.where(F.col("date_time_c") < _after(as_of))
    reached = mission_achieved_date(dated).select(F.col("customer_c").alias("__achiever"), "achieved_at")
    people = (dated.groupBy("customer_c").agg(F.min("date_time_c").alias("started"))
              .join(reached, F.col("customer_c") == F.col("__achiever"), "left"))
    last = F.coalesce(month_number(F.col("achieved_at")), F.lit(as_of.year * 12 + as_of.month))
    followed = people.groupBy(
        (last - month_number(F.col("started"))).alias("last"), F.col("achieved_at").isNotNull().alias("achieves")).count()
    # From here on there is a row per month at most, not per customer.
    months = (followed.select("*", F.explode(F.sequence(F.lit(0), "last")).alias("month")).groupBy("month").agg(
        F.sum("count").alias("waiting"),
        F.sum(F.when(F.col("achieves") & (F.col("month") == F.col("last")), F.col("count")).otherwise(0)).alias("achieved")))
    still = F.product(1 - F.col("achieved") / F.col("waiting")).over(Window.orderBy("month"))
    return months.select("month", "waiting", "achieved", (1 - still).alias("share_achieved"))


def credit_gain_per_meeting(customers: DataFrame, meetings: DataFrame, coaches: DataFrame,
                            as_of: dt.date) -> DataFrame:
    """Credit score points that go with each further attended meeting, per primary coach.

    An ordinary least-squares fit of the score change on the number of
    meetings attended since the credit baseline, with the starting score held
    equal.  Customers without both scores, and the walk-in placeholder, are
    left out.  The slope and its standard error are null where fewer than four
    customers, or customers who are too alike, leave no unique fit.
    """
    start, end = F.col("credit_baseline_amount_c"), F.col("credit_active_meeting_amount_c")
    baseline = F.col("credit_score_baseline_meeting_date_c")
    finite = reduce(Column.__and__, [F.abs(score) < float("inf") for score in (start, end)])
    roster = checked_broadcast(roster_map(coaches))
    people = (customers.where((F.col("fake_customer_c") == F.lit(False)) & finite
                              & (baseline <= F.lit(as_of)) & ~F.col("name").eqNullSafe(F.lit(WALK_INS)))
              .join(roster, F.col("primary_coach_c") == F.col("coach_id"))
              .select("id", "coach", baseline.alias("since"), start.alias("start"), (end - start).alias("change")))
    attended = (meetings.where((F.col("status_c") == "Attended") & (F.col("date_time_c") < _after(as_of)))
                .groupBy("customer_c", F.col("date_time_c").cast("date").alias("day")).agg(F.count("*").alias("held")))
    counted = (people.join(attended, (F.col("id") == F.col("customer_c")) & (F.col("day") >= F.col("since")), "left")
               .groupBy("id", "coach", "start", "change").agg(F.coalesce(F.sum("held"), F.lit(0)).alias("meetings")))

    pairs = {"mm": ("meetings", "meetings"), "ss": ("start", "start"), "ms": ("meetings", "start"),
             "mc": ("meetings", "change"), "sc": ("start", "change"), "cc": ("change", "change")}
    fits = counted.groupBy("coach").agg(
        F.count("*").alias("customers"), F.avg("change").alias("mean_change"),
        *[F.covar_pop(F.col(a).cast("double"), F.col(b)).alias(name) for name, (a, b) in pairs.items()])
    mm, ss, ms, mc, sc, cc = map(F.col, pairs)
    spread = mm * ss - ms * ms
    unique = (F.col("customers") >= 4) & (spread > 1e-12 * mm * ss)
    by_meeting, by_start = (mc * ss - sc * ms) / spread, (sc * mm - mc * ms) / spread
    unexplained = F.greatest(cc - by_meeting * mc - by_start * sc, F.lit(0.0))
    error = F.sqrt(unexplained * ss / spread / (F.col("customers") - 3))
    return fits.select("coach", "customers", "mean_change", F.when(unique, by_meeting).alias("points_per_meeting"),
                       F.when(unique, error).alias("standard_error"))


@F.pandas_udf(StringType())
def _caseless(names: pd.Series) -> pd.Series:
    """Names in one case, with accents composed."""
    def plain(name: str | None) -> str | None:
        return None if name is None else unicodedata.normalize("NFC", unicodedata.normalize("NFD", name).casefold())
    return names.map(plain, na_action="ignore")


def name_key(name: Column) -> Column:
    """What two spellings of one name have in common; null for a blank one.

    Case, surplus white space and how accents are encoded don't matter; the
    accents themselves do.
    """
    return _caseless(F.nullif(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")), F.lit("")))


def unduplicated_people_by_coach(clean: DataFrame, customers: DataFrame, coaches: DataFrame,
                                 touchpoints: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """The fewest and most different people each coach can have served from ``start`` to ``as_of``.

    The CRM and the case-management system share no key, so a customer and a
    participant with equal names may or may not be one person.  Of the people
    with one name, the smaller system's count can be paired off at most.  A
    participant goes by the latest name on record with the coach.
    """
    def inside(column: str) -> Column:
        return (F.col(column) >= as_midnight(start)) & (F.col(column) < _after(as_of))

    served = clean.where(inside("date_time_c")).select("coach", "customer_c").distinct()
    crm = served.join(customers.select("id", "name"), F.col("customer_c") == F.col("id")).select(
        "coach", name_key(F.col("name")).alias("person"), F.lit(1).alias("crm"), F.lit(0).alias("export"))

    staff = coaches.where("active").select(F.col("full_name").alias("staff"), F.col("export_name").alias("listed")).distinct()
    named = F.regexp_like("name", F.lit(r"(?U)\S"))
    latest = F.min(F.when(named, F.struct(days_since("meeting_date", as_of), "name")))
    seen = (touchpoints.where(inside("meeting_date") & F.col("participant_id").isNotNull())
            .join(checked_broadcast(staff), F.col("coach") == F.col("listed"))
            .groupBy("staff", "participant_id").agg(latest.alias("latest")))
    export = seen.select(F.col("staff").alias("coach"), name_key(F.col("latest.name")).alias("person"),
                         F.lit(0).alias("crm"), F.lit(1).alias("export"))

    alike = crm.unionByName(export).groupBy("coach", "person").agg(F.sum("crm").alias("crm"), F.sum("export").alias("export"))
    pairs = F.when(F.col("person").isNotNull(), F.least("crm", "export"))
    totals = alike.groupBy("coach").agg(F.sum("crm").alias("crm_people"), F.sum("export").alias("export_people"),
                                        F.sum(pairs).alias("possible_matches"))
    counts = ["crm_people", "export_people", "possible_matches"]
    most = F.col("crm_people") + F.col("export_people")
    return (staff.select(F.col("staff").alias("coach")).distinct().join(totals, "coach", "left")
            .select("coach", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
            .select("*", (most - F.col("possible_matches")).alias("fewest_people"), most.alias("most_people")))


def year_end_forecast_by_coach(clean: DataFrame, as_of: dt.date, meetings_target: float = 640,
                               outcomes_target: float = 235) -> DataFrame:
    """Each coach's meetings and outcomes for the whole year, as expected on ``as_of`` and a year before.

    Last year's forecast stands beside this year's so that readers can hold it
    against what happened.  Each uses only meetings dated and entered by the
    end of its run date; ``clean`` carries ``createddate``.

    Recent days are raised by the share of meetings that is usually entered
    only later.  The rest of the year goes on at the coach's daily rate of the
    last ``TREND_DAYS`` days, moved along the trend of the whole programme: one
    coach's own trend is mostly chance.
    """
    day, entered = (F.col(c).cast("date") for c in ("date_time_c", "createddate"))
    outcomes = reduce(Column.__add__, [F.coalesce(F.col(o), F.lit(0)) for o in OUTCOMES])
    daily = (clean.where(day.isNotNull()).groupBy("coach", day.alias("day"), F.greatest(day, entered).alias("known_on"))
             .agg(F.count("*").alias("meetings"), F.sum(outcomes).alias("outcomes")))
    today = F.lit(as_of)
    known = (daily.select("*", F.explode(F.array(F.add_months(today, -12), today)).alias("as_of"))
             .where("known_on <= as_of").withColumn("age", F.datediff("as_of", "day")))

    # How much of each figure is entered within a number of days: one row for each run date and day up to SETTLED_DAYS.
    measures, run = ("meetings", "outcomes"), Window.partitionBy("as_of")
    delays = (known.where(F.col("age") >= SETTLED_DAYS)
              .groupBy("as_of", F.least(F.datediff("known_on", "day"), F.lit(SETTLED_DAYS)).alias("delay"))
              .agg(*[F.sum(m).alias(m) for m in measures]))
    parts = delays.select(F.col("as_of").alias("run"), "delay",
                          *[F.try_divide(m, F.sum(m).over(run)).alias(m) for m in measures])
    shares = (parts.select("*", F.explode(F.sequence("delay", F.lit(SETTLED_DAYS))).alias("after"))
              .groupBy("run", "after").agg(*[F.sum(m).alias(f"{m}_share") for m in measures]))
    same_age = (F.col("as_of") == F.col("run")) & (F.least("age", F.lit(SETTLED_DAYS)) == F.col("after"))
    grown = known.join(F.broadcast(shares), same_age, "left")

    this_year, recent = F.year("day") == F.year("as_of"), F.col("age") < TREND_DAYS
    sums = []
    for name in measures:
        full = F.coalesce(F.try_divide(name, f"{name}_share"), name)
        sums += [F.sum(F.when(this_year, F.col(name)).otherwise(0)).alias(f"{name}_so_far"),
                 F.sum(F.when(this_year, full).otherwise(0)).alias(f"{name}_full"),
                 F.sum(F.when(recent, full).otherwise(0)).alias(f"{name}_recent"),
                 F.sum(F.when(recent, full * F.col("age")).otherwise(0)).alias(f"{name}_aged")]
    span = F.least(F.max("age") + 1, F.lit(TREND_DAYS))
    coaches = grown.groupBy("as_of", "coach").agg(span.alias("span"), *sums)

    days, left = F.max("span").over(run), F.datediff(F.make_date(F.year("as_of"), F.lit(12), F.lit(31)), "as_of")

    def forecast(name: str) -> Column:
        total, aged = (F.sum(f"{name}_{part}").over(run) for part in ("recent", "aged"))
        centre = (days - 1) / 2
        slope = F.coalesce(F.try_divide(12 * (total * centre - aged), days * (days * days - 1)), F.lit(0.0))

        def programme(age: Column) -> Column:
            """The programme's daily figure on its trend line, ``age`` days before the run date."""
            return F.greatest(total / days + slope * (centre - age), F.lit(0.0))

        change = F.try_divide(programme(-(left + 1) / 2), programme((F.col("span") - 1) / 2))
        rest = F.col(f"{name}_recent") / F.col("span") * left * F.coalesce(change, F.lit(0.0))
        return F.greatest(F.col(f"{name}_full") + rest, F.col(f"{name}_so_far")).alias(f"{name}_forecast")

    return coaches.select(
        "as_of", "coach", *[F.col(f"{m}_so_far").cast("long").alias(f"{m}_so_far") for m in measures],
        *map(forecast, measures)).select(
        "*", (F.col("meetings_forecast") >= meetings_target).alias("meetings_on_target"),
        (F.col("outcomes_forecast") >= outcomes_target).alias("outcomes_on_target"))
