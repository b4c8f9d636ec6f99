"""Programme-wide views: what happens to people over time and across systems.

All of them reduce records to one row per person (and month or coach) with
combinable aggregates before anything is compared, so a person with a large
share of the records costs no single task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coachlens.functions.columns import as_midnight
from coachlens.operators.joins import align_on_key, checked_broadcast
from coachlens.plans import credit_pulls, quality, rosters
from coachlens.plans.meetings import OUTCOMES, roster_map, target_pacing_year_to_date, trailing_scorecard

#: Export columns that hold the date of each outcome.
OUTCOME_DATES = {
    "debt": ("debt_outcome_date",),
    "credit": ("credit_outcome_date",),
    "banking": ("banking_outcome_date",),
    "assets": ("autodeduction_date", "saved_twice_date"),
    "taxes": ("tax_outcome_date",),
    "goals": ("goal_outcome_date",),
}


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def customer_retention_by_cohort(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of the customers who started in a month that attend again later.

    A customer's cohort is the month of the first meeting up to ``as_of``.
    There is one row per cohort and month since, up to the month of
    ``as_of``, months without any active customer included.
    """
    day = F.col("date_time_c").cast("date")
    months = (clean.where(F.col("date_time_c") < as_midnight(as_of + dt.timedelta(days=1)))
              .select("customer_c", F.trunc(day, "month").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("customer_c")).alias("cohort")
    counts = (months.select("month", cohort)
              .groupBy("cohort", (_month_number(F.col("month")) - _month_number(F.col("cohort"))).alias("since"))
              .agg(F.count(F.lit(1)).alias("active")))
    by_month = F.map_from_entries(F.collect_list(F.struct("since", "active")))  # at most one entry per month
    last = F.lit(as_of.year * 12 + as_of.month) - _month_number(F.col("cohort"))
    active = F.coalesce(F.try_element_at("by_month", F.col("months_since")), F.lit(0).cast("long"))
    return (counts.groupBy("cohort").agg(by_month.alias("by_month"))
            .select("cohort", "by_month", F.explode(F.sequence(F.lit(0), last)).alias("months_since"))
            .select("cohort", "months_since", F.col("by_month")[0].alias("customers"), active.alias("active"))
            .withColumn("retention", F.col("active") / F.col("customers")))


def biweekly_report_restatement(clean: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """How meetings entered late changed each past coach report.

    Reports go out at ``as_of`` and every ``days`` days before it, and cover
    the ``days`` days before their date and the date itself, so a meeting on
    a report date belongs to two reports.  ``clean`` carries ``createddate``;
    the reported figures hold only meetings entered by the end of the report
    date, with outcomes as stored today.
    """
    day, last = F.col("date_time_c").cast("date"), F.lit(as_of.isoformat()).cast("date")
    ahead = F.pmod(F.datediff(last, day), F.lit(days))
    reports = F.array(F.date_add(day, ahead), F.when(ahead == 0, F.date_add(day, days)))
    outcomes = reduce(Column.__add__, [F.coalesce(F.col(o), F.lit(0)) for o in OUTCOMES])
    rows = (clean.select("coach", "createddate", outcomes.alias("outcomes"), F.explode(reports).alias("report_date"))
            .where(F.col("report_date") <= last))
    known = F.col("createddate") < F.date_add("report_date", 1).cast("timestamp_ntz")
    return rows.groupBy("coach", "report_date").agg(
        F.count_if(known).alias("reported_meetings"),
        F.count(F.lit(1)).alias("current_meetings"),
        F.coalesce(F.sum(F.when(known, F.col("outcomes"))), F.lit(0)).cast("long").alias("reported_outcomes"),
        F.sum("outcomes").cast("long").alias("current_outcomes"))


def coach_outcomes_across_systems(clean: DataFrame, coaches: DataFrame, outcome_sheet: DataFrame,
                                  cash_value_sheet: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """People reaching each outcome from ``start`` to ``as_of``, per coach.

    ``clean`` are cleaned meetings with goal outcomes.  The CRM and the
    case-management system share no key, so a person known to both counts
    twice in ``people``.  Every active coach has a row for every outcome.
    """
    end = as_midnight(as_of + dt.timedelta(days=1))

    def inside(column: str) -> Column:
        return F.coalesce((F.col(column) >= as_midnight(start)) & (F.col(column) < end), F.lit(False))

    def people(rows: DataFrame, person: str, reached: dict[str, Column], suffix: str) -> DataFrame:
        each = rows.groupBy("coach", person).agg(*[F.max(c).alias(o) for o, c in reached.items()])
        return each.groupBy("coach").agg(*[F.count_if(F.col(o)).alias(f"{o}_{suffix}") for o in OUTCOMES])

    crm = people(clean.where(inside("date_time_c")), "customer_c", {o: F.col(o) == 1 for o in OUTCOMES}, "crm")

    staff = coaches.where("active").select(F.col("full_name").alias("coach"), "export_name").distinct()
    banked = (cash_value_sheet.where(inside("banking_outcome_date"))
              .select(F.col("subject_id").alias("banked_id")).distinct())
    subjects = outcome_sheet.where(F.col("subject_id").isNotNull()).join(
        staff, F.col("coach_met_with") == F.col("export_name"))
    reached = {o: reduce(Column.__or__, map(inside, dates)) for o, dates in OUTCOME_DATES.items() if o != "banking"}
    dated = subjects.groupBy("coach", "subject_id").agg(*[F.max(c).alias(o) for o, c in reached.items()])
    export = people(dated.join(banked, F.col("subject_id") == F.col("banked_id"), "left"), "subject_id",
                    {o: F.col("banked_id").isNotNull() if o == "banking" else F.col(o) for o in OUTCOMES}, "export")

    counts = F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"),
                 F.coalesce(F.col(f"{o}_crm"), F.lit(0)).cast("long").alias("crm_people"),
                 F.coalesce(F.col(f"{o}_export"), F.lit(0)).cast("long").alias("export_people"))
        for o in OUTCOMES])).alias("counts")
    return (staff.select("coach").distinct().join(crm, "coach", "left").join(export, "coach", "left")
            .select("coach", counts).select("coach", "counts.*")
            .withColumn("people", F.col("crm_people") + F.col("export_people")))


def participant_financial_change(touchpoints: DataFrame, outcome_sheet: DataFrame,
                                 cash_value_sheet: DataFrame, as_of: dt.date) -> DataFrame:
    """Each participant's change in income and debt, and whether they reached a banking outcome.

    Income is the sum of both monthly amounts, from the first and the last
    touchpoint up to ``as_of`` that has one; later dates are mistyped.  Debt
    comes from the latest outcome row with both amounts.  Ties take the
    largest value, NaN counts as missing, and repeated rows change nothing.
    """
    missing = F.lit(None).cast("double")

    def amount(column: str) -> Column:
        return F.nanvl(F.col(column), missing)

    wages, other = amount("monthly_wages"), amount("monthly_nonearned_income")
    income = F.coalesce(wages + other, wages, other)
    dated = income.isNotNull() & (F.col("meeting_date") < as_midnight(as_of + dt.timedelta(days=1)))
    incomes = touchpoints.select(
        "participant_id",
        F.when(dated, F.struct(F.col("meeting_date").alias("at"), (-income).alias("value"))).alias("first"),
        F.when(dated, F.struct(F.col("meeting_date").alias("at"), income.alias("value"))).alias("last"))

    banked = (cash_value_sheet.where(F.col("banking_outcome_date").isNotNull())
              .select(F.col("subject_id").alias("banked_id")).distinct())
    change = amount("debt_active_amount") - amount("debt_baseline_amount")
    debts = outcome_sheet.join(banked, F.col("subject_id") == F.col("banked_id"), "left").select(
        "participant_id",
        F.when(change.isNotNull(), F.struct(F.col("most_recent_meeting_date").alias("at"), change.alias("value")))
        .alias("debt"),
        F.col("banked_id").isNotNull().alias("banked"))

    people = (incomes.unionByName(debts, allowMissingColumns=True).where(F.col("participant_id").isNotNull())
              .groupBy("participant_id")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("debt").alias("debt"),
                   F.max("banked").alias("banked")))
    return people.select(
        "participant_id", (-F.col("first.value")).alias("first_income"), F.col("last.value").alias("last_income"),
        (F.col("last.value") + F.col("first.value")).alias("income_change"), F.col("debt.value").alias("debt_change"),
        F.coalesce("banked", F.lit(False)).alias("banking_outcome"))


def coach_overview(clean: DataFrame, meetings: DataFrame, customers: DataFrame, coaches: DataFrame,
                   touchpoints: DataFrame, as_of: dt.date, year_start: dt.date, meetings_target: float = 640,
                   outcomes_target: float = 235, days: int = 14, stale_months: int = 6) -> DataFrame:
    """One row per active coach with the figures of six reports side by side.

    A coach with two ids has one row.  ``pulls_due`` counts the participants
    whose last credit pull is too old, for every coach who made a pull at that
    time.  What a report does not list is 0, but an unknown no-show rate is null.
    """
    roster = roster_map(coaches)
    ids = checked_broadcast(roster.select(F.col("coach_id").alias("__active_id"), "coach"))
    caseload = (rosters.caseload_by_primary_coach(customers, coaches)
                .join(ids, F.col("coach_id") == F.col("__active_id")).groupBy("coach").agg(F.sum("customers").alias("caseload")))
    late = (quality.late_logged_meetings(meetings, days).groupBy("coach_met_with_c").count()
            .join(ids, F.col("coach_met_with_c") == F.col("__active_id")).groupBy("coach")
            .agg(F.sum("count").alias("late_meetings")))
    names = checked_broadcast(coaches.where("active").select(
        F.col("export_name").alias("__name"), F.col("full_name").alias("__coach")).distinct())
    stale = credit_pulls.stale_credit_pulls(touchpoints, coaches, as_of, stale_months).select(
        F.col("participant_id").alias("__participant"), "last_pull_date")
    pulls = credit_pulls.credit_pulls(touchpoints, coaches).select("participant_id", "meeting_date", "coach").distinct()
    due = (pulls.join(stale, (F.col("participant_id") == F.col("__participant"))
                      & (F.col("meeting_date") == F.col("last_pull_date")))
           .join(names, F.col("coach") == F.col("__name")).select("participant_id", F.col("__coach").alias("coach"))
           .distinct().groupBy("coach").agg(F.count("*").alias("pulls_due")))
    aligned = align_on_key([
        roster.select("coach", F.lit(True).alias("active")).distinct(), caseload,
        trailing_scorecard(clean, as_of, days, bounded=True).select(
            "coach", F.col("total_meetings").alias("recent_meetings"), F.col("total_outcomes").alias("recent_outcomes")),
        target_pacing_year_to_date(clean, as_of, year_start, meetings_target, outcomes_target).select(
            "coach", "meetings_progress", "outcomes_progress"),
        quality.no_show_rate_by_coach(meetings, customers, coaches, as_of).select("coach", "no_show_rate"),
        late, due], "coach").where("active")

    def known(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return aligned.select(
        "coach", *[known(c, "long") for c in ("caseload", "recent_meetings", "recent_outcomes")],
        *[known(c, "double") for c in ("meetings_progress", "outcomes_progress")], "no_show_rate",
        *[known(c, "long") for c in ("late_meetings", "pulls_due")])
