"""Service delivery reports over CRM meetings.

The chain is: meetings joined to customers and kept by the eligibility
predicate -> cleaned meetings of roster coaches with 0/1 outcome columns ->
per-customer mission flags -> coach scorecards and target pacing.

Two semantics exist.  ``"established"`` reproduces the established report:
the eligibility predicate has no parentheses, a customer's flag requires an
outcome sum of exactly one, and ``achieving_mission`` counts meetings of
achieving customers.  ``"corrected"`` uses the evident intent: attended
meetings of one of six types with real customers, sums of at least one, and
distinct achieving customers.

Scorecards never shuffle meeting rows by customer.  Meetings are first
reduced to one row per (customer, coach[, period]) with map-side
pre-aggregation; mission flags come from a window over that small table, and
the coach totals from a second aggregation.  A customer holding a large share
of all meetings therefore costs one row per coach, not one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlens.functions.columns import (
    as_midnight,
    bool_to_int,
    progress,
    prorated_fraction,
    threshold_flag,
)
from coachlens.operators.joins import DEFAULT_HOT_ROWS, checked_broadcast, enrich, hot_keys, salted_join

ESTABLISHED = "established"
CORRECTED = "corrected"

# Meeting types counted by the service delivery report.
MEETING_TYPES = ("In-person", "Phone Call", "Taxes", "Inquiry", "Workshop", "Light-touch")

OUTCOMES = ("debt", "credit", "banking", "assets", "taxes", "goals")
DEFICIT_OUTCOMES = ("debt", "credit")
ASSET_OUTCOMES = ("banking", "assets", "taxes", "goals")

MEETING_COLUMNS = (
    "id", "date_time_c", "customer_c", "coach_met_with_c", "debt_outcomes_c",
    "credit_outcome_c", "banking_outcome_c", "assets_outcome_c", "taxes_outcomes_c",
)
CLEAN_COLUMNS = ("id", "date_time_c", "customer_c", "coach", *OUTCOMES)
FLAG_COLUMNS = ("deficit_oriented", "asset_oriented", "achieved")
SCORECARD_COLUMNS = (
    "coach", *OUTCOMES, "total_outcomes", "achieving_mission", "total_customers",
    "total_meetings",
)
PACING_COLUMNS = (
    "coach", "total_meetings", "meetings_progress", "meetings_delta", "total_outcomes",
    "outcomes_progress", "outcomes_delta",
)


def _check(semantics: str) -> None:
    if semantics not in (ESTABLISHED, CORRECTED):
        raise ValueError(f"semantics must be {ESTABLISHED!r} or {CORRECTED!r}, not {semantics!r}")


def roster_map(coaches: DataFrame) -> DataFrame:
    """Active coaches as (coach_id, coach name); two ids may share one name."""
    return (coaches.where(F.col("active") == F.lit(True))
            .select("coach_id", F.col("full_name").alias("coach")))


def _meeting_side(semantics: str) -> Column:
    status, kind = F.col("status_c"), F.col("type_c")
    if semantics == ESTABLISHED:
        return (((status == "Attended") & (kind == "In-person"))
                | kind.isin("Phone Call", "Taxes", "Inquiry", "Workshop")
                | (kind == "Light-touch"))
    return (status == "Attended") & kind.isin(*MEETING_TYPES)


def _real_only(semantics: str) -> Column:
    """Whether a meeting that passes its own half of the predicate still needs a real customer."""
    return F.col("type_c") == "Light-touch" if semantics == ESTABLISHED else F.lit(True)


def _customer_side(real_only: Column) -> Column:
    return ~real_only | (F.col("fake_customer_c") == F.lit(False))


def eligibility(semantics: str = ESTABLISHED) -> Column:
    """The eligibility predicate over a meeting joined to its customer.

    Established: ``(Attended AND In-person) OR Phone Call OR Taxes OR Inquiry
    OR Workshop OR (Light-touch AND real customer)`` - the unparenthesised
    original, under which no-shows and fake customers pass for four types.
    Corrected: attended, one of the six types, real customer.  Comparisons
    are exact and a null fails its test.
    """
    _check(semantics)
    return _meeting_side(semantics) & _customer_side(_real_only(semantics))


def _eligible_join(meetings: DataFrame, customers: DataFrame, semantics: str,
                   roster: DataFrame | None, hot_rows: int = DEFAULT_HOT_ROWS,
                   hot: DataFrame | None = None, of_customer: tuple[str, ...] = ()) -> DataFrame:
    # The join then moves one boolean instead of the meeting's status and type.
    m = meetings.where(_meeting_side(semantics)).withColumn("__real_only", _real_only(semantics))
    if roster is not None:
        m = m.join(roster, F.col("coach_met_with_c") == F.col("coach_id"), "inner")
    c = customers.select(F.col("id").alias("__customer_id"), "fake_customer_c", *of_customer)
    joined = salted_join(m, c, "customer_c", "__customer_id", "inner", salt_by=["id"],
                         hot_rows=hot_rows, hot=hot)
    return joined.where(_customer_side(F.col("__real_only")))


def eligible_meetings(meetings: DataFrame, customers: DataFrame,
                      semantics: str = ESTABLISHED, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Meetings with an existing customer that pass the eligibility predicate.

    Stored values are carried unchanged (NaN stays NaN); no coach filter.
    The meeting-side half of the predicate is applied before the join, so it
    reaches the Parquet scan and shrinks the shuffle.  A customer with more
    than ``hot_rows`` meetings (such as a walk-in placeholder record) is
    split across tasks by a salted join.
    """
    _check(semantics)
    return _eligible_join(meetings, customers, semantics, None, hot_rows).select(*MEETING_COLUMNS)


def clean_meetings(meetings: DataFrame, customers: DataFrame, coaches: DataFrame,
                   semantics: str = ESTABLISHED, hot_rows: int = DEFAULT_HOT_ROWS,
                   hot: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Eligible meetings of roster coaches with 0/1 outcome columns and coach names.

    debt and taxes are 1 when their count is at least 1 (null and NaN give
    0); credit, banking and assets are 1/0 with null kept; goals is a 0
    placeholder.  The roster (bounded by the staff list, size-checked before
    broadcast) is applied before the customer join; hot customers are split
    as in :func:`eligible_meetings`; ``hot`` passes on their known keys.
    ``carry`` names stored meeting columns to keep after the others.
    """
    _check(semantics)
    roster = checked_broadcast(roster_map(coaches))
    return _cleaned(_eligible_join(meetings, customers, semantics, roster, hot_rows, hot), carry)


def eligible_with_flags(meetings: DataFrame, customers: DataFrame, coaches: DataFrame,
                        semantics: str = ESTABLISHED, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The rows of :func:`eligible_meetings`, each carrying its customer's all-time mission flags.

    The flags come from the cleaned meetings, as in :func:`mission_master`.
    They are put beside the customers, so that one join brings them to the
    meetings together with what eligibility asks of a customer.  A customer
    without cleaned meetings has null flags.
    """
    hot = hot_keys(meetings, "customer_c", hot_rows)
    clean = clean_meetings(meetings, customers, coaches, semantics, hot_rows, hot)
    flags = customer_mission_flags(clean, semantics).select("customer_c", *FLAG_COLUMNS)
    known = customers.join(flags, F.col("id") == F.col("customer_c"), "left")
    return _eligible_join(meetings, known, semantics, None, hot_rows, hot, FLAG_COLUMNS).select(
        *MEETING_COLUMNS, *FLAG_COLUMNS)


def clean_from_eligible(eligible: DataFrame, coaches: DataFrame, carry: tuple[str, ...] = (),
                        in_place: bool = False) -> DataFrame:
    """Cleaned meetings from already-eligible meetings (e.g. a saved snapshot).

    ``carry`` names columns to keep after the others.  With ``in_place`` the
    staff list is always broadcast, so that rows stay in the order they have.
    """
    roster = F.broadcast(roster_map(coaches)) if in_place else checked_broadcast(roster_map(coaches))
    joined = eligible.join(roster, F.col("coach_met_with_c") == F.col("coach_id"), "inner")
    return _cleaned(joined, carry)


def _cleaned(joined: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return joined.select(
        "id", "date_time_c", "customer_c", "coach",
        threshold_flag("debt_outcomes_c").alias("debt"),
        bool_to_int("credit_outcome_c").alias("credit"),
        bool_to_int("banking_outcome_c").alias("banking"),
        bool_to_int("assets_outcome_c").alias("assets"),
        threshold_flag("taxes_outcomes_c").alias("taxes"),
        F.lit(0).alias("goals"), *carry,
    )


def with_goal_outcomes(clean: DataFrame, goals: DataFrame, meeting_key: str = "meeting_c",
                       count_col: str = "goal_outcomes_c") -> DataFrame:
    """Replace the 0 goals placeholder with goal outcomes from a goals source.

    ``goals`` holds goal records keyed by meeting id with a count of goal
    outcomes reached; several records of one meeting add up.  A meeting's
    ``goals`` becomes 1 when its total is at least 1 (null and NaN count as
    0), else 0, like the debt and taxes columns.  The goal records are
    reduced to one row per meeting before the join, so the join never
    multiplies meetings.
    """
    per_meeting = (goals.where(F.col(meeting_key).isNotNull())
                   .groupBy(F.col(meeting_key).alias("__goal_meeting"))
                   .agg(F.sum(F.nanvl(F.col(count_col).cast("double"),
                                      F.lit(None).cast("double"))).alias("__goal_total")))
    joined = clean.join(per_meeting, F.col("id") == F.col("__goal_meeting"), "left")
    return joined.select(
        *[c for c in CLEAN_COLUMNS if c != "goals"],
        threshold_flag("__goal_total").alias("goals"),
    ).select(*CLEAN_COLUMNS)


def category_flags(df: DataFrame, semantics: str = ESTABLISHED, prefix: str = "sum_") -> DataFrame:
    """Add deficit_oriented, asset_oriented and achieved from per-outcome sums.

    ``df`` holds one column ``{prefix}{outcome}`` per outcome.  Established
    semantics test ``== 1``, corrected ``>= 1``; a null sum counts as 0.
    """
    _check(semantics)
    sums = {o: F.coalesce(F.col(f"{prefix}{o}"), F.lit(0)) for o in OUTCOMES}
    return df.withColumns(_flag_exprs(sums, semantics))


def _flag_exprs(sums: dict[str, Column], semantics: str) -> dict[str, Column]:
    def hit(c: Column) -> Column:
        return (c == 1) if semantics == ESTABLISHED else (c >= 1)

    deficit = hit(sums["debt"]) | hit(sums["credit"])
    asset = hit(sums["banking"]) | hit(sums["assets"]) | hit(sums["taxes"]) | hit(sums["goals"])
    return {"deficit_oriented": deficit, "asset_oriented": asset, "achieved": deficit & asset}


def customer_mission_flags(clean: DataFrame, semantics: str = ESTABLISHED) -> DataFrame:
    """Per-customer outcome sums and mission flags.

    A customer is deficit-oriented with a debt or credit outcome, asset-
    oriented with a banking, assets, taxes or goals outcome, and achieving
    with both.  Established semantics test ``sum == 1`` (an outcome reached
    twice stops counting); corrected semantics test ``sum >= 1``.
    """
    _check(semantics)
    sums = clean.groupBy("customer_c").agg(
        *[F.coalesce(F.sum(o), F.lit(0)).cast("long").alias(f"sum_{o}") for o in OUTCOMES])
    flags = _flag_exprs({o: F.col(f"sum_{o}") for o in OUTCOMES}, semantics)
    return sums.select("customer_c", *[f"sum_{o}" for o in OUTCOMES],
                       *[flags[f].alias(f) for f in FLAG_COLUMNS])


def mission_master(clean: DataFrame, semantics: str = ESTABLISHED,
                   flags: DataFrame | None = None, hot_rows: int = DEFAULT_HOT_ROWS,
                   hot: DataFrame | None = None) -> DataFrame:
    """Cleaned meetings, each carrying its customer's all-time mission flags.

    The flags are joined back with a salted join: adaptive execution cannot
    split this join, because its other side is an aggregate of the same
    meetings rather than a shuffle of its own.  ``hot`` passes on the hot
    customers' keys when they are known already.
    """
    flags = flags if flags is not None else customer_mission_flags(clean, semantics)
    joined = enrich(clean, flags.select("customer_c", *FLAG_COLUMNS), "customer_c", salt_by=["id"],
                    hot_rows=hot_rows, hot=hot)
    return joined.select(*CLEAN_COLUMNS, *FLAG_COLUMNS)


def _in_window(start: dt.date | None, end: dt.date | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date_time_c") >= as_midnight(start))
    if end is not None:
        cond = cond & (F.col("date_time_c") < as_midnight(end))
    return cond


def scorecard(clean: DataFrame, semantics: str = ESTABLISHED, start: dt.date | None = None,
              end: dt.date | None = None, period: Column | None = None,
              period_name: str = "month") -> DataFrame:
    """Coach scorecard over the cleaned meetings dated in ``[start, end)``.

    Mission flags always come from each customer's full history.  Columns:
    six outcome sums (nulls skipped, all-null gives 0), their total,
    ``achieving_mission`` (established: meetings of achieving customers;
    corrected: distinct achieving customers), distinct customers and
    meetings.  With ``period`` (a column expression such as the month of the
    meeting) there is one row per coach and period, the period last.
    A coach without rows in the window has no row.  Meetings that carry their
    customer's flags already, as in :func:`mission_master` under the same
    semantics, are cut to the window before they are grouped.
    """
    _check(semantics)
    in_window = _in_window(start, end)
    if period is not None:
        in_window = in_window & F.col("date_time_c").isNotNull()
    extra = [period.alias(period_name)] if period is not None else []
    if "achieved" in clean.columns:
        flagged = clean.where(in_window).groupBy("customer_c", "coach", *extra).agg(
            *[F.sum(o).alias(f"win_{o}") for o in OUTCOMES], F.count("id").alias("win_meetings"),
            F.max("achieved").alias("achieved"))
        return _coach_totals(flagged, semantics, [period_name] if period is not None else [])
    pairs = clean.groupBy("customer_c", "coach", *extra).agg(
        *[F.sum(o).alias(f"all_{o}") for o in OUTCOMES],
        *[F.sum(F.when(in_window, F.col(o))).alias(f"win_{o}") for o in OUTCOMES],
        F.count(F.when(in_window, F.col("id"))).alias("win_meetings"),
    )
    return scorecard_from_pairs(pairs, semantics, [period_name] if period is not None else [])


def customer_coach_totals(clean: DataFrame) -> DataFrame:
    """One row per (customer, coach): outcome sums and meeting count.

    This is the pre-aggregated form the scorecard is computed from; with no
    date window the all-time and in-window measures coincide.
    """
    sums = [F.sum(o) for o in OUTCOMES]
    return clean.groupBy("customer_c", "coach").agg(
        *[s.alias(f"all_{o}") for s, o in zip(sums, OUTCOMES)],
        *[F.sum(o).alias(f"win_{o}") for o in OUTCOMES],
        F.count("id").alias("win_meetings"),
    )


def scorecard_from_pairs(pairs: DataFrame, semantics: str = ESTABLISHED,
                         extra_keys: list[str] | None = None) -> DataFrame:
    """Coach totals from per-(customer, coach[, period]) rows.

    ``pairs`` holds ``all_<outcome>`` (the customer's all-time sums at this
    key, used for the mission flags), ``win_<outcome>`` and ``win_meetings``
    (the part inside the report window).  Flags come from a window over the
    customer's rows of this small table.
    """
    _check(semantics)
    extra_keys = extra_keys or []
    by_customer = Window.partitionBy("customer_c")
    customer_sums = {o: F.coalesce(F.sum(f"all_{o}").over(by_customer), F.lit(0)) for o in OUTCOMES}
    achieved = _flag_exprs(customer_sums, semantics)["achieved"]
    return _coach_totals(pairs.withColumn("achieved", achieved), semantics, extra_keys)


def _coach_totals(pairs: DataFrame, semantics: str, extra_keys: list[str]) -> DataFrame:
    flagged = pairs.where(F.col("win_meetings") > 0)
    if semantics == ESTABLISHED:
        achieving = F.sum(F.when(F.col("achieved"), F.col("win_meetings")).otherwise(F.lit(0)))
    else:
        achieving = F.count_if(F.col("achieved"))
    totals = flagged.groupBy("coach", *extra_keys).agg(
        *[F.coalesce(F.sum(f"win_{o}"), F.lit(0)).cast("long").alias(o) for o in OUTCOMES],
        achieving.cast("long").alias("achieving_mission"),
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("win_meetings").cast("long").alias("total_meetings"),
    )
    total = sum((F.col(o) for o in OUTCOMES[1:]), F.col(OUTCOMES[0]))
    out = totals.withColumn("total_outcomes", total)
    return out.select(*SCORECARD_COLUMNS, *extra_keys)


def coach_scorecard(clean: DataFrame, semantics: str = ESTABLISHED) -> DataFrame:
    """All-time coach scorecard, one row per coach name."""
    return scorecard(clean, semantics)


def trailing_scorecard(clean: DataFrame, as_of: dt.date, days: int = 14,
                       semantics: str = ESTABLISHED, bounded: bool = False) -> DataFrame:
    """Scorecard over meetings from midnight ``days`` days before ``as_of`` onward.

    Unbounded by default, so scheduled meetings after the run date count;
    ``bounded`` closes the window at the end of the run date.
    """
    start = as_of - dt.timedelta(days=days)
    end = as_of + dt.timedelta(days=1) if bounded else None
    return scorecard(clean, semantics, start=start, end=end)


def trailing_master_rows(master: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """Mission-master rows dated on or after midnight ``days`` days before ``as_of``."""
    return master.where(F.col("date_time_c") >= as_midnight(as_of - dt.timedelta(days=days)))


def coach_scorecard_by_month(clean: DataFrame, semantics: str = ESTABLISHED) -> DataFrame:
    """Scorecard per coach and calendar month (first day of the month)."""
    month = F.trunc(F.col("date_time_c").cast("date"), "month")
    return scorecard(clean, semantics, period=month, period_name="month")


def pacing(totals: DataFrame, as_of: dt.date, year_start: dt.date,
           meetings_target: float = 640, outcomes_target: float = 235) -> DataFrame:
    """Totals against annual targets prorated by whole days elapsed over 365.

    progress = total / (fraction * target), delta = progress - 1; both null
    when the fraction is 0.  Every coach is held to the whole target.
    """
    fraction = prorated_fraction(year_start, as_of)
    mp = progress("total_meetings", fraction, meetings_target)
    op = progress("total_outcomes", fraction, outcomes_target)
    return totals.select(
        "coach", "total_meetings", mp.alias("meetings_progress"),
        (mp - F.lit(1.0)).alias("meetings_delta"), "total_outcomes",
        op.alias("outcomes_progress"), (op - F.lit(1.0)).alias("outcomes_delta"),
    )


def target_pacing(clean: DataFrame, as_of: dt.date, year_start: dt.date,
                  meetings_target: float = 640, outcomes_target: float = 235,
                  semantics: str = ESTABLISHED) -> DataFrame:
    """Each coach's all-time totals against prorated annual targets."""
    return pacing(coach_scorecard(clean, semantics), as_of, year_start,
                  meetings_target, outcomes_target)


def target_pacing_year_to_date(clean: DataFrame, as_of: dt.date, year_start: dt.date,
                               meetings_target: float = 640,
                               outcomes_target: float = 235) -> DataFrame:
    """Pacing that compares only meetings from ``year_start`` through ``as_of``."""
    rows = clean.where(_in_window(year_start, as_of + dt.timedelta(days=1)))
    total = sum((F.coalesce(F.sum(o), F.lit(0)) for o in OUTCOMES[1:]),
                F.coalesce(F.sum(OUTCOMES[0]), F.lit(0)))
    totals = rows.groupBy("coach").agg(
        F.count("id").alias("total_meetings"), total.cast("long").alias("total_outcomes"))
    return pacing(totals, as_of, year_start, meetings_target, outcomes_target)
