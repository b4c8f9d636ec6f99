"""Clinic outcome report over the two case-management exports.

The outcome export has one row per subject with the date each outcome was
first reached; the cash-value export has banking outcomes.  Both are trimmed
to recent rows, merged on subject with a full outer merge (null subject ids
pair with each other, repeated ids multiply), and the outcome dates are
turned into true/false flags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.functions.columns import any_present
from coachlens.operators.filters import filter_since
from coachlens.operators.joins import DEFAULT_HOT_ROWS, merge_outer
from coachlens.operators.projection import drop_column_range, drop_columns

OUTCOME_DATES = (
    "autodeduction_date", "saved_twice_date", "credit_outcome_date", "debt_outcome_date",
    "goal_outcome_date", "tax_outcome_date",
)
FLAG_SOURCES = {
    "asset_outcome": ("autodeduction_date", "saved_twice_date"),
    "credit_outcome": ("credit_outcome_date",),
    "debt_outcome": ("debt_outcome_date",),
    "goal_outcome": ("goal_outcome_date",),
    "tax_outcome": ("tax_outcome_date",),
    "banking_outcome": ("banking_outcome_date",),
}
IDENTITY = ("subject_id", "customer_name", "coach_met_with", "most_recent_meeting_date")


def recent_outcome_subjects(outcome_sheet: DataFrame, since: dt.date,
                            until: dt.date | None = None) -> DataFrame:
    """Outcome rows whose latest meeting is on or after ``since``, trimmed to
    identity, coach and outcome dates (pass-through detail dropped by range
    in stored column order)."""
    kept = filter_since(outcome_sheet, "most_recent_meeting_date", since, until)
    kept = drop_column_range(kept, "attributed_staff_name", "debt_active_amount")
    return drop_columns(kept, ["assigned_staff", "participant_id", "total_meetings",
                               "max_time_with_coach"])


def recent_banking_outcomes(cash_value_sheet: DataFrame, since: dt.date,
                            until: dt.date | None = None) -> DataFrame:
    """Banking rows taken on or after ``since``, trimmed to subject and outcome date."""
    kept = filter_since(cash_value_sheet, "date_taken", since, until)
    kept = drop_column_range(kept, "subject_name", "banking_binary")
    return drop_columns(kept, ["banking_outcome_min_date"])


def all_outcomes(outcome_sheet: DataFrame, cash_value_sheet: DataFrame, since: dt.date,
                 until: dt.date | None = None, match_nulls: bool = True,
                 hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Full outer merge of the trimmed exports on subject_id.

    ``match_nulls`` pairs null subject ids with each other; without it they
    never match (SQL semantics).  The date filter applies before the merge,
    so a subject seen only in banking rows has a null name.
    """
    left = recent_outcome_subjects(outcome_sheet, since, until)
    right = recent_banking_outcomes(cash_value_sheet, since, until)
    return merge_outer(left, right, "subject_id", match_nulls=match_nulls, hot_rows=hot_rows)


def outcome_flags(merged: DataFrame) -> DataFrame:
    """The merged rows with the seven outcome dates replaced by six flags.

    A flag is true when its date is present; a date before the cutoff still
    counts.  Flags are never null.
    """
    flags = [any_present(*cols).alias(name) for name, cols in FLAG_SOURCES.items()]
    return merged.select(*IDENTITY, *flags)


def outcome_totals_by_coach(flags: DataFrame) -> DataFrame:
    """Per coach named in the export (null is its own group), rows and the
    number reaching each outcome; merge-multiplied rows count as they occur."""
    return flags.groupBy("coach_met_with").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(name)).alias(name.replace("_outcome", "_outcomes"))
          for name in FLAG_SOURCES])


def duplicate_subject_keys(outcome_sheet: DataFrame) -> DataFrame:
    """Subject ids on two or more export rows, with how many rows are distinct.

    Distinct rows are counted by grouping on every column (nulls equal), then
    re-grouping by subject, so no row is compared pairwise.
    """
    cols = [F.col(f"`{c}`") for c in outcome_sheet.columns]
    distinct_rows = (outcome_sheet.where(F.col("subject_id").isNotNull())
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")))
    per = distinct_rows.groupBy("subject_id").agg(
        F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per.where(F.col("rows") >= 2)
