"""Column headers of the established report files.

The library names columns in snake_case; report files can carry the headers
their readers know instead.  Each mapping goes from library name to header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coachlens.operators.projection import rename_columns

# Headers of the coach scorecards, pacing table and meeting-level files.
SERVICE_DELIVERY = {
    "coach": "Mgr. of SD",
    "debt": "Debt",
    "credit": "Credit",
    "banking": "Banking",
    "assets": "Assets",
    "taxes": "Taxes",
    "goals": "Goals",
    "total_outcomes": "Total Outcomes",
    "achieving_mission": "Achieving Mission",
    "total_customers": "Total Customers",
    "total_meetings": "Total Meetings",
    "meetings_progress": "Meetings Progress",
    "meetings_delta": "Meetings Delta",
    "outcomes_progress": "Outcomes Progress",
    "outcomes_delta": "Outcomes Delta",
    "deficit_oriented": "DeficitOrientedkey_x",
    "asset_oriented": "AssetOrientedkey_x",
    "achieved": "Achievedkey_x",
}

# Columns that the cleaned meeting file carries empty; the master file fills them.
UNSET_FLAGS = ("DeficitOriented", "AssetOriented", "Achieved")

# Headers of the credit pull file.
CREDIT_PULLS = {
    "participant_id": "Participant Site Identifier",
    "name": "Name",
    "coach": "Coach",
    "monthly_wages": "Customer's Monthly Wages",
    "monthly_nonearned_income": "Customer's Monthly NonEarned Income",
    "pull_date": "Customer Pull Dates",
    "last_pull_date": "Date of Last Pull",
    "days_since_last_pull": "Number of Days Since Last Pull Date",
}

# Headers of the clinic outcome workbook sheets.
CLINIC_OUTCOMES = {
    "subject_id": "Subject Identifier",
    "customer_name": "Customer Name",
    "coach_met_with": "Coach Met With",
    "most_recent_meeting_date": "Most Recent Meeting Date",
    "autodeduction_date": "AutodeductionDate",
    "saved_twice_date": "SavedTwiceDate",
    "credit_outcome_date": "CreditOutcomeDate",
    "debt_outcome_date": "DebtOutcomeDate",
    "goal_outcome_date": "GoalOutcomeDate",
    "tax_outcome_date": "TaxOutcomeDate",
    "banking_outcome_date": "BankingOutcomeDate",
}

# Headers of the two credit rosters: the database column names.
CREDIT_ROSTERS = {
    "primary_coach": "primary_coach_c",
    "baseline_date": "credit_score_baseline_meeting_date_c",
    "baseline_amount": "credit_baseline_amount_c",
    "active_amount": "credit_active_meeting_amount_c",
    "score_change": "credit_score_change_c",
    "credit_outcome": "credit_outcome_c",
    "credit_outcome_meeting_number": "credit_outcome_meeting_number_c",
    "credit_outcome_meeting_date": "credit_outcome_meeting_date_c",
    "baseline_meeting_number": "credit_score_baseline_meeting_c",
    "total_meetings": "total_meetings_c",
}


def labelled(df: DataFrame, mapping: dict[str, str] | None) -> DataFrame:
    """Rename columns to report headers; ``None`` keeps library names."""
    return rename_columns(df, mapping) if mapping else df
