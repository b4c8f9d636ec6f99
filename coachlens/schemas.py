"""Declared schemas of the input tables.

Column order is part of the schema: the outcome exports are trimmed by
dropping ranges of columns in stored order, so loads keep that order.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, B, L, D, DT, TS = (
    T.StringType(),
    T.BooleanType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
)

COACHES = _struct(
    ("coach_id", S),
    ("full_name", S),
    ("export_name", S),
    ("active", B),
)

CRM_CUSTOMERS = _struct(
    ("id", S),
    ("name", S),
    ("primary_coach_c", S),
    ("fake_customer_c", B),
    ("credit_score_baseline_meeting_date_c", DT),
    ("credit_score_baseline_meeting_c", L),
    ("credit_baseline_amount_c", D),
    ("credit_active_meeting_amount_c", D),
    ("credit_score_change_c", D),
    ("credit_outcome_c", B),
    ("credit_outcome_meeting_number_c", L),
    ("credit_outcome_meeting_date_c", DT),
    ("total_meetings_c", L),
)

CRM_MEETINGS = _struct(
    ("id", S),
    ("date_time_c", TS),
    ("customer_c", S),
    ("coach_met_with_c", S),
    ("status_c", S),
    ("type_c", S),
    ("subject", S),
    ("debt_outcomes_c", D),
    ("credit_outcome_c", B),
    ("banking_outcome_c", B),
    ("assets_outcome_c", B),
    ("taxes_outcomes_c", D),
    ("createddate", TS),
)

GOALS = _struct(
    ("goal_id", L),
    ("meeting_c", S),
    ("goal_outcomes_c", D),
)

TOUCHPOINTS = _struct(
    ("participant_id", L),
    ("name", S),
    ("coach", S),
    ("monthly_wages", D),
    ("monthly_nonearned_income", D),
    ("meeting_date", TS),
    ("credit_status", S),
)

OUTCOME_SHEET = _struct(
    ("subject_id", L),
    ("customer_name", S),
    ("coach_met_with", S),
    ("most_recent_meeting_date", TS),
    ("attributed_staff_name", S),
    ("enrollment_date", TS),
    ("debt_baseline_amount", D),
    ("debt_active_amount", D),
    ("assigned_staff", S),
    ("participant_id", L),
    ("total_meetings", L),
    ("max_time_with_coach", L),
    ("autodeduction_date", TS),
    ("saved_twice_date", TS),
    ("credit_outcome_date", TS),
    ("debt_outcome_date", TS),
    ("goal_outcome_date", TS),
    ("tax_outcome_date", TS),
)

CASH_VALUE_SHEET = _struct(
    ("subject_id", L),
    ("subject_name", S),
    ("date_taken", TS),
    ("banking_binary", L),
    ("banking_outcome_min_date", TS),
    ("banking_outcome_date", TS),
)

TABLES: dict[str, T.StructType] = {
    "coaches": COACHES,
    "crm_customers": CRM_CUSTOMERS,
    "crm_meetings": CRM_MEETINGS,
    "goals": GOALS,
    "touchpoints": TOUCHPOINTS,
    "outcome_sheet": OUTCOME_SHEET,
    "cash_value_sheet": CASH_VALUE_SHEET,
}

# Column headers of the case-management spreadsheet exports, as the export
# tool writes them, mapped to the column names used in this library.
TOUCHPOINT_EXPORT_HEADERS = {
    "Participant Site Identifier": "participant_id",
    "Name": "name",
    "Last Updated By_135": "coach",
    "Client's Monthly Net Wages:_9016": "monthly_wages",
    "Client's Monthly Non-Earned Income:_9095": "monthly_nonearned_income",
    "Date Taken_135": "meeting_date",
    "Current status of client's credit history:_8979": "credit_status",
}

OUTCOME_EXPORT_HEADERS = {
    "Subject Unique Identifier": "subject_id",
    "Name": "customer_name",
    "LastUpdatedBy": "coach_met_with",
    "DateTaken": "most_recent_meeting_date",
    "Attributed Staff Name_135": "attributed_staff_name",
    "DebtActiveAmount": "debt_active_amount",
    "Assigned Staff": "assigned_staff",
    "Participant Site Identifier": "participant_id",
    "TotalMeetings": "total_meetings",
    "MaxTimeWithCoach": "max_time_with_coach",
    "AutodeductionDate": "autodeduction_date",
    "SavedTwiceDate": "saved_twice_date",
    "CreditOutcomeDate": "credit_outcome_date",
    "DebtOutcomeDate": "debt_outcome_date",
    "GoalOutcomeDate": "goal_outcome_date",
    "TaxOutcomeDate": "tax_outcome_date",
}

CASH_VALUE_EXPORT_HEADERS = {
    "Subject Identifier": "subject_id",
    "Subject Name": "subject_name",
    "DateTaken": "date_taken",
    "BankingBinary": "banking_binary",
    "BankingOutcomeMinDate": "banking_outcome_min_date",
    "BankingOutcomeDate": "banking_outcome_date",
}
