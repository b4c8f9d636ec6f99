"""Column builders: scalar expressions that stay inside Spark's generated code."""

from coachlens.functions.columns import (
    any_present,
    as_midnight,
    bool_to_int,
    days_between,
    days_since,
    progress,
    prorated_fraction,
    prorated_target,
    recode,
    row_total,
    status_in,
    threshold_flag,
)

__all__ = [
    "any_present",
    "as_midnight",
    "bool_to_int",
    "days_between",
    "days_since",
    "progress",
    "prorated_fraction",
    "prorated_target",
    "recode",
    "row_total",
    "status_in",
    "threshold_flag",
]
