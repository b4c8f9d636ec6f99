"""Reference SQL for the reports, one file per report, in DuckDB's dialect.

Each statement reads the input tables as views under their own names
(``crm_meetings``, ``crm_customers``, ``coaches``, ``touchpoints``,
``outcome_sheet``, ``cash_value_sheet``) with the default run parameters,
and states what the Spark job of the same name returns.  The tests run both
and compare the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
