"""coachlens: Spark jobs for financial-coaching case data.

The library turns CRM customer and meeting records, a coach roster and
spreadsheet exports from a case-management system into the reports a
coaching programme runs every two weeks: cleaned meetings, per-customer
mission flags, coach scorecards, target pacing, credit rosters, credit-pull
recency and the clinic outcome workbook.  Everything is an ordinary Spark
DataFrame plan; run dates, rosters and targets are arguments.
"""

__version__ = "0.1.0"
