"""The reports, each a function from input DataFrames to a result DataFrame.

``meetings``: eligibility, cleaned meetings, mission flags, scorecards and
pacing.  ``customers``: customer-level views.  ``rosters``: credit rosters
and caseloads.  ``credit_pulls``: credit-report pulls.  ``outcomes``: the
clinic outcome merge and flags.  ``quality``: data-quality views.
``analysis``: figures for planning.
``approx``: approximate dashboard figures.  ``propensity``: the credit
outcome model.  ``reports``: end-to-end runs that also write files.
``sql``: reference SQL stating what the reports return.
"""
