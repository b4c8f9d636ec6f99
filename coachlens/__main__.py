"""Command line: run one job over a folder of input tables.

    python -m coachlens service_delivery_report /data/coaching \\
        --as-of 2019-06-21 --year-start 2019-01-01 --out /shared/reports

On a cluster, ship the package (``--py-files coachlens.zip``) and submit
``coachlens/__main__.py`` with the same arguments through spark-submit.

Jobs that return a table print it (``--show``) or write it as Parquet
(``--save PATH``); report jobs also write their own files below ``--out``.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect

from coachlens import jobs
from coachlens.session import build_session


def available_jobs() -> dict[str, object]:
    return {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if not n.startswith("_") and f.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="coachlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--year-start", type=dt.date.fromisoformat)
    parser.add_argument("--since", type=dt.date.fromisoformat)
    parser.add_argument("--coach-id")
    parser.add_argument("--meetings-target", type=float)
    parser.add_argument("--outcomes-target", type=float)
    parser.add_argument("--hot-rows", type=int,
                        help="rows one key may have before its joins are split")
    parser.add_argument("--exports", help="folder of the raw CSV exports: touchpoints, outcome_sheet, cash_value_sheet")
    parser.add_argument("--out", help="folder for report files")
    parser.add_argument("--save", help="write the returned table as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    overrides = {k: v for k, v in {
        "as_of": args.as_of, "year_start": args.year_start, "since": args.since,
        "coach_id": args.coach_id, "meetings_target": args.meetings_target,
        "outcomes_target": args.outcomes_target, "hot_rows": args.hot_rows}.items()
        if v is not None}
    accepted = inspect.signature(registry[args.job]).parameters
    if "p" in accepted and args.as_of is None:
        parser.error(f"{args.job} needs --as-of")
    params = dataclasses.replace(jobs.DEFAULTS, **overrides)
    spark = build_session(master=args.master)
    job = registry[args.job]
    kwargs = {}
    if "p" in accepted:
        kwargs["p"] = params
    if "out_base" in accepted and args.out:
        kwargs["out_base"] = args.out
    if "exports" in accepted and args.exports:
        kwargs["exports"] = args.exports
    result = job(spark, args.tables, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
