"""Writers for report output.

Report writers replace earlier output at their path, so a rerun for the same
run date gives the same files; snapshots add a version.  Output is a folder of part files; order is
carried by a global sort where a report promises it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coachlens.operators.row_index import with_row_index

# CSV options that keep values as they are: no trimming, quotes doubled
# rather than backslash-escaped, and zone-less timestamps in ISO form.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


#: Rows that spreadsheet programs open, the header included.
SPREADSHEET_ROWS = 1_048_576


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, saved: bool = False) -> None:
    """Write CSV with a header, replacing earlier output.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the sorted report.  ``saved`` says that the
    rows come from a saved table and are cheap to count: with more rows than
    a spreadsheet program opens, the part files are gzipped, which programs
    that read CSV undo by themselves.
    """
    out = df.orderBy(*order_by) if order_by else df
    packed = {"compression": "gzip"} if saved and df.count() >= SPREADSHEET_ROWS else {}
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS, **packed).csv(path)


def write_csv_indexed(df: DataFrame, path: str, order_by: list[str],
                      index_name: str = "row_number") -> DataFrame:
    """Write CSV with a leading 0-based row number and return what was written.

    Numbers are assigned without moving all rows into one task: see
    :func:`coachlens.operators.row_index.with_row_index`.
    """
    indexed = with_row_index(df, index_name, order_by)
    indexed.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return indexed


def dated_path(base: str, name: str, as_of: dt.date | str) -> str:
    """Output location named after the run date, so each day's output is kept."""
    day = as_of.isoformat() if isinstance(as_of, dt.date) else str(as_of)
    return f"{base.rstrip('/')}/{name}_{day}"


def write_dated(df: DataFrame, base: str, name: str, as_of: dt.date | str,
                order_by: list[str] | None = None, saved: bool = False) -> str:
    """Write CSV to ``{base}/{name}_{as_of}``, replacing that day's earlier output."""
    path = dated_path(base, name, as_of)
    write_csv(df, path, order_by, saved)
    return path


#: Folder beside a stage's versions that lists the complete ones.
PUBLISHED = "published"


def snapshot(df: DataFrame, base: str, stage: str, **facts: int) -> DataFrame:
    """Save an intermediate table as Parquet and continue from the saved copy.

    Every call writes a new version in a folder of its own and publishes it
    when it is complete, so that a table read from an earlier version stays
    readable.  Later stages read the files instead of recomputing the lineage,
    which also keeps an audit copy of each stage and survives lost executors.
    ``facts`` are numbers to publish with the version.
    """
    spark, path, version = df.sparkSession, f"{base.rstrip('/')}/{stage}", uuid.uuid4().hex
    df.write.parquet(f"{path}/{version}")
    entry = spark.range(1).select(F.lit(time.time_ns()).alias("at"), F.lit(version).alias("version"),
                                  *[F.lit(value).cast("long").alias(name) for name, value in facts.items()])
    entry.coalesce(1).write.mode("append").parquet(f"{path}/{PUBLISHED}")
    return spark.read.parquet(f"{path}/{version}")


def latest_version(spark: SparkSession, base: str, stage: str) -> tuple[DataFrame, Row] | None:
    """The newest complete version of a stage and what was published with it; None if there is none."""
    path = f"{base.rstrip('/')}/{stage}"
    try:
        published = spark.read.parquet(f"{path}/{PUBLISHED}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = published.orderBy(F.desc("at"), "version").first()
    return (spark.read.parquet(f"{path}/{newest.version}"), newest) if newest else None


def write_bundle(frames: dict[str, DataFrame], path: str, fmt: str = "parquet", saved: bool = False) -> None:
    """Write several named tables as one report: one dataset per name under ``path``.

    ``saved`` is for CSV and as in :func:`write_csv`.
    """
    for name, frame in frames.items():
        if fmt == "csv":
            write_csv(frame, f"{path.rstrip('/')}/{name}", saved=saved)
        else:
            frame.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{name}")
