"""Reports maintained continuously as meeting and touchpoint records arrive.

New records land as Parquet files matching a path pattern; each query reads
them as a file stream with a declared schema, joins the static customer and
roster tables, and keeps an output table current.  Progress and state live
in a checkpoint folder, so a stopped query resumes without losing or
repeating rows.  No watermark is set: late records are never discarded.

- ``clean_meetings``: cleaned rows appended to a Parquet table (the file
  sink commits each micro-batch exactly once).  ``hot``, in this and the other
  meeting queries, holds the customers whose join is to be split.
- ``coach_scorecard``: per-(customer, coach) totals kept as streaming state;
  after each micro-batch the scorecard is recomputed from that state (one
  row per customer and coach, far smaller than the meetings) and the output
  table is replaced.
- ``daily_meetings_by_coach``: per (coach, day) counts kept as state; the
  changed day rows of each micro-batch are upserted into the output table.
- ``last_pull``: per-participant latest pull and count kept as state; the
  changed participants of each micro-batch are upserted by participant id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coachlens import schemas
from coachlens.functions.columns import status_in
from coachlens.plans import meetings as mt
from coachlens.plans.credit_pulls import PULLED_STATUSES, active_export_names
from coachlens.operators.joins import checked_broadcast
from coachlens.streaming.upsert import upsert


def record_stream(spark: SparkSession, pattern: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files matching ``pattern`` with ``table``'s declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_meetings(stream: DataFrame, customers: DataFrame, coaches: DataFrame,
                   output: str, checkpoint: str, semantics: str = mt.ESTABLISHED,
                   available_now: bool = True, hot: DataFrame | None = None) -> StreamingQuery:
    """Append cleaned meetings to the Parquet table at ``output``."""
    cleaned = mt.clean_meetings(stream, customers, coaches, semantics, hot=hot)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    return _run(writer, available_now)


def coach_scorecard(stream: DataFrame, customers: DataFrame, coaches: DataFrame,
                    output: str, checkpoint: str, semantics: str = mt.ESTABLISHED,
                    available_now: bool = True, hot: DataFrame | None = None) -> StreamingQuery:
    """Keep the all-time coach scorecard at ``output`` current."""
    pairs = mt.customer_coach_totals(mt.clean_meetings(stream, customers, coaches, semantics, hot=hot))

    def write(batch: DataFrame, batch_id: int) -> None:
        mt.scorecard_from_pairs(batch, semantics).write.mode("overwrite").parquet(output)

    writer = (pairs.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def daily_meetings_by_coach(stream: DataFrame, customers: DataFrame, coaches: DataFrame,
                            output: str, checkpoint: str,
                            available_now: bool = True, hot: DataFrame | None = None) -> StreamingQuery:
    """Per coach and calendar day: cleaned meetings and outcomes, upserted at ``output``.

    Each micro-batch emits the (coach, day) rows whose totals changed,
    however late or early their meetings arrive, and upserts them.
    """
    cleaned = mt.clean_meetings(stream, customers, coaches, hot=hot).where(
        F.col("date_time_c").isNotNull())
    outcomes = sum((F.coalesce(F.col(o), F.lit(0)) for o in mt.OUTCOMES[1:]),
                   F.coalesce(F.col(mt.OUTCOMES[0]), F.lit(0)))
    daily = cleaned.groupBy("coach", F.to_date("date_time_c").alias("day")).agg(
        F.count(F.lit(1)).alias("meetings"), F.sum(outcomes).cast("long").alias("outcomes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, output, batch_id)

    writer = (daily.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def last_pull(stream: DataFrame, coaches: DataFrame, output: str,
              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per participant: latest credit pull by an active coach and pull rows.

    A pull's age depends on the run date, so readers compute it.

    Each micro-batch emits the participants whose latest pull or pull count
    changed and upserts them by participant id.
    """
    names = checked_broadcast(active_export_names(coaches))
    pulls = (stream.join(names, F.col("coach") == F.col("__active_name"), "left_semi")
             .where(status_in("credit_status", PULLED_STATUSES)
                    & F.col("participant_id").isNotNull()))
    per = pulls.groupBy("participant_id").agg(
        F.max("meeting_date").alias("last_pull_date"), F.count(F.lit(1)).alias("pulls"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, output, batch_id)

    writer = (per.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)
