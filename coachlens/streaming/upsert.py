"""Keyed upserts of micro-batch results into a table with one row per key.

Each micro-batch writes its changed rows to a folder of its own, named by the
batch id, so a replay after a stop only rewrites that folder.  After a run the
changes are merged into a new version of the table, which is published with the
last batch it holds; until then readers go on with the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.sources.sinks import latest_version, snapshot

BATCH = "changed_in"
CHANGES, TABLE = "changes", "table"


def upsert(changed: DataFrame, output: str, batch_id: int) -> None:
    """Record the rows of ``changed``, one per key, as of this micro-batch."""
    changed.write.mode("overwrite").parquet(f"{output}/{CHANGES}/{BATCH}={batch_id}")


def merge_changes(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Bring the table up to the last micro-batch and return it, with one row per key.

    Reads only the newest version and the batches since.  A stop before the
    new version is published changes nothing; the next call merges again.
    """
    table = latest_version(spark, output, TABLE)
    upto = table[1].upto if table else -1
    changes = spark.read.parquet(f"{output}/{CHANGES}").where(F.col(BATCH) > upto)
    newest = changes.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return table[0] if table else changes.drop(BATCH)
    rows = changes.unionByName(table[0].withColumn(BATCH, F.lit(upto).cast("int"))) if table else changes
    row = F.struct(*[c for c in rows.columns if c not in (*keys, BATCH)])
    current = rows.groupBy(*keys).agg(F.max_by(row, F.col(BATCH)).alias("row")).select(*keys, "row.*")
    return snapshot(current, output, TABLE, upto=newest)
