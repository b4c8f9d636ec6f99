"""Parallel extracts from the CRM database over JDBC.

The table is read in ``num_partitions`` key ranges of a numeric, date or
timestamp column, each by its own task, with the column types declared
through ``customSchema`` so nothing is inferred.  The declared columns are
checked before any rows are written, and the extract is written with
Spark's commit protocol, so a failed read leaves no partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coachlens.sources.tables import conform


def custom_schema(schema: T.StructType) -> str:
    """The ``customSchema`` option text for a declared schema."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 1, properties: dict[str, str] | None = None,
              fetch_size: int = 10_000, conditions: list[str] | None = None) -> DataFrame:
    """Read ``table`` (a name or a parenthesised subquery with an alias).

    With ``partition_column`` the read is split into ``num_partitions`` key
    ranges between the bounds; rows outside the bounds still land in the
    first or last range, so every row is read exactly once whatever the
    bounds.  A table with a text key is split by ``conditions`` instead, one
    task each (see :mod:`coachlens.sources.id_ranges`).  A declared column that the database lacks fails the read.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("customSchema", custom_schema(schema))
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if conditions:
        return conform(reader.jdbc(url, table, predicates=conditions), schema, table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return conform(reader.load(), schema, table)


def extract(df: DataFrame, path: str) -> None:
    """Write an extract as Parquet; files appear only when the whole job commits."""
    df.write.mode("errorifexists").parquet(path)
