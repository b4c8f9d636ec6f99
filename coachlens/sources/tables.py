"""Schema-checked loads of the input tables.

A load declares the schema it expects.  Every declared column must be
present with exactly the declared type, otherwise the load fails before any
data is read; the result keeps the stored column order, because the outcome
exports are later trimmed by dropping column ranges by position.  Rows are
never deduplicated or filtered here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coachlens import schemas


class SchemaMismatchError(ValueError):
    """A declared column is missing from the stored table or has another type."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and keep the declared columns in stored order."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name!r}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    declared = {f.name for f in schema.fields}
    return df.select(*[f"`{c}`" for c in df.columns if c in declared])


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a self-describing table (Parquet or ORC) and check it against ``schema``."""
    df = spark.read.format(fmt).load(path)
    return conform(df, schema, name or path)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one of the known input tables from a folder of Parquet files."""
    return read_table(spark, table_path(folder, name), schemas.TABLES[name], name)
