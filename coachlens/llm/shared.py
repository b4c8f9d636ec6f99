"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coachlens.session import checkpoint_dir, shared_path

#: Texts turned into Python objects at a time; bounds a worker's memory.
SLICE_ROWS = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, without its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """As ``checkpointed``, for the results of a loop's steps.

    A checkpoint keeps the size that Spark estimated.  Where every step joins
    the last one's result with itself, that number soon has millions of digits
    and planning stops; a written table has its true size.
    """
    path = shared_path(df.sparkSession, f"step-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def slices(batch: pa.RecordBatch, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Short consecutive parts of an Arrow batch."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_columns(df: DataFrame, make: Callable[[], Callable[..., Sequence[Sequence]]], schema: str) -> DataFrame:
    """One output row per input row, computed a few hundred rows at a time.

    ``make`` runs once per task and returns the function that turns the input
    columns, as lists, into the output columns.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = make()
        for batch in batches:
            for part in slices(batch):
                out = columns(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(out, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., Sequence]], schema: str) -> DataFrame:
    """As ``map_columns``, with a function from the values of one row to those of its output row."""
    def by_row() -> Callable[..., Sequence[Sequence]]:
        row = make()
        return lambda *columns: list(zip(*map(row, *columns)))

    return map_columns(df, by_row, schema)
