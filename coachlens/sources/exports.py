"""Spreadsheet exports of the case-management system.

The system exports workbooks; here they arrive as a folder of CSV files
(first row is the header) or as Parquet.  Raw headers such as
``Date Taken_135`` are mapped to library column names on read.  As with any
CSV, an empty field reads as null, so empty text and null are not told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coachlens.sources.tables import conform

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv",
                headers: dict[str, str] | None = None) -> DataFrame:
    """Load an export with a declared schema.

    ``headers`` maps raw header text to the names in ``schema``; with it, only
    the columns it names are declared.  Columns keep their order in the file
    and columns that are not declared are left out.  A declared column missing
    from the file, a value that does not parse as its declared type, or a file
    of the folder with another header fails the load.
    """
    if headers:
        schema = T.StructType([f for f in schema.fields if f.name in headers.values()])
    headers = headers or {}
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if fmt == "csv":
        types = {f.name: f.dataType for f in schema.fields}
        stored = reader.csv(path).columns  # reads one header line
        df = reader.schema(T.StructType([
            T.StructField(c, types.get(headers.get(c, c), T.StringType())) for c in stored])).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    renamed = df.toDF(*[headers.get(c, c) for c in df.columns])
    return conform(renamed, schema, path)
