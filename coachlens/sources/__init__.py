"""Readers for the input tables and writers for report output."""

from coachlens.sources.tables import SchemaMismatchError, conform, load_table, read_table, table_path
from coachlens.sources.exports import read_export
from coachlens.sources.sinks import (
    dated_path,
    latest_version,
    snapshot,
    write_bundle,
    write_csv,
    write_csv_indexed,
    write_dated,
)

__all__ = [
    "SchemaMismatchError",
    "conform",
    "dated_path",
    "load_table",
    "read_export",
    "read_table",
    "latest_version",
    "snapshot",
    "table_path",
    "write_bundle",
    "write_csv",
    "write_csv_indexed",
    "write_dated",
]
