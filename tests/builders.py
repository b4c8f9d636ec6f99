"""Small input tables built inside the tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt

from coachlens import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    schema = schemas.TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def coaches(spark, rows):
    return table(spark, "coaches", rows)


# Made-up staff list for the tests: ids K0..K3 are active, K0 and the rest map to
# three names, two ids (K2, K3) share one name.
ROSTER_ROWS = [
    {"coach_id": "K0", "full_name": "Coach A", "export_name": "A, Coach", "active": True},
    {"coach_id": "K1", "full_name": "Coach B", "export_name": "B, Coach", "active": True},
    {"coach_id": "K2", "full_name": "Coach C", "export_name": "C, Coach", "active": True},
    {"coach_id": "K3", "full_name": "Coach C", "export_name": "C , Coach", "active": True},
    {"coach_id": "K9", "full_name": "Coach Z", "export_name": "Z, Coach", "active": False},
]


CLEAN = ("id string, date_time_c timestamp_ntz, customer_c string, coach string, debt int, credit int, banking int,"
         " assets int, taxes int, goals int, createddate timestamp_ntz")


def cleaned(spark, rows):
    """Cleaned meetings M00000, M00001, ... from (customer, coach, date, outcomes reached, date entered)."""
    names = ("debt", "credit", "banking", "assets", "taxes", "goals")
    return spark.createDataFrame(
        [(f"M{i:05}", ts(day) if day else None, who, coach, *[int(o in reached) for o in names], ts(entered or day or "2019-01-01"))
         for i, (who, coach, day, reached, entered) in enumerate(rows)], CLEAN)
