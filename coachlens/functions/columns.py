"""Scalar column expressions used by the reports.

All are built from ``pyspark.sql.functions``; none evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def threshold_flag(c: Column | str, at_least: float = 1) -> Column:
    """1 when a count reaches ``at_least``, else 0; null and NaN give 0.

    Spark orders NaN above every number, so NaN is turned into null first.
    """
    value = _col(c)
    cleaned = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
    return F.when(cleaned >= F.lit(at_least), F.lit(1)).otherwise(F.lit(0))


def bool_to_int(c: Column | str) -> Column:
    """true/false to 1/0; null stays null."""
    return _col(c).cast("int")


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values, many to one; values without a mapping pass through."""
    value = _col(c)
    if not mapping:
        return value
    pairs = []
    for key, new in mapping.items():
        pairs += [F.lit(key), F.lit(new)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), value), value)


def any_present(*cols: Column | str) -> Column:
    """True when any of the columns is not null; never null."""
    out = F.lit(False)
    for c in cols:
        out = out | _col(c).isNotNull()
    return out


def row_total(*cols: Column | str) -> Column:
    """Sum across a row, skipping nulls."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(_col(c), F.lit(0))
    return total


def as_midnight(day: dt.date | str) -> Column:
    """Midnight at the start of ``day`` as a zone-less timestamp literal."""
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return F.lit(text).cast("date").cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional days from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def days_since(c: Column | str, as_of: dt.date | str) -> Column:
    """Signed, fractional days from a timestamp to midnight of the run date."""
    return days_between(c, as_midnight(as_of))


def prorated_fraction(year_start: dt.date | str, as_of: dt.date | str) -> Column:
    """Whole days from ``year_start`` to ``as_of`` over 365, uncapped."""
    start = F.lit(str(year_start)).cast("date")
    end = F.lit(str(as_of)).cast("date")
    return F.datediff(end, start) / F.lit(365)


def prorated_target(target: float, year_start: dt.date | str, as_of: dt.date | str) -> Column:
    """Annual ``target`` times whole days elapsed over 365: the expected total by ``as_of``."""
    return prorated_fraction(year_start, as_of) * F.lit(float(target))


def progress(actual: Column | str, fraction: Column, target: float) -> Column:
    """actual / (fraction * target); null when the expected value is 0."""
    expected = fraction * F.lit(float(target))
    return F.try_divide(_col(actual).cast("double"), expected)


def status_in(c: Column | str, statuses: Iterable[str]) -> Column:
    """True for an exact match with one of ``statuses``; anything else, null included, is false."""
    return F.coalesce(_col(c).isin(list(statuses)), F.lit(False))
