"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x) -> Column:
    """Round half away from zero to two decimals (Spark rounds the decimal form HALF_UP)."""
    return F.round(F.col(x) if isinstance(x, str) else x, 2)


def band_floor(depth, width: float = 100.0) -> Column:
    """Lower bound of the depth band holding ``depth``, as a whole number of metres."""
    d = F.col(depth) if isinstance(depth, str) else depth
    return (F.floor(d / F.lit(width)) * F.lit(int(width))).cast("bigint")


def band_index(depth, width: float = 100.0) -> Column:
    d = F.col(depth) if isinstance(depth, str) else depth
    return F.floor(d / F.lit(width)).cast("bigint")


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def days_between(later, earlier) -> Column:
    """(later - earlier) in fractional days, for timestamp_ntz columns."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    micros = F.unix_micros(a.cast("timestamp")) - F.unix_micros(b.cast("timestamp"))
    return micros.cast("double") / F.lit(86_400_000_000.0)
