"""Newest-first pages of the read API, planned as a top-k (TakeOrderedAndProject)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaframe.operators.filters import filter_date_range, filter_floats, region_fix_counts

DEFAULT_LIMIT = 1000


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("measurement_date"), F.desc("id"))


def float_page(floats: DataFrame, region: str | None = None, status: str | None = None,
               limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """One page of fixes, newest first (ties by id descending); a negative limit means no limit."""
    out = _newest_first(filter_floats(floats, region, status))
    if offset:
        out = out.offset(int(offset))
    if limit is not None and limit >= 0:
        out = out.limit(int(limit))
    return out


def newest_measurements(readings: DataFrame, floats: DataFrame | None = None,
                        float_id: str | None = None, start=None, end=None,
                        region: str | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The newest ``limit`` readings, optionally of one float, in a date range and a region.

    With a region, a reading counts once per matching fix of its float, and the repeats count
    toward the limit. Each reading carries its repeat count, so the top-k runs over readings and
    only the winners are expanded, instead of joining all readings to all fixes first.
    """
    cols = readings.columns
    out = readings
    if float_id:
        out = out.where(F.col("float_id") == F.lit(float_id))
    out = filter_date_range(out, start, end)
    bounded = limit is not None and limit >= 0
    if not region:
        out = _newest_first(out)
        return out.limit(int(limit)) if bounded else out
    counted = out.join(region_fix_counts(floats, region), "float_id", "inner")
    repeats = F.col("n_region_fixes")
    if bounded:
        counted = _newest_first(counted).limit(int(limit))
        repeats = F.least(repeats, F.lit(max(1, int(limit))))  # more can't reach the page
    expanded = counted.withColumn("_rep", F.explode(F.sequence(F.lit(1), repeats)))
    expanded = _newest_first(expanded.select(*cols, F.lit(region).alias("ocean_region")))
    return expanded.limit(int(limit)) if bounded else expanded
