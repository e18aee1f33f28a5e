"""The three reading tables in one long form: kind, value and extra value columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaframe.operators.asof import locate
from seaframe.schemas import KIND_ORDER, READING_KINDS

LONG_COLUMNS = ("kind", "id", "float_id", "measurement_date", "depth_meters", "value", "quality_flag")


def as_long(kind: str, readings: DataFrame, extra: bool = False) -> DataFrame:
    """One reading table with its value column renamed to ``value`` and a ``kind`` literal."""
    _, value_col, extra_col = READING_KINDS[kind]
    cols = [F.lit(kind).alias("kind"), "id", "float_id", "measurement_date", "depth_meters",
            F.col(value_col).alias("value"), "quality_flag"]
    if extra:
        cols.append(F.col(extra_col).alias("extra"))
    return readings.select(*cols)


def long_readings(tables: dict[str, DataFrame], extra: bool = False) -> DataFrame:
    """Union of the reading tables in long form, in kind order."""
    frames = [as_long(k, tables[k], extra) for k in KIND_ORDER if k in tables]
    return reduce(DataFrame.unionByName, frames)


def locate_readings(floats: DataFrame, tables: dict[str, DataFrame], save_matches: bool = False) -> DataFrame:
    """Every reading with the position and stored region of its float's last fix at or before it."""
    return locate(long_readings(tables), floats, save_matches)
