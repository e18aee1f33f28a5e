"""Counts and summary statistics. All use Spark's partial (map-side) aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from seaframe.functions.numeric import days_between, month_start

def _active():
    return F.count_if(F.col("status") == F.lit("active")).alias("active_floats")


def _inactive():
    return F.count_if(F.col("status") == F.lit("inactive")).alias("inactive_floats")


def float_statistics(floats: DataFrame) -> DataFrame:
    """Per stored region: fix rows, and rows whose status is exactly 'active' or 'inactive'."""
    return floats.groupBy("ocean_region").agg(
        F.count(F.lit(1)).alias("total_floats"), _active(), _inactive())


def region_float_statistics(floats: DataFrame, region: str) -> DataFrame:
    """The same three row counts for one region, as exactly one row (zeros when nothing matches)."""
    return floats.where(F.col("ocean_region") == F.lit(region)).agg(
        F.count(F.lit(1)).alias("total_floats"), _active(), _inactive())


def regional_summary(floats: DataFrame) -> DataFrame:
    """Per stored region: distinct floats, active and inactive rows and the mean position."""
    return floats.groupBy("ocean_region").agg(
        F.count_distinct("float_id").alias("total_floats"), _active(), _inactive(),
        F.avg("latitude").alias("avg_latitude"), F.avg("longitude").alias("avg_longitude"))


def value_statistics(readings: DataFrame, value_col: str, kind: str) -> DataFrame:
    """One row of reading statistics (a global aggregate, so an empty input still gives a row)."""
    v = F.col(value_col)
    return readings.agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_distinct("float_id").alias("float_count"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("stddev_value"),
        F.min("measurement_date").alias("first_date"), F.max("measurement_date").alias("last_date"),
    ).select(F.lit(kind).alias("kind"), "*")


def quality_flag_summary(long_readings: DataFrame) -> DataFrame:
    """Per kind and quality flag (NULL its own group): rows and their share of the kind's rows."""
    counts = long_readings.groupBy("kind", "quality_flag").agg(F.count(F.lit(1)).alias("n_readings"))
    total = F.sum("n_readings").over(Window.partitionBy("kind"))
    return counts.withColumn("share", F.col("n_readings") / total)


def daily_active_floats(floats: DataFrame) -> DataFrame:
    """Per calendar day and stored region: distinct reporting floats and fix rows."""
    return floats.groupBy(F.to_date("measurement_date").alias("day"), "ocean_region").agg(
        F.count_distinct("float_id").alias("n_floats"), F.count(F.lit(1)).alias("n_fixes"))


def late_fix_report(floats: DataFrame, late_days: float = 7.0) -> DataFrame:
    """Per month of measurement: fixes, fixes stored more than ``late_days`` later, largest delay."""
    delay = days_between("created_at", "measurement_date")
    return floats.groupBy(month_start("measurement_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.count_if(delay > F.lit(float(late_days))).alias("n_late"),
        F.max(delay).alias("max_delay_days"))
