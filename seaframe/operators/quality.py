"""Range and spike tests of profiles, after the real-time quality control of profiling floats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Per kind: least and greatest plausible value, and the largest spike above and from 500 m on.
LIMITS = {"temperature": (-2.5, 40.0, 6.0, 2.0), "salinity": (2.0, 41.0, 0.9, 0.3)}
DEEP_M = 500.0


def check_profiles(readings: DataFrame, kind: str, value_column: str) -> DataFrame:
    """``readings`` with ``spike_value``, ``failed_test`` and ``new_flag``.

    A value is compared with the levels above and below it, each the mean of the readings at that depth that pass the
    range test. All windows share one shuffle by profile. New flags are 4 for failures, else the stored flag, where
    none counts as good.
    """
    low, high, shallow, deep = LIMITS[kind]
    profile = ["float_id", "measurement_date", "_passes"]
    value = F.col(value_column)
    rows = readings.withColumn("_passes", F.coalesce(value.between(low, high), F.lit(False)))
    by_depth = Window.partitionBy(*profile).orderBy("depth_meters")
    rows = (rows.withColumn("_mean", F.avg(value).over(Window.partitionBy(*profile, "depth_meters")))
            .withColumn("_level", F.dense_rank().over(by_depth)))
    by_level = Window.partitionBy(*profile).orderBy("_level")
    above, below = (F.first("_mean").over(by_level.rangeBetween(k, k)) for k in (-1, 1))
    rows = rows.withColumn("_above", above).withColumn("_below", below)
    spike = (F.abs(value - (F.col("_above") + F.col("_below")) / 2)
             - F.abs((F.col("_below") - F.col("_above")) / 2))
    rows = rows.withColumn("spike_value", F.when(F.col("_passes"), F.round(spike, 6)))
    limit = F.when(F.col("depth_meters") < DEEP_M, shallow).otherwise(deep)
    failed = F.when(~F.col("_passes"), "range").when(F.col("spike_value") > limit, "spike")
    rows = rows.withColumn("failed_test", failed)
    stored = F.when(F.coalesce("quality_flag", F.lit(0)) == 0, 1).otherwise(F.col("quality_flag"))
    flag = F.when(F.col("failed_test").isNotNull(), 4).otherwise(stored).cast("bigint")
    return rows.select(*readings.columns, "spike_value", "failed_test", flag.alias("new_flag"))
