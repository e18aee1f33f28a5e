"""Heat content of the upper ocean from temperature profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaframe.functions.numeric import month_start

#: Density of seawater in kg/m3 and its specific heat in J/(kg K), as commonly used for heat content.
DENSITY, SPECIFIC_HEAT = 1025.0, 3990.0
PROFILE = ["float_id", "measurement_date"]


def profile_heat(located: DataFrame, depth_m: float = 700.0, shallowest_m: float = 10.0) -> DataFrame:
    """Heat in GJ per square metre above ``depth_m`` for every temperature profile that spans that depth.

    Readings at one depth count as one level with their mean. Temperature is linear between levels and constant
    above the shallowest, which must be ``shallowest_m`` deep at most. All levels of a profile come from one cast, so
    its window stays small.
    """
    levels = located.groupBy(*PROFILE, "ocean_region", "depth_meters").agg(F.avg("value").alias("t"))
    down = Window.partitionBy(*PROFILE, "ocean_region").orderBy("depth_meters")
    top = F.lag("depth_meters").over(down)
    steps = levels.select(*PROFILE, "ocean_region", "depth_meters", "t", top.alias("d0"), F.lag("t").over(down).alias("t0"))
    d, t, d0, t0 = (F.col(c) for c in ("depth_meters", "t", "d0", "t0"))
    first, last = F.greatest(d0, F.lit(0.0)), F.least(d, F.lit(depth_m))

    def at(depth):
        return t0 + (t - t0) * (depth - d0) / (d - d0)

    area = (F.when(d0.isNull(), F.least(F.greatest(d, F.lit(0.0)), F.lit(depth_m)) * t)
            .when(first < last, (last - first) * (at(first) + at(last)) / 2).otherwise(0.0))
    whole = steps.groupBy(*PROFILE, "ocean_region").agg(
        F.sum(area).alias("area"), F.min("depth_meters").alias("top"), F.max("depth_meters").alias("bottom"))
    return whole.where((F.col("top") <= shallowest_m) & (F.col("bottom") >= depth_m)).select(
        *PROFILE, "ocean_region", (F.col("area") * F.lit(DENSITY * SPECIFIC_HEAT / 1e9)).alias("heat"))


def regional_heat(profiles: DataFrame) -> DataFrame:
    """Profiles, floats, mean and spread of the heat content per region and month."""
    return profiles.groupBy("ocean_region", month_start("measurement_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_profiles"), F.countDistinct("float_id").alias("n_floats"),
        F.avg("heat").alias("mean_heat"), F.stddev("heat").alias("stddev_heat"))
