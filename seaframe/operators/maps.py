"""Monthly maps of the ocean on a regular grid, interpolated between floats."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaframe.functions.geo import EARTH_RADIUS_KM, haversine_km
from seaframe.functions.numeric import month_start

PROFILE = ["kind", "float_id", "measurement_date", "latitude", "longitude"]


def values_at_depths(located: DataFrame, depths: Sequence[float]) -> DataFrame:
    """The value of every profile at each of ``depths`` that it reaches, linear between its levels.

    Readings at one depth count as one level with their mean. Profiles without a position are left out.
    """
    levels = (located.where("latitude is not null and longitude is not null")
              .groupBy(*PROFILE, "depth_meters").agg(F.avg("value").alias("v")))
    level, d = F.struct(F.col("depth_meters").alias("d"), "v"), F.col("depth_meters")
    around = levels.groupBy(*PROFILE).agg(*[
        F.struct(F.lit(float(x)).alias("depth"), F.max(F.when(d <= x, level)).alias("up"),
                 F.min(F.when(d >= x, level)).alias("down")).alias(f"_{i}") for i, x in enumerate(depths)])
    near = around.select(*PROFILE, F.explode(F.array(*[f"_{i}" for i in range(len(depths))])).alias("_n")).select(
        *PROFILE, "_n.*").where("up is not null and down is not null")
    part = (F.col("depth") - F.col("up.d")) / (F.col("down.d") - F.col("up.d"))
    value = F.when(F.col("up.d") == F.col("down.d"), F.col("up.v")).otherwise(
        F.col("up.v") + (F.col("down.v") - F.col("up.v")) * part)
    return near.select(*PROFILE, F.col("depth").alias("depth_meters"), value.alias("value"))


def grid_points_near(spots: DataFrame, km: float, step: int) -> DataFrame:
    """``spots`` (latitude, longitude) once per grid point within ``km``, with ``grid_lat``, ``grid_lon`` and ``km``.

    Only the few points in a box around each spot are generated and measured. Poles are no grid points.
    """
    reach = km / EARTH_RADIUS_KM
    span, n = math.degrees(reach) + 1e-6, 180 // step
    lat, lon = F.col("latitude"), F.col("longitude")
    wide = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(reach)) / F.cos(F.radians(lat))))) + 1e-6
    around = F.sequence(F.ceil((lon - wide) / step), F.floor((lon + wide) / step))
    all_round = F.sequence(F.lit(-n).cast("bigint"), F.lit(n - 1).cast("bigint"))
    boxed = (spots.withColumn("_row", F.explode(F.sequence(F.ceil((lat - span) / step), F.floor((lat + span) / step))))
             .where(F.abs("_row") * step < 90)
             .withColumn("_column", F.explode(F.when(F.abs(lat) + span >= 90, all_round).otherwise(around))))
    placed = boxed.withColumn("grid_lat", (F.col("_row") * step).cast("double")).withColumn(
        "grid_lon", ((F.pmod(F.col("_column") + n, F.lit(2 * n)) - n) * step).cast("double"))
    return (placed.withColumn("km", haversine_km("latitude", "longitude", "grid_lat", "grid_lon"))
            .where(F.col("km") <= km).drop("_row", "_column"))


def map_fields(located: DataFrame, depths: Sequence[float] = (10.0, 100.0, 500.0, 1000.0), step: int = 5,
               reach_km: float = 1000.0, scale_km: float = 300.0) -> DataFrame:
    """Per kind, month, depth and grid point, the mean of the profiles within reach, near ones weighing more.

    A profile's weight depends on its position only, so profiles are summed up per position before they spread
    over the grid.
    """
    spots = (values_at_depths(located, depths)
             .groupBy("kind", month_start("measurement_date").alias("month"), "depth_meters", "latitude", "longitude")
             .agg(F.sum("value").alias("total"), F.count("value").alias("n")))
    weight = F.exp(-F.pow(F.col("km") / scale_km, 2))
    return (grid_points_near(spots, reach_km, step)
            .groupBy("kind", "month", "depth_meters", F.col("grid_lat").alias("latitude"), F.col("grid_lon").alias("longitude"))
            .agg((F.sum(weight * F.col("total")) / F.sum(weight * F.col("n"))).alias("value"), F.sum("n").alias("n_profiles")))
