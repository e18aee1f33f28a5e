"""Find drifting sensors by comparing floats that measured deep water near each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaframe.functions.geo import EARTH_RADIUS_KM, haversine_km
from seaframe.functions.numeric import days_between

#: Profiles of one cell that are compared by one task; cells with more are split.
CELL_ROWS = 2_000


def deep_means(located: DataFrame, depth_min: float, depth_max: float) -> DataFrame:
    """Mean value between two depths of every profile with a position."""
    deep = located.where(F.col("depth_meters").between(depth_min, depth_max)
                         & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return deep.groupBy("float_id", "measurement_date").agg(
        F.avg("value").alias("deep"), F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"))


def _cells(profiles: DataFrame, km: float, days: float) -> DataFrame:
    """Profiles with their place in space, in km from the earth's centre, and their time in days.

    On straight axes, neighbours across 180 degrees or a pole lie next to each other like any others.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    flat = F.lit(EARTH_RADIUS_KM) * F.cos(lat)
    time = days_between(F.col("measurement_date"), F.lit("1970-01-01").cast("timestamp_ntz"))
    reach = [km * (1 + 1e-9) + 1e-6] * 3 + [days + 1e-6]
    axes = [flat * F.cos(lon), flat * F.sin(lon), F.lit(EARTH_RADIUS_KM) * F.sin(lat), time]
    return profiles.withColumn("_cell", F.array(*[F.floor(x / (2 * r)) for x, r in zip(axes, reach)])).withColumn(
        "_near", F.array(*[F.sequence(F.floor((x - r) / (2 * r)), F.floor((x + r) / (2 * r)))
                           for x, r in zip(axes, reach)]))


def compare_neighbours(profiles: DataFrame, km: float = 300.0, days: float = 30.0, limit: float = 0.05) -> DataFrame:
    """Per float, how its profiles differ from those that other floats took nearby at about the same time.

    ``profiles`` (float_id, measurement_date, deep, latitude, longitude) are assigned to cells twice as wide as the
    reach, and each looks into the cells that its reach touches. Cells with many profiles are split among tasks.
    """
    placed = _cells(profiles, km, days)
    columns = ["float_id", "measurement_date", "deep", "latitude", "longitude"]
    parts = placed.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("_parts"))
    own = placed.join(parts, "_cell").select(
        "_cell", F.pmod(F.xxhash64("float_id", "measurement_date"), "_parts").cast("int").alias("_part"),
        *[F.col(c).alias(f"{c}_a") for c in columns])
    looking = placed.drop("_cell")
    for axis in range(4):
        looking = looking.withColumn(f"_{axis}", F.explode(F.col("_near")[axis]))
    looking = (looking.withColumn("_cell", F.array(*[f"_{axis}" for axis in range(4)])).join(parts, "_cell")
               .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
               .select("_cell", "_part", *[F.col(c).alias(f"{c}_b") for c in columns]))
    apart = F.abs(days_between(F.col("measurement_date_a"), F.col("measurement_date_b")))
    pairs = own.join(looking, ["_cell", "_part"]).where(
        (F.col("float_id_a") < F.col("float_id_b")) & (apart <= days)
        & (haversine_km("latitude_a", "longitude_a", "latitude_b", "longitude_b") <= km))
    floats = pairs.groupBy("float_id_a", "float_id_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("deep_a") - F.col("deep_b")).alias("difference"))
    both = floats.select(F.explode(F.array(
        F.struct(F.col("float_id_a").alias("float_id"), "n", "difference"),
        F.struct(F.col("float_id_b").alias("float_id"), "n", (-F.col("difference")).alias("difference")))).alias("_f"))
    mean = F.sum("_f.difference") / F.sum("_f.n")
    return both.groupBy("_f.float_id").agg(
        F.sum("_f.n").alias("n_matches"), F.count(F.lit(1)).alias("n_neighbours"), mean.alias("mean_difference"),
    ).withColumn("suspect", F.abs("mean_difference") > limit)
