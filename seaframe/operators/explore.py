"""Exploration operators: profiles, grids, depth-band comparisons, trajectories and summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaframe.functions.geo import EARTH_RADIUS_KM, haversine_km
from seaframe.functions.numeric import band_floor, days_between, month_start
from seaframe.functions.regions import box_condition


def depth_profiles(located: DataFrame, lat_min: float, lat_max: float, lon_min: float,
                   lon_max: float, start, end, depth_min: float, depth_max: float) -> DataFrame:
    """Depth-ordered profiles of located readings inside a box, period and depth range.

    A profile is one (float, time); it holds the levels of one cast, so the per-group list is small.
    """
    inside = located.where(
        box_condition(F.col("latitude"), F.col("longitude"), lat_min, lat_max, lon_min, lon_max)
        & F.col("measurement_date").between(F.lit(start).cast("timestamp_ntz"),
                                            F.lit(end).cast("timestamp_ntz"))
        & F.col("depth_meters").between(F.lit(float(depth_min)), F.lit(float(depth_max))))
    return inside.groupBy("float_id", "measurement_date").agg(
        F.max("latitude").alias("latitude"), F.max("longitude").alias("longitude"),
        F.sort_array(F.collect_list(F.struct("depth_meters", "value"))).alias("levels"))


def grid_summary(located: DataFrame, cell_deg: float = 5.0) -> DataFrame:
    """Count, mean, min and max per kind, grid cell (lower-left corner) and month."""
    d = F.lit(float(cell_deg))
    return (located.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy("kind",
                     (F.floor(F.col("latitude") / d) * d).cast("double").alias("cell_lat"),
                     (F.floor(F.col("longitude") / d) * d).cast("double").alias("cell_lon"),
                     month_start("measurement_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def compare_profiles(readings: DataFrame, by: str, values: Sequence, names: Sequence[str],
                     value_col: str = "value", band_m: float = 100.0) -> DataFrame:
    """Mean ``value_col`` per depth band, one column per listed value of ``by``.

    The pivot values are given, so Spark needs no extra pass to discover them.
    """
    out = (readings.where(F.col(by).isin(*values))
           .groupBy(band_floor("depth_meters", band_m).alias("band_m"))
           .pivot(by, list(values)).agg(F.avg(value_col)))
    return out.select("band_m", *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])


def ts_pairs(temperature: DataFrame, salinity: DataFrame) -> DataFrame:
    """Temperature-salinity pairs per (float, time, depth); repeats are averaged, not multiplied."""
    keys = ["float_id", "measurement_date", "depth_meters"]
    t = temperature.groupBy(*keys).agg(F.avg("temperature_celsius").alias("temperature_celsius"),
                                       F.count(F.lit(1)).alias("n_temperature"))
    s = salinity.groupBy(*keys).agg(F.avg("salinity_psu").alias("salinity_psu"),
                                    F.count(F.lit(1)).alias("n_salinity"))
    return t.join(s, keys, "inner").select(*keys, "temperature_celsius", "salinity_psu",
                                           "n_temperature", "n_salinity")


def float_last_contact(latest_fix: DataFrame, as_of, stale_days: float = 30.0) -> DataFrame:
    """Last fix per float and the fractional days of silence at ``as_of``."""
    silent = days_between(F.lit(as_of).cast("timestamp_ntz"), F.col("measurement_date"))
    return latest_fix.select(
        "float_id", F.col("measurement_date").alias("last_fix"), "latitude", "longitude", "status",
        silent.alias("days_silent")).withColumn(
        "stale", F.col("days_silent") > F.lit(float(stale_days)))


def _agg_by_float(df: DataFrame, value_col: str, suffix: str) -> DataFrame:
    return df.groupBy("float_id").agg(F.count(F.lit(1)).alias(f"n_{suffix}"),
                                      F.min(value_col).alias(f"min_{suffix}"),
                                      F.max(value_col).alias(f"max_{suffix}"))


def float_summaries(floats: DataFrame, temperature: DataFrame, salinity: DataFrame,
                    oxygen: DataFrame) -> DataFrame:
    """One metadata row per float seen in any table; every input is aggregated per float first."""
    fx = floats.groupBy("float_id").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.min("measurement_date").alias("first_fix"),
        F.max("measurement_date").alias("last_fix"), F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"), F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"))
    parts = [_agg_by_float(temperature, "temperature_celsius", "t"),
             _agg_by_float(salinity, "salinity_psu", "s"),
             _agg_by_float(oxygen, "oxygen_mg_per_l", "o")]
    keys = fx.select("float_id")
    for p in parts:
        keys = keys.unionByName(p.select("float_id"))
    out = keys.distinct().join(fx, "float_id", "left")
    for p in parts:
        out = out.join(p, "float_id", "left")
    counts = ["n_fixes", "n_t", "n_s", "n_o"]
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in counts else F.col(c)
                        for c in out.columns])


def climatology(located: DataFrame, band_m: float = 100.0) -> DataFrame:
    """Monthly mean and sample spread per kind, region and depth band of good readings."""
    good = located.where(F.col("ocean_region").isNotNull() & F.col("quality_flag").isin(1, 2))
    return good.groupBy("kind", "ocean_region", month_start("measurement_date").alias("month"),
                        band_floor("depth_meters", band_m).alias("band_m")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"))


def region_trends(located: DataFrame, origin: str = "2023-07-01 00:00:00",
                  band_m: float = 100.0) -> DataFrame:
    """Least-squares trend of value against time per kind, region and depth band of good readings."""
    good = located.where(F.col("ocean_region").isNotNull() & F.col("quality_flag").isin(1, 2))
    x = days_between(F.col("measurement_date"), F.lit(origin).cast("timestamp_ntz"))
    fitted = (good.withColumn("_x", x).withColumn("_day", F.to_date("measurement_date"))
              .groupBy("kind", "ocean_region", band_floor("depth_meters", band_m).alias("band_m"))
              .agg(F.count(F.lit(1)).alias("n_readings"),
                   F.regr_slope("value", "_x").alias("_b"), F.regr_intercept("value", "_x").alias("_a"),
                   F.regr_r2("value", "_x").alias("_r2"), F.var_pop("value").alias("_vy"),
                   F.min("_day").alias("_d0"), F.max("_day").alias("_d1")))
    return fitted.where(F.col("_d0") < F.col("_d1")).select(
        "kind", "ocean_region", "band_m", "n_readings",
        (F.col("_b") * F.lit(365.0)).alias("slope_per_year"), F.col("_a").alias("intercept"),
        F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2"))


def approx_distinct_floats(located: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact reading counts and a mergeable HLL sketch estimate of distinct floats per kind and region.

    The sketch counts exactly while few floats have been seen and stays within about 1% beyond.
    """
    return located.groupBy("kind", "ocean_region").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("float_id", lg_k)).cast("double").alias("estimated_floats"))


def approx_band_quantiles(located: DataFrame, accuracy: int = 10000, band_m: float = 100.0) -> DataFrame:
    """Approximate median and 90th percentile per kind, region and depth band (rank error <= n/accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (located.where(F.col("ocean_region").isNotNull())
            .groupBy("kind", "ocean_region", band_floor("depth_meters", band_m).alias("band_m"))
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
            .select("kind", "ocean_region", "band_m", "n_readings",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def cycle_gaps(floats: DataFrame) -> DataFrame:
    """Runs of missing cycle numbers between two reported ones, per float.

    Cycles are made distinct first (repeated fixes collapse map-side), so the window per float holds
    at most one row per cycle number the float ever reported.
    """
    cycles = (floats.where(F.col("cycle_number").isNotNull())
              .select("float_id", "cycle_number").distinct())
    nxt = F.lead("cycle_number").over(Window.partitionBy("float_id").orderBy("cycle_number"))
    pairs = cycles.withColumn("_next", nxt).where(F.col("_next") > F.col("cycle_number") + 1)
    return pairs.select("float_id", (F.col("cycle_number") + 1).alias("gap_start"),
                        (F.col("_next") - 1).alias("gap_end"),
                        (F.col("_next") - F.col("cycle_number") - 1).alias("missing"))


def trajectories(floats: DataFrame) -> DataFrame:
    """Each fix in (time, id) order per float with leg distance, hours, speed and running distance.

    A window per float would hold a busy float's whole history in one task. The ordered scan is
    instead split by (float, day): legs and running sums are computed inside each day, the per-day
    totals get a prefix sum over the float's days (a table bounded by the calendar) and are joined
    back, which also carries the previous day's last fix into each day's first leg.
    """
    fx = floats.select("id", "float_id", "measurement_date", "latitude", "longitude",
                       F.to_date("measurement_date").alias("_day"))
    pos = F.struct(F.col("measurement_date").alias("t"), F.col("id").alias("i"),
                   F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    in_day = Window.partitionBy("float_id", "_day").orderBy("measurement_date", "id")
    fx = (fx.withColumn("_rn", F.row_number().over(in_day))
          .withColumn("_prev", F.lag(pos).over(in_day))
          .withColumn("_leg", haversine_km(F.col("_prev.lat"), F.col("_prev.lon"),
                                           F.col("latitude"), F.col("longitude")))
          .withColumn("_run", F.coalesce(F.sum("_leg").over(
              in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0.0))))
    days = fx.groupBy("float_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_first"), F.max(pos).alias("_last"),
        F.coalesce(F.sum("_leg"), F.lit(0.0)).alias("_legs"))
    by_day = Window.partitionBy("float_id").orderBy("_day")
    days = days.withColumn("_carry", F.lag("_last").over(by_day)).withColumn(
        "_cross", haversine_km(F.col("_carry.lat"), F.col("_carry.lon"),
                               F.col("_first.lat"), F.col("_first.lon")))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "float_id", "_day", "_carry", "_cross",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum(F.col("_legs") + F.coalesce(F.col("_cross"), F.lit(0.0))).over(before),
                   F.lit(0.0)).alias("_km_before"))
    out = fx.join(days, ["float_id", "_day"], "inner")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    leg = F.when(F.col("_rn") == 1, F.col("_cross")).otherwise(F.col("_leg"))
    hours = days_between(F.col("measurement_date"), prev["t"]) * F.lit(24.0)
    total = F.col("_km_before") + F.coalesce(F.col("_cross"), F.lit(0.0)) + F.col("_run")
    return out.select(
        "id", "float_id", (F.col("_n_before") + F.col("_rn")).cast("bigint").alias("seq"),
        "measurement_date", "latitude", "longitude", leg.alias("leg_km"), hours.alias("hours"),
        F.when(hours != 0, leg / hours).alias("speed_kmh"), total.alias("total_km"))


def _cell_grid(cell_deg: float):
    n_lat = int(math.ceil(90.0 / cell_deg))
    n_lon = int(math.ceil(180.0 / cell_deg))
    return n_lat, n_lon, 2 * n_lat + 1, 2 * n_lon + 1


def _cell_id(lat, lon, cell_deg: float) -> F.Column:
    n_lat, n_lon, _, width = _cell_grid(cell_deg)
    i = F.floor(lat / F.lit(cell_deg)) + F.lit(n_lat)
    j = F.floor(lon / F.lit(cell_deg)) + F.lit(n_lon)
    return (i * F.lit(width) + j).cast("bigint")


def nearest_floats(latest: DataFrame, points: DataFrame, k: int = 5, cell_deg: float = 10.0) -> DataFrame:
    """The ``k`` floats nearest each point by haversine distance, exactly, without pairing everything.

    Floats are counted per grid cell. For each point, every cell gets a lower and an upper bound of
    the distance to anything inside it; the cells sorted by upper bound give a radius R that already
    holds ``k`` floats, and only floats in cells whose lower bound is within R are compared. The
    per-point cell list depends on the grid, not on the data.
    """
    n_lat, n_lon, height, width = _cell_grid(cell_deg)
    fl = latest.select("float_id", "latitude", "longitude",
                       _cell_id(F.col("latitude"), F.col("longitude"), cell_deg).alias("_cell"))
    counts = fl.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n"))
    total_cells = height * width
    pc = points.select("point_id", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"),
                       F.explode(F.sequence(F.lit(0), F.lit(total_cells - 1))).alias("_cell"))
    d = F.lit(float(cell_deg))
    ci = F.floor(F.col("_cell") / F.lit(width)) - F.lit(n_lat)
    cj = F.pmod(F.col("_cell"), F.lit(width)) - F.lit(n_lon)
    lat0 = F.greatest(ci * d, F.lit(-90.0))
    lat1 = F.least(ci * d + d, F.lit(90.0))
    lon0 = F.greatest(cj * d, F.lit(-180.0))
    lon1 = F.least(cj * d + d, F.lit(180.0))
    clat, clon = (lat0 + lat1) / 2, (lon0 + lon1) / 2
    min_abs_lat = F.when((lat0 <= 0) & (lat1 >= 0), F.lit(0.0)).otherwise(
        F.least(F.abs(lat0), F.abs(lat1)))
    # A path along the meridian, then along the parallel, bounds the great-circle distance from the
    # centre to any point of the cell.
    rad = F.lit(EARTH_RADIUS_KM) * (F.radians((lat1 - lat0) / 2)
                                     + F.radians((lon1 - lon0) / 2) * F.cos(F.radians(min_abs_lat)))
    dc = haversine_km(F.col("_plat"), F.col("_plon"), clat, clon)
    pc = pc.join(counts, "_cell", "left").select(
        "point_id", "_cell", F.coalesce(F.col("_n"), F.lit(0)).alias("_n"),
        F.greatest(dc - rad, F.lit(0.0)).alias("_lb"), (dc + rad).alias("_ub"))
    by_ub = Window.partitionBy("point_id").orderBy("_ub", "_cell")
    pc = pc.withColumn("_cum", F.sum("_n").over(by_ub.rowsBetween(Window.unboundedPreceding, 0)))
    radius = (pc.where(F.col("_cum") >= k).groupBy("point_id").agg(F.min("_ub").alias("_r")))
    cand = (pc.where(F.col("_n") > 0).join(radius, "point_id", "left")
            .where(F.col("_r").isNull() | (F.col("_lb") <= F.col("_r")))
            .select("point_id", "_cell"))
    pairs = cand.join(fl, "_cell", "inner").join(
        points.select("point_id", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon")),
        "point_id")
    pairs = pairs.withColumn("distance_km", haversine_km("_plat", "_plon", "latitude", "longitude"))
    rank = F.row_number().over(Window.partitionBy("point_id").orderBy("distance_km", "float_id"))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("point_id", F.col("rank").cast("bigint"), "float_id", "distance_km",
                    "latitude", "longitude"))


def dedupe_groups(df: DataFrame, group_cols: Sequence[str], keep: Sequence[str],
                  order_col: str = "id") -> DataFrame:
    """One row per group of identical ``group_cols`` (NULL equals NULL): the smallest ``order_col``
    with its ``keep`` columns, plus ``copies``. Partial aggregation handles very large groups."""
    first = F.min(F.struct(order_col, *keep)).alias("_first")
    agg = df.groupBy(*group_cols).agg(first, F.count(F.lit(1)).alias("copies"))
    return agg.select(*group_cols, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *keep]],
                      "copies")


def mixed_layer_depth(temperature: DataFrame, ref_depth: float = 10.0, ref_window: float = 5.0,
                      threshold: float = 0.2) -> DataFrame:
    """Mixed-layer depth per temperature profile (float, time), by the temperature threshold method.

    The reference level is the good-quality level closest to ``ref_depth`` within ``ref_window``
    metres (the shallower one on a tie, then the smaller id). The mixed-layer depth is the shallowest
    deeper level whose temperature differs from the reference by more than ``threshold`` degrees;
    NULL when the whole profile stays within it. Profiles without a reference level are kept, with NULL
    for the level and the mixed-layer depth; ``n_levels`` counts good levels. Everything is an aggregate per profile plus one
    equi-join on (float, time), so no profile's levels are collected into a list.
    """
    keys = ["float_id", "measurement_date"]
    good = temperature.where(F.col("quality_flag").isin(1, 2))
    near = good.where(F.abs(F.col("depth_meters") - F.lit(ref_depth)) <= F.lit(ref_window))
    ref = near.groupBy(*keys).agg(F.min(F.struct(
        F.abs(F.col("depth_meters") - F.lit(ref_depth)).alias("off"), F.col("depth_meters").alias("depth"),
        F.col("id").alias("id"), F.col("temperature_celsius").alias("t"))).alias("_ref"))
    is_good = F.coalesce(F.col("quality_flag").isin(1, 2), F.lit(False))
    levels = temperature.groupBy(*keys).agg(F.count_if(is_good).alias("n_levels"),
                                            F.max(F.when(is_good, F.col("depth_meters"))).alias("max_depth_m"))
    below = (good.join(ref, keys, "inner")
             .where((F.col("depth_meters") > F.col("_ref.depth"))
                    & (F.abs(F.col("temperature_celsius") - F.col("_ref.t")) > F.lit(threshold)))
             .groupBy(*keys).agg(F.min("depth_meters").alias("mixed_layer_depth_m")))
    out = levels.join(ref, keys, "left").join(below, keys, "left")
    return out.select(*keys, F.col("_ref.depth").alias("ref_depth_m"),
                      F.col("_ref.t").alias("ref_temperature"), "mixed_layer_depth_m",
                      "max_depth_m", "n_levels")


def drift_speed_by_region(legs: DataFrame, fixes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Float drift speed per stored region of the leg's end fix and month: legs, mean, median, p90.

    ``legs`` are trajectory rows (id, measurement_date, speed_kmh); legs without a speed (first
    fixes, zero elapsed time) are left out. Quantiles come from mergeable sketches.
    """
    q = F.percentile_approx("speed_kmh", [0.5, 0.9], accuracy)
    return (legs.where(F.col("speed_kmh").isNotNull())
            .join(fixes.select("id", "ocean_region"), "id", "inner")
            .groupBy("ocean_region", month_start("measurement_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_legs"), F.avg("speed_kmh").alias("mean_speed_kmh"), q.alias("_q"))
            .select("ocean_region", "month", "n_legs", "mean_speed_kmh",
                    F.col("_q")[0].alias("p50_speed_kmh"), F.col("_q")[1].alias("p90_speed_kmh")))


def profile_density(pairs: DataFrame) -> DataFrame:
    """Density and sigma-t of temperature-salinity pairs (UNESCO 1981 at surface pressure).

    Pairs with a negative salinity (a sentinel) get NULL, as the equation needs S >= 0.
    """
    from seaframe.functions.seawater import density_at_surface

    rho = F.when(F.col("salinity_psu") >= 0, density_at_surface("salinity_psu", "temperature_celsius"))
    return pairs.select("float_id", "measurement_date", "depth_meters", "temperature_celsius",
                        "salinity_psu", rho.alias("density_kg_m3"),
                        (rho - F.lit(1000.0)).alias("sigma_t"))
