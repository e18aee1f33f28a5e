"""Anomaly detection against each reading's recent baseline, and float trajectory projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seaframe.functions.geo import clamp, haversine_km, wrap_longitude
from seaframe.functions.numeric import band_index, days_between, month_start
from seaframe.operators.medians import exact_medians
from seaframe.session import materialize

BASELINE_KEYS = ("kind", "ocean_region", "_band")


def daily_band_sums(located: DataFrame) -> DataFrame:
    """Count, sum and sum of squares per (kind, region, 100 m band, day): the baseline's building block.

    These partial sums add up, so batches of late readings can be folded in later.
    """
    return (located.where(F.col("ocean_region").isNotNull())
            .withColumn("_band", band_index("depth_meters"))
            .withColumn("_day", F.to_date("measurement_date"))
            .groupBy(*BASELINE_KEYS, "_day")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_s"),
                 F.sum(F.col("value") * F.col("value")).alias("_ss"),
                 F.min("value").alias("_lo"), F.max("value").alias("_hi")))


def baselines(daily: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Per key and day, the sums over the 1..``lookback_days`` days before it.

    The window runs over one row per day per key, so its size is bounded by the calendar.
    """
    day_num = F.datediff(F.col("_day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(*BASELINE_KEYS).orderBy(day_num).rangeBetween(-lookback_days, -1)
    return daily.select(*BASELINE_KEYS, "_day",
                        F.sum("_n").over(w).alias("_bn"), F.sum("_s").over(w).alias("_bs"),
                        F.sum("_ss").over(w).alias("_bss"), F.min("_lo").over(w).alias("_blo"),
                        F.max("_hi").over(w).alias("_bhi"))


def score_readings(located: DataFrame, base: DataFrame, z: float = 2.0, high: float = 3.0,
                   min_baseline: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """Flag readings whose z-score against their baseline passes ``z`` in the kind's direction.

    The baselines of all days a reading might need are a function of ``base``'s days; readings on a
    day without a row in ``base`` get the baseline from earlier days by the same window rule. Further columns
    of ``located`` named in ``keep`` stay.
    """
    r = (located.where(F.col("ocean_region").isNotNull())
         .withColumn("_band", band_index("depth_meters"))
         .withColumn("_day", F.to_date("measurement_date")))
    joined = r.join(base, [*BASELINE_KEYS, "_day"], "inner")
    n = F.col("_bn")
    mean = F.col("_bs") / n
    var = (F.col("_bss") - F.col("_bs") * F.col("_bs") / n) / (n - F.lit(1))
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    # Equal values have no deviation, though rounding in the sums may leave a trace of one.
    scored = joined.where((n >= F.lit(min_baseline)) & (F.col("_blo") < F.col("_bhi"))).withColumn("_sd", sd).where(F.col("_sd") > 0) \
        .withColumn("z_score", (F.col("value") - mean) / F.col("_sd"))
    kind, zs = F.col("kind"), F.col("z_score")
    atype = (F.when((kind == "temperature") & (zs > z), F.lit("Temperature Spike"))
             .when((kind == "salinity") & (zs < -z), F.lit("Salinity Drop"))
             .when((kind == "oxygen") & (zs < -z), F.lit("Oxygen Depletion")))
    out = scored.withColumn("anomaly_type", atype).where(F.col("anomaly_type").isNotNull())
    return out.select("kind", "id", "float_id", "measurement_date", "depth_meters", "value",
                      "ocean_region", F.col("_bn").cast("bigint").alias("baseline_n"), "z_score",
                      "anomaly_type",
                      F.when(F.abs(zs) >= high, F.lit("High")).otherwise(F.lit("Medium")).alias("severity"), *keep)


def detect_anomalies(located: DataFrame, z: float = 2.0, high: float = 3.0,
                     lookback_days: int = 30, min_baseline: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """Readings far from the previous ``lookback_days`` of their kind, region and 100 m band."""
    daily = daily_band_sums(located)
    return score_readings(located, baselines(daily, lookback_days), z, high, min_baseline, keep)


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Anomalies per region, month, type and severity, with the distinct floats involved."""
    return anomalies.groupBy("ocean_region", month_start("measurement_date").alias("month"),
                             "anomaly_type", "severity").agg(
        F.count(F.lit(1)).alias("anomaly_count"), F.count_distinct("float_id").alias("float_count"))


def last_two_fixes(floats: DataFrame) -> DataFrame:
    """Per float, its last fix and the last fix strictly earlier in time (aggregates, no window)."""
    pos = F.struct(F.col("measurement_date").alias("t"), F.col("id").alias("i"),
                   F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    last = floats.groupBy("float_id").agg(F.max(pos).alias("last"))
    prev = (floats.join(last, "float_id").where(F.col("measurement_date") < F.col("last.t"))
            .groupBy("float_id").agg(F.max(pos).alias("prev")))
    return last.join(prev, "float_id", "inner")


def ahead(step: Column) -> tuple[Column, Column]:
    """Latitude and longitude ``step`` days after fix ``last``, at the daily velocity since fix ``prev``."""
    gap = days_between(F.col("last.t"), F.col("prev.t"))
    vlat = (F.col("last.lat") - F.col("prev.lat")) / gap
    vlon = wrap_longitude(F.col("last.lon") - F.col("prev.lon")) / gap
    return clamp(F.col("last.lat") + vlat * step, -90.0, 90.0), wrap_longitude(F.col("last.lon") + vlon * step)


def forecast_trajectory(floats: DataFrame, days: int = 30) -> DataFrame:
    """Extend the per-day velocity between each float's last two fixes over ``days`` days."""
    steps = last_two_fixes(floats).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(int(days)))))
    latitude, longitude = ahead(F.col("step"))
    return steps.select(
        "float_id", F.col("step").cast("bigint"),
        F.date_add(F.to_date(F.col("last.t")), F.col("step")).alias("forecast_date"),
        latitude.alias("latitude"), longitude.alias("longitude"))


def trajectory_errors(floats: DataFrame, days: int = 30) -> DataFrame:
    """How far projections from every day's last fix, and the fix itself, lie from where the float was later.

    One row per float, day and ``step`` of 1 to ``days`` on which it has a fix again. No projection knows a later fix.
    The windows run over one row per float and day.
    """
    pos = F.struct(F.col("measurement_date").alias("t"), F.col("id").alias("i"),
                   F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    day = F.unix_date(F.to_date("measurement_date")).alias("day")
    fixes = floats.select("float_id", day, pos.alias("fix"))
    last = fixes.groupBy("float_id", "day").agg(F.max("fix").alias("last"))
    same_day = (fixes.join(last, ["float_id", "day"]).where(F.col("fix.t") < F.col("last.t"))
                .groupBy("float_id", "day").agg(F.max("fix").alias("same_day")))
    in_order = Window.partitionBy("float_id").orderBy("day")
    later = F.collect_list(F.struct("day", "last")).over(in_order.rangeBetween(1, days))
    starts = last.join(same_day, ["float_id", "day"], "left").select(
        "float_id", "day", "last", F.coalesce("same_day", F.lag("last").over(in_order)).alias("prev"), later.alias("later"))
    steps = (starts.where("prev is not null").withColumn("later", F.explode("later"))
             .withColumn("step", (F.col("later.day") - F.col("day")).cast("bigint")))
    seen = F.col("later.last.lat"), F.col("later.last.lon")
    return steps.select("float_id", "day", "step", haversine_km(*ahead(F.col("step")), *seen).alias("error_km"),
                        haversine_km("last.lat", "last.lon", *seen).alias("stay_km"))


def score_trajectories(floats: DataFrame, days: int = 30) -> DataFrame:
    """Mean and median error of the projected positions per day ahead, beside that of predicting no movement."""
    errors = materialize(trajectory_errors(floats, days))
    means = errors.groupBy("step").agg(F.count("*").alias("n_forecasts"), F.avg("error_km").alias("mean_error_km"),
                                       F.avg("stay_km").alias("mean_stay_km"))
    medians = exact_medians(errors, "step", "error_km", width=0.1)
    return means.join(medians, "step", "left").select(
        "step", "n_forecasts", "mean_error_km", F.col("median").alias("median_error_km"), "mean_stay_km")
