"""The whole prediction job: every valid request routed to its operator, one nested row each."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.operators import anomalies as anom
from seaframe.operators import forecast as fc
from seaframe.operators.explore import nearest_floats
from seaframe.operators.joins import latest_fix_per_float
from seaframe.plans.common import floats
from seaframe.plans.predictions import history_for, located_window, valid_requests
from seaframe.session import materialize

BASELINE_DAYS = 30
TRAJECTORY_DAYS = 30


def _series(df: DataFrame, date_col: str, name: str) -> DataFrame:
    point = F.struct(F.col(date_col).alias("date"), F.col("value"))
    return df.groupBy("request_id").agg(F.sort_array(F.collect_list(point)).alias(name))


def _request_paths(asks: DataFrame, fixes: DataFrame) -> DataFrame:
    """The projected path of one float per trajectory request.

    It is the float nearest the coordinates asked for. Without usable coordinates it is the float of the
    region that was heard from last. Floats with a single fix have no path and are not considered.
    """
    step = F.struct("step", F.col("forecast_date").alias("date"), "latitude", "longitude")
    paths = materialize(anom.forecast_trajectory(fixes, TRAJECTORY_DAYS).groupBy("float_id")
                        .agg(F.sort_array(F.collect_list(step)).alias("path")))
    latest = latest_fix_per_float(fixes, "latitude", "longitude", "ocean_region").join(
        paths.select("float_id"), "float_id", "left_semi")
    spots = asks.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        F.col("request_id").alias("point_id"), "latitude", "longitude")
    nearest = nearest_floats(latest, spots, k=1).select(F.col("point_id").alias("request_id"),
                                                        F.col("float_id").alias("_nearest"))
    newest = latest.groupBy(F.col("ocean_region").alias("region_label")).agg(
        F.max_by("float_id", F.struct("measurement_date", "id")).alias("_newest"))
    chosen = (asks.select("request_id", "region_label").join(nearest, "request_id", "left")
              .join(newest, "region_label", "left")
              .select("request_id", F.coalesce("_nearest", "_newest").alias("float_id")))
    return chosen.join(paths, "float_id").select("request_id", F.col("float_id").alias("path_float_id"), "path")


def route_requests(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    """One row per valid request, with the result that its type asks for."""
    valid = materialize(valid_requests(spark, root))
    fl = floats(spark, root)

    history = materialize(history_for(spark, root, valid, as_of))
    trend = fc.forecast_trend(history, valid, as_of)
    scores = fc.forecast_scores(history, as_of)
    labels = fc.trend_labels(valid, history, trend)
    summaries = fc.prediction_summaries(valid, labels, scores).select("request_id", "summary")

    # Anomaly requests: all anomalies of the region in the request's days up to as_of, tallied by day so that
    # a request's row stays small. Only the days that the longest request and its baselines need are read.
    asks = valid.where((F.col("prediction_type") == "anomaly") & F.col("region_label").isNotNull())
    keys = asks.select(F.col("region_label").alias("ocean_region"), "horizon_days").distinct()
    longest = asks.agg(F.max("horizon_days")).first()[0] or 0
    found = anom.detect_anomalies(located_window(spark, root, as_of, longest + BASELINE_DAYS, save_matches=True),
                                  lookback_days=BASELINE_DAYS)
    tally = found.groupBy("ocean_region", F.to_date("measurement_date").alias("date"), "anomaly_type", "severity").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.abs("z_score")).alias("largest_z"))
    listed = (tally.join(keys, "ocean_region")
              .where(F.col("date") > F.date_sub(F.lit(as_of), F.col("horizon_days").cast("int")))
              .groupBy("ocean_region", "horizon_days").agg(
                  F.sum("n").alias("anomaly_count"),
                  F.sort_array(F.collect_list(F.struct("date", F.col("anomaly_type").alias("type"), "severity",
                                                       F.col("n").alias("count"), "largest_z"))).alias("anomalies")))
    anomaly_rows = (asks.select("request_id", F.col("region_label").alias("ocean_region"), "horizon_days")
                    .join(listed, ["ocean_region", "horizon_days"], "left")
                    .select("request_id", F.coalesce("anomaly_count", F.lit(0)).alias("anomaly_count"),
                            "anomalies"))

    traj_rows = _request_paths(valid.where(F.col("prediction_type") == "trajectory"), fl)

    out = (valid.join(labels, "request_id", "left").join(scores, "request_id", "left")
           .join(summaries, "request_id", "left")
           # Spark doesn't know the length of the lists and takes them for small; the hints prevent a broadcast.
           .join(_series(history, "day", "history").hint("merge"), "request_id", "left")
           .join(_series(trend.withColumnRenamed("forecast_date", "day"), "day", "forecast").hint("merge"), "request_id", "left")
           .join(anomaly_rows.hint("merge"), "request_id", "left").join(traj_rows.hint("merge"), "request_id", "left"))
    coords = F.when(F.col("latitude").isNotNull(), F.struct("latitude", "longitude"))
    return out.select(
        "request_id", "prediction_type", "type_label", "range_label", "region_label", "horizon_days",
        coords.alias("coordinates"), "trend", "confidence_percentage", "model_accuracy", "summary",
        "history", "forecast", "anomaly_count", "anomalies", "path_float_id", "path")
