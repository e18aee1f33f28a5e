"""The prediction cache: storing results as JSON, looking them up, expiring and validating them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Series a stored payload must hold, per prediction type.
REQUIRED_SERIES = {
    "temperature": ("history", "forecast"),
    "salinity": ("history", "forecast"),
    "oxygen": ("history", "forecast"),
    "trajectory": ("path",),
    "anomaly": ("anomalies",),
}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

LOOKUP_KEYS = ("prediction_type", "ocean_region", "time_range", "latitude", "longitude")


def _series(df: DataFrame, date_col: str, name: str) -> DataFrame:
    point = F.struct(F.date_format(F.col(date_col), "yyyy-MM-dd").alias("date"), F.col("value"))
    # One request's series is bounded by its horizon (at most a year of days). Spark takes all series together for
    # small, as it doesn't know their length, so the hint keeps them from being broadcast.
    return df.groupBy("request_id").agg(F.sort_array(F.collect_list(point)).alias(name)).hint("merge")


def prediction_rows(requests: DataFrame, history: DataFrame, trend: DataFrame, scores: DataFrame,
                    now: datetime, ttl: timedelta) -> DataFrame:
    """One cache row per forecast request: its series as JSON, scores and expiry (plus request_id)."""
    payload = (requests.select("request_id")
               .join(_series(history, "day", "history"), "request_id", "left")
               .join(_series(trend, "forecast_date", "forecast"), "request_id", "left"))
    empty = F.array().cast("array<struct<date:string,value:double>>")
    data = F.to_json(F.struct(F.coalesce(F.col("history"), empty).alias("history"),
                              F.coalesce(F.col("forecast"), empty).alias("forecast")))
    out = requests.join(payload.hint("merge"), "request_id", "left").join(scores, "request_id", "left")
    return out.select(
        "request_id", "prediction_type", F.col("region_label").alias("ocean_region"), "time_range",
        "latitude", "longitude", data.alias("prediction_data"),
        F.col("confidence_percentage").cast("bigint"), F.col("model_accuracy").cast("bigint"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"),
        F.lit(now + ttl).cast("timestamp_ntz").alias("expires_at"))


def _live(cache: DataFrame, now: datetime) -> DataFrame:
    ts = F.lit(now).cast("timestamp_ntz")
    return cache.where((F.col("created_at") <= ts) & (F.col("expires_at").isNull() | (F.col("expires_at") > ts)))


def lookup_predictions(requests: DataFrame, cache: DataFrame, now: datetime) -> DataFrame:
    """Per request, the newest live cached prediction with the same keys (NULL equals NULL).

    The cache is reduced to its newest live row per key before the join, so repeated keys never
    multiply requests.
    """
    newest = _live(cache, now).groupBy(*LOOKUP_KEYS).agg(F.max(F.struct(
        "created_at", F.col("id").alias("cache_id"), "confidence_percentage", "model_accuracy",
        "prediction_data")).alias("_best"))
    req = requests.select("request_id", "prediction_type", F.col("region_label").alias("ocean_region"),
                          "time_range", "latitude", "longitude")
    cond = [req[k].eqNullSafe(newest[k]) for k in LOOKUP_KEYS]
    out = req.join(newest, cond, "left")
    return out.select("request_id", *[F.col(f"_best.{c}").alias(c) for c in (
        "cache_id", "created_at", "confidence_percentage", "model_accuracy", "prediction_data")])


def unexpired(cache: DataFrame, now: datetime) -> DataFrame:
    """Rows that never expire or expire after ``now``."""
    ts = F.lit(now).cast("timestamp_ntz")
    return cache.where(F.col("expires_at").isNull() | (F.col("expires_at") > ts))


def payload_series(name: str, element: str = "string") -> Column:
    """The elements of a payload's array ``name``; null without such an array. Of repeated keys the last counts."""
    return F.from_json("prediction_data", f"{name} array<{element}>", STRICT_JSON)[name]


def payload_problem() -> Column:
    """What is wrong with a stored prediction's payload: missing, not one JSON object, or an array lacking."""
    text = F.col("prediction_data")
    # The parser ignores what follows a value, so the text is put before a mark that must come out as second element.
    mark = F.md5(text)
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    is_object = F.coalesce(text.rlike(r"^[ \t\n\r]*\{") & (F.size(parts) == 2)
                           & (F.try_element_at(parts, F.lit(2)) == mark), F.lit(False))

    lacks = F.lit(False)
    for kind, names in REQUIRED_SERIES.items():
        need = F.lit(True)
        for n in names:
            need = need & payload_series(n).isNotNull()
        lacks = lacks | ((F.col("prediction_type") == kind) & ~need)
    return (F.when(text.isNull(), F.lit("missing"))
            .when(~is_object, F.lit("invalid json"))
            .when(lacks, F.lit("missing series")))


def payload_problems(cache: DataFrame) -> DataFrame:
    """Rows whose payload is missing, not one JSON object, or lacks an array its type needs."""
    problem = payload_problem()
    return cache.select("id", "prediction_type", problem.alias("problem")).where(F.col("problem").isNotNull())
