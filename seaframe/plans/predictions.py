"""Prediction jobs: request validation, daily history, forecasts, scores, anomalies and the cache."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.operators import anomalies as anom
from seaframe.operators import cache as cache_ops
from seaframe.operators import forecast as fc
from seaframe.operators.readings import locate_readings
from seaframe.plans.explore import HAVERSINE_SQL, LOCATED_CTE
from seaframe.plans.common import floats, readings
from seaframe.session import new_work_dir, materialize
from seaframe.sources.exports import write_request_csv
from seaframe.sources.tables import OceanStore, read_table

AS_OF = date(2024, 6, 30)
NOW = datetime(2024, 6, 30, 0, 0, 0)


def valid_requests(spark: SparkSession, root: str) -> DataFrame:
    return fc.validate_requests(read_table(spark, root, "prediction_requests"))


def located_window(spark: SparkSession, root: str, as_of: date, days: int = 31,
                   save_matches: bool = False) -> DataFrame:
    """Located readings of the ``days`` up to ``as_of`` only; the date filter reaches the Parquet scans."""
    lo, hi = fc.history_window(as_of, days)
    tables = {k: v.where((F.col("measurement_date") >= F.lit(lo)) & (F.col("measurement_date") < F.lit(hi)))
              for k, v in readings(spark, root).items()}
    fixes = floats(spark, root).where(F.col("measurement_date") < F.lit(hi))
    return locate_readings(fixes, tables, save_matches)


def history_for(spark: SparkSession, root: str, valid: DataFrame, as_of: date,
                radius_km: float = 500.0) -> DataFrame:
    return fc.daily_history(valid, located_window(spark, root, as_of), as_of, radius_km)


def prediction_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Complete requests with labels, horizon and parsed coordinates."""
    return valid_requests(spark, root)


DECIMAL_SQL = "CASE WHEN regexp_matches(trim({c}, ' \t\n\r'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(trim({c}, ' \t\n\r') AS DOUBLE) END"

VALID_REQUESTS_CTE = """
WITH q AS (SELECT DISTINCT * FROM prediction_requests
           WHERE prediction_type <> '' AND time_range <> '' AND region <> ''),
v AS (SELECT request_id, prediction_type, time_range, region,
  CASE prediction_type WHEN 'temperature' THEN 'Temperature (°C)' WHEN 'salinity' THEN 'Salinity (PSU)'
    WHEN 'oxygen' THEN 'Dissolved Oxygen (mg/L)' WHEN 'trajectory' THEN 'Float Trajectory'
    WHEN 'anomaly' THEN 'Anomaly Detection' END AS type_label,
  CASE time_range WHEN '7days' THEN '7 Days Forecast' WHEN '30days' THEN '30 Days Forecast'
    WHEN '3months' THEN '3 Months Forecast' WHEN '1year' THEN '1 Year Projection' END AS range_label,
  CASE region WHEN 'pacific' THEN 'Pacific Ocean' WHEN 'atlantic' THEN 'Atlantic Ocean'
    WHEN 'indian' THEN 'Indian Ocean' WHEN 'arctic' THEN 'Arctic Ocean'
    WHEN 'southern' THEN 'Southern Ocean' END AS region_label,
  CAST(CASE WHEN prediction_type = 'trajectory' THEN 0 WHEN time_range = '7days' THEN 7
    WHEN time_range = '30days' THEN 30 WHEN time_range = '3months' THEN 90 ELSE 365 END AS BIGINT) AS horizon_days,
  """ + DECIMAL_SQL.format(c="latitude") + """ AS plat, """ + DECIMAL_SQL.format(c="longitude") + """ AS plon
  FROM q),
valid AS (SELECT request_id, prediction_type, time_range, region, type_label, range_label, region_label,
  horizon_days, CASE WHEN plat IS NOT NULL AND plon IS NOT NULL THEN plat END AS latitude,
  CASE WHEN plat IS NOT NULL AND plon IS NOT NULL THEN plon END AS longitude FROM v)
"""

PREDICTION_REQUEST_VALIDATION_SQL = VALID_REQUESTS_CTE + "SELECT * FROM valid"


def daily_history(spark: SparkSession, root: str, as_of: date = AS_OF, radius_km: float = 500.0) -> DataFrame:
    """Daily mean of the requested parameter and region over the 31 days ending at as_of."""
    return history_for(spark, root, valid_requests(spark, root), as_of, radius_km)


def forecast_dates(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Each valid request expanded into its forecast days."""
    return fc.forecast_dates(valid_requests(spark, root), as_of)


FORECAST_DATES_SQL = VALID_REQUESTS_CTE + """
SELECT request_id, CAST(s.step AS BIGINT) AS step, CAST(DATE '2024-06-30' + CAST(s.step AS INTEGER) AS DATE) AS forecast_date
FROM valid, unnest(range(1, horizon_days + 1)) AS s(step) WHERE horizon_days > 0
"""


def forecast_drift(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """The drift forecast without noise, from the last observed daily value."""
    valid = valid_requests(spark, root)
    return fc.forecast_drift(history_for(spark, root, valid, as_of), valid, as_of)


def forecast_trend(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """A least-squares line through each request's daily history, over its forecast days."""
    valid = valid_requests(spark, root)
    return fc.forecast_trend(history_for(spark, root, valid, as_of), valid, as_of)


def forecast_scores(spark: SparkSession, root: str, as_of: date = AS_OF, holdout: int = 7) -> DataFrame:
    """Backtest accuracy and confidence of the trend forecast per request."""
    valid = valid_requests(spark, root)
    return fc.forecast_scores(history_for(spark, root, valid, as_of), as_of, holdout)


def trend_labels(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """increase / decrease / stable outlook per request."""
    valid = valid_requests(spark, root)
    history = history_for(spark, root, valid, as_of)
    return fc.trend_labels(valid, history, fc.forecast_trend(history, valid, as_of))


def prediction_summaries(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """One templated sentence per request."""
    valid = valid_requests(spark, root)
    history = history_for(spark, root, valid, as_of)
    trend = fc.forecast_trend(history, valid, as_of)
    return fc.prediction_summaries(valid, fc.trend_labels(valid, history, trend),
                                   fc.forecast_scores(history, as_of))


def history_with_forecast(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """History and trend forecast on one date axis."""
    valid = valid_requests(spark, root)
    history = history_for(spark, root, valid, as_of)
    return fc.history_with_forecast(history, fc.forecast_trend(history, valid, as_of))


def export_forecast_csv(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """One CSV file per request (Date,Value,Type), read back as (request_id, line_no, line)."""
    series = history_with_forecast(spark, root, as_of)
    rows = series.select("request_id", F.col("date").alias("Date"),
                         F.coalesce("history_value", "forecast_value").alias("Value"),
                         F.col("series_type").alias("Type"))
    return write_request_csv(spark, rows, os.path.join(new_work_dir(spark, "forecast-csv"), "out"))


def detect_anomalies(spark: SparkSession, root: str, z: float = 2.0, high: float = 3.0) -> DataFrame:
    """Readings far from the previous 30 days of their kind, region and 100 m band.

    The located readings feed both the baselines and the scoring, so the matched fixes are saved.
    """
    located = locate_readings(floats(spark, root), readings(spark, root), save_matches=True)
    return anom.detect_anomalies(located, z, high)


def regional_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Anomalies per region, month, type and severity."""
    return anom.anomaly_counts(detect_anomalies(spark, root))


def forecast_trajectory(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Each float's position projected from the velocity between its last two fixes."""
    return anom.forecast_trajectory(floats(spark, root), days)


FORECAST_TRAJECTORY_SQL = """
WITH o AS (SELECT float_id, measurement_date AS t, latitude AS lat, longitude AS lon,
                  row_number() OVER (PARTITION BY float_id ORDER BY measurement_date DESC, id DESC) AS rn
           FROM argo_floats),
l AS (SELECT * FROM o WHERE rn = 1),
p2 AS (SELECT o.float_id, o.t, o.lat, o.lon FROM o JOIN l ON o.float_id = l.float_id AND o.t < l.t
       QUALIFY row_number() OVER (PARTITION BY o.float_id ORDER BY o.t DESC, o.rn) = 1),
v AS (SELECT l.float_id, l.t, l.lat, l.lon,
             (epoch_us(l.t) - epoch_us(p2.t)) / 86400000000.0 AS g, p2.lat AS plat, p2.lon AS plon
      FROM l JOIN p2 ON l.float_id = p2.float_id)
SELECT float_id, CAST(s.i AS BIGINT) AS step, CAST(CAST(t AS DATE) + CAST(s.i AS INTEGER) AS DATE) AS forecast_date,
       least(greatest(lat + (lat - plat) / g * s.i, -90), 90) AS latitude,
       ((lon + ((((lon - plon) + 180) % 360 + 360) % 360 - 180) / g * s.i + 180) % 360 + 360) % 360 - 180 AS longitude
FROM v, unnest(range(1, 31)) AS s(i)
"""


def store_predictions(spark: SparkSession, root: str, as_of: date = AS_OF, now: datetime = NOW,
                      ttl_hours: float = 24.0) -> DataFrame:
    """Append each forecast request's result to the prediction cache; returns the appended rows."""
    valid = valid_requests(spark, root)
    history = materialize(history_for(spark, root, valid, as_of))
    reqs = fc.forecast_requests(valid)
    rows = cache_ops.prediction_rows(reqs, history, fc.forecast_trend(history, valid, as_of),
                                     fc.forecast_scores(history, as_of), now, timedelta(hours=ttl_hours))
    store = OceanStore(spark, new_work_dir(spark, "prediction-store"), base=root)
    first_id = store.max_id("prediction_cache")
    batch = store.append("prediction_cache", rows.withColumn("id", F.col("request_id") + F.lit(first_id)))
    written = spark.read.schema(rows.drop("request_id").withColumn("id", F.lit(0).cast("bigint")).schema) \
        .parquet(batch)
    return written.select((F.col("id") - F.lit(first_id)).alias("request_id"), *[
        c for c in rows.columns if c != "request_id"])


def lookup_predictions(spark: SparkSession, root: str, now: datetime = NOW) -> DataFrame:
    """Per request, the newest unexpired stored prediction with the same keys."""
    return cache_ops.lookup_predictions(valid_requests(spark, root),
                                        read_table(spark, root, "prediction_cache"), now)


LOOKUP_PREDICTIONS_SQL = VALID_REQUESTS_CTE + """
, c AS (SELECT v.request_id, p.id, p.created_at, p.confidence_percentage, p.model_accuracy, p.prediction_data,
               row_number() OVER (PARTITION BY v.request_id ORDER BY p.created_at DESC, p.id DESC) AS rn
        FROM valid v JOIN prediction_cache p
          ON p.prediction_type = v.prediction_type AND p.ocean_region = v.region_label
         AND p.time_range = v.time_range AND p.latitude IS NOT DISTINCT FROM v.latitude
         AND p.longitude IS NOT DISTINCT FROM v.longitude
         AND p.created_at <= TIMESTAMP '2024-06-30 00:00:00'
         AND (p.expires_at IS NULL OR p.expires_at > TIMESTAMP '2024-06-30 00:00:00'))
SELECT v.request_id, c.id AS cache_id, c.created_at, c.confidence_percentage, c.model_accuracy, c.prediction_data
FROM valid v LEFT JOIN c ON c.request_id = v.request_id AND c.rn = 1
"""


def expire_predictions(spark: SparkSession, root: str, now: datetime = NOW) -> DataFrame:
    """The unexpired cache rows, written as a new snapshot and read back."""
    kept = cache_ops.unexpired(read_table(spark, root, "prediction_cache"), now)
    store = OceanStore(spark, new_work_dir(spark, "cache-snapshot"))
    store.append("prediction_cache", kept)
    return store.table("prediction_cache")


EXPIRE_PREDICTIONS_SQL = """
SELECT * FROM prediction_cache WHERE expires_at IS NULL OR expires_at > TIMESTAMP '2024-06-30 00:00:00'
"""


def cache_payload_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions whose payload is missing, malformed or lacks a needed series."""
    return cache_ops.payload_problems(read_table(spark, root, "prediction_cache"))


def run_prediction_requests(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Every valid request routed to its operator; one nested result row per request."""
    from seaframe.plans.routing import route_requests

    return route_requests(spark, root, as_of)


# The located readings and valid requests together, as SQL.
_REQ_LOCATED = VALID_REQUESTS_CTE + ", " + LOCATED_CTE.strip()[len("WITH"):]

HISTORY_CTE = _REQ_LOCATED + """
, req AS (SELECT request_id, prediction_type AS kind, region_label, latitude AS plat, longitude AS plon,
                 horizon_days FROM valid
          WHERE prediction_type IN ('temperature', 'salinity', 'oxygen') AND region_label IS NOT NULL),
w AS (SELECT * FROM located WHERE measurement_date >= TIMESTAMP '2024-05-31 00:00:00'
                              AND measurement_date < TIMESTAMP '2024-07-01 00:00:00'),
hist AS (
  SELECT req.request_id, CAST(w.measurement_date AS DATE) AS day,
         round(sum(CAST(w.value AS DECIMAL(24, 8))) / count(*), 2) AS value, count(*) AS n_readings
  FROM req JOIN w ON w.kind = req.kind AND w.ocean_region = req.region_label
  WHERE req.plat IS NULL OR (w.latitude IS NOT NULL AND """ + HAVERSINE_SQL.format(
    lat1="req.plat", lon1="req.plon", lat2="w.latitude", lon2="w.longitude") + """ <= 500)
  GROUP BY 1, 2),
fit AS (SELECT request_id,
               CASE WHEN var_pop(day - DATE '2024-06-30') > 0 THEN regr_slope(value, day - DATE '2024-06-30') ELSE 0 END AS b,
               CASE WHEN var_pop(day - DATE '2024-06-30') > 0 THEN regr_intercept(value, day - DATE '2024-06-30')
                    ELSE avg(value) END AS a
        FROM hist GROUP BY 1),
trend AS (SELECT v.request_id, CAST(s.step AS BIGINT) AS step,
                 CAST(DATE '2024-06-30' + CAST(s.step AS INTEGER) AS DATE) AS forecast_date,
                 fit.a + fit.b * s.step AS value, fit.b AS slope_per_day
          FROM valid v JOIN fit USING (request_id), unnest(range(1, v.horizon_days + 1)) AS s(step)
          WHERE v.horizon_days > 0)
"""

DAILY_HISTORY_SQL = HISTORY_CTE + "SELECT * FROM hist"

FORECAST_TREND_SQL = HISTORY_CTE + "SELECT * FROM trend"

TREND_LABELS_SQL = HISTORY_CTE + """
, lf AS (SELECT request_id, arg_max(value, step) AS f FROM trend GROUP BY 1),
lh AS (SELECT request_id, arg_max(value, day) AS h FROM hist GROUP BY 1)
SELECT v.request_id, CASE WHEN lf.f IS NULL OR lh.h IS NULL THEN 'stable'
                          WHEN lf.f > lh.h THEN 'increase' ELSE 'decrease' END AS trend
FROM valid v LEFT JOIN lf USING (request_id) LEFT JOIN lh USING (request_id)
"""

HISTORY_WITH_FORECAST_SQL = HISTORY_CTE + """
SELECT request_id, day AS date, 'Historical' AS series_type, value AS history_value,
       CAST(NULL AS DOUBLE) AS forecast_value FROM hist
UNION ALL
SELECT request_id, forecast_date, 'Forecast', NULL, value FROM trend
"""

FORECAST_DRIFT_SQL = HISTORY_CTE + """
, start AS (SELECT h.request_id, arg_max(h.value, h.day) AS v0, v.horizon_days,
                   CASE v.prediction_type WHEN 'temperature' THEN 0.01 WHEN 'salinity' THEN 0.001
                        ELSE -0.001 END AS k
            FROM hist h JOIN valid v USING (request_id) GROUP BY h.request_id, v.horizon_days, v.prediction_type),
steps AS (
  WITH RECURSIVE r(request_id, step, value, k, horizon_days) AS (
    SELECT request_id, 0, v0, k, horizon_days FROM start
    UNION ALL
    SELECT request_id, step + 1, round(value + k * (step + 1) + 0.5 * sin(0.1 * (step + 1)), 2), k, horizon_days
    FROM r WHERE step < horizon_days)
  SELECT * FROM r)
SELECT request_id, CAST(step AS BIGINT) AS step,
       CAST(DATE '2024-06-30' + CAST(step AS INTEGER) AS DATE) AS forecast_date, value
FROM steps WHERE step >= 1
"""

FORECAST_SCORES_SQL = HISTORY_CTE + """
, x AS (SELECT *, day - DATE '2024-06-30' AS x, day <= DATE '2024-06-23' AS train FROM hist),
tf AS (SELECT request_id, CASE WHEN var_pop(x) > 0 THEN regr_slope(value, x) ELSE 0 END AS b,
              CASE WHEN var_pop(x) > 0 THEN regr_intercept(value, x) ELSE avg(value) END AS a
       FROM x WHERE train GROUP BY 1),
p AS (SELECT x.*, tf.a + tf.b * x.x AS pred FROM x LEFT JOIN tf USING (request_id)),
sd AS (SELECT request_id, stddev_samp(value - pred) AS s FROM p WHERE train GROUP BY 1),
agg AS (SELECT p.request_id, count(*) FILTER (WHERE train) AS n_train,
               count(*) FILTER (WHERE NOT train) AS n_holdout,
               sum(abs(pred - value)) FILTER (WHERE NOT train) AS e,
               sum(abs(value)) FILTER (WHERE NOT train) AS act,
               count(*) FILTER (WHERE NOT train AND abs(pred - value) <= 1.96 * sd.s) AS within
        FROM p LEFT JOIN sd USING (request_id) GROUP BY 1)
SELECT request_id, n_train, n_holdout,
       CAST(CASE WHEN n_train >= 2 AND n_holdout > 0 AND act <> 0
                 THEN floor(100 * greatest(0, 1 - e / act)) END AS BIGINT) AS model_accuracy,
       CAST(CASE WHEN n_train >= 2 AND n_holdout > 0
                 THEN floor(100 * within / n_holdout) END AS BIGINT) AS confidence_percentage
FROM agg
"""

ANOMALIES_CTE = LOCATED_CTE + """
, l AS (SELECT *, CAST(floor(depth_meters / 100) AS BIGINT) AS band, CAST(measurement_date AS DATE) AS d
        FROM located WHERE ocean_region IS NOT NULL),
daily AS (SELECT kind, ocean_region, band, d, count(*) AS n, sum(value) AS s, sum(value * value) AS ss
          FROM l GROUP BY ALL),
base AS (SELECT kind, ocean_region, band, d,
                sum(n) OVER w AS bn, sum(s) OVER w AS bs, sum(ss) OVER w AS bss FROM daily
         WINDOW w AS (PARTITION BY kind, ocean_region, band ORDER BY d
                      RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)),
z AS (SELECT l.*, b.bn, (l.value - b.bs / b.bn) / sqrt((b.bss - b.bs * b.bs / b.bn) / (b.bn - 1)) AS z_score
      FROM l JOIN base b USING (kind, ocean_region, band, d)
      WHERE b.bn >= 10 AND (b.bss - b.bs * b.bs / b.bn) > 0),
anomalies AS (
  SELECT kind, id, float_id, measurement_date, depth_meters, value, ocean_region,
         CAST(bn AS BIGINT) AS baseline_n, z_score,
         CASE WHEN kind = 'temperature' THEN 'Temperature Spike' WHEN kind = 'salinity' THEN 'Salinity Drop'
              ELSE 'Oxygen Depletion' END AS anomaly_type,
         CASE WHEN abs(z_score) >= 3 THEN 'High' ELSE 'Medium' END AS severity
  FROM z WHERE (kind = 'temperature' AND z_score > 2) OR (kind <> 'temperature' AND z_score < -2))
"""

DETECT_ANOMALIES_SQL = ANOMALIES_CTE + "SELECT * FROM anomalies"

REGIONAL_ANOMALY_COUNTS_SQL = ANOMALIES_CTE + """
SELECT ocean_region, CAST(date_trunc('month', measurement_date) AS DATE) AS month, anomaly_type, severity,
       count(*) AS anomaly_count, count(DISTINCT float_id) AS float_count
FROM anomalies GROUP BY 1, 2, 3, 4
"""

CACHE_PAYLOAD_CHECK_SQL = """
SELECT id, prediction_type, problem FROM (
  SELECT id, prediction_type, CASE
    WHEN prediction_data IS NULL THEN 'missing'
    WHEN NOT coalesce(json_valid(prediction_data), false) OR json_type(prediction_data) <> 'OBJECT' THEN 'invalid json'
    WHEN prediction_type IN ('temperature', 'salinity', 'oxygen')
         AND (coalesce(json_type(prediction_data, '$.history'), '') <> 'ARRAY'
              OR coalesce(json_type(prediction_data, '$.forecast'), '') <> 'ARRAY') THEN 'missing series'
    WHEN prediction_type = 'trajectory' AND coalesce(json_type(prediction_data, '$.path'), '') <> 'ARRAY' THEN 'missing series'
    WHEN prediction_type = 'anomaly' AND coalesce(json_type(prediction_data, '$.anomalies'), '') <> 'ARRAY' THEN 'missing series'
  END AS problem FROM prediction_cache) WHERE problem IS NOT NULL
"""
