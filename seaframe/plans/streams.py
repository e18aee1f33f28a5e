"""Streaming jobs run over the stored tables as their sources, to completion, and read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seaframe.plans.common import floats
from seaframe.session import new_work_dir
from seaframe.streaming import jobs
from seaframe.schemas import READING_KINDS


def _paths(root: str, table: str) -> str:
    """The table as a file-stream source: a pattern for its base file or folder and all appended batches."""
    return os.path.join(root, f"{table}{{.parquet,/batch-*}}")


def stream_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each float's latest position, maintained from the stream of arriving fixes."""
    work = new_work_dir(spark, "stream-positions")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    jobs.latest_positions(spark, _paths(root, "argo_floats"), out, ckpt)
    return jobs.read_latest_positions(spark, out)


def stream_daily_band_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean temperature per 100 m band, updated as (late) readings arrive."""
    work = new_work_dir(spark, "stream-bands")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    jobs.daily_band_means(spark, _paths(root, "temperature_data"), out, ckpt)
    return jobs.read_daily_band_means(spark, out)


def incremental_upload_import(spark: SparkSession, root: str) -> DataFrame:
    """Streaming import of reading files: each received file once, bad rows dropped."""
    work = new_work_dir(spark, "stream-import")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    jobs.import_new_files(spark, _paths(root, "upload_lines"), out, ckpt)
    return jobs.read_imported(spark, out)


def stream_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly alerts raised as readings arrive, late readings included."""
    work = new_work_dir(spark, "stream-alerts")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    paths = {k: _paths(root, t) for k, (t, _, _) in READING_KINDS.items()}
    jobs.anomaly_alerts(spark, paths, floats(spark, root), out, ckpt)
    return jobs.read_alerts(spark, out)


STREAM_LATEST_POSITIONS_SQL = """
SELECT float_id, id AS fix_id, measurement_date, latitude, longitude, ocean_region, status FROM (
  SELECT *, row_number() OVER (PARTITION BY float_id ORDER BY measurement_date DESC, id DESC) AS rn
  FROM argo_floats) WHERE rn = 1
"""

STREAM_DAILY_BAND_MEANS_SQL = """
SELECT CAST(measurement_date AS DATE) AS day, CAST(floor(depth_meters / 100) * 100 AS BIGINT) AS band_m,
       count(*) AS n_readings, avg(temperature_celsius) AS mean_temperature
FROM temperature_data GROUP BY 1, 2
"""
