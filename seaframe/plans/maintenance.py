"""Maintenance jobs: deduplicated, clustered and quality-controlled snapshots of the stored tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.operators import quality
from seaframe.operators.explore import dedupe_groups
from seaframe.operators.maintenance import write_clustered, write_snapshot
from seaframe.plans.common import floats, reading, readings
from seaframe.plans.explore import dedupe_float_fixes_frame
from seaframe.schemas import READING_KINDS
from seaframe.session import materialize, new_work_dir


def dedupe_float_fixes(spark: SparkSession, root: str) -> DataFrame:
    """argo_floats without re-imported copies (first stored row kept), written as a new snapshot."""
    target = os.path.join(new_work_dir(spark, "floats-dedup"), "argo_floats")
    return write_snapshot(spark, dedupe_float_fixes_frame(floats(spark, root)), target)


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """The reading tables without re-imported copies, each written as a new snapshot.

    A snapshot has the stored columns of its table and ``copies``, the number of equal rows.
    """
    work = new_work_dir(spark, "readings-dedup")
    kept = []
    for kind, df in readings(spark, root).items():
        table, value, extra = READING_KINDS[kind]
        unique = dedupe_groups(df, [c for c in df.columns if c != "id"], [])
        snapshot = write_snapshot(spark, unique.select(*df.columns, "copies"), os.path.join(work, table))
        kept.append(snapshot.select(
            F.lit(kind).alias("kind"), "id", "float_id", "measurement_date", "depth_meters",
            F.col(value).alias("value"), "quality_flag", F.col(extra).alias("extra"), "copies"))
    return reduce(DataFrame.unionByName, kept)


def write_clustered_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the reading tables by month, sorted by float and date; read back (kind, id, month)."""
    work = new_work_dir(spark, "clustered")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = None
    for kind, df in readings(spark, root).items():
        target = os.path.join(work, READING_KINDS[kind][0])
        write_clustered(df, target, parts)
        back = spark.read.parquet(target).select(F.lit(kind).alias("kind"), "id",
                                                 F.col("month").cast("date").alias("month"))
        out = back if out is None else out.unionByName(back)
    return out


def quality_control_readings(spark: SparkSession, root: str) -> DataFrame:
    """Test all temperature and salinity profiles and write both tables with the new flags as snapshots."""
    work = new_work_dir(spark, "quality")
    results = []
    for kind in quality.LIMITS:
        table, value, _ = READING_KINDS[kind]
        stored = reading(spark, root, kind)
        checked = materialize(quality.check_profiles(stored, kind, value))
        write_snapshot(spark, checked.withColumn("quality_flag", F.col("new_flag")).select(*stored.columns),
                       os.path.join(work, table))
        results.append(checked.select(F.lit(kind).alias("kind"), "id", "spike_value", "failed_test", "new_flag"))
    return reduce(DataFrame.unionByName, results)


QUALITY_CONTROL_SQL = "\nUNION ALL\n".join(f"""
SELECT '{kind}' AS kind, id, spike AS spike_value, failed AS failed_test,
       CASE WHEN failed IS NOT NULL THEN 4 WHEN coalesce(quality_flag, 0) = 0 THEN 1 ELSE quality_flag END AS new_flag
FROM (SELECT *, CASE WHEN NOT passes THEN 'range'
                     WHEN spike > CASE WHEN depth_meters < 500 THEN {shallow} ELSE {deep} END THEN 'spike' END AS failed
      FROM (SELECT r.*, CASE WHEN passes THEN round(abs(v - (a + b) / 2) - abs((b - a) / 2), 6) END AS spike
            FROM (SELECT *, {value} AS v, {value} BETWEEN {low} AND {high} AS passes FROM {table}) r
            LEFT JOIN (SELECT float_id, measurement_date, depth_meters, lag(m) OVER w AS a, lead(m) OVER w AS b
                       FROM (SELECT float_id, measurement_date, depth_meters, avg({value}) AS m FROM {table}
                             WHERE {value} BETWEEN {low} AND {high} GROUP BY 1, 2, 3)
                       WINDOW w AS (PARTITION BY float_id, measurement_date ORDER BY depth_meters)) l
            USING (float_id, measurement_date, depth_meters)))
""" for kind, (low, high, shallow, deep) in quality.LIMITS.items() for table, value, _ in [READING_KINDS[kind]])
