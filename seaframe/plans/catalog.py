"""SQL registration of the stored tables and views, and exports of the float statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seaframe.operators import aggregates, joins
from seaframe.schemas import STORED_TABLES
from seaframe.session import new_work_dir
from seaframe.sources.exports import fixed_width_lines, read_text_lines, write_single_csv, write_text
from seaframe.sources.tables import read_table

VIEWS = ("latest_measurements", "regional_summary", "recent_data")


def register_ocean_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the five stored tables and three views as SQL names; report each name's row count.

    A missing table registers as an empty table with its schema.
    """
    for name in STORED_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    fl = spark.table("argo_floats")
    t, s, o = spark.table("temperature_data"), spark.table("salinity_data"), spark.table("oxygen_data")
    joins.latest_measurements(fl, t, s, o).createOrReplaceTempView("latest_measurements")
    aggregates.regional_summary(fl).createOrReplaceTempView("regional_summary")
    joins.recent_data(fl, t, s, o).createOrReplaceTempView("recent_data")
    parts = [f"SELECT '{n}' AS object_name, '{kind}' AS object_type, count(*) AS row_count FROM {n}"
             for kind, names in (("table", STORED_TABLES), ("view", VIEWS)) for n in names]
    return spark.sql(" UNION ALL ".join(parts))


def export_float_statistics_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-region float counts as one CSV file with a header; read its lines back."""
    target = os.path.join(new_work_dir(spark, "stats-csv"), "float_statistics")
    write_single_csv(aggregates.float_statistics(read_table(spark, root, "argo_floats")), target)
    return read_text_lines(spark, target)


FIXED_WIDTH_LAYOUT = [("ocean_region", 20, "left"), ("total_floats", 10, "right"),
                      ("active_floats", 10, "right"), ("inactive_floats", 10, "right")]


def export_float_statistics_fixed_width(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-region float counts as 50-character fixed-width lines; read them back."""
    target = os.path.join(new_work_dir(spark, "stats-fixed"), "float_statistics")
    stats = aggregates.float_statistics(read_table(spark, root, "argo_floats"))
    write_text(fixed_width_lines(stats, FIXED_WIDTH_LAYOUT), target)
    return read_text_lines(spark, target)
