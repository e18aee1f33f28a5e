"""Work that grows faster than its tables: repeated readings and the comparison of all vectors."""

import numpy as np
from pyspark.sql import functions as F

from seaframe.operators import asof


def test_readings_are_located_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(asof, "ROWS_PER_TASK", 20)
    when = F.timestamp_add("HOUR", F.col("id"), F.lit("2024-01-01").cast("timestamp_ntz"))
    readings = spark.range(400).select(F.concat(F.lit("f"), F.col("id") % 2).alias("float_id"), when.alias("measurement_date"))
    fixes = spark.createDataFrame([(f"f{i}", i, 1.0, 2.0, "Sea") for i in (0, 1)], "float_id string, id long, latitude double, longitude "
                                  "double, ocean_region string").withColumn(
        "measurement_date", F.lit("2024-01-02").cast("timestamp_ntz"))
    found = asof.locate(readings, fixes).groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("fix_id")).collect()
    assert len(found) > 15 and max(r[1] for r in found) < 60
    assert sum(r[1] for r in found) == 400 and sum(r[2] for r in found) == 376
