"""Table maintenance: upserts, clustered rewrites and deduplicated snapshots.

Each writes a new snapshot folder and never the folder it reads from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.functions.numeric import month_start

FIX_COLUMNS = ("float_id", "platform_number", "cycle_number", "latitude", "longitude",
               "measurement_date", "ocean_region", "status")


def upsert_fixes(spark: SparkSession, current: DataFrame, updates: DataFrame, target: str) -> DataFrame:
    """Newest row per (float_id, cycle_number) wins; rows without a cycle are all kept.

    ``updates`` carries file_name, received_at, line_no and ``_offset`` (its id offset). Updates are
    newer than every current row, later received_at then larger line_no wins among updates, larger
    id among current rows. The merge is one aggregation per key, with map-side partial aggregation.
    The snapshot has all stored columns, and updates are stamped with the time of the merge.
    """
    first = current.agg(F.max("id")).first()[0] or 0
    cur = current.select(
        *FIX_COLUMNS, "id", "created_at", "updated_at", F.col("id").alias("origin_id"),
        F.lit(None).cast("string").alias("origin_file"),
        F.lit(None).cast("timestamp_ntz").alias("origin_received_at"),
        F.lit(None).cast("bigint").alias("origin_line"),
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("t"),
                 F.col("id").alias("n")).alias("_rank"))
    upd = updates.select(
        *FIX_COLUMNS, (F.lit(first) + F.col("_offset") + F.col("line_no")).alias("id"),
        F.localtimestamp().alias("created_at"), F.localtimestamp().alias("updated_at"),
        F.lit(None).cast("bigint").alias("origin_id"), F.col("file_name").alias("origin_file"),
        F.col("received_at").alias("origin_received_at"), F.col("line_no").alias("origin_line"),
        F.struct(F.lit(1).alias("src"), F.col("received_at").alias("t"),
                 F.col("line_no").alias("n")).alias("_rank"))
    both = cur.unionByName(upd)
    payload = [c for c in both.columns if c not in ("float_id", "cycle_number", "_rank")]
    keyed = (both.where(F.col("cycle_number").isNotNull())
             .groupBy("float_id", "cycle_number")
             .agg(F.max(F.struct("_rank", *payload)).alias("_w"))
             .select("float_id", "cycle_number", *[F.col(f"_w.{c}").alias(c) for c in payload]))
    loose = both.where(F.col("cycle_number").isNull()).drop("_rank")
    merged = keyed.unionByName(loose)
    merged.write.mode("errorifexists").parquet(target)
    out = spark.read.parquet(target)
    return out.select(*FIX_COLUMNS, "origin_id", "origin_file", "origin_received_at", "origin_line")


def write_clustered(df: DataFrame, target: str, partitions: int) -> None:
    """Rewrite a reading table partitioned by month and sorted by (float_id, measurement_date).

    Range partitioning on (month, float_id, date) gives each task a contiguous slice, so every
    month folder holds few files and rows are sorted inside each file.
    """
    keys = ["_month", "float_id", "measurement_date"]
    out = (df.withColumn("_month", month_start("measurement_date"))
           .repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
           .withColumnRenamed("_month", "month"))
    out.write.partitionBy("month").mode("errorifexists").parquet(target)


def write_snapshot(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
