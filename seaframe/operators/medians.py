"""Exact medians of groups that are too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, key: str, value: str, width: float) -> DataFrame:
    """``key`` and ``median`` of ``value`` (of an even count, the mean of the middle two); nulls don't count.

    Values are counted in bins of ``width`` first. Only those in the bins that hold the middle ranks are then put
    in order, equal ones as one row, so no task sees a whole group. ``rows`` are read twice.
    """
    binned = rows.select(key, F.col(value).alias("_value"), F.floor(F.col(value) / width).alias("_bin")).where(
        "_value is not null")
    bins = binned.groupBy(key, "_bin").agg(F.count("*").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(key))
    upto = F.sum("_n").over(Window.partitionBy(key).orderBy("_bin"))
    middle = (F.col("_before") < F.floor(F.col("_total") / 2) + 1) & (F.col("_upto") >= F.ceil(F.col("_total") / 2))
    chosen = (bins.select(key, "_bin", total.alias("_total"), upto.alias("_upto"), (upto - F.col("_n")).alias("_before"))
              .where(middle).select(key, "_bin", "_total", F.col("_before").alias("_start")))
    equal = (binned.join(chosen, [key, "_bin"]).groupBy(key, "_bin", "_total", "_start", "_value")
             .agg(F.count("*").alias("_n")))
    upto = F.col("_start") + F.sum("_n").over(Window.partitionBy(key, "_bin").orderBy("_value"))
    ranked = equal.withColumn("_upto", upto).withColumn("_before", F.col("_upto") - F.col("_n"))
    return ranked.where(middle).groupBy(key).agg(F.avg("_value").alias("median"))
