"""As-of join: give each reading the position of its float's last fix at or before it.

Spark has no native as-of join. A single window per float would put a busy float's whole history
in one task, so the work is split by (float, calendar day):

1. all depths of a profile share its time, so the match is computed for the distinct
   (float, time) keys of the readings only;
2. the last fix of every (float, day) is an aggregate;
3. for every day with readings, the last fix of any strictly earlier day (the carry-in) comes from
   a window per float over those per-day rows, whose size is bounded by the calendar, not the data;
4. the keys, that day's fixes and the carry-in row meet in one window per (float, day), where a
   running maximum of (fix time, fix id) picks the match;
5. the readings get their key's match by a shuffled hash join on (float, time), which spreads a
   busy float over many tasks and needs no sort of the readings. They are dealt into as many tasks as their
   number asks for, since stored readings are much smaller than the rows that a task holds, so that their size on
   disk says little. Later groupings by profile stay in these tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaframe.session import materialize

FIX_FIELDS = ("fix_id", "latitude", "longitude", "ocean_region")
#: Readings that one task gives their position.
ROWS_PER_TASK = 200_000


def locate(readings: DataFrame, fixes: DataFrame, save_matches: bool = False) -> DataFrame:
    """``readings`` (with float_id and measurement_date) plus fix_id, latitude, longitude, ocean_region.

    The fix is the one with the same float_id and the greatest (measurement_date, id) not after the
    reading's measurement_date; all four columns are NULL when there is none. With ``save_matches`` the
    matches, one row per profile, are checkpointed for a result that is used more than once.
    """
    r_cols = readings.columns
    clash = [c for c in FIX_FIELDS if c in r_cols]
    if clash:
        raise ValueError(f"readings already have columns {clash}")
    keys = readings.select("float_id", "measurement_date").distinct()
    matched = locate_keys(keys, fixes)
    if save_matches:
        matched = materialize(matched)
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, math.ceil(readings.count() / ROWS_PER_TASK))
    dealt = readings.repartition(tasks, "float_id", "measurement_date")
    out = dealt.join(matched.hint("shuffle_hash"), ["float_id", "measurement_date"], "left")
    return out.select(*r_cols, *FIX_FIELDS)


def locate_keys(keys: DataFrame, fixes: DataFrame) -> DataFrame:
    """Distinct (float_id, measurement_date) keys with the fields of their as-of fix."""
    fx = fixes.select(
        "float_id",
        F.col("measurement_date").alias("_t"),
        F.to_date("measurement_date").alias("_day"),
        F.struct(F.col("measurement_date").alias("t"), F.col("id").alias("fix_id"),
                 "latitude", "longitude", "ocean_region").alias("_fix"),
    )
    fix_type = fx.schema["_fix"].dataType

    daily_last = fx.groupBy("float_id", "_day").agg(F.max("_fix").alias("_fix"))
    key_days = keys.select("float_id", F.to_date("measurement_date").alias("_day")).distinct()
    day_num = F.datediff(F.col("_day"), F.lit("1970-01-01").cast("date"))
    per_day = (daily_last.withColumn("_is_key", F.lit(False))
               .unionByName(key_days.withColumn("_fix", F.lit(None).cast(fix_type))
                            .withColumn("_is_key", F.lit(True))))
    earlier = Window.partitionBy("float_id").orderBy(day_num).rangeBetween(Window.unboundedPreceding, -1)
    carry = (per_day.withColumn("_carry", F.max("_fix").over(earlier))
             .where(F.col("_is_key") & F.col("_carry").isNotNull())
             .select("float_id", "_day", F.col("_carry").alias("_fix"),
                     F.col("_carry.t").alias("_t")))

    marked = keys.select("float_id", "measurement_date", F.col("measurement_date").alias("_t"),
                         F.to_date("measurement_date").alias("_day"), F.lit(1).alias("_flag"))
    fix_rows = fx.unionByName(carry).withColumn("_flag", F.lit(0))
    both = marked.unionByName(fix_rows, allowMissingColumns=True)
    upto = (Window.partitionBy("float_id", "_day").orderBy("_t", "_flag")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = both.withColumn("_m", F.max("_fix").over(upto)).where(F.col("_flag") == 1)
    return matched.select("float_id", "measurement_date", *[F.col(f"_m.{c}").alias(c) for c in FIX_FIELDS])
