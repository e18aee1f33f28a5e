"""Events: anomalies that spread over neighbouring waters and days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seaframe.session import materialize, stored

#: Days that share a join key when runs of days look for neighbours.
PERIOD_DAYS = 32
_CELL = ["anomaly_type", "_row", "_column"]


def _runs(daily: DataFrame, days: int) -> DataFrame:
    """Days with anomalies in one cell, with the first day of the run they belong to.

    Days of a run are at most ``days`` apart. The window holds one row per day.
    """
    in_order = Window.partitionBy(*_CELL).orderBy("_day")
    begins = F.when(F.coalesce(F.col("_day") - F.lag("_day").over(in_order) > days, F.lit(True)), F.col("_day"))
    return daily.withColumn("_begins", begins).withColumn("_first", F.max("_begins").over(in_order)).drop("_begins")


def _links(runs: DataFrame, days: int, columns: int) -> DataFrame:
    """Pairs of runs in neighbouring cells that come within ``days`` of each other, in both directions.

    Days of a run leave no gap wider than ``days``, so two runs are that near when their spans are.
    """
    def periods(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / PERIOD_DAYS), F.floor(last / PERIOD_DAYS)))

    own = runs.withColumn("_period", periods(F.col("_first"), F.col("_last")))
    around = F.explode(F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c"))
                                 for r in (-1, 0, 1) for c in (-1, 0, 1) if r or c]))
    looking = (runs.select("anomaly_type", "_row", "_column", F.col("node").alias("other"), F.col("_first").alias("_from"),
                           F.col("_last").alias("_to"), around.alias("_by"))
               .withColumn("_row", F.col("_row") + F.col("_by.r"))
               .withColumn("_column", F.pmod(F.col("_column") + F.col("_by.c"), F.lit(columns)))
               .withColumn("_period", periods(F.col("_from") - days, F.col("_to") + days)))
    near = (F.col("_from") <= F.col("_last") + days) & (F.col("_first") <= F.col("_to") + days)
    return own.join(looking, [*_CELL, "_period"]).where(near).select("node", "other").distinct()


def _smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` with ``event``, the smallest node that it reaches by links.

    In each round a node takes the smallest event among its neighbours, and then that event's own event, so long
    chains shrink quickly. Every round is written to files: their size is known, whereas Spark's estimate for a
    checkpointed join is the product of its inputs' and would gain digits without end from round to round.
    """
    links = stored(links, "event-links")
    now = nodes.select("node", F.col("node").alias("event"))
    while True:
        least = (links.join(now.select(F.col("node").alias("other"), "event"), "other")
                 .groupBy("node").agg(F.min("event").alias("_least")))
        taken = now.join(least, "node", "left").select(
            "node", F.col("event").alias("_old"), F.least("event", "_least").alias("_event"))
        ahead = taken.select(F.col("node").alias("_event"), F.col("_event").alias("event"))
        found = stored(taken.join(ahead, "_event").select("node", "event", "_old"), "event-round")
        now = found.select("node", "event")
        if found.where("event <> _old").isEmpty():
            return now


def anomaly_events(anomalies: DataFrame, cell_deg: int = 5, days: int = 5) -> DataFrame:
    """Extent, duration and peak of each event; every anomaly belongs to exactly one.

    Anomalies of one type (id, float_id, measurement_date, latitude, longitude, anomaly_type, z_score) are linked when
    their grid cells touch, across 180 degrees too, and at most ``days`` calendar days lie between them. They are
    summed up to runs of days per cell first, so the graph grows with the calendar and the grid, not with the readings.
    """
    columns = 360 // cell_deg
    placed = materialize(anomalies.select(
        "anomaly_type", "id", "float_id", "z_score", F.to_date("measurement_date").alias("date"),
        F.unix_date(F.to_date("measurement_date")).alias("_day"),
        F.floor(F.col("latitude") / cell_deg).alias("_row"),
        F.pmod(F.floor(F.col("longitude") / cell_deg), F.lit(columns)).alias("_column")))
    node = F.struct("anomaly_type", "_first", "_row", "_column")
    days_of_runs = materialize(_runs(placed.select(*_CELL, "_day").distinct(), days).withColumn("node", node))
    runs = days_of_runs.groupBy(*_CELL, "_first", "node").agg(F.max("_day").alias("_last"))
    events = _smallest_reachable(runs, _links(runs, days, columns))
    member = days_of_runs.join(events, "node").select(*_CELL, "_day", "event")
    return placed.join(member, [*_CELL, "_day"]).groupBy("anomaly_type", "event").agg(
        F.min("id").alias("event_id"), F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count("*").alias("n_anomalies"), F.count_distinct("float_id").alias("n_floats"),
        F.count_distinct("_row", "_column").alias("n_cells"), F.max_by("z_score", F.abs("z_score")).alias("peak_z"),
    ).drop("event")
