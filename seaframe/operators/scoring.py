"""Check stored forecasts against what floats measured later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaframe.functions.geo import haversine_km
from seaframe.operators.cache import payload_problem, payload_series
from seaframe.operators.forecast import cell_of, cells_near
from seaframe.schemas import KIND_ORDER

_PLACE = ["kind", "ocean_region", "day", "latitude", "longitude"]


def forecast_points(cache: DataFrame) -> DataFrame:
    """Each dated value of the stored forecasts of readings, with the days it looks ahead.

    Payloads with a problem have no points, and neither have elements without a real date and a number.
    """
    sound = cache.where(F.col("prediction_type").isin(*KIND_ORDER) & F.col("created_at").isNotNull()
                        & payload_problem().isNull())
    # Variants can't repeat a key. Where an element does, the others are parsed one by one.
    series = F.coalesce(payload_series("forecast", "variant"), F.transform(payload_series("forecast"), F.try_parse_json))
    point = sound.select(F.col("prediction_type").alias("kind"), "ocean_region", "latitude", "longitude",
                         F.to_date("created_at").alias("made"), F.explode(series).alias("p"))
    date, value = (F.try_variant_get("p", f"$.{name}", "variant") for name in ("date", "value"))
    text = F.when(F.schema_of_variant(date) == "STRING", F.try_variant_get("p", "$.date", "string"))
    number = F.when(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)"),
                    F.try_variant_get("p", "$.value", "double"))
    day = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.expr("try_cast(_text as date)"))
    read = point.withColumn("_text", text).withColumn("forecast", number).withColumn("day", day)
    ahead = F.date_diff("day", "made").cast("bigint")
    return read.where("day is not null and forecast is not null").select(
        *_PLACE, "forecast", ahead.alias("lead_days")).where("lead_days >= 1")


def observed_means(places: DataFrame, located: DataFrame, radius_km: float, cell_deg: float = 10.0) -> DataFrame:
    """``places`` (kind, region, day, position or none) with the mean of the readings taken there.

    Readings are summed up per day and position before they meet the places, and only those in grid cells near a
    place are measured against it. Places without a reading are left out.
    """
    sums = (located.where("ocean_region is not null").withColumn("day", F.to_date("measurement_date"))
            .groupBy("kind", "ocean_region", "day", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
            .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n")))
    key = ["kind", "ocean_region", "day"]
    mean = (F.sum("_sum") / F.sum("_n")).alias("observed")
    anywhere = F.col("latitude").isNull() | F.col("longitude").isNull()
    whole = places.where(anywhere).distinct().join(sums.groupBy(*key).agg(mean), key)
    spots = places.where(~anywhere).distinct()
    cells = cells_near(spots.select("latitude", "longitude", F.col("latitude").alias("_plat"),
                                    F.col("longitude").alias("_plon")).distinct(), radius_km, cell_deg)
    placed = sums.where("_lat is not null and _lon is not null").withColumn(
        "_cell", cell_of(F.col("_lat"), F.col("_lon"), cell_deg))
    near = spots.join(cells, ["latitude", "longitude"]).join(placed, [*key, "_cell"]).where(
        haversine_km("latitude", "longitude", "_lat", "_lon") <= radius_km)
    return whole.select(*_PLACE, "observed").unionByName(near.groupBy(*_PLACE).agg(mean))


def score_forecasts(points: DataFrame, located: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Number of points, bias, mean absolute and root mean square error per kind, region and days ahead."""
    observed = observed_means(points.select(*_PLACE), located, radius_km)
    # Points without a position have null coordinates on both sides.
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"o.{c}")) for c in _PLACE]
    both = points.alias("p").join(observed.alias("o"), same).select(
        F.col("p.kind").alias("prediction_type"), "p.ocean_region", "lead_days",
        (F.col("forecast") - F.col("observed")).alias("_error"))
    return both.groupBy("prediction_type", "ocean_region", "lead_days").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("_error").alias("bias"), F.avg(F.abs("_error")).alias("mae"),
        F.sqrt(F.avg(F.col("_error") * F.col("_error"))).alias("rmse"))
