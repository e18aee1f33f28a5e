"""Exploration jobs: profiles, maps, depth-band comparisons, trajectories and float summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.functions.numeric import month_start
from seaframe.functions.regions import REGION_LABELS
from seaframe.operators import explore
from seaframe.operators.asof import locate
from seaframe.operators.joins import latest_fix_per_float
from seaframe.operators.readings import as_long, locate_readings
from seaframe.operators.similarity import similar_vectors
from seaframe.plans.common import floats, reading, readings
from seaframe.sources.tables import read_table

# The located readings as SQL, shared by the statements below.
LOCATED_CTE = """
WITH r AS (
  SELECT 'temperature' AS kind, id, float_id, measurement_date, depth_meters,
         temperature_celsius AS value, quality_flag FROM temperature_data
  UNION ALL SELECT 'salinity', id, float_id, measurement_date, depth_meters, salinity_psu,
         quality_flag FROM salinity_data
  UNION ALL SELECT 'oxygen', id, float_id, measurement_date, depth_meters, oxygen_mg_per_l,
         quality_flag FROM oxygen_data),
c AS (
  SELECT r.kind, r.id, f.id AS fix_id, f.latitude, f.longitude, f.ocean_region,
         row_number() OVER (PARTITION BY r.kind, r.id
                            ORDER BY f.measurement_date DESC, f.id DESC) AS rn
  FROM r JOIN argo_floats f ON f.float_id = r.float_id AND f.measurement_date <= r.measurement_date),
located AS (
  SELECT r.*, c.fix_id, c.latitude, c.longitude, c.ocean_region
  FROM r LEFT JOIN c ON c.kind = r.kind AND c.id = r.id AND c.rn = 1)
"""


def depth_profiles(spark: SparkSession, root: str, kind: str = "salinity",
                   lat_min: float = -5.0, lat_max: float = 5.0, lon_min: float = -180.0,
                   lon_max: float = 180.0, start: str = "2024-03-01 00:00:00",
                   end: str = "2024-03-31 23:59:59.999999", depth_min: float = 0.0,
                   depth_max: float = 500.0) -> DataFrame:
    """Depth-ordered profiles of one kind inside a box, a period and a depth range."""
    # Readings are chosen before they are matched, and no fix after the period can be a match.
    first, last = (F.to_timestamp_ntz(F.lit(t)) for t in (start, end))
    chosen = as_long(kind, reading(spark, root, kind)).where(
        F.col("measurement_date").between(first, last) & F.col("depth_meters").between(depth_min, depth_max))
    located = locate(chosen, floats(spark, root).where(F.col("measurement_date") <= last))
    return explore.depth_profiles(located, lat_min, lat_max, lon_min, lon_max, start, end,
                                  depth_min, depth_max)


DEPTH_PROFILES_SQL = LOCATED_CTE + """
SELECT float_id, measurement_date, max(latitude) AS latitude, max(longitude) AS longitude,
       list({'depth_meters': depth_meters, 'value': value} ORDER BY depth_meters, value) AS levels
FROM located
WHERE kind = 'salinity' AND latitude BETWEEN -5 AND 5 AND longitude BETWEEN -180 AND 180
  AND measurement_date BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59.999999'
  AND depth_meters BETWEEN 0 AND 500
GROUP BY float_id, measurement_date
"""


def grid_summary(spark: SparkSession, root: str, cell_deg: float = 5.0) -> DataFrame:
    """Count, mean, min and max of each parameter per grid cell and month."""
    return explore.grid_summary(locate_readings(floats(spark, root), readings(spark, root)), cell_deg)


GRID_SUMMARY_SQL = LOCATED_CTE + """
SELECT kind, floor(latitude / 5) * 5.0 AS cell_lat, floor(longitude / 5) * 5.0 AS cell_lon,
       CAST(date_trunc('month', measurement_date) AS DATE) AS month, count(*) AS n_readings,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM located WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

REGION_COLUMNS = tuple(r.lower().replace(" ", "_") for r in REGION_LABELS)


def compare_profiles_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per 100 m band, one column per region label."""
    located = locate(as_long("temperature", reading(spark, root, "temperature")), floats(spark, root))
    return explore.compare_profiles(located, "ocean_region", REGION_LABELS, REGION_COLUMNS)


COMPARE_PROFILES_BY_REGION_SQL = LOCATED_CTE + "SELECT CAST(floor(depth_meters / 100) * 100 AS BIGINT) AS band_m, " + ", ".join(
    f"avg(value) FILTER (WHERE ocean_region = '{r}') AS {c}" for r, c in zip(REGION_LABELS, REGION_COLUMNS)
) + f"""
FROM located WHERE kind = 'temperature' AND ocean_region IN ({", ".join(repr(r) for r in REGION_LABELS)})
GROUP BY 1
"""


def _months(first: date, count: int) -> list[date]:
    out, y, m = [], first.year, first.month
    for _ in range(count):
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def compare_profiles_by_month(spark: SparkSession, root: str, first_month: date = date(2023, 7, 1),
                              months: int = 12) -> DataFrame:
    """Mean temperature per 100 m band, one column per calendar month of the record year."""
    keys = _months(first_month, months)
    t = reading(spark, root, "temperature").withColumn("_month", month_start("measurement_date"))
    names = [f"m{d.year:04d}_{d.month:02d}" for d in keys]
    return explore.compare_profiles(t, "_month", keys, names, value_col="temperature_celsius")


COMPARE_PROFILES_BY_MONTH_SQL = "SELECT CAST(floor(depth_meters / 100) * 100 AS BIGINT) AS band_m, " + ", ".join(
    f"avg(temperature_celsius) FILTER (WHERE date_trunc('month', measurement_date) = DATE '{d}') AS m{d.year:04d}_{d.month:02d}"
    for d in _months(date(2023, 7, 1), 12)) + """
FROM temperature_data
WHERE measurement_date >= TIMESTAMP '2023-07-01' AND measurement_date < TIMESTAMP '2024-07-01'
GROUP BY 1
"""


def nearest_floats(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each search point, the k floats whose latest fix is closest."""
    latest = latest_fix_per_float(floats(spark, root), "latitude", "longitude")
    return explore.nearest_floats(latest, read_table(spark, root, "search_points"), k)


HAVERSINE_SQL = """2 * 6371 * asin(sqrt(CASE WHEN {a} > 1 THEN 1 ELSE {a} END))""".replace(
    "{a}", """(pow(sin(radians({lat2} - {lat1}) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))""")

NEAREST_FLOATS_SQL = """
WITH latest AS (
  SELECT float_id, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY float_id ORDER BY measurement_date DESC, id DESC) AS rn
    FROM argo_floats) WHERE rn = 1),
d AS (
  SELECT p.point_id, l.float_id, l.latitude, l.longitude, """ + HAVERSINE_SQL.format(
    lat1="p.latitude", lon1="p.longitude", lat2="l.latitude", lon2="l.longitude") + """ AS distance_km
  FROM search_points p, latest l)
SELECT point_id, rank, float_id, distance_km, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance_km, float_id) AS rank FROM d)
WHERE rank <= 5
"""


def float_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Each float's fixes in time order with leg distance, hours, speed and running distance."""
    return explore.trajectories(floats(spark, root))


FLOAT_TRAJECTORIES_SQL = """
WITH o AS (
  SELECT id, float_id, measurement_date, latitude, longitude,
         row_number() OVER w AS seq,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
         lag(measurement_date) OVER w AS pt
  FROM argo_floats WINDOW w AS (PARTITION BY float_id ORDER BY measurement_date, id)),
l AS (
  SELECT *, """ + HAVERSINE_SQL.format(lat1="plat", lon1="plon", lat2="latitude", lon2="longitude") + """ AS leg_km,
         (epoch_us(measurement_date) - epoch_us(pt)) / 3600000000.0 AS hours FROM o)
SELECT id, float_id, seq, measurement_date, latitude, longitude, leg_km, hours,
       CASE WHEN hours <> 0 THEN leg_km / hours END AS speed_kmh,
       coalesce(sum(leg_km) OVER (PARTITION BY float_id ORDER BY measurement_date, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS total_km
FROM l
"""


def float_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per float: time span, bounding box, count and range of each parameter."""
    t = readings(spark, root)
    return explore.float_summaries(floats(spark, root), t["temperature"], t["salinity"], t["oxygen"])


FLOAT_SUMMARIES_SQL = """
WITH ids AS (SELECT float_id FROM argo_floats UNION SELECT float_id FROM temperature_data
             UNION SELECT float_id FROM salinity_data UNION SELECT float_id FROM oxygen_data),
f AS (SELECT float_id, count(*) AS n_fixes, min(measurement_date) AS first_fix,
             max(measurement_date) AS last_fix, min(latitude) AS min_lat, max(latitude) AS max_lat,
             min(longitude) AS min_lon, max(longitude) AS max_lon FROM argo_floats GROUP BY 1),
t AS (SELECT float_id, count(*) AS n_t, min(temperature_celsius) AS min_t, max(temperature_celsius) AS max_t
      FROM temperature_data GROUP BY 1),
s AS (SELECT float_id, count(*) AS n_s, min(salinity_psu) AS min_s, max(salinity_psu) AS max_s
      FROM salinity_data GROUP BY 1),
o AS (SELECT float_id, count(*) AS n_o, min(oxygen_mg_per_l) AS min_o, max(oxygen_mg_per_l) AS max_o
      FROM oxygen_data GROUP BY 1)
SELECT ids.float_id, coalesce(n_fixes, 0) AS n_fixes, first_fix, last_fix, min_lat, max_lat, min_lon, max_lon,
       coalesce(n_t, 0) AS n_t, min_t, max_t, coalesce(n_s, 0) AS n_s, min_s, max_s,
       coalesce(n_o, 0) AS n_o, min_o, max_o
FROM ids LEFT JOIN f USING (float_id) LEFT JOIN t USING (float_id) LEFT JOIN s USING (float_id)
LEFT JOIN o USING (float_id)
"""


def similar_summaries(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each supplied vector, the k most similar other vectors by cosine similarity."""
    return similar_vectors(read_table(spark, root, "embeddings"), k)


SIMILAR_SUMMARIES_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)) > 0),
p AS (SELECT a.vec_id, b.vec_id AS neighbor_id,
             list_sum(list_transform(list_zip(a.e, b.e), lambda x: x[1] * x[2]))
             / sqrt(list_sum(list_transform(a.e, lambda x: x * x))) / sqrt(list_sum(list_transform(b.e, lambda x: x * x))) AS cosine
      FROM v a, v b WHERE a.vec_id <> b.vec_id)
SELECT vec_id, rank, neighbor_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbor_id) AS rank FROM p)
WHERE rank <= 5
"""


def ts_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Temperature-salinity pairs at the same float, time and depth."""
    return explore.ts_pairs(reading(spark, root, "temperature"), reading(spark, root, "salinity"))


TS_PAIRS_SQL = """
WITH t AS (SELECT float_id, measurement_date, depth_meters, avg(temperature_celsius) AS temperature_celsius,
                  count(*) AS n_temperature FROM temperature_data GROUP BY 1, 2, 3),
s AS (SELECT float_id, measurement_date, depth_meters, avg(salinity_psu) AS salinity_psu,
             count(*) AS n_salinity FROM salinity_data GROUP BY 1, 2, 3)
SELECT float_id, measurement_date, depth_meters, temperature_celsius, salinity_psu, n_temperature, n_salinity
FROM t JOIN s USING (float_id, measurement_date, depth_meters)
"""


def float_last_contact(spark: SparkSession, root: str, as_of: str = "2024-06-30 00:00:00",
                       stale_days: float = 30.0) -> DataFrame:
    """Per float: last fix, days of silence at the as-of time and a stale flag."""
    latest = latest_fix_per_float(floats(spark, root), "latitude", "longitude", "status")
    return explore.float_last_contact(latest, as_of, stale_days)


FLOAT_LAST_CONTACT_SQL = """
SELECT float_id, measurement_date AS last_fix, latitude, longitude, status,
       (epoch_us(TIMESTAMP '2024-06-30 00:00:00') - epoch_us(measurement_date)) / 86400000000.0 AS days_silent,
       (epoch_us(TIMESTAMP '2024-06-30 00:00:00') - epoch_us(measurement_date)) / 86400000000.0 > 30 AS stale
FROM (SELECT *, row_number() OVER (PARTITION BY float_id ORDER BY measurement_date DESC, id DESC) AS rn
      FROM argo_floats) WHERE rn = 1
"""


def monthly_region_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean and spread per kind, region and 100 m band from good-quality readings."""
    return explore.climatology(locate_readings(floats(spark, root), readings(spark, root)))


MONTHLY_REGION_CLIMATOLOGY_SQL = LOCATED_CTE + """
SELECT kind, ocean_region, CAST(date_trunc('month', measurement_date) AS DATE) AS month,
       CAST(floor(depth_meters / 100) * 100 AS BIGINT) AS band_m, count(*) AS n_readings,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM located WHERE ocean_region IS NOT NULL AND quality_flag IN (1, 2)
GROUP BY 1, 2, 3, 4
"""


def region_trends(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend per kind, region and 100 m band over the whole record."""
    return explore.region_trends(locate_readings(floats(spark, root), readings(spark, root)))


REGION_TRENDS_SQL = LOCATED_CTE + """
, g AS (SELECT *, (epoch_us(measurement_date) - epoch_us(TIMESTAMP '2023-07-01')) / 86400000000.0 AS x,
              CAST(floor(depth_meters / 100) * 100 AS BIGINT) AS band_m
        FROM located WHERE ocean_region IS NOT NULL AND quality_flag IN (1, 2))
SELECT kind, ocean_region, band_m, count(*) AS n_readings, 365 * regr_slope(value, x) AS slope_per_year,
       regr_intercept(value, x) AS intercept,
       CASE WHEN var_pop(value) > 0 THEN regr_r2(value, x) END AS r2
FROM g GROUP BY 1, 2, 3 HAVING count(DISTINCT CAST(measurement_date AS DATE)) >= 2
"""


def approx_distinct_floats_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct floats per kind and located region, with exact reading counts."""
    return explore.approx_distinct_floats(locate_readings(floats(spark, root), readings(spark, root)))


def approx_depth_band_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile per kind, region and 100 m band."""
    return explore.approx_band_quantiles(locate_readings(floats(spark, root), readings(spark, root)))


def cycle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing profile cycles per float."""
    return explore.cycle_gaps(floats(spark, root))


CYCLE_GAPS_SQL = """
WITH c AS (SELECT DISTINCT float_id, cycle_number FROM argo_floats WHERE cycle_number IS NOT NULL),
n AS (SELECT float_id, cycle_number, lead(cycle_number) OVER (PARTITION BY float_id ORDER BY cycle_number) AS nx FROM c)
SELECT float_id, cycle_number + 1 AS gap_start, nx - 1 AS gap_end, nx - cycle_number - 1 AS missing
FROM n WHERE nx > cycle_number + 1
"""

FIX_GROUP = ("float_id", "platform_number", "cycle_number", "latitude", "longitude",
             "measurement_date", "ocean_region", "status")


def dedupe_float_fixes_frame(fl: DataFrame) -> DataFrame:
    out = explore.dedupe_groups(fl, FIX_GROUP, ["created_at", "updated_at"])
    return out.select("id", *FIX_GROUP, "created_at", "updated_at", "copies")


DEDUPE_FLOAT_FIXES_SQL = """
SELECT min(id) AS id, float_id, platform_number, cycle_number, latitude, longitude, measurement_date,
       ocean_region, status, arg_min(created_at, id) AS created_at, arg_min(updated_at, id) AS updated_at,
       count(*) AS copies
FROM argo_floats GROUP BY ALL
"""


DEDUPE_READINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS kind, min(id) AS id, float_id, measurement_date, depth_meters, {v} AS value, "
    f"quality_flag, {e} AS extra, count(*) AS copies FROM {t} GROUP BY ALL"
    for k, t, v, e in (("temperature", "temperature_data", "temperature_celsius", "pressure_dbar"),
                       ("salinity", "salinity_data", "salinity_psu", "conductivity"),
                       ("oxygen", "oxygen_data", "oxygen_mg_per_l", "oxygen_saturation")))


def mixed_layer_depth(spark: SparkSession, root: str) -> DataFrame:
    """Mixed-layer depth of every temperature profile (0.2 degree threshold from the 10 m level)."""
    return explore.mixed_layer_depth(reading(spark, root, "temperature"))


MIXED_LAYER_DEPTH_SQL = """
WITH g AS (SELECT * FROM temperature_data WHERE quality_flag IN (1, 2)),
r AS (SELECT float_id, measurement_date,
             arg_min(depth_meters, (abs(depth_meters - 10), depth_meters, id)) AS ref_depth_m,
             arg_min(temperature_celsius, (abs(depth_meters - 10), depth_meters, id)) AS ref_temperature
      FROM g WHERE abs(depth_meters - 10) <= 5 GROUP BY 1, 2),
l AS (SELECT float_id, measurement_date, count(*) FILTER (WHERE quality_flag IN (1, 2)) AS n_levels,
             max(depth_meters) FILTER (WHERE quality_flag IN (1, 2)) AS max_depth_m
      FROM temperature_data GROUP BY 1, 2),
b AS (SELECT g.float_id, g.measurement_date, min(g.depth_meters) AS mixed_layer_depth_m
      FROM g JOIN r USING (float_id, measurement_date)
      WHERE g.depth_meters > r.ref_depth_m AND abs(g.temperature_celsius - r.ref_temperature) > 0.2
      GROUP BY 1, 2)
SELECT float_id, measurement_date, ref_depth_m, ref_temperature, mixed_layer_depth_m, max_depth_m, n_levels
FROM l LEFT JOIN r USING (float_id, measurement_date) LEFT JOIN b USING (float_id, measurement_date)
"""


def drift_speed_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of float drift speed per region and month, from the trajectories."""
    fl = floats(spark, root)
    return explore.drift_speed_by_region(explore.trajectories(fl), fl)


def profile_density(spark: SparkSession, root: str) -> DataFrame:
    """Seawater density and sigma-t of every pair of good readings, for stratification maps."""
    good = F.col("quality_flag").isin(1, 2)
    return explore.profile_density(explore.ts_pairs(reading(spark, root, "temperature").where(good),
                                                    reading(spark, root, "salinity").where(good)))


PROFILE_DENSITY_SQL = """
WITH t AS (SELECT float_id, measurement_date, depth_meters, avg(temperature_celsius) AS temperature_celsius
           FROM temperature_data WHERE quality_flag IN (1, 2) GROUP BY 1, 2, 3),
s AS (SELECT float_id, measurement_date, depth_meters, avg(salinity_psu) AS salinity_psu
      FROM salinity_data WHERE quality_flag IN (1, 2) GROUP BY 1, 2, 3),
p AS (SELECT * FROM t JOIN s USING (float_id, measurement_date, depth_meters)),
d AS (SELECT *, CASE WHEN salinity_psu >= 0 THEN
        999.842594 + 6.793952e-2 * temperature_celsius - 9.095290e-3 * pow(temperature_celsius, 2)
        + 1.001685e-4 * pow(temperature_celsius, 3) - 1.120083e-6 * pow(temperature_celsius, 4)
        + 6.536332e-9 * pow(temperature_celsius, 5)
        + salinity_psu * (0.824493 - 4.0899e-3 * temperature_celsius + 7.6438e-5 * pow(temperature_celsius, 2)
                          - 8.2467e-7 * pow(temperature_celsius, 3) + 5.3875e-9 * pow(temperature_celsius, 4))
        + pow(salinity_psu, 1.5) * (-5.72466e-3 + 1.0227e-4 * temperature_celsius
                                    - 1.6546e-6 * pow(temperature_celsius, 2))
        + 4.8314e-4 * salinity_psu * salinity_psu END AS rho FROM p)
SELECT float_id, measurement_date, depth_meters, temperature_celsius, salinity_psu,
       rho AS density_kg_m3, rho - 1000 AS sigma_t
FROM d
"""
