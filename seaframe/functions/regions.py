"""Ocean-region labelling rules as CASE WHEN expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# The default rules, first match wins, every bound inclusive, NULL meaning unbounded:
# (region, lat_min, lat_max, lon_min, lon_max).
DEFAULT_RULES: tuple[tuple[str, float | None, float | None, float | None, float | None], ...] = (
    ("Atlantic Ocean", -30.0, 60.0, -180.0, -30.0),
    ("Pacific Ocean", -30.0, 60.0, 30.0, 180.0),
    ("Indian Ocean", -30.0, 30.0, 20.0, 120.0),
    ("Arctic Ocean", 60.0, None, None, None),
    ("Southern Ocean", None, -30.0, None, None),
)

# The six labels that region tagging can produce with the default rules.
REGION_LABELS = ("Atlantic Ocean", "Pacific Ocean", "Indian Ocean", "Arctic Ocean",
                 "Southern Ocean", UNKNOWN)

# A rule list is folded into one expression; a caller's list beyond this is not a rule list.
MAX_RULES = 1000


def _no_nan(c: Column) -> Column:
    # NaN compares greater than every number in Spark, so it would match "lat >= 60".
    return F.when(~F.isnan(c), c)


def box_condition(lat: Column, lon: Column, lat_min, lat_max, lon_min, lon_max) -> Column:
    """True when (lat, lon) lies in the box; NULL bounds are open and lon_min > lon_max crosses 180."""
    cond = F.lit(True)
    if lat_min is not None:
        cond = cond & (lat >= F.lit(float(lat_min)))
    if lat_max is not None:
        cond = cond & (lat <= F.lit(float(lat_max)))
    if lon_min is not None and lon_max is not None and lon_min > lon_max:
        cond = cond & ((lon >= F.lit(float(lon_min))) | (lon <= F.lit(float(lon_max))))
    else:
        if lon_min is not None:
            cond = cond & (lon >= F.lit(float(lon_min)))
        if lon_max is not None:
            cond = cond & (lon <= F.lit(float(lon_max)))
    return F.coalesce(cond, F.lit(False))


def region_of(lat: Column | str, lon: Column | str,
              rules: Iterable[Sequence] = DEFAULT_RULES, default: str = UNKNOWN) -> Column:
    """Label of the first rule whose box holds the position, else ``default``."""
    lat_c = _no_nan(F.col(lat) if isinstance(lat, str) else lat)
    lon_c = _no_nan(F.col(lon) if isinstance(lon, str) else lon)
    expr = None
    for region, lat_min, lat_max, lon_min, lon_max in rules:
        cond = box_condition(lat_c, lon_c, lat_min, lat_max, lon_min, lon_max)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def rules_from_table(boxes: DataFrame) -> list[tuple]:
    """Ordered rules from a region-box table (rule_order, region, lat_min, lat_max, lon_min, lon_max).

    The rule table is a small parameter list, so it is read once and folded into a single
    CASE WHEN expression that runs inside generated code, rather than joined against every fix.
    """
    rows = (boxes.select("rule_order", "region", "lat_min", "lat_max", "lon_min", "lon_max")
            .orderBy("rule_order").limit(MAX_RULES + 1).collect())
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} region rules")
    return [(r.region, r.lat_min, r.lat_max, r.lon_min, r.lon_max) for r in rows]
