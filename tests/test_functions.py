"""Column functions: region rules, lenient parsing, geodesy."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seaframe.functions.geo import haversine_km, wrap_longitude
from seaframe.functions.parse import null_token, parse_double, parse_integral, parse_timestamp
from seaframe.functions.regions import region_of

# Hand-worked positions on and around the default boxes (first match wins, bounds inclusive).
REGION_CASES = [
    (0.0, -150.0, "Atlantic Ocean"), (0.0, 80.0, "Pacific Ocean"), (0.0, 25.0, "Indian Ocean"),
    (0.0, 30.0, "Pacific Ocean"), (60.0, -30.0, "Atlantic Ocean"), (60.0, 0.0, "Arctic Ocean"),
    (-30.0, 25.0, "Indian Ocean"), (-30.0, 0.0, "Southern Ocean"), (0.0, 0.0, "Unknown"),
    (45.0, 25.0, "Unknown"), (90.0, 180.0, "Arctic Ocean"), (-90.0, -180.0, "Southern Ocean"),
    (float("nan"), 0.0, "Unknown"),
]


def test_default_region_rules(spark):
    df = spark.createDataFrame(REGION_CASES, "lat double, lon double, want string")
    got = df.select("want", region_of("lat", "lon").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_custom_boxes_cross_dateline_and_open_bounds(spark):
    rules = [("Dateline", -10.0, 10.0, 170.0, -170.0), ("North", 50.0, None, None, None)]
    df = spark.createDataFrame([(0.0, 175.0), (0.0, -175.0), (0.0, 0.0), (80.0, 0.0), (0.0, 170.0)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(region_of("lat", "lon", rules)).collect()]
    assert got == ["Dateline", "Dateline", "Unknown", "North", "Dateline"]


@pytest.mark.parametrize("text,want", [
    ("2024-01-15", datetime(2024, 1, 15)),
    ("2024-01-15T10:20:30", datetime(2024, 1, 15, 10, 20, 30)),
    ("2024-01-15 10:20:30.5", datetime(2024, 1, 15, 10, 20, 30, 500000)),
    ("2024-01-15T10:20:30Z", datetime(2024, 1, 15, 10, 20, 30)),
    ("2024-01-15T10:20:30+05:00", datetime(2024, 1, 15, 5, 20, 30)),
    ("2024-01-01T02:00:00-03:30", datetime(2024, 1, 1, 5, 30)),
    ("01/15/2024 09:05", datetime(2024, 1, 15, 9, 5)),
    (" 2024-01-15 ", datetime(2024, 1, 15)),
    ("2024-02-30", None), ("not-a-date", None), ("13/45/2024 10:00", None), ("", None),
])
def test_parse_timestamp(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t")).first()[0]
    assert got == want


@pytest.mark.parametrize("text,want", [
    (" 12.5 ", 12.5), ("-5.3797e+01", -53.797), ("1e2", 100.0), (".5", 0.5), ("abc", None),
    ("12,5", None), ("١٢", None), ("NaN", None), ("", None), ("+3", 3.0),
])
def test_parse_double(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_double("t")).first()[0]
    assert got == want


def test_integral_and_null_tokens(spark):
    df = spark.createDataFrame([("3.0",), ("3.5",), ("7",), ("NA",), (" null ",), ("x",)], "t string")
    got = df.select(parse_integral("t"), null_token("t")).collect()
    assert [r[0] for r in got] == [3, None, 7, None, None, None]
    assert [r[1] for r in got] == ["3.0", "3.5", "7", None, None, "x"]


def test_haversine_and_wrap(spark):
    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5, 190.0)], "a double, b double, c double, d double, e double")
    r = df.select(haversine_km("a", "b", "c", "d"), wrap_longitude("e"),
                  haversine_km(F.lit(None).cast("double"), "b", "c", "d")).first()
    assert abs(r[0] - 111.19) < 0.01
    assert r[1] == -170.0
    assert r[2] is None


def test_seawater_density_check_values(spark):
    from seaframe.functions.seawater import density_at_surface

    # Published check values of the UNESCO 1981 equation at atmospheric pressure.
    df = spark.createDataFrame([(0.0, 5.0), (35.0, 5.0), (35.0, 25.0)], "s double, t double")
    got = [r[0] for r in df.select(density_at_surface("s", "t")).collect()]
    assert [round(x, 5) for x in got] == [999.96675, 1027.67547, 1023.34306]
