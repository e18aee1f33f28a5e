"""Research jobs on small made-up rows, brute force and held-out readings."""

import json
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from seaframe.operators import  heat, models, quality, scoring, sensors
from seaframe.plans import maintenance
from seaframe.sources.tables import read_table
from tests.sql_check import data_dir

DAY = datetime(2024, 3, 5)
LOCATED = ("kind string, id long, float_id string, measurement_date timestamp_ntz, depth_meters double, value double, "
           "latitude double, longitude double, ocean_region string")


def located(spark, rows):
    return spark.createDataFrame([("temperature", i, *r, "Sea") for i, r in enumerate(rows)], LOCATED)


def test_heat_of_even_and_layered_water(spark):
    even = [("a", DAY, float(d), 10.0, 0.0, 0.0) for d in (10, 300, 300, 1000)]
    layered = [("b", DAY, 0.0, 20.0, 0.0, 0.0), ("b", DAY, 600.0, 8.0, 0.0, 0.0), ("b", DAY, 800.0, 4.0, 0.0, 0.0)]
    short = [("c", DAY, 0.0, 9.0, 0.0, 0.0), ("c", DAY, 699.0, 9.0, 0.0, 0.0), ("d", DAY, 11.0, 9.0, 0.0, 0.0), ("d", DAY, 900.0, 9.0, 0.0, 0.0)]
    found = {r["float_id"]: r["heat"] for r in heat.profile_heat(located(spark, even + layered + short)).collect()}
    assert found == {"a": pytest.approx(28.62825), "b": pytest.approx((600 * 14 + 100 * 7) * 1025 * 3990 / 1e9)}


def test_spikes_are_measured_against_neighbouring_levels(spark):
    values = [(0.0, 10.0, 0), (100.0, 10.0, None), (200.0, 30.0, 2), (300.0, 10.0, 3), (300.0, 12.0, 1), (400.0, 99.0, 1), (600.0, 13.5, 4)]
    df = spark.createDataFrame([(i, "a", DAY, *v) for i, v in enumerate(values)],
                               "id long, float_id string, measurement_date timestamp_ntz, depth_meters double, v double, quality_flag long")
    found = quality.check_profiles(df, "temperature", "v").orderBy("id").collect()
    assert [(r["spike_value"], r["failed_test"], r["new_flag"]) for r in found] == [
        (None, None, 1), (0.0, None, 1), (19.0, "spike", 4), (3.5, None, 3), (1.5, None, 1), (None, "range", 4), (None, None, 4)]


def test_snapshots_differ_in_flags_only(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(maintenance, "new_work_dir", lambda *_: tmp_root)
    folder = data_dir("odd")
    flags = {(r["kind"], r["id"]): r["new_flag"] for r in maintenance.quality_control_readings(spark, folder).collect()}
    for kind in quality.LIMITS:
        stored = read_table(spark, folder, f"{kind}_data")
        snapshot = spark.read.parquet(f"{tmp_root}/{kind}_data")
        assert snapshot.columns == stored.columns
        rest, other = stored.drop("quality_flag"), snapshot.drop("quality_flag")
        assert rest.exceptAll(other).isEmpty() and other.exceptAll(rest).isEmpty()
        assert all(r["quality_flag"] == flags[kind, r["id"]] for r in snapshot.select("id", "quality_flag").collect())


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sensors, "CELL_ROWS", 5)
    draw = random.Random(3)
    rows = []
    for i in range(160):
        lat, lon = draw.choice([(0, 179.5), (0, -179.5), (89.5, draw.uniform(-180, 180)), (45, 10)])
        rows.append((f"f{draw.randrange(9)}", DAY + timedelta(days=draw.uniform(0, 90), minutes=i), draw.gauss(35, 0.1),
                     min(90.0, lat + draw.uniform(-2, 2)), lon + draw.uniform(-0.5, 0.5)))
    rows += [("p", DAY, 35.0, 0.0, 0.0), ("q", DAY + timedelta(days=30), 35.5, 0.0, 0.0)]

    def km(a, b):
        la, lo, lb, lp = map(math.radians, (*a, *b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    pairs = [(a[0], b[0], a[2] - b[2]) for a in rows for b in rows
             if a[0] != b[0] and abs(a[1] - b[1]) <= timedelta(days=30) and km(a[3:], b[3:]) <= 300]
    df = spark.createDataFrame(rows, "float_id string, measurement_date timestamp_ntz, deep double, latitude double, longitude double")
    found = sensors.compare_neighbours(df).collect()
    assert {r["float_id"] for r in found} == {a for a, _, _ in pairs} >= {"p", "q"}
    for r in found:
        own = [(b, d) for a, b, d in pairs if a == r["float_id"]]
        assert (r["n_matches"], r["n_neighbours"]) == (len(own), len({b for b, _ in own}))
        assert r["mean_difference"] == pytest.approx(sum(d for _, d in own) / len(own))
    assert sum(r["n_matches"] * r["mean_difference"] for r in found) == pytest.approx(0, abs=1e-9)


def test_temperature_model_reads_its_training_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)
    count = F.udf(lambda value: seen.add(1) or value, "double").asNondeterministic()
    known = located(spark, [("a", DAY, 10.0 * i, 20.0 - i / 9, 1.0 * i, 0.0) for i in range(40)])
    models.predict_values(known.withColumn("value", count("value")), "2024-06-01")
    assert seen.value == 40


def test_malformed_forecast_elements_are_skipped(spark):
    # Made-up payloads: dates that are none, values that are no numbers, and elements that are no objects.
    good = [{"date": "2024-03-06", "value": 11}, {"date": "2024-03-07", "value": 12.5}]
    bad = [{"date": "2024-02-30", "value": 1}, {"date": "2024-3-6", "value": 1}, {"date": 20240306, "value": 1},
           {"date": "2024-03-06", "value": "1"}, {"date": "2024-03-06"}, 7, None, [1], {"date": "2024-03-05", "value": 1}]
    rows = [("temperature", "Sea", None, None, json.dumps({"history": [], "forecast": good + bad}), DAY),
            ("temperature", "Sea", 0.0, 0.0, json.dumps({"history": [], "forecast": good}), DAY),
            ("salinity", "Sea", None, None, '{"history": 1, "history": [], "forecast": [{"date": "2024-03-06", "date": "x"}, '
                                            '{"date": "2024-03-06", "value": 3}]}', DAY),
            ("temperature", "Sea", None, None, '{"history": [], "forecast": [', DAY), ("anomaly", "Sea", None, None, '{"anomalies": []}', DAY)]
    cache = spark.createDataFrame(rows, "prediction_type string, ocean_region string, latitude double, longitude double, "
                                        "prediction_data string, created_at timestamp_ntz")
    readings = located(spark, [("a", DAY + timedelta(days=1), 5.0, 10.0, 0.0, 1.0), ("a", DAY + timedelta(days=1), 5.0, 20.0, 40.0, 0.0)])
    assert [r["forecast"] for r in scoring.forecast_points(cache.where("prediction_type = 'salinity'")).collect()] == [3.0]
    found = scoring.score_forecasts(scoring.forecast_points(cache), readings).collect()
    assert [tuple(r) for r in found] == [("temperature", "Sea", 1, 2, pytest.approx(-1.5), pytest.approx(2.5), pytest.approx(math.sqrt(8.5)))]
