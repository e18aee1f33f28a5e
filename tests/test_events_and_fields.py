"""Anomaly events, exact medians, map grids and learnt oxygen on small made-up rows."""

import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest

from seaframe.operators import anomalies, events, maps, medians

DAY = datetime(2024, 1, 1)
ANOMALIES = ("id long, float_id string, measurement_date timestamp_ntz, latitude double, longitude double, "
             "anomaly_type string, z_score double")


def linked_groups(rows, cell=5, days=5):
    """Groups of rows by comparing all pairs."""
    place = [(int(r[3] // cell), int(r[4] // cell) % (360 // cell), (r[2].date() - DAY.date()).days, r[5]) for r in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(place):
        for j, b in enumerate(place[:i]):
            aside = abs(a[1] - b[1])
            if a[3] == b[3] and abs(a[0] - b[0]) <= 1 and min(aside, 360 // cell - aside) <= 1 and abs(a[2] - b[2]) <= days:
                label[root(i)] = root(j)
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(root(i), []).append((r, place[i]))
    return groups.values()


def test_events_equal_brute_force(spark):
    draw = random.Random(5)
    rows = [(i, f"f{draw.randrange(6)}", DAY + timedelta(days=draw.uniform(0, 150)), draw.uniform(-20, 20),
             draw.choice([-1, 1]) * draw.uniform(160, 180), draw.choice(["Temperature Spike", "Salinity Drop"]), draw.uniform(2, 9))
            for i in range(400)]
    # A long chain of neighbouring days and cells, and one anomaly at exactly 180 degrees.
    rows += [(1000 - i, "c", DAY + timedelta(days=5 * i), 62.0, -175.0 + 5 * i, "Oxygen Depletion", -2.0 - i / 100) for i in range(60)]
    rows += [(2000, "c", DAY, 62.0, 180.0, "Oxygen Depletion", -3.0)]
    expected = sorted(
        (g[0][0][5], min(r[0] for r, _ in g), min(r[2] for r, _ in g).date(), max(r[2] for r, _ in g).date(), len(g),
         len({r[1] for r, _ in g}), len({p[:2] for _, p in g}), max((r[6] for r, _ in g), key=abs)) for g in linked_groups(rows))
    found = events.anomaly_events(spark.createDataFrame(rows, ANOMALIES)).select(
        "anomaly_type", "event_id", "first_day", "last_day", "n_anomalies", "n_floats", "n_cells", "peak_z")
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert {e[4] for e in expected if e[0] == "Oxygen Depletion"} == {61}
    assert events.anomaly_events(spark.createDataFrame([], ANOMALIES)).count() == 0


@pytest.mark.parametrize("width", [0.1, 3.0, 1000.0])
def test_medians_are_exact(spark, width):
    draw = random.Random(2)
    groups = {1: [0.0] * 50 + [1.0] * 50, 2: [draw.uniform(-9, 9) for _ in range(101)], 3: [4.0], 4: [1.0, 8.0],
              5: [round(draw.gauss(0, 3)) / 2 for _ in range(200)]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]], "k long, v double")
    found = {r["k"]: r["median"] for r in medians.exact_medians(rows, "k", "v", width).collect()}
    assert found == {k: pytest.approx(statistics.median(vs)) for k, vs in groups.items()}


def test_trajectory_errors_of_a_steady_and_a_turning_float(spark):
    steady = [(i, "a", DAY + timedelta(days=i), 0.0, 179.0 + 0.5 * i - 360 * (i > 1)) for i in range(6)]
    turning = [(10, "b", DAY, 0.0, 0.0), (11, "b", DAY + timedelta(hours=12), 0.0, 1.0), (12, "b", DAY + timedelta(days=2), 0.0, 1.0)]
    fixes = spark.createDataFrame(steady + turning, "id long, float_id string, measurement_date timestamp_ntz, latitude double, longitude double")
    found = anomalies.trajectory_errors(fixes).collect()
    degree = 6371 * np.pi / 180
    assert sorted(r["step"] for r in found if r["float_id"] == "a") == [1, 1, 1, 1, 2, 2, 2, 3, 3, 4]
    for r in found:
        projected, stayed = (0.0, 0.5 * r["step"]) if r["float_id"] == "a" else (4.0, 0.0)
        assert (r["error_km"], r["stay_km"]) == (pytest.approx(projected * degree, abs=1e-6), pytest.approx(stayed * degree, abs=1e-6))


def test_grid_points_equal_all_points_measured(spark):
    spots = [(0.0, 0.0), (90.0, 12.0), (-84.0, 179.9), (77.0, -180.0), (42.5, 180.0), (3.0, -177.5)]
    found = {}
    for r in maps.grid_points_near(spark.createDataFrame(spots, "latitude double, longitude double"), 1000.0, 5).collect():
        found.setdefault((r["latitude"], r["longitude"]), []).append((r["grid_lat"], r["grid_lon"]))
    for lat, lon in spots:
        grid = np.array([(a, b) for a in range(-85, 90, 5) for b in range(-180, 180, 5)], float)
        (p, q), (a, b) = np.radians([lat, lon]), np.radians(grid).T
        km = 6371 * np.arccos(np.clip(np.sin(p) * np.sin(a) + np.cos(p) * np.cos(a) * np.cos(b - q), -1, 1))
        assert sorted(found[lat, lon]) == [tuple(g) for g in grid[km <= 1000]]


def test_size_estimates_of_long_chains_of_runs_stay_small(spark):
    from seaframe.operators.events import _smallest_reachable

    # A made-up chain: each estimate is the product of its inputs', so rounds that build on estimates gain digits fast.
    nodes = spark.range(40).toDF("node")
    links = nodes.selectExpr("node", "node + 1 as other").where("other < 40")
    found = _smallest_reachable(nodes, links.union(links.select("other", "node")))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 64
    assert {r["event"] for r in found.collect()} == {0} and found.count() == 40
