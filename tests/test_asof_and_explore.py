"""As-of location, trajectories and the approximate aggregates, against brute force."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from seaframe.operators import explore
from seaframe.operators.asof import locate
from seaframe.operators.readings import locate_readings
from seaframe.plans.common import floats, readings
from tests.sql_check import data_dir

FIX_SCHEMA = ("id long, float_id string, latitude double, longitude double, measurement_date timestamp_ntz, "
              "ocean_region string")


def test_locate_carries_fixes_across_days_and_breaks_ties_by_id(spark):
    # Made-up fixes and readings of three floats.
    t = datetime
    fixes = spark.createDataFrame([
        (1, "A", 1.0, 1.0, t(2024, 1, 1, 12), "R1"),
        (2, "A", 2.0, 2.0, t(2024, 1, 5, 6), "R2"),
        (3, "A", 3.0, 3.0, t(2024, 1, 5, 6), None),   # same time as id 2; larger id wins
        (4, "B", 9.0, 9.0, t(2024, 1, 3), "R9"),
    ], FIX_SCHEMA)
    reads = spark.createDataFrame([
        (10, "A", t(2023, 12, 31)), (11, "A", t(2024, 1, 1, 12)), (12, "A", t(2024, 1, 4)),
        (13, "A", t(2024, 1, 5, 6)), (14, "A", t(2024, 3, 1)), (15, "B", t(2024, 1, 2)),
        (16, "C", t(2024, 1, 2)),
    ], "id long, float_id string, measurement_date timestamp_ntz")
    got = {r.id: r.fix_id for r in locate(reads, fixes).collect()}
    assert got == {10: None, 11: 1, 12: 1, 13: 3, 14: 3, 15: None, 16: None}


def test_located_readings_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    base = locate_readings(floats(spark, folder), readings(spark, folder))
    spread = locate_readings(floats(spark, folder).repartition(7),
                             {k: v.repartition(5) for k, v in readings(spark, folder).items()})
    cols = ["kind", "id", "fix_id"]
    assert sorted(base.select(cols).collect()) == sorted(spread.select(cols).collect())


def test_approx_distinct_is_exact_for_small_groups(spark):
    folder = data_dir("sf0.01")
    located = locate_readings(floats(spark, folder), readings(spark, folder))
    est = explore.approx_distinct_floats(located)
    exact = {(r.kind, r.ocean_region): r.exact for r in located.groupBy("kind", "ocean_region")
             .agg(F.count_distinct("float_id").alias("exact")).collect()}
    rows = est.collect()
    assert len(rows) == len(exact)
    for r in rows:
        want = exact[(r.kind, r.ocean_region)]
        if want < 100:
            assert r.estimated_floats == want
        else:
            assert abs(r.estimated_floats - want) <= 0.05 * want


def test_band_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    located = locate_readings(floats(spark, folder), readings(spark, folder))
    q = {(r.kind, r.ocean_region, r.band_m): r for r in explore.approx_band_quantiles(located).collect()}
    groups = (located.where(F.col("ocean_region").isNotNull())
              .withColumn("band_m", (F.floor(F.col("depth_meters") / 100) * 100).cast("long"))
              .groupBy("kind", "ocean_region", "band_m").agg(F.sort_array(F.collect_list("value")).alias("v"))
              .collect())
    for g in groups:
        vals, n, r = g.v, len(g.v), q[(g.kind, g.ocean_region, g.band_m)]
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks, (g.kind, g.ocean_region, g.band_m, p)
            if n < 100:
                assert vals[target - 1] == got
            else:
                assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_drift_speed_summary_counts_every_leg(spark):
    from seaframe.plans.explore import drift_speed_by_region

    folder = data_dir("sf0.01")
    legs = explore.trajectories(floats(spark, folder)).where(F.col("speed_kmh").isNotNull())
    got = drift_speed_by_region(spark, folder)
    assert got.agg(F.sum("n_legs")).first()[0] == legs.count()
    for r in got.collect():
        assert r.p50_speed_kmh <= r.p90_speed_kmh


def test_streamed_alerts_equal_batch_detection_in_one_batch(spark):
    from seaframe.plans import predictions, streams

    folder = data_dir("sf0.01")
    cols = ["kind", "id", "z_score", "anomaly_type", "severity", "baseline_n"]
    streamed = streams.stream_anomaly_alerts(spark, folder).select(cols).collect()
    batch = predictions.detect_anomalies(spark, folder).select(cols).collect()
    def key(r):
        return (r.kind, r.id)

    assert [(key(r), r.anomaly_type, r.severity, r.baseline_n) for r in sorted(streamed, key=key)] == \
           [(key(r), r.anomaly_type, r.severity, r.baseline_n) for r in sorted(batch, key=key)]
