"""Jobs that write: their output read back equals what the rules say."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seaframe.operators.maintenance import upsert_fixes
from seaframe.plans import catalog, imports, maintenance, predictions, streams
from seaframe.schemas import ARGO_FLOATS
from seaframe.sources.tables import read_table
from tests.sql_check import data_dir


def test_streaming_import_equals_batch_rules(spark):
    folder = data_dir("sf0.01")
    got = streams.incremental_upload_import(spark, folder)
    p = imports.parse_uploads(read_table(spark, folder, "upload_lines"))
    want = p.readings.where(F.col("_reason").isNull() & F.col("depth_meters").isNotNull()
                            & F.col("value").isNotNull()).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_upsert_keeps_newest_per_float_and_cycle(spark, tmp_root):
    # Made-up stored fixes and updates.
    t = datetime(2024, 1, 1)
    current = spark.createDataFrame([
        (1, "A", None, 5, 1.0, 1.0, t, "R", "active", None, None),
        (2, "A", None, 5, 2.0, 2.0, t, "R", "active", None, None),
        (3, "A", None, None, 3.0, 3.0, t, "R", "active", None, None),
        (4, "B", None, 7, 4.0, 4.0, t, "R", "active", None, None),
    ], ARGO_FLOATS)
    upd_schema = ("file_name string, received_at timestamp_ntz, line_no long, _offset long, float_id string, "
                  "platform_number string, cycle_number long, latitude double, longitude double, "
                  "measurement_date timestamp_ntz, ocean_region string, status string")
    updates = spark.createDataFrame([
        ("f1", datetime(2024, 2, 1), 2, 0, "B", None, 7, 9.0, 9.0, t, "R", "active"),
        ("f2", datetime(2024, 2, 2), 2, 10, "B", None, 7, 8.0, 8.0, t, "R", "active"),
        ("f1", datetime(2024, 2, 1), 3, 0, "C", None, None, 7.0, 7.0, t, "R", "active"),
    ], upd_schema)
    got = upsert_fixes(spark, current, updates, os.path.join(tmp_root, "snap")).collect()
    by = {(r.float_id, r.cycle_number, r.latitude): r for r in got}
    assert set(by) == {("A", 5, 2.0), ("A", None, 3.0), ("B", 7, 8.0), ("C", None, 7.0)}
    assert by[("B", 7, 8.0)].origin_file == "f2" and by[("A", 5, 2.0)].origin_id == 2
    stored = spark.read.parquet(os.path.join(tmp_root, "snap"))
    assert {f.name: f.dataType for f in ARGO_FLOATS}.items() <= {f.name: f.dataType for f in stored.schema}.items()
    assert stored.where("origin_file is not null and (created_at is null or updated_at is null)").count() == 0


def test_clustered_layout(spark):
    folder = data_dir("sf0.01")
    back = maintenance.write_clustered_readings(spark, folder)
    assert back.count() == sum(read_table(spark, folder, t).count()
                               for t in ("temperature_data", "salinity_data", "oxygen_data"))
    files = back.select(F.input_file_name().alias("f")).distinct().collect()
    for f in files[:20]:
        path = f.f.removeprefix("file:")
        assert "/month=" in path
        rows = pq.read_table(path, columns=["float_id", "measurement_date"]).to_pylist()
        keys = [(r["float_id"], r["measurement_date"]) for r in rows]
        assert keys == sorted(keys)


def test_stored_payloads_hold_history_and_forecast(spark):
    folder = data_dir("sf0.01")
    stored = {r.request_id: r for r in predictions.store_predictions(spark, folder).collect()}
    hist = predictions.daily_history(spark, folder).collect()
    trend = predictions.forecast_trend(spark, folder).collect()
    valid = predictions.valid_requests(spark, folder).where(
        F.col("prediction_type").isin("temperature", "salinity", "oxygen") & F.col("region_label").isNotNull())
    assert set(stored) == {r.request_id for r in valid.collect()}
    for rid, row in stored.items():
        data = json.loads(row.prediction_data)
        h = sorted((r.day.isoformat(), r.value) for r in hist if r.request_id == rid)
        f = sorted((r.forecast_date.isoformat(), r.value) for r in trend if r.request_id == rid)
        assert [(p["date"], p["value"]) for p in data["history"]] == h
        assert len(data["forecast"]) == len(f)
        assert all(abs(p["value"] - v) < 1e-9 and p["date"] == d for p, (d, v) in zip(data["forecast"], f))
        assert row.expires_at == datetime(2024, 7, 1)


def test_forecast_csv_files_hold_the_series_in_date_order(spark):
    folder = data_dir("sf0.01")
    lines = predictions.export_forecast_csv(spark, folder).collect()
    series = predictions.history_with_forecast(spark, folder).collect()
    by_request = {}
    for r in lines:
        by_request.setdefault(r.request_id, {})[r.line_no] = r.line
    want = {}
    for r in series:
        value = r.history_value if r.series_type == "Historical" else r.forecast_value
        want.setdefault(r.request_id, []).append((r.date.isoformat(), value, r.series_type))
    assert set(by_request) == set(want)
    for rid, got in by_request.items():
        assert got[1] == "Date,Value,Type"
        rows = sorted(want[rid])
        assert len(got) == len(rows) + 1
        for i, (d, v, kind) in enumerate(rows, start=2):
            day, text, label = got[i].split(",")
            assert (day, label) == (d, kind)
            assert len(text.split(".")[1]) == 2 and abs(float(text) - v) <= 0.005 + 1e-9


def test_missing_tables_register_empty_with_their_schema(spark, tmp_root):
    read_table(spark, data_dir("sf0.001"), "argo_floats").write.parquet(os.path.join(tmp_root, "argo_floats.parquet"))
    counts = {r.object_name: r.row_count for r in catalog.register_ocean_tables(spark, tmp_root).collect()}
    assert counts["argo_floats"] > 0 and counts["temperature_data"] == 0 and counts["prediction_cache"] == 0
    assert counts["recent_data"] == counts["argo_floats"]
    assert spark.table("oxygen_data").schema["oxygen_mg_per_l"].dataType.typeName() == "double"


def test_routed_predictions_hold_one_row_per_request(spark):
    folder = data_dir("sf0.01")
    rows = {r.request_id: r for r in predictions.run_prediction_requests(spark, folder).collect()}
    valid = {r.request_id: r for r in predictions.valid_requests(spark, folder).collect()}
    assert set(rows) == set(valid)
    hist = {}
    for r in predictions.daily_history(spark, folder).collect():
        hist.setdefault(r.request_id, []).append((r.day, r.value))
    found = predictions.detect_anomalies(spark, folder).select("ocean_region", "measurement_date").collect()
    paths = {}
    for r in predictions.forecast_trajectory(spark, folder).collect():
        paths.setdefault(r.float_id, []).append((r.step, r.forecast_date, r.latitude, r.longitude))
    for rid, r in rows.items():
        assert r.summary
        got = [(p.date, p.value) for p in (r.history or [])]
        assert got == sorted(hist.get(rid, []))
        if r.prediction_type == "anomaly" and r.region_label:
            first = predictions.AS_OF - timedelta(days=r.horizon_days)
            want = sum(a.ocean_region == r.region_label and first < a.measurement_date.date() <= predictions.AS_OF
                       for a in found)
            assert r.anomaly_count == want == sum(a["count"] for a in r.anomalies or [])
        if r.prediction_type == "trajectory" and r.region_label:
            assert [tuple(step) for step in r.path] == sorted(paths[r.path_float_id])
