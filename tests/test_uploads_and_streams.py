"""Upload import rules on hand-made files, and restart safety of the streaming jobs."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from seaframe.plans.imports import append_floats, append_readings, parse_uploads, rejected_lines
from seaframe.plans import streams
from seaframe.schemas import ARGO_FLOATS, UPLOAD_LINES
from seaframe.sources.tables import OceanStore
from seaframe.streaming import jobs
from seaframe.streaming.sinks import read_batches, write_batch

R1 = datetime(2024, 5, 1, 8, 0)
R2 = datetime(2024, 5, 2, 8, 0)


def _file(name, kind, received, lines):
    return [(name, kind, i + 1, text, received) for i, text in enumerate(lines)]


def _uploads(spark):
    # Made-up upload files exercising the cleaning rules.
    rows = (
        _file("in/floats/a.csv", "floats", R1, [
            "\ufefffloat_id,latitude,longitude,measurement_date,cycle_number,comment\r",
            '"2900001",10.5,-20.25,2024-01-15T10:00:00Z,3.0,"note, with comma"',
            "NA,1,1,2024-01-15,1,x",
            "2900002,,5,2024-01-15,1,x",
            "2900003,95,5,2024-01-15,1,x",
            "2900004,1,5,2024-02-30,1,x",
            "2900005, 1.5e1 ,-180,01/20/2024 06:30,2.5,x",
            "",
        ])
        + _file("in/temperature/b.csv", "temperature", R1, [
            "float_id,measurement_date,temperature_celsius,quality_flag",
            "2900001,2024-01-15,12.5,1.0",
            "2900001,2024-01-15,12.5,1.0",
            "null,2024-01-15,13,1",
        ])
        + _file("in/salinity/c.csv", "salinity", R1, [
            "float_id,measurement_date,depth_meters,salinity_psu",
            "2900001,2024-01-15,10,35.1",
            "2900001,2024-01-15,,35.2",
        ])
        + _file("in/oxygen/d.csv", "oxygen", R1, ["float_id,Measurement_Date,oxygen_mg_per_l", "1,2024-01-01,5"])
        + _file("in/chl/e.csv", "chlorophyll", R1, ["float_id,measurement_date,chl", "1,2024-01-01,5"])
        + _file("in/temperature/b.csv", "temperature", R2, [
            "float_id,measurement_date,temperature_celsius", "2900009,2024-01-16,11.0"])
    )
    rows.append(rows[1])  # a stored copy of one line, dropped as a copy
    return spark.createDataFrame(rows, UPLOAD_LINES)


def test_file_report_and_rejections(spark):
    p = parse_uploads(_uploads(spark), checkpointed=False)
    report = {(r.file_name, r.received_at): r for r in p.status.collect()}
    assert (report[("in/floats/a.csv", R1)].reason, report[("in/floats/a.csv", R1)].rows_kept) == ("ok", 2)
    assert report[("in/floats/a.csv", R1)].data_lines == 6
    assert (report[("in/temperature/b.csv", R1)].reason, report[("in/temperature/b.csv", R1)].rows_kept) == ("ok", 2)
    assert report[("in/salinity/c.csv", R1)].reason == "null required value"
    assert report[("in/oxygen/d.csv", R1)].reason == "missing column"
    assert report[("in/chl/e.csv", R1)].reason == "unknown kind"
    assert report[("in/temperature/b.csv", R2)].rows_kept == 1

    kept = {r.float_id: r for r in p.floats.where(F.col("_reason").isNull()).collect()}
    assert set(kept) == {"2900001", "2900005"}
    assert kept["2900001"].measurement_date == datetime(2024, 1, 15, 10)
    assert (kept["2900001"].cycle_number, kept["2900001"].ocean_region, kept["2900001"].status) == (3, "Unknown", "active")
    assert (kept["2900005"].latitude, kept["2900005"].cycle_number) == (15.0, None)

    reasons = {(r.file_name, r.line_no): r.reason for r in rejected_lines(p).collect()}
    assert reasons[("in/floats/a.csv", 3)] == "missing float_id"
    assert reasons[("in/floats/a.csv", 4)] == "missing position"
    assert reasons[("in/floats/a.csv", 5)] == "position out of range"
    assert reasons[("in/floats/a.csv", 6)] == "bad date"
    assert reasons[("in/salinity/c.csv", 2)] == "file rejected"
    assert reasons[("in/temperature/b.csv", 4)] == "missing float_id"
    assert ("in/floats/a.csv", 2) not in reasons


def test_appends_land_with_new_unique_ids(spark, tmp_root):
    base = os.path.join(tmp_root, "base")
    spark.createDataFrame([(100, "2900001", None, 1, 0.0, 0.0, datetime(2024, 1, 1), "X", "active", None, None)],
                          ARGO_FLOATS).write.parquet(os.path.join(base, "argo_floats.parquet"))
    store = OceanStore(spark, os.path.join(tmp_root, "store"), base=base)
    p = parse_uploads(_uploads(spark), checkpointed=False)
    append_floats(store, p, datetime(2024, 6, 30))
    append_readings(store, p)
    fl = store.table("argo_floats").collect()
    assert len(fl) == 3 and len({r.id for r in fl}) == 3 and min(r.id for r in fl if r.id != 100) > 100
    assert all(r.created_at == datetime(2024, 6, 30) for r in fl if r.id != 100)
    assert store.table("temperature_data").count() == 3
    assert store.table("salinity_data").count() == 0


def test_incremental_import_survives_restart(spark, tmp_root):
    src = os.path.join(tmp_root, "lines")
    # Several Parquet files, so one upload file's lines arrive over several micro-batches.
    _uploads(spark).where(F.col("received_at") == R1).repartition(4).write.parquet(os.path.join(src, "part1"))
    out, ckpt = os.path.join(tmp_root, "out"), os.path.join(tmp_root, "ckpt")
    jobs.import_new_files(spark, src + "/*", out, ckpt, files_per_batch=1)
    first = jobs.read_imported(spark, out).count()
    jobs.import_new_files(spark, src + "/*", out, ckpt, files_per_batch=1)
    assert jobs.read_imported(spark, out).count() == first == 3
    # A file received again in a later batch with the same arrival time lands nothing new.
    _uploads(spark).write.parquet(os.path.join(src, "part2"))
    jobs.import_new_files(spark, src + "/*", out, ckpt, files_per_batch=1)
    got = jobs.read_imported(spark, out)
    assert got.count() == 4
    assert got.where(F.col("file_name") == "in/salinity/c.csv").count() == 1


def test_latest_positions_ignore_late_older_fixes(spark, tmp_root):
    src = os.path.join(tmp_root, "fixes")

    # Made-up fixes: float A gets an older fix late, float B a newer one.
    def fixes(rows):
        return spark.createDataFrame(
            [(i, f, None, None, la, 0.0, t, "R", "active", None, None) for i, f, la, t in rows], ARGO_FLOATS)

    fixes([(1, "A", 1.0, datetime(2024, 1, 2)), (2, "B", 5.0, datetime(2024, 1, 1))]).write.parquet(src + "/b1")
    out, ckpt = os.path.join(tmp_root, "out"), os.path.join(tmp_root, "ckpt")
    jobs.latest_positions(spark, src + "/*", out, ckpt)
    fixes([(3, "A", 9.0, datetime(2023, 12, 1)), (4, "B", 6.0, datetime(2024, 2, 1))]).write.parquet(src + "/b2")
    jobs.latest_positions(spark, src + "/*", out, ckpt)
    jobs.latest_positions(spark, src + "/*", out, ckpt)
    got = {r.float_id: (r.fix_id, r.latitude) for r in jobs.read_latest_positions(spark, out).collect()}
    assert got == {"A": (1, 1.0), "B": (4, 6.0)}
    assert jobs.compact_latest_positions(spark, out) is not None
    fixes([(5, "C", 7.0, datetime(2024, 3, 1))]).write.parquet(src + "/b3")
    jobs.latest_positions(spark, src + "/*", out, ckpt)
    got = {r.float_id: (r.fix_id, r.latitude) for r in jobs.read_latest_positions(spark, out).collect()}
    assert got == {"A": (1, 1.0), "B": (4, 6.0), "C": (5, 7.0)}


def test_csv_files_on_disk_import_by_header_name(spark, tmp_root):
    import pytest

    from seaframe.plans.imports import import_all_csv, import_csv

    # Made-up CSV files: a floats file with a byte-order mark, quotes and CRLF line ends,
    # and a temperature file with a blank value that rejects the whole file.
    floats_csv = os.path.join(tmp_root, "floats.csv")
    with open(floats_csv, "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeffstatus,float_id,latitude,longitude,measurement_date\r\n"
                 'inactive,"2900001",10.5,-20.25,2024-01-15T10:00:00Z\r\n'
                 "\r\n"
                 "active,2900002,95,5,2024-01-15\r\n"
                 "active,2900003,1,5,01/20/2024 06:30\r\n")
    temp_csv = os.path.join(tmp_root, "temperature.csv")
    with open(temp_csv, "w", encoding="utf-8") as fh:
        fh.write("float_id,measurement_date,depth_meters,temperature_celsius\n"
                 "2900001,2024-01-15,10,12.5\n2900001,2024-01-15,20,\n")
    store = OceanStore(spark, os.path.join(tmp_root, "store"))
    report = import_csv(spark, store, floats_csv, "floats", datetime(2024, 6, 30)).first()
    assert (report.reason, report.rows_kept, report.data_lines) == ("ok", 2, 3)
    rows = {r.float_id: r for r in store.table("argo_floats").collect()}
    assert set(rows) == {"2900001", "2900003"}
    assert (rows["2900001"].status, rows["2900001"].ocean_region) == ("inactive", "Unknown")
    assert rows["2900003"].measurement_date == datetime(2024, 1, 20, 6, 30)
    assert len({r.id for r in rows.values()}) == 2
    kinds = {r.kind: r for r in import_all_csv(spark, store, {"temperature": temp_csv,
                                                              "oxygen": os.path.join(tmp_root, "none.csv")}).collect()}
    assert set(kinds) == {"temperature"} and not kinds["temperature"].accepted
    assert store.table("temperature_data").count() == 0
    with pytest.raises(ValueError, match="chlorophyll"):
        import_csv(spark, store, temp_csv, "chlorophyll")


def test_csv_folder_stream_imports_each_file_once(spark, tmp_root):
    # Made-up reading files arriving in a folder; one row has a blank value and is dropped.
    folder = os.path.join(tmp_root, "incoming")
    os.makedirs(folder)

    def put(name, body):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)

    put("a.csv", "float_id,measurement_date,temperature_celsius,depth_meters\n1,2024-01-01,10.5,5\n1,2024-01-01,,10\n")
    put("b.csv", "depth_meters,float_id,temperature_celsius,measurement_date\r\n0,2,11.0,2024-01-02T00:00:00Z\r\n")
    out, ckpt = os.path.join(tmp_root, "out"), os.path.join(tmp_root, "ckpt")
    jobs.import_csv_folder(spark, folder, "temperature", out, ckpt)
    assert jobs.read_imported(spark, out).count() == 2
    put("c.csv", "float_id,measurement_date,temperature_celsius\n3,2024-01-03,9.0\n")
    jobs.import_csv_folder(spark, folder, "temperature", out, ckpt)
    jobs.import_csv_folder(spark, folder, "temperature", out, ckpt)
    got = {(r.float_id, r.depth_meters, r.value) for r in jobs.read_imported(spark, out).collect()}
    assert got == {("1", 5.0, 10.5), ("2", 0.0, 11.0), ("3", 0.0, 9.0)}


def test_anomaly_alerts_over_several_batches_and_restarts(spark, tmp_root):
    from seaframe.plans.common import floats, reading

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    temps = reading(spark, folder, "temperature")
    split = temps.agg(F.expr("percentile(id, 0.5)")).first()[0]
    src = os.path.join(tmp_root, "temps")
    temps.where(F.col("id") < split).write.parquet(os.path.join(src, "b1"))
    out, ckpt = os.path.join(tmp_root, "out"), os.path.join(tmp_root, "ckpt")
    fixes = floats(spark, folder)
    jobs.anomaly_alerts(spark, {"temperature": src + "/*"}, fixes, out, ckpt)
    first = jobs.read_alerts(spark, out).count()
    temps.where(F.col("id") >= split).write.parquet(os.path.join(src, "b2"))
    jobs.anomaly_alerts(spark, {"temperature": src + "/*"}, fixes, out, ckpt)
    jobs.anomaly_alerts(spark, {"temperature": src + "/*"}, fixes, out, ckpt)
    alerts = jobs.read_alerts(spark, out)
    assert alerts.count() >= first
    assert alerts.select("id").distinct().count() == alerts.count()
    assert {r.alert_batch for r in alerts.select("alert_batch").distinct().collect()} <= {0, 1}


def test_band_means_update_earlier_days_when_late_rows_arrive(spark, tmp_root):
    from seaframe.schemas import TEMPERATURE_DATA

    # Made-up readings: the second batch brings a row for a day already reported.
    def rows(items):
        return spark.createDataFrame([(i, "F", t, d, v, 1, None) for i, t, d, v in items], TEMPERATURE_DATA)

    src = os.path.join(tmp_root, "temps")
    rows([(1, datetime(2024, 1, 1), 5.0, 10.0), (2, datetime(2024, 1, 2), 150.0, 4.0)]).write.parquet(src + "/b1")
    out, ckpt = os.path.join(tmp_root, "out"), os.path.join(tmp_root, "ckpt")
    jobs.daily_band_means(spark, src + "/*", out, ckpt)
    assert jobs.compact_daily_band_means(spark, out) is not None
    rows([(3, datetime(2024, 1, 1, 12), 50.0, 12.0)]).write.parquet(src + "/b2")
    jobs.daily_band_means(spark, src + "/*", out, ckpt)
    jobs.daily_band_means(spark, src + "/*", out, ckpt)
    got = {(r.day.isoformat(), r.band_m): (r.n_readings, r.mean_temperature)
           for r in jobs.read_daily_band_means(spark, out).collect()}
    assert got == {("2024-01-01", 0): (2, 11.0), ("2024-01-02", 100): (1, 4.0)}


def test_streams_read_appended_batches_and_skip_half_written_ones(spark, tmp_root):
    def fix(i, name, day):
        known = {"id": i, "float_id": name, "measurement_date": datetime(2024, 1, day), "latitude": 1.0 * day, "longitude": 0.0}
        return spark.createDataFrame([tuple(known.get(name) for name in ARGO_FLOATS.names)], ARGO_FLOATS)

    fix(1, "a", 1).write.parquet(f"{tmp_root}/argo_floats.parquet")
    store = OceanStore(spark, tmp_root)
    store.append("argo_floats", fix(2, "a", 3))
    store.append("argo_floats", fix(3, "b", 2))
    assert {(r["float_id"], r["fix_id"]) for r in streams.stream_latest_positions(spark, tmp_root).collect()} == {("a", 2), ("b", 3)}

    out = f"{tmp_root}/out"
    write_batch(spark.range(3), out, 0)
    write_batch(spark.range(3), out, 0)
    # What a job that stopped while writing leaves behind: files without the mark of success.
    for batch, attempt in ((0, "a0"), (1, "a1")):
        spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{out}/batch_id={batch}/attempt={attempt}")
    found = read_batches(spark, out)
    assert sorted((r["id"], r["batch_id"]) for r in found.collect()) == [(0, 0), (1, 0), (2, 0)]
    assert read_batches(spark, out, before=0) is None and read_batches(spark, f"{tmp_root}/none") is None
