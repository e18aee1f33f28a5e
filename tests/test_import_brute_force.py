"""The Spark upload import equals a plain-Python reading of the same files (csv module, datetime)."""

import csv
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from seaframe.plans.imports import kept_floats, kept_readings, parse_uploads, rejected_lines
from seaframe.sources.tables import read_table
from tests.sql_check import data_dir

NULLS = {"", "NA", "N/A", "null", "NULL", "NaN", "nan"}
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?(Z|[+-]\d{2}:\d{2})?$")
US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$")
VALUES = {"temperature": ("temperature_celsius", "pressure_dbar"), "salinity": ("salinity_psu", "conductivity"),
          "oxygen": ("oxygen_mg_per_l", "oxygen_saturation")}


def _strip(s):
    return s.strip(" \t\r\n\x0b\x0c")


def _cell(s):
    return None if s is None or _strip(s) in NULLS else s


def _num(s):
    s = _cell(s)
    if s is None or not NUM.match(_strip(s)):
        return None
    value = float(_strip(s))
    return value if abs(value) < float("inf") else None


def _int(s):
    d = _num(s)
    return int(d) if d is not None and d == int(d) else None


def _date(s):
    s = _cell(s)
    if s is None:
        return None
    t = _strip(s)
    try:
        if m := ISO.match(t):
            y, mo, d, h, mi, se, fr, z = m.groups()
            frac = int((fr or "").ljust(6, "0")[:6]) if fr else 0
            out = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0), frac)
            if z and z != "Z":
                sign = -1 if z[0] == "-" else 1
                out -= sign * timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
            return out
        if m := US.match(t):
            mo, d, y, h, mi = m.groups()
            return datetime(int(y), int(mo), int(d), int(h), int(mi))
    except ValueError:
        return None
    return None


def brute_force(table):
    files = defaultdict(dict)
    for r in table:
        files[(r["file_name"], r["received_at"])][r["line_no"]] = r
    floats, reads, report = {}, {}, {}
    for key, lines in files.items():
        kind = next(iter(lines.values()))["kind"]
        text = {n: r["line"].removeprefix("\ufeff").removesuffix("\r") for n, r in lines.items()}
        names = next(csv.reader([text[1]])) if 1 in text else []
        data = {n: t for n, t in text.items() if n > 1 and t != ""}

        def get(cells, name):
            return cells[names.index(name)] if name in names and names.index(name) < len(cells) else None

        if kind == "floats":
            if not {"float_id", "latitude", "longitude", "measurement_date"} <= set(names):
                report[key] = "missing column"
                continue
            for n, t in data.items():
                c = next(csv.reader([t]))
                fid, lat, lon, dt = _cell(get(c, "float_id")), _num(get(c, "latitude")), _num(get(c, "longitude")), _date(get(c, "measurement_date"))
                if fid is None or lat is None or lon is None or not -90 <= lat <= 90 or not -180 <= lon <= 180 or dt is None:
                    continue
                floats[(*key, n)] = (fid, _cell(get(c, "platform_number")) if "platform_number" in names else None,
                                     _int(get(c, "cycle_number")) if "cycle_number" in names else None, lat, lon, dt,
                                     _cell(get(c, "ocean_region")) if "ocean_region" in names else "Unknown",
                                     _cell(get(c, "status")) if "status" in names else "active")
            report[key] = "ok"
        elif kind in VALUES:
            value_col, extra_col = VALUES[kind]
            if not {"float_id", "measurement_date", value_col} <= set(names):
                report[key] = "missing column"
                continue
            rows = {}
            for n, t in data.items():
                c = next(csv.reader([t]))
                fid, dt = _cell(get(c, "float_id")), _date(get(c, "measurement_date"))
                if fid is None or dt is None:
                    continue
                depth = _num(get(c, "depth_meters")) if "depth_meters" in names else 0.0
                flag = _int(get(c, "quality_flag")) if "quality_flag" in names else 1
                extra = _num(get(c, extra_col)) if extra_col in names else None
                rows[(*key, n)] = (kind, fid, dt, depth, _num(get(c, value_col)), flag, extra)
            if any(r[3] is None or r[4] is None for r in rows.values()):
                report[key] = "null required value"
                continue
            reads.update(rows)
            report[key] = "ok"
        else:
            report[key] = "unknown kind"
    return floats, reads, report


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_import_equals_brute_force(spark, scale):
    folder = data_dir(scale)
    want_f, want_r, want_report = brute_force(pq.read_table(f"{folder}/upload_lines.parquet").to_pylist())
    p = parse_uploads(read_table(spark, folder, "upload_lines"))
    got_report = {(r.file_name, r.received_at): r.reason for r in p.status.collect()}
    assert got_report == want_report
    got_f = {(r.file_name, r.received_at, r.line_no): (r.float_id, r.platform_number, r.cycle_number, r.latitude,
                                                       r.longitude, r.measurement_date, r.ocean_region, r.status)
             for r in kept_floats(p).collect()}
    assert got_f == want_f
    got_r = {(r.file_name, r.received_at, r.line_no): (r.kind, r.float_id, r.measurement_date, r.depth_meters,
                                                       r.value, r.quality_flag, r.extra)
             for r in kept_readings(p).collect()}
    assert got_r == want_r
    rejected = rejected_lines(p).count()
    data_lines = p.data.count()
    assert rejected + len(got_f) + len(got_r) == data_lines


def brute_force_nulls(folder):
    """Per reading file with the required header: NULL depth and value counts among kept rows."""
    table = pq.read_table(f"{folder}/upload_lines.parquet").to_pylist()
    files = defaultdict(dict)
    for r in table:
        files[(r["file_name"], r["received_at"])][r["line_no"]] = r
    out = {}
    for key, lines in files.items():
        kind = next(iter(lines.values()))["kind"]
        if kind not in VALUES:
            continue
        value_col, _ = VALUES[kind]
        text = {n: r["line"].removeprefix("\ufeff").removesuffix("\r") for n, r in lines.items()}
        names = next(csv.reader([text[1]])) if 1 in text else []
        if not {"float_id", "measurement_date", value_col} <= set(names):
            continue
        depth_nulls = value_nulls = 0
        for n, t in text.items():
            if n == 1 or t == "":
                continue
            c = next(csv.reader([t]))

            def get(name):
                i = names.index(name) if name in names else -1
                return c[i] if 0 <= i < len(c) else None

            if _cell(get("float_id")) is None or _date(get("measurement_date")) is None:
                continue
            depth = _num(get("depth_meters")) if "depth_meters" in names else 0.0
            depth_nulls += depth is None
            value_nulls += _num(get(value_col)) is None
        out[(*key, "depth_meters")] = depth_nulls
        out[(*key, "value")] = value_nulls
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_violations_and_kind_totals_equal_brute_force(spark, scale):
    from seaframe.plans.imports import import_all_uploads, required_field_violations

    folder = data_dir(scale)
    got = {(r.file_name, r.received_at, r.column_name): r.null_count
           for r in required_field_violations(spark, folder).collect()}
    assert got == brute_force_nulls(folder)
    want_f, want_r, report = brute_force(pq.read_table(f"{folder}/upload_lines.parquet").to_pylist())
    totals = {r.kind: r for r in import_all_uploads(spark, folder).collect()}
    assert set(totals) == {"floats", "temperature", "salinity", "oxygen"}
    assert totals["floats"].rows_appended == len(want_f)
    assert sum(totals[k].rows_appended for k in VALUES) == len(want_r)
    table = pq.read_table(f"{folder}/upload_lines.parquet").to_pylist()
    kind_of = {(r["file_name"], r["received_at"]): r["kind"] for r in table}
    for kind, row in totals.items():
        files = [k for k in report if kind_of[k] == kind]
        accepted = [k for k in files if report[k] == "ok"]
        assert (row.files_received, row.files_accepted, row.ok) == (len(files), len(accepted), len(files) == len(accepted))


def test_upsert_equals_brute_force(spark):
    from seaframe.plans.imports import upsert_float_fixes

    folder = data_dir("sf0.01")
    current = pq.read_table(f"{folder}/argo_floats.parquet").to_pylist()
    updates, _, _ = brute_force(pq.read_table(f"{folder}/upload_lines.parquet").to_pylist())
    cols = ("float_id", "platform_number", "cycle_number", "latitude", "longitude", "measurement_date",
            "ocean_region", "status")
    best, loose = {}, []
    for r in current:
        row = tuple(r[c] for c in cols)
        if r["cycle_number"] is None:
            loose.append(row)
        else:
            key = (r["float_id"], r["cycle_number"])
            if key not in best or best[key][0] < (0, None, r["id"]):
                best[key] = ((0, None, r["id"]), row)
    for (name, received, line), row in updates.items():
        if row[2] is None:
            loose.append(row)
            continue
        key, rank = (row[0], row[2]), (1, received, line)
        old = best.get(key)
        if old is None or old[0][0] == 0 or old[0] < rank:
            best[key] = (rank, row)
    want = sorted([v[1] for v in best.values()] + loose, key=repr)
    got = sorted([tuple(r[c] for c in cols) for r in upsert_float_fixes(spark, folder).collect()], key=repr)
    assert got == want
