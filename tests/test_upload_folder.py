"""Import of whole files with line breaks in quoted cells, against Python's csv module."""

import csv
import io
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from seaframe.functions.regions import DEFAULT_RULES
from seaframe.plans import imports
from seaframe.sources.tables import OceanStore, read_table
from tests.sql_check import data_dir
from tests.test_import_brute_force import brute_force

COLUMNS = "file_id long, file_name string, kind string, received_at timestamp_ntz, content string"


def as_lines(files):
    """Each file's records as lines, as far as it doesn't end inside a quote."""
    for file in files:
        text = io.StringIO(file["content"].removeprefix("﻿"), newline="")
        try:
            records = list(csv.reader(text, strict=True))
        except csv.Error:
            continue
        for n, cells in enumerate([records[0], *filter(None, records[1:])], 1):
            line = io.StringIO()
            csv.writer(line, lineterminator="").writerow(cells)
            yield {"file_name": file["file_id"], "received_at": None, "kind": file["kind"], "line_no": n,
                   "line": line.getvalue()}


def region(lat, lon):
    for name, *bounds in DEFAULT_RULES:
        low, high, west, east = (b if b is not None else o for b, o in zip(bounds, (-90, 90, -180, 180)))
        if low <= lat <= high and west <= lon <= east:
            return name
    return "Unknown"


def expected(files):
    fixes, rows, _ = brute_force(as_lines(files))
    return sorted([(f, n - 1, "floats", r[0], r[5], r[3], r[4], region(r[3], r[4]), None, None)
                   for (f, _, n), r in fixes.items()]
                  + [(f, n - 1, r[0], r[1], r[2], None, None, None, r[3], r[4]) for (f, _, n), r in rows.items()])


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_import_equals_reading_with_csv_module(spark, scale):
    files = pq.read_table(f"{data_dir(scale)}/upload_files.parquet").to_pylist()
    found = imports.import_upload_folder(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, found)) == expected(files)


def test_odd_files_and_ids(spark, tmp_root):
    # Made-up files: line breaks of each kind, a long quoted cell, an open quote, unknown kinds and empty files.
    head = "comment,float_id,latitude,longitude,measurement_date"
    row = "{},f{},1.5,-40,2024-01-0{}".format
    contents = [
        ("floats", f"﻿{head}\r\n" + row('"a\r\n\r\nb, ""c"""', 1, 1) + "\r\n\r\n" + row("", 2, 2)),
        ("floats", f"{head}\r" + row('"' + 'long ""x""\n' * 20_000 + '"', 3, 3) + "\r"),
        ("floats", f"{head}\n" + row("", 4, 4) + "\n" + row('"open', 5, 5) + "\n"),
        ("floats", f"{head}\n" + row('5" pipe', 6, 6) + "\n"), ("floats", ""), ("currents", "a,b\n1,2\n"), ("floats", head),
        ("oxygen", "float_id,measurement_date,oxygen_mg_per_l\nf7,2024-01-07,\nf7,2024-01-07,3\n"),
        ("oxygen", "float_id,measurement_date,oxygen_mg_per_l\nf8,2024-01-07,3\nf8,2024-01-07,3\n")]
    spark.createDataFrame([(i, "same name", kind, datetime(2024, 1, 1), text) for i, (kind, text) in enumerate(contents)],
                          COLUMNS).write.parquet(f"{tmp_root}/upload_files.parquet")
    found = sorted((r["file_id"], r["record_no"], r["float_id"]) for r in
                   imports.import_upload_folder(spark, tmp_root).collect())
    assert found == [(0, 1, "f1"), (0, 2, "f2"), (1, 1, "f3"), (3, 1, "f6"), (8, 1, "f8"), (8, 2, "f8")]


def test_csv_folder_takes_line_breaks_and_tags_regions(spark, tmp_root):
    path = os.path.join(tmp_root, "floats.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('float_id,latitude,longitude,measurement_date,ocean_region,comment\n'
                   'f1,75,10,2024-01-01,elsewhere,"first\nsecond"\nf2,0,-40,2024-01-02,,"x"\n')
    store = OceanStore(spark, os.path.join(tmp_root, "store"))
    report = imports.import_all_csv(spark, store, {"floats": path}, tag_regions=True, multi_line=True).collect()
    assert [tuple(r) for r in report] == [("floats", 2, True)]
    stored = read_table(spark, store.root, "argo_floats").select("float_id", "ocean_region", "id").collect()
    assert {r[:2] for r in map(tuple, stored)} == {("f1", "Arctic Ocean"), ("f2", "Atlantic Ocean")}
    assert len({r["id"] for r in stored}) == 2
