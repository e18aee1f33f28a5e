"""Wide uploads, late files, constant baselines and odd cells. All rows are made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seaframe.functions.parse import parse_integral, parse_timestamp
from seaframe.operators.anomalies import detect_anomalies
from seaframe.operators.cache import payload_problems
from seaframe.schemas import UPLOAD_LINES
from seaframe.sources.uploads import cells
from seaframe.streaming.jobs import import_new_files, read_alerts, read_imported


def test_cells_of_any_number_and_quoting(spark):
    lines = [",".join(f"c{i}" for i in range(50)), ',a,"b ""x"", y",,"",', "one", ""]
    found = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "t string").select(cells(F.col("t"))).collect()]
    assert found == [[f"c{i}" for i in range(50)], ["", "a", 'b "x", y', "", "", ""], ["one"], [""]]


def test_file_that_arrives_months_late_lands_once(spark, tmp_root):
    def lines(name, day):
        return [(name, "temperature", 1, "float_id,measurement_date,depth_meters,temperature_celsius", day),
                (name, "temperature", 2, "1234567,2024-01-01,10,4.5", day)]

    folder, schema = f"{tmp_root}/lines", UPLOAD_LINES
    order = [f if isinstance(f, str) else f.name for f in schema]
    for rows in (lines("new.csv", datetime(2024, 6, 1)), lines("old.csv", datetime(2024, 1, 1)),
                 lines("new.csv", datetime(2024, 6, 1))):
        named = [dict(zip(("file_name", "kind", "line_no", "line", "received_at"), r)) for r in rows]
        spark.createDataFrame([tuple(d[c] for c in order) for d in named], schema).coalesce(1).write.mode(
            "append").parquet(folder)
        import_new_files(spark, folder, f"{tmp_root}/out", f"{tmp_root}/state")
    landed = sorted(r["file_name"] for r in read_imported(spark, f"{tmp_root}/out").collect())
    assert landed == ["new.csv", "old.csv"]


def test_constant_baseline_raises_no_anomaly(spark):
    rows = [("temperature", i, "1", datetime(2024, 1, 1 + i % 20), 10.0, 12.3, "Pacific Ocean") for i in range(60)]
    rows.append(("temperature", 99, "1", datetime(2024, 1, 21), 10.0, 12.4, "Pacific Ocean"))
    located = spark.createDataFrame(rows, "kind string, id long, float_id string, measurement_date timestamp_ntz, "
                                          "depth_meters double, value double, ocean_region string")
    assert detect_anomalies(located).count() == 0


def test_alerts_of_an_empty_output(spark, tmp_root):
    assert read_alerts(spark, f"{tmp_root}/none").count() == 0


@pytest.mark.parametrize("text", ["2024-01-01T10:00:60", "2024-01-01T10:00:00+99:99"])
def test_impossible_times_are_null(spark, text):
    assert spark.range(1).select(parse_timestamp(F.lit(text))).first()[0] is None


def test_large_whole_numbers_stay_exact(spark):
    assert spark.range(1).select(parse_integral(F.lit("9007199254740993"))).first()[0] == 9007199254740993


def test_text_behind_a_payload_is_reported(spark):
    good = json.dumps({"a": 1})
    rows = [(1, "other", good), (2, "other", good + " x"), (3, "other", good + good), (4, "other", f"{good},{good}")]
    found = payload_problems(spark.createDataFrame(rows, "id long, prediction_type string, prediction_data string"))
    assert sorted(r["id"] for r in found.collect()) == [2, 3, 4]


def test_payloads_may_repeat_keys_but_must_be_strict_json(spark):
    # Made-up payloads, some of them no JSON by the letter of its standard.
    rows = [("trajectory", '{"path": 1, "path": [{"a": 1, "a": 2}]}', None), ("trajectory", ' {"path": "[]"}', "missing series"),
            ("trajectory", '{"x": {"path": []}}', "missing series"), ("x", "{'a': 1}", "invalid json"), ("x", '{"a": NaN}', "invalid json"),
            ("x", '{"a": 1,}', "invalid json"), ("x", "{}, 0] x", "invalid json"), ("x", "{}] x", "invalid json"), ("x", "[{}]", "invalid json"),
            ("x", "", "invalid json"), ("x", "\u00a0{}", "invalid json"), ("x", None, "missing"), ("x", "{}", None)]
    found = payload_problems(spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(rows)],
                                                   "id long, prediction_type string, prediction_data string")).collect()
    assert {r["id"]: r["problem"] for r in found} == {i: r[2] for i, r in enumerate(rows) if r[2]}
