"""Generated inputs: column functions agree with plain-Python statements of the same rules."""

import math
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seaframe.functions.parse import parse_double, parse_timestamp
from seaframe.functions.regions import DEFAULT_RULES, region_of

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_region(lat, lon):
    for name, a, b, c, d in DEFAULT_RULES:
        if (a is None or lat >= a) and (b is None or lat <= b) and (c is None or lon >= c) and (d is None or lon <= d):
            return name
    return "Unknown"


positions = st.lists(st.tuples(
    st.one_of(st.floats(-90, 90), st.sampled_from([-90.0, -30.0, 0.0, 30.0, 60.0, 90.0])),
    st.one_of(st.floats(-180, 180), st.sampled_from([-180.0, -30.0, 20.0, 30.0, 120.0, 180.0]))),
    min_size=1, max_size=200)


@SETTINGS
@given(positions)
def test_region_rules_match_python(spark, pts):
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r[0] for r in df.select(region_of("lat", "lon")).collect()]
    assert got == [python_region(a, b) for a, b in pts]


NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
texts = st.lists(st.one_of(
    st.from_regex(NUMBER, fullmatch=True), st.text(alphabet="0123456789.eE+- ,x\t", max_size=8),
    st.floats(allow_nan=False, allow_infinity=False).map(repr)), min_size=1, max_size=100)


@SETTINGS
@given(texts)
def test_number_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_double("t")).collect()]
    for text, value in zip(values, got):
        t = text.strip(" \t")
        want = float(t) if NUMBER.match(t) and math.isfinite(float(t)) else None
        assert value == want or (value is not None and want is not None and math.isclose(value, want)), text


stamps = st.lists(st.tuples(
    st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2040, 12, 31)),
    st.sampled_from(["iso_t", "iso_space", "date", "zulu", "offset", "us"]),
    st.integers(-12, 14)), min_size=1, max_size=50)


@SETTINGS
@given(stamps)
def test_timestamp_parsing_round_trips(spark, items):
    from datetime import timedelta

    rows, want = [], []
    for ts, style, hours in items:
        ts = ts.replace(microsecond=ts.microsecond // 1000 * 1000)
        if style == "iso_t":
            rows.append(ts.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3])
            want.append(ts)
        elif style == "iso_space":
            rows.append(ts.strftime("%Y-%m-%d %H:%M:%S"))
            want.append(ts.replace(microsecond=0))
        elif style == "date":
            rows.append(ts.strftime("%Y-%m-%d"))
            want.append(datetime(ts.year, ts.month, ts.day))
        elif style == "zulu":
            rows.append(ts.strftime("%Y-%m-%dT%H:%M:%SZ"))
            want.append(ts.replace(microsecond=0))
        elif style == "offset":
            sign = "-" if hours < 0 else "+"
            rows.append(ts.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{abs(hours):02d}:00")
            want.append(ts.replace(microsecond=0) - timedelta(hours=hours))
        else:
            rows.append(ts.strftime("%m/%d/%Y %H:%M"))
            want.append(ts.replace(second=0, microsecond=0))
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == want
