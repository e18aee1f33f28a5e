"""Typed schemas of the stored tables.

Every table is read with an explicit schema so that a missing folder can be exposed as an empty
table with the right types and so that no schema inference runs at scale.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ARGO_FLOATS = _struct(
    ("id", _L), ("float_id", _S), ("platform_number", _S), ("cycle_number", _L),
    ("latitude", _D), ("longitude", _D), ("measurement_date", _TS), ("ocean_region", _S),
    ("status", _S), ("created_at", _TS), ("updated_at", _TS),
)

TEMPERATURE_DATA = _struct(
    ("id", _L), ("float_id", _S), ("measurement_date", _TS), ("depth_meters", _D),
    ("temperature_celsius", _D), ("quality_flag", _L), ("pressure_dbar", _D),
)

SALINITY_DATA = _struct(
    ("id", _L), ("float_id", _S), ("measurement_date", _TS), ("depth_meters", _D),
    ("salinity_psu", _D), ("quality_flag", _L), ("conductivity", _D),
)

OXYGEN_DATA = _struct(
    ("id", _L), ("float_id", _S), ("measurement_date", _TS), ("depth_meters", _D),
    ("oxygen_mg_per_l", _D), ("oxygen_saturation", _D), ("quality_flag", _L),
)

PREDICTION_CACHE = _struct(
    ("id", _L), ("prediction_type", _S), ("ocean_region", _S), ("time_range", _S),
    ("latitude", _D), ("longitude", _D), ("prediction_data", _S),
    ("confidence_percentage", _L), ("model_accuracy", _L), ("created_at", _TS),
    ("expires_at", _TS),
)

PREDICTION_REQUESTS = _struct(
    ("request_id", _L), ("requested_at", _TS), ("prediction_type", _S), ("time_range", _S),
    ("region", _S), ("latitude", _S), ("longitude", _S),
)

UPLOAD_LINES = _struct(
    ("file_name", _S), ("kind", _S), ("line_no", _L), ("line", _S), ("received_at", _TS),
)

REGION_BOXES = _struct(
    ("rule_order", _L), ("region", _S), ("lat_min", _D), ("lat_max", _D),
    ("lon_min", _D), ("lon_max", _D),
)

SEARCH_POINTS = _struct(("point_id", _L), ("label", _S), ("latitude", _D), ("longitude", _D))

EMBEDDINGS = _struct(
    ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", T.IntegerType()),
)

UPLOAD_FILES = _struct(
    ("file_id", _L), ("file_name", _S), ("kind", _S), ("received_at", _TS), ("content", _S),
)

FLOAT_NOTES = _struct(
    ("note_id", _L), ("float_id", _S), ("summary", _S), ("embedding", T.ArrayType(T.FloatType(), True)),
)

CHAT_QUESTIONS = _struct(
    ("question_id", _L), ("question", _S), ("embedding", T.ArrayType(T.FloatType(), True)), ("kind", _S),
    ("lat_min", _D), ("lat_max", _D), ("lon_min", _D), ("lon_max", _D),
    ("date_from", T.DateType()), ("date_to", T.DateType()),
)

# The five stored tables of the data layer.
STORED_TABLES: dict[str, T.StructType] = {
    "argo_floats": ARGO_FLOATS,
    "temperature_data": TEMPERATURE_DATA,
    "salinity_data": SALINITY_DATA,
    "oxygen_data": OXYGEN_DATA,
    "prediction_cache": PREDICTION_CACHE,
}

# Every table the library knows how to read.
ALL_TABLES: dict[str, T.StructType] = {
    **STORED_TABLES,
    "prediction_requests": PREDICTION_REQUESTS,
    "upload_lines": UPLOAD_LINES,
    "region_boxes": REGION_BOXES,
    "search_points": SEARCH_POINTS,
    "embeddings": EMBEDDINGS,
    "upload_files": UPLOAD_FILES,
    "float_notes": FLOAT_NOTES,
    "chat_questions": CHAT_QUESTIONS,
}

# Reading kinds: table, value column and the table's extra value column.
READING_KINDS: dict[str, tuple[str, str, str]] = {
    "temperature": ("temperature_data", "temperature_celsius", "pressure_dbar"),
    "salinity": ("salinity_data", "salinity_psu", "conductivity"),
    "oxygen": ("oxygen_data", "oxygen_mg_per_l", "oxygen_saturation"),
}

KIND_ORDER = ("temperature", "salinity", "oxygen")


def reading_table(kind: str) -> str:
    """Table name of a reading kind; any other kind is an error."""
    try:
        return READING_KINDS[kind][0]
    except KeyError:
        raise ValueError(f"unsupported measurement kind: {kind!r}") from None
