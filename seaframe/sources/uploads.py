"""Uploaded CSV files held as lines: splitting into files, RFC 4180 cells, headers and typed rows.

An upload file is the set of lines sharing (file_name, received_at); line 1 is its header. Cells
are split by one pattern, however many there are, and looked up by header name per file, so files with
different column orders or extra columns parse in the same job. Parsing never raises: text that
is not a value of the column's type becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaframe.functions.parse import null_token, parse_double, parse_integral, parse_timestamp
from seaframe.schemas import READING_KINDS

FILE_KEY = ("file_name", "received_at")
# One cell behind a comma: quoted, with doubled quotes inside, or plain. Possessive, as long cells would else
# overflow the stack.
CELL_PATTERN = ',("(?:[^"]++|"")*+"|[^,]*)'
# One record of a whole file. A quoted cell may hold line breaks; a quote inside a plain cell is text.
_FILE_CELL = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|(?!")[^,\r\n]*+)'
_RECORD, _LINE_END = f"{_FILE_CELL}(?:,{_FILE_CELL})*+", r"(?:\r\n|\n|\r)"

FLOAT_REQUIRED = ("float_id", "latitude", "longitude", "measurement_date")
FLOAT_OPTIONAL = ("platform_number", "cycle_number", "ocean_region", "status")
READING_REQUIRED = ("float_id", "measurement_date")
SUPPORTED_KINDS = ("floats", *READING_KINDS)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Copies of a stored line removed; one leading byte-order mark and one trailing CR dropped."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    return (lines.dropDuplicates(["file_name", "received_at", "line_no"])
            .withColumn("text", text))


def cells(text: Column) -> Column:
    """The RFC 4180 cells of one line as an array of strings (doubled quotes unescaped)."""
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL_PATTERN), F.lit(1))
    return F.transform(found, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) > 1),
        F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def split_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data): one header row per file with its column names, and its non-empty data lines."""
    cleaned = clean_lines(lines)
    headers = cleaned.where(F.col("line_no") == 1).select(
        *FILE_KEY, "kind", cells(F.col("text")).alias("names"))
    data = cleaned.where((F.col("line_no") > 1) & (F.col("text") != "")).select(
        *FILE_KEY, "kind", "line_no", "line", cells(F.col("text")).alias("cells"))
    return headers, data


def split_contents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data) like ``split_files``, for files held whole in ``content``, one per row.

    ``file_name`` must name each row. Records end at line breaks outside quotes, so one may span lines, and
    ``line_no`` numbers the non-empty records after the header from 1. A file that ends inside an open quote has no
    columns, so it is rejected.
    """
    text = F.regexp_replace("content", "^\ufeff", "")
    whole = text.rlike(rf"\A(?:{_RECORD}{_LINE_END})*+{_RECORD}\z")
    records = F.regexp_extract_all(text, F.lit(rf"({_RECORD})(?:{_LINE_END}|\z)"), F.lit(1))
    split = files.select(*FILE_KEY, "kind", F.when(whole, records).alias("records"))
    headers = split.select(*FILE_KEY, "kind", F.coalesce(
        cells(F.get("records", F.lit(0))), F.array().cast("array<string>")).alias("names"))
    filled = F.filter(F.slice("records", 2, F.size("records")), lambda r: r != "")
    data = split.where("records is not null").select(*FILE_KEY, "kind", F.posexplode(filled).alias("at", "line"))
    return headers, data.select(*FILE_KEY, "kind", (F.col("at") + 1).cast("bigint").alias("line_no"), "line",
                                cells(F.col("line")).alias("cells"))


def column_positions(headers: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Per file, the 1-based position of each named column in its header (0 when absent)."""
    return headers.select(*FILE_KEY, "kind", *[
        F.array_position(F.col("names"), n).cast("int").alias(f"_pos_{n}") for n in names])


def cell(name: str) -> Column:
    pos = F.col(f"_pos_{name}")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


def has(name: str) -> Column:
    return F.col(f"_pos_{name}") > 0


def float_rows(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Typed fix rows of floats files whose header has the required columns (before row drops).

    Adds ``_reason``, the first row-level reason the row is dropped (NULL when kept).
    """
    names = FLOAT_REQUIRED + FLOAT_OPTIONAL
    pos = column_positions(headers.where(F.col("kind") == "floats"), names)
    ok_header = F.lit(True)
    for n in FLOAT_REQUIRED:
        ok_header = ok_header & has(n)
    rows = data.join(pos.where(ok_header).drop("kind"), list(FILE_KEY), "inner")
    lat = parse_double(null_token(cell("latitude")))
    lon = parse_double(null_token(cell("longitude")))
    typed = rows.select(
        *FILE_KEY, "line_no", "line",
        null_token(cell("float_id")).alias("float_id"),
        F.when(has("platform_number"), null_token(cell("platform_number"))).alias("platform_number"),
        F.when(has("cycle_number"), parse_integral(null_token(cell("cycle_number")))).alias("cycle_number"),
        lat.alias("latitude"), lon.alias("longitude"),
        parse_timestamp(null_token(cell("measurement_date"))).alias("measurement_date"),
        F.when(has("ocean_region"), null_token(cell("ocean_region"))).otherwise(F.lit("Unknown")).alias("ocean_region"),
        F.when(has("status"), null_token(cell("status"))).otherwise(F.lit("active")).alias("status"))
    reason = (F.when(F.col("float_id").isNull(), F.lit("missing float_id"))
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing position"))
              .when(~F.col("latitude").between(-90.0, 90.0) | ~F.col("longitude").between(-180.0, 180.0),
                    F.lit("position out of range"))
              .when(F.col("measurement_date").isNull(), F.lit("bad date")))
    return typed.withColumn("_reason", reason)


def reading_rows(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Typed long-form reading rows of reading files whose header has float_id, date and value.

    Adds ``_reason`` (row-level drop reason, NULL when kept).
    """
    parts = None
    for kind, (_, value_col, extra_col) in READING_KINDS.items():
        names = (*READING_REQUIRED, value_col, "depth_meters", "quality_flag", extra_col)
        pos = column_positions(headers.where(F.col("kind") == kind), names)
        pos = pos.where(has("float_id") & has("measurement_date") & has(value_col)).drop("kind")
        rows = data.where(F.col("kind") == kind).join(pos, list(FILE_KEY), "inner")
        typed = rows.select(
            F.lit(kind).alias("kind"), *FILE_KEY, "line_no", "line",
            null_token(cell("float_id")).alias("float_id"),
            parse_timestamp(null_token(cell("measurement_date"))).alias("measurement_date"),
            F.when(has("depth_meters"), parse_double(null_token(cell("depth_meters"))))
             .otherwise(F.lit(0.0)).alias("depth_meters"),
            parse_double(null_token(cell(value_col))).alias("value"),
            F.when(has("quality_flag"), parse_integral(null_token(cell("quality_flag"))))
             .otherwise(F.lit(1).cast("bigint")).alias("quality_flag"),
            F.when(has(extra_col), parse_double(null_token(cell(extra_col)))).alias("extra"))
        parts = typed if parts is None else parts.unionByName(typed)
    reason = (F.when(F.col("float_id").isNull(), F.lit("missing float_id"))
              .when(F.col("measurement_date").isNull(), F.lit("bad date")))
    return parts.withColumn("_reason", reason)


def file_status(headers: DataFrame, data: DataFrame, floats: DataFrame, reads: DataFrame) -> DataFrame:
    """One row per received file: kind, data_lines, rows_kept, accepted and reason.

    Reason is the first of 'unknown kind', 'missing column', 'null required value', else 'ok'.
    The per-file NULL check is one aggregate, so files are accepted or rejected before any write.
    """
    lines = data.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("data_lines"))
    kept_f = floats.where(F.col("_reason").isNull()).groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("_kept"), F.lit(0).alias("_nulls"))
    kept_r = reads.where(F.col("_reason").isNull()).groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(F.col("depth_meters").isNull() | F.col("value").isNull()).alias("_nulls"))
    hdr_ok = column_ok(headers)
    out = (headers.select(*FILE_KEY, "kind").join(lines, list(FILE_KEY), "left")
           .join(hdr_ok, list(FILE_KEY), "left")
           .join(kept_f.unionByName(kept_r), list(FILE_KEY), "left"))
    reason = (F.when(~F.col("kind").isin(*SUPPORTED_KINDS), F.lit("unknown kind"))
              .when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit("missing column"))
              .when(F.coalesce(F.col("_nulls"), F.lit(0)) > 0, F.lit("null required value"))
              .otherwise(F.lit("ok")))
    accepted = reason == "ok"
    return out.select(
        *FILE_KEY, "kind", F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.when(accepted, F.coalesce(F.col("_kept"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_kept"),
        accepted.alias("accepted"), reason.alias("reason"),
        F.coalesce(F.col("_nulls"), F.lit(0)).cast("bigint").alias("null_rows"))


def column_ok(headers: DataFrame) -> DataFrame:
    """Per file, whether its header holds every column its kind requires."""
    names = F.col("names")
    req_f = F.lit(True)
    for n in FLOAT_REQUIRED:
        req_f = req_f & F.array_contains(names, n)
    ok = F.when(F.col("kind") == "floats", req_f)
    for kind, (_, value_col, _) in READING_KINDS.items():
        req = F.array_contains(names, "float_id") & F.array_contains(names, "measurement_date") \
            & F.array_contains(names, value_col)
        ok = ok.when(F.col("kind") == kind, req)
    return headers.select(*FILE_KEY, F.coalesce(ok.otherwise(F.lit(False)), F.lit(False)).alias("_header_ok"))


def file_offsets(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Per file, an id offset such that offset + line_no is unique across files (gaps allowed).

    Files are ordered by arrival. The prefix sum runs per arrival day, plus a prefix over the
    per-day totals, so no window holds more than one day of files or one row per day.
    """
    from pyspark.sql import Window

    last = data.groupBy(*FILE_KEY).agg(F.max("line_no").alias("_last"))
    files = (headers.select(*FILE_KEY).join(last, list(FILE_KEY), "left").fillna({"_last": 1})
             .withColumn("_rday", F.to_date("received_at")))
    in_day = (Window.partitionBy("_rday").orderBy("received_at", "file_name")
              .rowsBetween(Window.unboundedPreceding, -1))
    files = files.withColumn("_before", F.coalesce(F.sum("_last").over(in_day), F.lit(0)))
    days = files.groupBy("_rday").agg(F.sum("_last").alias("_day_total"))
    earlier_days = Window.orderBy("_rday").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_rday", F.coalesce(F.sum("_day_total").over(earlier_days), F.lit(0)).alias("_day_offset"))
    return files.join(days, "_rday").select(*FILE_KEY, (F.col("_day_offset") + F.col("_before")).alias("_offset"))
