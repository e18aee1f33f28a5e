"""Import of uploaded CSV files into the stored tables, with per-file reports and a quarantine.

Every job writes into a fresh store folder under the session's checkpoint folder, over the input
folder as a read-only base, so ids continue above the stored ones and nothing is overwritten.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.functions.regions import region_of
from seaframe.schemas import READING_KINDS
from seaframe.session import new_work_dir, materialize
from seaframe.sources import uploads as up
from seaframe.sources.tables import OceanStore, read_table

FLOAT_OUT = ("float_id", "platform_number", "cycle_number", "latitude", "longitude",
             "measurement_date", "ocean_region", "status")
READING_OUT = ("kind", "file_name", "received_at", "line_no", "float_id", "measurement_date",
               "depth_meters", "value", "quality_flag", "extra")
KINDS = ("floats", "temperature", "salinity", "oxygen")


@dataclass
class ParsedUploads:
    headers: DataFrame
    data: DataFrame
    floats: DataFrame
    readings: DataFrame
    status: DataFrame


def parse_uploads(lines: DataFrame, checkpointed: bool = True) -> ParsedUploads:
    """Split, parse and validate the uploads. With ``checkpointed`` the typed rows and the file status are saved
    once, so the appends that follow reuse them instead of parsing again, and a lost executor does not
    send the job back to the raw lines. Reports that read the result once do without."""
    headers, data = up.split_files(lines)
    return parse_files(headers, data, checkpointed)


def parse_files(headers: DataFrame, data: DataFrame, checkpointed: bool = True) -> ParsedUploads:
    """Typed rows and file status from file headers and data lines with their cells."""
    fl = up.float_rows(headers, data)
    rd = up.reading_rows(headers, data)
    if checkpointed:
        fl, rd = materialize(fl), materialize(rd)
    status = up.file_status(headers, data, fl, rd)
    if checkpointed:
        status = materialize(status)
    return ParsedUploads(headers, data, fl, rd, status)


def _accepted(p: ParsedUploads) -> DataFrame:
    return p.status.where("accepted").select(*up.FILE_KEY)


def kept_floats(p: ParsedUploads) -> DataFrame:
    return p.floats.where(F.col("_reason").isNull()).join(_accepted(p), list(up.FILE_KEY), "left_semi")


def kept_readings(p: ParsedUploads) -> DataFrame:
    return p.readings.where(F.col("_reason").isNull()).join(_accepted(p), list(up.FILE_KEY), "left_semi")


def _now(now: datetime | None) -> datetime:
    return now or datetime.now(timezone.utc).replace(tzinfo=None)


def append_floats(store: OceanStore, p: ParsedUploads, now: datetime | None = None,
                  tag_regions: bool = False) -> DataFrame:
    """Append the kept fixes of accepted floats files in one job; ids continue above stored ids.

    ``tag_regions`` sets each fix's region from its position instead of taking the file's.
    """
    rows = kept_floats(p)
    if tag_regions:
        rows = rows.withColumn("ocean_region", region_of("latitude", "longitude"))
    first = store.max_id("argo_floats")
    offsets = up.file_offsets(p.headers, p.data)
    ts = F.lit(_now(now)).cast("timestamp_ntz")
    out = rows.join(offsets, list(up.FILE_KEY)).select(
        (F.lit(first) + F.col("_offset") + F.col("line_no")).alias("id"), *FLOAT_OUT,
        ts.alias("created_at"), ts.alias("updated_at"))
    store.append("argo_floats", out)
    return rows.select(*up.FILE_KEY, "line_no", *FLOAT_OUT)


def append_readings(store: OceanStore, p: ParsedUploads) -> DataFrame:
    """Append the rows of accepted reading files to their tables, one job per kind."""
    rows = kept_readings(p)
    offsets = up.file_offsets(p.headers, p.data)
    for kind, (table, value_col, extra_col) in READING_KINDS.items():
        first = store.max_id(table)
        part = rows.where(F.col("kind") == kind).join(offsets, list(up.FILE_KEY)).select(
            (F.lit(first) + F.col("_offset") + F.col("line_no")).alias("id"), "float_id",
            "measurement_date", "depth_meters", F.col("value").alias(value_col), "quality_flag",
            F.col("extra").alias(extra_col))
        store.append(table, part)
    return rows.select(*READING_OUT)


def _store(spark: SparkSession, root: str) -> OceanStore:
    return OceanStore(spark, new_work_dir(spark, "ocean-store"), base=root)


def _parsed(spark: SparkSession, root: str, checkpointed: bool = True) -> ParsedUploads:
    return parse_uploads(read_table(spark, root, "upload_lines"), checkpointed)


def import_float_files(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Import every received floats file into argo_floats; returns the landed rows by file line."""
    p = _parsed(spark, root)
    return append_floats(_store(spark, root), p, now)


def import_reading_files(spark: SparkSession, root: str) -> DataFrame:
    """Import every accepted reading file into its table; returns the landed rows by file line."""
    p = _parsed(spark, root)
    return append_readings(_store(spark, root), p)


def import_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per received file: kind, data lines, rows landed, accepted and the reason."""
    return _parsed(spark, root, checkpointed=False).status.drop("null_rows")


def import_all_uploads(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Import floats files, then reading files; per kind, files received and accepted, rows landed."""
    p = _parsed(spark, root)
    store = _store(spark, root)
    append_floats(store, p, now)
    append_readings(store, p)
    kinds = spark.createDataFrame([(k,) for k in KINDS], "kind string")
    per_kind = p.status.groupBy("kind").agg(
        F.count(F.lit(1)).alias("files_received"), F.count_if("accepted").alias("files_accepted"),
        F.sum("rows_kept").alias("rows_appended"))
    out = kinds.join(per_kind, "kind", "left")
    return out.select(
        "kind", F.coalesce("files_received", F.lit(0)).cast("bigint").alias("files_received"),
        F.coalesce("files_accepted", F.lit(0)).cast("bigint").alias("files_accepted"),
        F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"),
        (F.coalesce("files_accepted", F.lit(0)) == F.coalesce("files_received", F.lit(0))).alias("ok"))


def import_upload_folder(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Import every received file, held whole, into its table; returns the landed rows by file record.

    Each file lands whole or not at all, whatever happens to the others. Fixes get the region of their position.
    """
    files = read_table(spark, root, "upload_files").withColumn("file_name", F.col("file_id").cast("string"))
    p = parse_files(*up.split_contents(files))
    store = _store(spark, root)
    fixes, rows = append_floats(store, p, now, tag_regions=True), append_readings(store, p)
    shared = [F.col("file_name").cast("bigint").alias("file_id"), F.col("line_no").alias("record_no")]
    landed = fixes.select(*shared, F.lit("floats").alias("kind"), "float_id", "measurement_date", "latitude",
                          "longitude", "ocean_region").unionByName(
        rows.select(*shared, "kind", "float_id", "measurement_date", "depth_meters", "value"), allowMissingColumns=True)
    return landed


def required_field_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per reading file with the required header columns: NULLs left in depth_meters and value."""
    p = _parsed(spark, root, checkpointed=False)
    files = (up.column_ok(p.headers).where("_header_ok")
             .join(p.headers.select(*up.FILE_KEY, "kind"), list(up.FILE_KEY))
             .where(F.col("kind").isin(*READING_KINDS)))
    remaining = p.readings.where(F.col("_reason").isNull())
    counts = remaining.groupBy(*up.FILE_KEY).agg(
        F.count_if(F.col("depth_meters").isNull()).alias("depth_meters"),
        F.count_if(F.col("value").isNull()).alias("value"))
    out = files.join(counts, list(up.FILE_KEY), "left")
    return out.select(*up.FILE_KEY, "kind", F.explode(F.array(
        F.struct(F.lit("depth_meters").alias("column_name"),
                 F.coalesce("depth_meters", F.lit(0)).cast("bigint").alias("null_count")),
        F.struct(F.lit("value").alias("column_name"),
                 F.coalesce("value", F.lit(0)).cast("bigint").alias("null_count")))).alias("_c")
    ).select(*up.FILE_KEY, "kind", "_c.column_name", "_c.null_count")


def rejected_lines(p: ParsedUploads) -> DataFrame:
    """Every non-empty data line that lands no row, with the first reason that applies."""
    row_reason = (p.floats.select(*up.FILE_KEY, "line_no", "_reason")
                  .unionByName(p.readings.select(*up.FILE_KEY, "line_no", "_reason")))
    out = (p.data.join(p.status.select(*up.FILE_KEY, "accepted"), list(up.FILE_KEY), "left")
           .join(row_reason, [*up.FILE_KEY, "line_no"], "left"))
    reason = F.when(~F.coalesce(F.col("accepted"), F.lit(False)), F.lit("file rejected")).otherwise(F.col("_reason"))
    return (out.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*up.FILE_KEY, "line_no", "kind", "reason", "line"))


def import_rejected_rows(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Land the accepted rows and write every rejected line to a quarantine table, read back."""
    p = _parsed(spark, root)
    work = new_work_dir(spark, "quarantine")
    store = OceanStore(spark, work, base=root)
    append_floats(store, p, now)
    append_readings(store, p)
    target = os.path.join(work, "rejected_upload_lines")
    rejected_lines(p).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def upsert_float_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Merge newly imported fixes into argo_floats, newest per (float_id, cycle_number), as a snapshot."""
    from seaframe.operators.maintenance import upsert_fixes

    current = read_table(spark, root, "argo_floats")
    p = _parsed(spark, root)
    updates = kept_floats(p).join(up.file_offsets(p.headers, p.data), list(up.FILE_KEY))
    return upsert_fixes(spark, current, updates, new_work_dir(spark, "floats-snapshot"))


def import_csv(spark: SparkSession, store: OceanStore, path: str, kind: str,
               now: datetime | None = None, tag_regions: bool = False, multi_line: bool = False) -> DataFrame:
    """Import CSV files at ``path`` as one file of ``kind`` into ``store``; returns its report row.

    The file lands whole or not at all: floats rows are cleaned row by row, and a reading file with
    a NULL depth or value after cleaning lands nothing. An unsupported kind raises ``ValueError``.
    ``tag_regions`` sets the region of imported fixes from their positions. ``multi_line`` accepts line
    breaks inside quoted cells; each file is then read by one task.
    """
    from seaframe.sources.csvfiles import read_csv_upload

    received = _now(now)
    headers, data = read_csv_upload(spark, path, kind, received, multi_line)
    p = parse_files(headers, data)
    if kind == "floats":
        append_floats(store, p, received, tag_regions)
    else:
        append_readings(store, p)
    return p.status.drop("null_rows")


def import_all_csv(spark: SparkSession, store: OceanStore, paths: dict[str, str],
                   now: datetime | None = None, tag_regions: bool = False, multi_line: bool = False) -> DataFrame:
    """Import one path per kind, floats first; a missing path is skipped. One report row per kind.

    ``tag_regions`` and ``multi_line`` hold for every path, as in ``import_csv``.
    """
    from seaframe.sources.tables import path_exists

    reports = []
    for kind in KINDS:
        path = paths.get(kind)
        if path and path_exists(spark, path):
            reports.append(import_csv(spark, store, path, kind, now, tag_regions, multi_line).select(
                "kind", "rows_kept", "accepted"))
    if not reports:
        return spark.createDataFrame([], "kind string, rows_kept bigint, accepted boolean")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
