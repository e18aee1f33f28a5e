"""The streaming jobs: latest float positions, daily band means, reading imports and anomaly alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.functions.numeric import band_floor
from seaframe.operators import anomalies as anom
from seaframe.operators.asof import locate
from seaframe.schemas import ALL_TABLES, KIND_ORDER, READING_KINDS, UPLOAD_LINES
from seaframe.sources import uploads as up
from seaframe.streaming.sinks import (batch_writer, compact, read_batches, read_keyed, run_available,
                                      write_batch)
from seaframe.session import materialize


#: New files that one micro-batch takes at most. Each batch has a fixed cost, so few large ones are cheaper.
FILES_PER_BATCH = 1_000


def _stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    return (spark.readStream.schema(ALL_TABLES[table])
            .option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path))


def _start(df: DataFrame, mode: str, sink, checkpoint: str):
    return (df.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Latest position per float ---------------------------------------------------------------------

def latest_positions(spark: SparkSession, fixes_path: str, output: str, checkpoint: str) -> None:
    """Keep each float's latest fix, by (measurement_date, id), upserted into ``output`` per batch.

    The running maximum lives in the streaming state, so an older fix arriving late never
    replaces a newer one, and only floats whose latest fix changed are written.
    """
    fix = F.struct("measurement_date", F.col("id").alias("fix_id"), "latitude", "longitude",
                   "ocean_region", "status")
    agg = _stream(spark, fixes_path, "argo_floats").groupBy("float_id").agg(F.max(fix).alias("fix"))
    sink = batch_writer(output, lambda b, _: b.select("float_id", "fix.*"))
    run_available(_start(agg, "update", sink, checkpoint))


def compact_latest_positions(spark: SparkSession, output: str) -> int | None:
    """Snapshot the latest positions so later reads skip the older batches."""
    return compact(spark, output, ["float_id"])


def read_latest_positions(spark: SparkSession, output: str) -> DataFrame:
    return read_keyed(spark, output, ["float_id"]).select(
        "float_id", "fix_id", "measurement_date", "latitude", "longitude", "ocean_region", "status")


# Daily mean temperature per depth band ---------------------------------------------------------

def daily_band_means(spark: SparkSession, readings_path: str, output: str, checkpoint: str,
                     band_m: float = 100.0) -> None:
    """Running count and sum per (day, band); late rows update their day, nothing is dropped.

    No watermark is set on purpose: the state holds one row per day and band, bounded by the
    calendar, so readings arriving months late still count.
    """
    src = _stream(spark, readings_path, "temperature_data")
    agg = src.groupBy(F.to_date("measurement_date").alias("day"),
                      band_floor("depth_meters", band_m).alias("band_m")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("temperature_celsius").alias("sum_temperature"))
    run_available(_start(agg, "update", batch_writer(output, lambda b, _: b), checkpoint))


def compact_daily_band_means(spark: SparkSession, output: str) -> int | None:
    """Snapshot the daily band sums so later reads skip the older batches."""
    return compact(spark, output, ["day", "band_m"])


def read_daily_band_means(spark: SparkSession, output: str) -> DataFrame:
    df = read_keyed(spark, output, ["day", "band_m"])
    return df.select("day", "band_m", F.col("n_readings").cast("bigint"),
                     (F.col("sum_temperature") / F.col("n_readings")).alias("mean_temperature"))


# Incremental import of reading files -----------------------------------------------------------

IMPORT_COLUMNS = ("kind", "file_name", "received_at", "line_no", "float_id", "measurement_date",
                  "depth_meters", "value", "quality_flag", "extra")


def _line_importer(spark: SparkSession, output: str):
    """A foreachBatch function importing a micro-batch of upload lines, line by line."""
    out_rows = os.path.join(output, "rows")
    out_headers = os.path.join(output, "headers")
    out_pending = os.path.join(output, "pending")

    out_keys = os.path.join(output, "lines")
    line = [*up.FILE_KEY, "line_no"]

    def run(batch: DataFrame, batch_id: int) -> None:
        cleaned = materialize(up.clean_lines(batch))
        seen = read_batches(spark, out_keys, before=batch_id)
        first, last = cleaned.agg(F.min("received_at"), F.max("received_at")).first()
        if seen is not None and first is not None:
            # Only lines received in this batch's time span can be copies of its lines.
            seen = seen.where(F.col("received_at").between(F.lit(first).cast("timestamp_ntz"),
                                                           F.lit(last).cast("timestamp_ntz")))
            cleaned = cleaned.join(seen.select(*line), line, "left_anti")
        write_batch(cleaned.select(*line), out_keys, batch_id)
        new_headers = cleaned.where(F.col("line_no") == 1).select(
            *up.FILE_KEY, "kind", up.cells(F.col("text")).alias("names"))
        write_batch(new_headers, out_headers, batch_id)
        headers = read_batches(spark, out_headers).where(F.col("batch_id") <= F.lit(batch_id)) \
            .drop("batch_id").dropDuplicates(list(up.FILE_KEY))
        data = cleaned.where((F.col("line_no") > 1) & (F.col("text") != "")).select(
            *up.FILE_KEY, "kind", "line_no", "line", up.cells(F.col("text")).alias("cells"))
        waiting = read_batches(spark, out_pending)
        if waiting is not None:
            waiting = waiting.where(F.col("batch_id") == F.lit(batch_id - 1)).drop("batch_id")
            data = data.unionByName(waiting)
        data = materialize(data)
        known = headers.select(*up.FILE_KEY)
        write_batch(data.join(known, list(up.FILE_KEY), "left_anti"), out_pending, batch_id)
        rows = up.reading_rows(headers, data.join(known, list(up.FILE_KEY), "left_semi"))
        kept = rows.where(F.col("_reason").isNull() & F.col("depth_meters").isNotNull()
                          & F.col("value").isNotNull()).select(*IMPORT_COLUMNS)
        write_batch(kept, out_rows, batch_id)

    return run


def import_new_files(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                     files_per_batch: int = FILES_PER_BATCH) -> None:
    """Clean and append every newly received reading line once; bad rows are dropped, not the file.

    Lines are imported one by one against their file's header, so a file's lines may arrive over
    several micro-batches. Headers seen so far are kept in the output; data lines whose header has
    not arrived yet wait in a pending snapshot carried from batch to batch. Copies of a stored line
    (same file, arrival time and line number) are dropped by comparing with the keys of all landed lines,
    so a file may arrive any time after it was received.
    """
    run = _line_importer(spark, output)

    src = (spark.readStream.schema(UPLOAD_LINES).option("maxFilesPerTrigger", files_per_batch)
           .parquet(lines_path))
    run_available(_start(src, "append", run, checkpoint))


def import_csv_folder(spark: SparkSession, folder: str, kind: str, output: str, checkpoint: str) -> None:
    """Clean and append each CSV file of one reading ``kind`` arriving in ``folder``, once.

    The binary-file source lists new files and remembers them in the checkpoint, so a restart or a
    rerun imports no file twice. Each file becomes upload lines (file path, modification time,
    1-based line numbers) and goes through the same line import as uploaded lines; one file is
    read by one task, which suits a stream of arriving files.
    """
    if kind not in READING_KINDS:
        raise ValueError(f"unsupported reading kind: {kind!r}")
    files = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length bigint, content binary")
             .option("pathGlobFilter", "*.csv")
             .option("maxFilesPerTrigger", FILES_PER_BATCH).load(folder))
    text = F.decode(F.col("content"), "UTF-8")
    lines = files.select(
        F.col("path").alias("file_name"), F.lit(kind).alias("kind"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.posexplode(F.split(text, "\n")).alias("_pos", "line"))
    lines = lines.select("file_name", "kind", (F.col("_pos") + 1).cast("bigint").alias("line_no"),
                         "line", "received_at")
    run_available(_start(lines, "append", _line_importer(spark, output), checkpoint))


def read_imported(spark: SparkSession, output: str) -> DataFrame:
    df = read_batches(spark, os.path.join(output, "rows"))
    if df is None:
        schema = ", ".join(["kind string", "file_name string", "received_at timestamp_ntz",
                            "line_no bigint", "float_id string", "measurement_date timestamp_ntz",
                            "depth_meters double", "value double", "quality_flag bigint", "extra double"])
        return spark.createDataFrame([], schema)
    return df.select(*IMPORT_COLUMNS)


# Anomaly alerts ---------------------------------------------------------------------------------

def anomaly_alerts(spark: SparkSession, reading_paths: dict[str, str], fixes: DataFrame,
                   output: str, checkpoint: str, z: float = 2.0, high: float = 3.0) -> None:
    """Score readings as they arrive against the baseline of everything received so far.

    Each batch adds its (kind, region, band, day) partial sums to an increments table; a reading
    is scored against the 30 days before it from all increments up to its batch, so readings of
    earlier days arriving late still enter later baselines.
    """
    streams = []
    for kind in KIND_ORDER:
        if kind not in reading_paths:
            continue
        table, value_col, _ = READING_KINDS[kind]
        s = _stream(spark, reading_paths[kind], table).select(
            F.lit(kind).alias("kind"), "id", "float_id", "measurement_date", "depth_meters",
            F.col(value_col).alias("value"), "quality_flag")
        streams.append(s)
    src = streams[0]
    for s in streams[1:]:
        src = src.unionByName(s)
    sums_dir = os.path.join(output, "daily_sums")
    alerts_dir = os.path.join(output, "alerts")

    def run(batch: DataFrame, batch_id: int) -> None:
        located = materialize(locate(batch, fixes))
        write_batch(anom.daily_band_sums(located), sums_dir, batch_id)
        # Only days within the lookback of this batch's readings matter; Parquet statistics on
        # the day column skip the rest of the increments.
        span = located.agg(F.min("measurement_date"), F.max("measurement_date")).first()
        if span[0] is None:
            return
        first_day = F.date_sub(F.to_date(F.lit(span[0])), 30)
        sums = (read_batches(spark, sums_dir).where(F.col("batch_id") <= F.lit(batch_id))
                .where(F.col("_day").between(first_day, F.to_date(F.lit(span[1])))))
        daily = sums.groupBy(*anom.BASELINE_KEYS, "_day").agg(
            F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.sum("_ss").alias("_ss"),
            F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
        alerts = anom.score_readings(located, anom.baselines(daily), z, high)
        write_batch(alerts.withColumn("alert_batch", F.lit(batch_id)), alerts_dir, batch_id)

    run_available(_start(src, "append", run, checkpoint))


ALERTS = ("kind string, id bigint, float_id string, measurement_date timestamp_ntz, depth_meters double, "
          "value double, ocean_region string, baseline_n bigint, z_score double, anomaly_type string, "
          "severity string, alert_batch bigint")


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    df = read_batches(spark, os.path.join(output, "alerts"))
    return spark.createDataFrame([], ALERTS) if df is None else df.drop("batch_id")
