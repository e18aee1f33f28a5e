"""CSV files on disk as upload files: Spark's CSV reader, then the same rules as uploaded lines.

The reader is splittable, so a large file is read by many tasks. All files of one call share the
header of the first file (as Spark's CSV reader binds columns by position after it).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.sources.uploads import SUPPORTED_KINDS


def read_csv_upload(spark: SparkSession, path: str, kind: str,
                    received_at: datetime, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """(headers, data) in the shape the upload rules take, for CSV files at ``path``.

    Every row gets a unique ``line_no`` above 1 (``monotonically_increasing_id``); callers that
    derive ids from it save the typed rows first so that the numbers are fixed. ``multi_line`` accepts
    line breaks inside quoted cells; each file is then read by one task.
    """
    if kind not in SUPPORTED_KINDS:
        raise ValueError(f"unsupported import kind: {kind!r}")
    raw = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
           .option("enforceSchema", False).option("multiLine", multi_line).csv(path))
    names = [c.lstrip("\ufeff") for c in raw.columns]
    stamp = F.lit(received_at).cast("timestamp_ntz")
    headers = spark.createDataFrame(
        [(path, received_at, kind, names)],
        "file_name string, received_at timestamp_ntz, kind string, names array<string>")
    cells = F.array(*[F.col(f"`{c}`") for c in raw.columns])
    data = raw.select(F.lit(path).alias("file_name"), stamp.alias("received_at"), F.lit(kind).alias("kind"),
                      (F.monotonically_increasing_id() + F.lit(2)).alias("line_no"),
                      F.concat_ws(",", *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in raw.columns]).alias("line"),
                      cells.alias("cells"))
    return headers, data
