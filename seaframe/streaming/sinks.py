"""Batch-id keyed output folders shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.sources.tables import fs_path


def batch_folder(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new attempt folder of that batch.

    A batch replayed after a restart writes a second, identical attempt; readers keep one attempt
    per batch, so nothing is ever deleted and no row counts twice.
    """
    target = f"{batch_folder(output, batch_id)}/attempt=a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)


def batch_writer(output: str, transform: Callable[[DataFrame, int], DataFrame]):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch, batch_id), output, batch_id)
    return run


def complete_attempts(spark: SparkSession, output: str, part: str = "batch_id") -> dict[int, str]:
    """For each ``part`` folder of ``output``, one attempt that was written to its end.

    Spark marks such folders with a ``_SUCCESS`` file; what a stopped job left half-written has none.
    """
    fs, pattern = fs_path(spark, f"{output.rstrip('/')}/{part}=*/attempt=*/_SUCCESS")
    found = {}
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        number = int(attempt.getParent().getName().split("=")[1])
        found[number] = min(attempt.toString(), found.get(number, attempt.toString()))
    return found


def read_batches(spark: SparkSession, output: str, before: int | None = None, after: int = -1) -> DataFrame | None:
    """The rows of all complete batches with an id above ``after`` and, if given, below ``before``."""
    attempts = complete_attempts(spark, output)
    chosen = [path for number, path in sorted(attempts.items()) if number > after and (before is None or number < before)]
    if not chosen:
        return None
    return spark.read.option("basePath", output).parquet(*chosen).drop("attempt")


def latest_per_key(df: DataFrame, keys: Sequence[str], keep_batch: bool = False) -> DataFrame:
    """Per key, the row written by the latest batch (an upserted table read back)."""
    rest = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in rest])).alias("_b")
    out = df.groupBy(*keys).agg(best)
    picked = (["batch_id"] if keep_batch else []) + rest
    return out.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in picked])


def run_available(query) -> None:
    """Block until an availableNow query has processed everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def compacted_folder(output: str) -> str:
    return f"{output.rstrip('/')}_compacted"


def compact(spark: SparkSession, output: str, keys: Sequence[str]) -> int | None:
    """Write the latest row per key of all committed batches as one snapshot; returns its batch id.

    Readers of ``read_keyed`` then combine the newest snapshot with later batches only (batch
    folders before it are pruned by their partition value). No batch folder is removed.
    """
    current = read_keyed(spark, output, keys, with_batch=True)
    if current is None:
        return None
    upto = current.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    target = f"{compacted_folder(output)}/upto={upto}/attempt=a{uuid.uuid4().hex}"
    current.write.mode("errorifexists").parquet(target)
    return int(upto)


def read_keyed(spark: SparkSession, output: str, keys: Sequence[str],
               with_batch: bool = False) -> DataFrame | None:
    """The upserted table: per key, the row of the latest batch, using the newest compaction."""
    snapshots = complete_attempts(spark, compacted_folder(output), "upto")
    newest = max(snapshots, default=-1)
    base = spark.read.parquet(snapshots[newest]) if snapshots else None
    batches = read_batches(spark, output, after=newest)
    parts = [p for p in (base, batches) if p is not None]
    if not parts:
        return None
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_key(both, keys, keep_batch=with_batch)
