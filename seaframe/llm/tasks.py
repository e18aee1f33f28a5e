"""Helpers shared by the operators: Arrow chunks inside tasks and tables staged in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.session import checkpoint_dir

#: Text bytes handled at once inside a task. Working arrays take a small multiple of this, so the
#: memory of a task is bounded by it, or by the longest single text.
CHUNK_BYTES = 1 << 18
#: Texts handled at once, as some operators keep thousands of counters for each.
CHUNK_TEXTS = 1_000
#: Bits of a bitmap of keys, whatever their number.
BITMAP_BITS = 1 << 23
_SLICES = 64


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder, with its scheme kept."""
    checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps read the files instead of repeating the work, also after an executor is lost.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_among(keys: DataFrame) -> Callable[[Column], Column]:
    """A test of whether a key may be in the only column of ``keys``; where it says no, the key is surely not.

    The keys set bits in a bitmap of fixed size. Wide rows that it rules out need not be shuffled to join ``keys``.
    """
    def slot(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.zeros((_SLICES, BITMAP_BITS // _SLICES), bool)
        for batch in batches:
            taken.reshape(-1)[batch.column(0).to_numpy()] = True
        used = np.flatnonzero(taken.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(
            [np.packbits(taken[i]).tobytes() for i in used], pa.binary())], ["slice", "bits"])

    slots = keys.select(slot(F.col(keys.columns[0])).alias("slot")).distinct()
    bitmap = np.zeros((_SLICES, BITMAP_BITS // _SLICES // 8), np.uint8)
    for part, bits in (slots.repartition(F.floor(F.col("slot") / (BITMAP_BITS // _SLICES)))
                       .mapInArrow(pack, "slice int, bits binary").collect()):
        bitmap[part] = np.frombuffer(bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.arrow_udf("boolean")
    def taken(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1)

    return lambda key: taken(slot(key))


def sample_by_label(df: DataFrame, id_column: str, label_column: str, per_label: int) -> DataFrame:
    """The ids and labels of about ``per_label`` rows of each label, chosen by a hash of their id.

    Each label's share follows from its number of rows, so no label's rows are gathered to rank them. The
    result is small enough to broadcast as long as there are few labels. Rows with a null id or label are
    left out, and repeated ids count once.
    """
    rows = df.select(F.col(id_column).alias("_id"), F.col(label_column).alias("_label")).where(
        "_id is not null and _label is not null")
    counts = rows.groupBy("_label").agg(F.count("*").alias("_n"))
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) / (1 << 30)
    return (rows.join(F.broadcast(counts), "_label").where(place * F.col("_n") < per_label)
            .select("_id", "_label").dropDuplicates(["_id"]))


def once_with_text(df: DataFrame, id_columns: list[str], text_column: str) -> tuple[DataFrame, str]:
    """``id_columns`` and the text for use inside tasks, and the text's name there.

    A text that is one of ``id_columns`` isn't sent twice, as batches of texts take most of a task's memory.
    """
    if text_column in id_columns:
        return df.select(*id_columns), text_column
    return df.select(*id_columns, F.col(text_column).alias("_text")), "_text"


def text_chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
                lower: bool = False, limit: int = CHUNK_BYTES, most: int = CHUNK_TEXTS,
                ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch in slices of about ``limit`` text bytes and at most ``most`` texts, with the texts as UTF-8 (null: empty).

    ``lower`` puts letters of every alphabet in lower case.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        first = size = 0
        for i, n in enumerate(sizes):
            if (size and size + n > limit) or i - first == most:
                yield _slice(batch, column, first, i, lower)
                first, size = i, 0
            size += n
        if first < len(sizes):
            yield _slice(batch, column, first, len(sizes), lower)


def _slice(batch, column, first, last, lower):
    texts = column.slice(first, last - first)
    if lower:  # here, as a copy of a whole batch's texts takes much memory
        texts = pc.utf8_lower(texts)
    return batch.slice(first, last - first), [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
