"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random sign flips and fast Hadamard transforms. Its hash is the axis, with its
sign, that the rotated vector lies closest to. A table joins several such hashes into one bucket code,
and a vector also enters the buckets of its next-best axes. Only vectors that share a bucket are
compared, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.llm.components import connected_components, smallest_reachable
from seaframe.llm.tasks import staged
from seaframe.llm.words import mix

TABLES = 12
HASHES = 3
PROBES = 3
#: Vectors of a bucket that are compared in one piece; larger buckets are cut into blocks.
BLOCK = 1000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        x = x.reshape(len(x), -1)
        width *= 2
    return x


def bucket_codes(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES,
                 seed: int = 0) -> np.ndarray:
    """Codes of the buckets that each vector enters: ``PROBES`` for every table."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, hashes, 3, width))
    rows, codes = np.arange(len(vectors)), []
    for table in range(tables):
        best, second, gap = [], [], []
        for flips in signs[table]:
            turned = padded
            for flip in flips:
                turned = hadamard(turned * flip)
            size = np.abs(turned)
            top = np.argpartition(size, -2, axis=1)[:, -2:]
            order = np.take_along_axis(size, top, 1).argsort(axis=1)
            top = np.take_along_axis(top, order, 1)
            axis = (2 * top + (np.take_along_axis(turned, top, 1) < 0)).astype(np.uint64)
            best.append(axis[:, 1])
            second.append(axis[:, 0])
            size = np.take_along_axis(size, top, 1)
            gap.append(size[:, 1] - size[:, 0])
        best, second = np.stack(best, axis=1), np.stack(second, axis=1)
        weakest = np.argsort(np.stack(gap, axis=1), axis=1)
        for probe in range(PROBES):
            axes = best.copy()
            if probe:
                at = weakest[:, (probe - 1) % hashes]
                axes[rows, at] = second[rows, at]
            code = np.full(len(vectors), table + 1, np.uint64)
            for k in range(hashes):
                code = mix(code * np.uint64(2 * width + 1) + axes[:, k])
            codes.append(code)
    return np.stack(codes, axis=1).view(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch], hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, vector = batch.column(0), batch.column(1)
        sizes = np.diff(vector.offsets.to_numpy())
        values = vector.flatten().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):  # vectors of different lengths never meet, as lengths enter no bucket
            at = np.flatnonzero(sizes == size)
            rows = values[vector.offsets.to_numpy()[at][:, None] - vector.offsets[0].as_py() + np.arange(size)]
            rows = rows / np.abs(rows).max(axis=1, keepdims=True)
            codes = bucket_codes(rows / np.linalg.norm(rows, axis=1, keepdims=True), hashes=hashes, seed=int(size))
            codes = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32),
                                             pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([node.take(pa.array(at)), codes], ["node", "codes"])


def _compared(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each bucket block; batches come sorted by code, low and high block."""
    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        rows = rows.combine_chunks().to_batches()[0]
        node, weight, block = (rows[k].to_numpy() for k in ("node", "weight", "block"))
        code, low, high = (rows[k][0].as_py() for k in ("code", "low", "high"))
        vectors, codes = (rows[k].flatten().to_numpy().reshape(len(node), -1) for k in ("vector", "codes"))
        vectors = vectors.astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= least
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block[:, None] != block
        if not linked.any():
            return None
        # A pair that shares several buckets is counted in the one with the smallest code.
        for k in range(codes.shape[1]):
            earlier = np.where(codes[:, k] < code, codes[:, k], code)
            for j in range(k // PROBES * PROBES, k // PROBES * PROBES + PROBES):
                linked &= ~((earlier[:, None] == codes[:, j]) & (earlier[:, None] < code))
        label = smallest_reachable(linked | linked.T)
        links = linked @ weight
        kept = links > 0
        return pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(links[kept]), pa.array(node[label][kept])],
                                          ["node", "links", "other"])

    held, key = [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for first, last in zip(cuts, cuts[1:]):
            if first == last:
                continue
            if held and tuple(keys[first]) != key:
                if found := compare(pa.concat_tables(held)):
                    yield found
                held = []
            key = tuple(keys[first])
            held.append(table.slice(first, last - first))
    if held and (found := compare(pa.concat_tables(held))):
        yield found


def link_vectors(df: DataFrame, id_column: str, vector_column: str, least: float = 0.9,
                 hashes: int = HASHES) -> DataFrame:
    """One row per vector: ``id_column``, ``n_links`` to other vectors, and ``component_id``.

    Equal vectors are treated as one with a weight, so that groups of copies cost nothing. A vector that
    is null, zero, or has a null or non-finite part links with nothing. Repeated rows count as vectors
    of their own. ``hashes`` should grow by one when the table grows by about the square of the vectors'
    length, which keeps buckets small.
    """
    valid = F.coalesce(F.exists(vector_column, lambda x: x != 0) & F.forall(
        vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = df.select(F.col(id_column).alias("id"), F.when(valid, F.col(vector_column)).alias("vector"))
    classes = staged(rows.where("vector is not null").groupBy("vector")
                     .agg(F.min("id").alias("first"), F.count("*").alias("weight"))
                     .withColumn("node", F.monotonically_increasing_id()), "vectors")
    codes = staged(classes.select("node", "vector").mapInArrow(
        lambda batches: _hashed(batches, hashes), "node long, codes array<long>"), "buckets")
    members = codes.select("node", F.explode(F.array_distinct("codes")).alias("code"))
    sizes = members.groupBy("code").agg(F.count("*").alias("n")).where("n > 1")
    split = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = (members.join(sizes, "code").withColumn("block", F.pmod(F.xxhash64("node"), split).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), split - 1)))
              .select("code", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "node"))
    filled = (blocks.join(codes, "node").join(classes.select("node", "vector", "weight"), "node")
              .select("code", "low", "high", "block", "node", "weight", "vector", "codes"))
    found = staged(filled.repartition("code", "low", "high").sortWithinPartitions("code", "low", "high")
                   .mapInArrow(lambda batches: _compared(batches, least), "node long, links long, other long"),
                   "found")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = components.join(classes.select("node", "first"), "node")
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    described = (classes.select("node", "vector", "weight", "first")
                 .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                 .join(named.join(smallest, "component").select("node", "smallest"), "node", "left")
                 .select("vector", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("smallest", "first").alias("component_id")))
    return (rows.join(described, "vector", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.9 and keep the first of each component."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    linked = link_vectors(embeddings, "vec_id", "embedding")
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
