"""Find benchmark passages inside training texts.

A passage is found when its weighted word shingles are at least 0.8 alike to those of a benchmark item.
Such a passage lacks at most a fifth of the item's weight, so it holds at least one of any shingles that
weigh more than a fifth together. Every item is indexed by its rarest shingles up to that weight. Around
each place where a text holds one of them, the similarity of every passage is computed, so nothing above
the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.llm.tasks import staged, text_chunks
from seaframe.llm.words import NOT_ALNUM, shingles, split_words

SHINGLE = 5
SIMILARITY = 0.8
#: Benchmark items held in memory at once; a larger benchmark is searched block by block.
ITEMS_AT_ONCE = 20_000


def _weights(items: int, seen: np.ndarray) -> np.ndarray:
    """Weight of shingles that ``seen`` of all items have, in whole numbers, so that sums are exact."""
    return np.rint(np.log(1 + items / seen) * (1 << 20)).astype(np.int64)


def _distinct_sums(previous: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Total weight of the distinct shingles in every window of ``count`` places, cut at the ends.

    The first window ends with the first shingle and the last one starts with the last. ``previous`` is the
    place of the same shingle before, or one before all windows.
    """
    place = np.arange(len(weights))
    # A shingle is new to the windows that start after its last occurrence and still reach it.
    first = np.maximum(previous, place - count) + count
    change = np.zeros(len(weights) + count, np.int64)
    np.add.at(change, first, weights)
    np.subtract.at(change, place + count, weights)
    return np.cumsum(change)[:-1]


class Benchmark:
    """Items with their shingles, the shingles' weights, and an index of each item's rarest ones."""

    def __init__(self, ids: list, texts: list[bytes], total: int | None = None, seen_in: dict[int, int] | None = None):
        """Without ``total``, these are all items. Else it is the size of the whole benchmark, and ``seen_in`` says
        how many of its items hold a shingle, for those that several do."""
        self.ids = ids
        words = split_words(texts, NOT_ALNUM)
        hashes, bounds = shingles(words, SHINGLE)
        self.count = np.diff(bounds)
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        self.shingles, seen = np.unique(np.concatenate([*self.sets, np.empty(0, np.uint64)]), return_counts=True)
        if total is None:
            total = len(ids)
        else:
            seen = np.array([seen_in.get(s, 1) for s in self.shingles.astype(np.int64).tolist()])
        self.weights, self.rare = _weights(total, seen), _weights(total, np.ones(1))[0]
        self.total = [int(self.weight(own).sum()) for own in self.sets]
        keys, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for i in np.flatnonzero(np.diff(words.bounds)):
            weights = self.weight(self.sets[i])
            order = np.argsort(-weights, kind="stable")
            enough = np.searchsorted(np.cumsum(weights[order]), (1 - SIMILARITY) * self.total[i] + 1, "right") + 1
            keys.append(self.sets[i][order[:enough]])
            owner.append(np.full(len(keys[-1]), i))
        keys, owner = np.concatenate(keys), np.concatenate(owner)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]
        self.present = np.zeros(1 << 20, bool)
        self.present[keys >> np.uint64(44)] = True

    def weight(self, found: np.ndarray) -> np.ndarray:
        """Weights of shingles; those of no item weigh as much as those of one."""
        if not len(self.shingles):
            return np.full(len(found), self.rare)
        at = np.minimum(np.searchsorted(self.shingles, found), len(self.shingles) - 1)
        return np.where(self.shingles[at] == found, self.weights[at], self.rare)

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int, float]]:
        """(text, item, first word, similarity) of the best passage for each text and item."""
        hashes, bounds = shingles(split_words(texts, NOT_ALNUM), SHINGLE)
        at = np.flatnonzero(self.present[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(self.keys, hashes[at], side) for side in ("left", "right"))
        n = high - low
        at = np.repeat(at, n)
        if not len(at):
            return []
        item = self.owner[np.arange(len(at)) + np.repeat(low - np.cumsum(n) + n, n)]
        doc = np.searchsorted(bounds, at, "right") - 1
        order = np.lexsort((at, item, doc))
        at, item, doc = at[order], item[order], doc[order]
        apart = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(at) >= 2 * self.count[item[1:]])
        edges = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(at)]])
        best: dict[tuple[int, int], tuple[int, float]] = {}
        for a, b in zip(edges[:-1], edges[1:]):
            key = int(doc[a]), int(item[a])
            count = int(self.count[key[1]])
            first = max(bounds[key[0]], at[a] - count + 1)
            start, alike = self._best_passage(hashes[first:min(bounds[key[0] + 1], at[b - 1] + count)], key[1])
            if alike >= SIMILARITY and alike > best.get(key, (0, 0.0))[1]:
                best[key] = int(first - bounds[key[0]]) + start, alike
        return [(*key, *found) for key, found in sorted(best.items())]

    def _best_passage(self, part: np.ndarray, item: int) -> tuple[int, float]:
        """First shingle and similarity of the passage most like the item, among all of the item's length."""
        count, own = int(self.count[item]), self.sets[item]
        weights = self.weight(part)
        shared = own[np.minimum(np.searchsorted(own, part), len(own) - 1)] == part
        order = np.argsort(part, kind="stable")
        previous = np.full(len(part), -count)
        again = part[order[1:]] == part[order[:-1]]
        previous[order[1:][again]] = order[:-1][again]
        common = _distinct_sums(previous, weights * shared, count)
        alike = common / (_distinct_sums(previous, weights, count) + self.total[item] - common)
        top = int(alike.argmax())
        return max(0, top - count + 1), float(alike[top])


def find_passages(df: DataFrame, id_column: str, text_column: str, items: DataFrame, item_id: str,
                  item_text: str) -> DataFrame:
    """One row per text and benchmark item found in it: ids, first word and similarity.

    Words are runs of letters and digits without regard to case. Items of five or six words are found where
    they stand word for word, shorter ones only as a text of their own; null and empty ones are never found.
    An item that is stored twice is found twice.
    """
    kinds = [df.schema[id_column].dataType.simpleString(), items.schema[item_id].dataType.simpleString()]
    schema = f"`{id_column}` {kinds[0]}, `{item_id}` {kinds[1]}, first_word long, similarity double"
    known = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = known.count()
    blocks = max(1, -(-total // ITEMS_AT_ONCE))
    own = known.select(F.pmod(F.xxhash64("text"), F.lit(blocks)).alias("block"), "text").mapInArrow(
        _item_shingles, "block long, shingle long")
    # Weights come from the whole benchmark, so a find doesn't depend on the block that its item is in.
    several = own.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    seen = staged(own.distinct().join(several, "shingle"), "shingles")
    out = None
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        seen_in = {r["shingle"]: r["n"] for r in seen.where(F.col("block") == block).collect()}
        lowered = pc.utf8_lower(pa.array([r["text"] for r in rows], pa.string())).to_pylist()
        benchmark = Benchmark([r["id"] for r in rows], [text.encode() for text in lowered], total, seen_in)
        found = _search(df.select(id_column, text_column), benchmark, schema)
        out = found if out is None else out.unionByName(found)
    return out


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct shingles with the item's block."""
    for batch, texts in text_chunks(batches, lower=True):
        hashes, bounds = shingles(split_words(texts, NOT_ALNUM), SHINGLE)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        block = np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])
        found = np.concatenate([*sets, np.empty(0, np.uint64)]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(found)], ["block", "shingle"])


def _search(df: DataFrame, benchmark: Benchmark, schema: str) -> DataFrame:
    benchmark = df.sparkSession.sparkContext.broadcast(benchmark)
    names, text = [f.split()[0].strip("`") for f in schema.split(", ")], df.columns[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, text, lower=True):
            found = benchmark.value.search(texts)
            if found:
                doc, item, first, alike = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array([benchmark.value.ids[i] for i in item]),
                     pa.array(first, pa.int64()), pa.array(alike, pa.float64())], names)

    return df.mapInArrow(search, schema)


def benchmark_leaks(spark: SparkSession, sf_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """Find every benchmark passage that a document contains."""
    if documents is None:
        documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_passages(documents, "doc_id", "text", items, "item_id", "text")
