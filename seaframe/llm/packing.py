"""Tokenize a corpus and pack it into training sequences of near-equal length.

Each task packs the documents it reads, so no text is shuffled. A document longer than a sequence is
cut into full sequences and a rest; the rests of some hundred documents are divided among windows by
multiway number partitioning after Karmarkar and Karp.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from itertools import chain, islice
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seaframe.llm.tasks import text_chunks

#: Windows filled from one pool of documents.
POOL_WINDOWS = 64
#: Share of a window that the pool leaves free, so that small differences between windows fit.
SLACK = 0.004
#: Distinct words whose ids a worker remembers.
KNOWN_WORDS = 800_000

SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def partition_lengths(lengths: list[int], windows: int) -> list[list[int]]:
    """Divide pieces among ``windows`` lists of piece numbers with near-equal sums.

    Every piece starts as a partition of its own, with one filled window. The two partitions whose
    windows differ most are merged, the fullest windows of one with the emptiest of the other, until
    one is left.
    """
    # Windows hold nodes: a piece, or a join of two nodes, or -1 for none.
    count = len(lengths)
    joins = np.zeros((2 * count, 2), np.int64)
    heap = []
    for i, n in enumerate(lengths):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], nodes[-1] = n, i
        heap.append((-n if windows > 1 else 0, i, sums, nodes))
    heapq.heapify(heap)
    order = used = count
    while len(heap) > 1:
        _, _, a, left = heapq.heappop(heap)
        _, _, b, right = heapq.heappop(heap)
        sums, right = a + b[::-1], right[::-1]
        nodes = np.maximum(left, right)
        both = np.flatnonzero((left >= 0) & (right >= 0))
        nodes[both] = np.arange(used, used + len(both))
        joins[used:used + len(both), 0], joins[used:used + len(both), 1] = left[both], right[both]
        used += len(both)
        rank = np.argsort(sums, kind="stable")
        sums = sums[rank]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), order, sums, nodes[rank]))
        order += 1
    return [_members(int(node), count, joins) for node in heap[0][3]] if heap else []


def _members(node: int, count: int, joins: np.ndarray) -> list[int]:
    found, rest = [], [node] if node >= 0 else []
    while rest:
        node = rest.pop()
        if node < count:
            found.append(node)
        else:
            rest += joins[node].tolist()
    return sorted(found)


def pack_pool(lengths: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows for which the partition stays within ``capacity``; no piece exceeds it."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        packed = partition_lengths(lengths, windows)
        if all(sum(lengths[i] for i in window) <= capacity for window in packed):
            return [window for window in packed if window]
        windows += 1


def _byte_letters() -> dict[int, str]:
    """The character that byte-level tokenizers write for each byte: itself if it can be seen, else one
    of the characters from 256 on, in order."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in seen]
    return {b: chr(b if b in seen else 256 + rest.index(b)) for b in range(256)}


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Token ids of texts, found word by word.

    For tokenizers that drop white space, a text's ids are those of its words in a row, so words seen
    before are not tokenized again. The ids of all known words lie in one array.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = str.maketrans(_byte_letters())
        self.special = [t.content.lower().encode() for t in
                        self.tokenizer.get_added_tokens_decoder().values()]
        probe = ["abc,abc \u00c9t\u00e9.", "abc", ",", "\u00e9t\u00e9", "."]
        ids = self._encode(probe)
        if ids[0] != ids[1] + ids[2] + ids[1] + ids[3] + ids[4] or [*map(self._word, probe[1::2])] != ids[1::2]:
            raise ValueError("the tokenizer must lower-case bytes, drop white space and end words at punctuation")
        self.marks: dict[str, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0
        self.bounds = array("q", [0])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> list[int] | None:
        """Ids of a word of letters, which the tokenizer passes to its model as one piece.

        None if its normal form is not all letters, as the tokenizer may cut it apart. Some letters turn into
        a letter and a mark.
        """
        if not word.isascii():
            word = self.tokenizer.normalizer.normalize_str(word)
            if not word.isalpha():
                return None
            word = word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _mark(self, mark: str) -> list[int]:
        """Ids of punctuation behind a word, which is a piece of its own."""
        if mark and mark not in self.marks:
            if len(self.marks) > 10_000:
                self.marks.clear()
            self.marks[mark] = self._encode([mark])[0]
        return self.marks[mark] if mark else []

    def _learn(self) -> None:
        """Find the ids of words that were numbered since the last time."""
        words = list(islice(reversed(self.known), len(self.known) - len(self.bounds) + 1))[::-1]
        found, mixed = [], []
        for word in words:
            text = word.decode()
            core = text.rstrip(punctuation)
            ids = self._word(core) if core.isalpha() else None
            if ids is not None:
                found.append(ids + self._mark(text[len(core):]))
            else:
                mixed.append((len(found), text))
                found.append([])
        for (at, _), ids in zip(mixed, self._encode([text for _, text in mixed])):
            found[at] = ids
        new = np.fromiter(chain.from_iterable(found), np.uint32)
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used:self.used + len(new)] = new
        self.bounds.extend((np.cumsum([len(ids) for ids in found], dtype=np.int64) + self.used).tolist())
        self.used += len(new)

    def __call__(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        lowered = [t.lower() for t in texts]
        split = [t.split() for t in lowered]
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        self._learn()
        bounds = np.array(self.bounds)
        first, size = bounds[words], bounds[words + 1] - bounds[words]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(size.sum()) + np.repeat(first - ends + size, size)]
        ends = np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])]
        marked = any(s in b" ".join(lowered) for s in self.special)
        for i, (text, low) in enumerate(zip(texts, lowered)):
            if marked and any(s in low for s in self.special):  # their case matters, so the text is taken as it is
                yield np.array(self._encode([text.decode()])[0], np.uint32)
            else:
                yield ids[ends[i]:ends[i + 1]]


_encoders: dict[int, WordEncoder] = {}


def pack_documents(df: DataFrame, id_column: str, text_column: str, tokenizer_file: str,
                   end_id: int, capacity: int = 4096) -> DataFrame:
    """One row per piece of a document: where it starts, its ids, and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit numbers; every document ends with ``end_id``. A null or
    empty text has that id alone. Rows with equal ids are packed one by one. Sequence ids are unique
    but leave gaps between tasks; at the end of a task, one sequence's worth of padding may remain.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    key = hash(tokenizer_file)
    id_field = df.select(id_column).schema[0]
    budget = int(POOL_WINDOWS * capacity * (1 - SLACK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = WordEncoder(definition.value)
        encode = _encoders[key]
        sequence = TaskContext.get().partitionId() << 33
        pool, size = [], 0

        def rows(windows, pieces):
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for i in window:
                    doc, start, ids, total = pieces[i]
                    out.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        types, names = None, [id_field.name, *(f.split()[0] for f in SCHEMA.split(", "))]
        for batch, texts in text_chunks(batches, text_column):
            docs = batch.column(batch.schema.get_field_index(id_column))
            types = [docs.type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            full = []
            for doc, ids in zip(docs.to_pylist(), encode(texts)):
                ids = np.append(ids, np.uint32(end_id))
                total, start = len(ids), 0
                while total - start >= capacity:
                    full.append((doc, start, ids[start:start + capacity], total))
                    start += capacity
                while start < total:
                    take = min(total - start, budget - size)
                    pool.append((doc, start, ids[start:start + take], total))
                    start, size = start + take, size + take
                    if size == budget:
                        yield rows(pack_pool([len(p[2]) for p in pool], capacity), pool)
                        pool, size = [], 0
            if full:
                yield rows([[i] for i in range(len(full))], full)
        if pool:
            yield rows(pack_pool([len(p[2]) for p in pool], capacity), pool)

    return df.select(id_column, text_column).mapInArrow(
        pack, f"`{id_field.name}` {id_field.dataType.simpleString()}, {SCHEMA}")


def pack_corpus(spark: SparkSession, sf_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens; one row per piece, ids as checksum."""
    if documents is None:
        documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(documents, "doc_id", "text", file, end_id=2)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
