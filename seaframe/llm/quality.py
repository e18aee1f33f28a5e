"""Text quality from weak labels.

Simple heuristics vote good, bad or nothing on every text. How often each one is right is not known, so
expectation-maximisation estimates it from how the votes of all texts agree. The estimated chance that a
text is good then trains a linear scorer over hashed features, which also judges texts that no heuristic
has an opinion on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.llm.tasks import text_chunks

BUCKETS = 1 << 12
#: Texts that the scorer is trained on, those with the smallest hash of their id.
TRAINED_TEXTS = 6000
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_SYMBOLS = b"#$%&*|<>{}[]=+^~\\_@!"

#: Each heuristic: a measure of the text, where it votes bad, and where it votes good.
HEURISTICS = (
    ("symbols per word", 0.5, 0.05), ("share of capitals", 0.4, 0.1), ("share of repeated words", 0.75, 0.5),
    ("share of repeated word pairs", 0.6, 0.15), ("share of the commonest word", 0.25, 0.12), ("share of repeated lines", 0.5, 0.1),
    ("share of columns", 0.2, 0.01), ("share of non-letters", 0.35, 0.26),
)
#: How texts are cut into chunks. A text's last byte pair reaches into the next text, so scores depend on it slightly.
CHUNK = {"limit": 1 << 19, "most": 2_000}


def measures(text: bytes) -> list[float]:
    """The value of each heuristic's measure; a text without words has none (NaN)."""
    words = text.split()
    if not words:
        return [float("nan")] * len(HEURISTICS)
    letters = len(text) - len(text.translate(None, _LETTERS))
    lines = [x for x in text.split(b"\n") if x]
    distinct = Counter(words)
    few = len(words) < 20
    return [
        (len(text) - len(text.translate(None, _SYMBOLS))) / len(words),
        (len(text) - len(text.translate(None, _UPPER))) / max(1, letters),
        float("nan") if few else 1 - len(distinct) / len(words),
        float("nan") if few else 1 - len(set(zip(words, words[1:]))) / (len(words) - 1),
        float("nan") if few else max(distinct.values()) / len(words),
        float("nan") if len(lines) < 3 else 1 - len(set(lines)) / len(lines),
        text.count(b"|") / len(words), 1 - letters / max(1, len(text) - text.count(b" ")),
    ]


def votes(values: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, 2 for no opinion."""
    bad, good = (np.array([h[k] for h in HEURISTICS]) for k in (1, 2))
    return np.where(values >= bad, 0, np.where(values <= good, 1, 2))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100):
    """Posterior chance of good for each vote pattern, and the chance of each vote given good and bad.

    The heuristics are taken to err independently given the true class, and to say nothing by their
    silence. The start, that most votes are right, settles which class is called good.
    """
    said_good, said_bad = (patterns == 1).sum(axis=1), (patterns == 0).sum(axis=1)
    # One vote for bad outweighs several for good at the start, as each heuristic looks for one fault.
    good = np.where(said_bad > 0, 0.1, np.where(said_good > 0, 0.9, 0.5))
    table = np.ones((2, patterns.shape[1], 3))
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        for vote in (0, 1):
            table[:, :, vote] = weight @ (patterns == vote) + 0.5
        table[:, :, :2] /= table[:, :, :2].sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        logs = np.log(prior)[:, None] + sum(np.log(table[:, k, patterns[:, k]]) for k in range(patterns.shape[1]))
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good, table


def hashed_features(texts: list[bytes], values: np.ndarray) -> np.ndarray:
    """Relative counts of hashed byte pairs, and a mark for the range of each measure."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n\n", np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    code = ((joined[:-1] << 8 | joined[1:]) * np.uint32(2654435761)) >> np.uint32(20)
    code = code.astype(np.int64) + np.repeat(np.arange(len(texts)) * BUCKETS, sizes)
    x = np.sqrt(np.bincount(code, minlength=len(texts) * BUCKETS)).reshape(len(texts), BUCKETS)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    steps = np.nan_to_num(np.minimum(values, 1.5) * 10 + 1, nan=0).astype(np.int64)
    for k in range(values.shape[1]):
        mark = (steps[:, k] * 31 + k * 977 + 7) * 2654435761 % (1 << 32) >> 20
        x[np.arange(len(texts)), mark] += 0.5
    return x.astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]

    def score(self, texts: list[bytes]) -> np.ndarray:
        values = np.array([measures(t) for t in texts])
        scores = 1 / (1 + np.exp(-(hashed_features(texts, values) @ self.weights + self.bias).astype(float)))
        return np.where([bool(t.strip()) for t in texts], scores, 0.0)


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in text_chunks(batches, **CHUNK):
        pattern, count = np.unique(votes(np.array([measures(t) for t in texts])), axis=0, return_counts=True)
        names = ["".join(map(str, row)) for row in pattern]
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(count, pa.int64())], ["pattern", "n"])


def train_quality(df: DataFrame, id_column: str, text_column: str, texts: int = TRAINED_TEXTS) -> QualityModel:
    """Estimate the heuristics on all texts and fit the scorer on at most ``texts`` of them."""
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    rows = sorted(docs.select("text").mapInArrow(_voted, "pattern string, n long")
                  .groupBy("pattern").agg(F.sum("n").alias("n")).collect())
    if not rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, {})
    patterns = np.array([[int(v) for v in r["pattern"]] for r in rows])
    good, table = estimate_accuracies(patterns, np.array([r["n"] for r in rows], float))
    known = {r["pattern"]: g for r, g in zip(rows, good)}
    # The texts are chosen by id first, so that only theirs are gathered.
    chosen = docs.select("id").orderBy(F.xxhash64("id"), "id").limit(texts).distinct()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_chunks(batches, **CHUNK):
            values = np.array([measures(t) for t in part])
            target = [known["".join(map(str, v))] for v in votes(values)]
            x = [row.astype("<f2").tobytes() for row in hashed_features(part, values)]
            yield pa.RecordBatch.from_arrays([pa.array(target, pa.float64()), pa.array(x)], ["good", "features"])

    sample = docs.join(F.broadcast(chosen), "id").select("text").mapInArrow(describe, "good double, features binary")
    sample = sorted((r["good"], bytes(r["features"])) for r in sample.collect())
    x = np.stack([np.frombuffer(f, "<f2") for _, f in sample]).astype(np.float32)
    y = np.array([g for g, _ in sample], np.float32)
    weights, bias, mean, square = np.zeros(BUCKETS, np.float32), 0.0, 0.0, 0.0
    draw = np.random.default_rng(0)
    for step in range(1, 1501):
        rows_ = draw.integers(0, len(x), 256)
        miss = 1 / (1 + np.exp(-(x[rows_] @ weights + bias))) - y[rows_]
        slope = np.append(miss @ x[rows_] / len(rows_) + 1e-5 * weights, miss.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    right = {h[0]: float(table[1, k, 1] + table[0, k, 0]) / 2 for k, h in enumerate(HEURISTICS)}
    return QualityModel(weights.astype(np.float32), bias, right)


def score_quality(df: DataFrame, id_column: str, text_column: str, model: QualityModel) -> DataFrame:
    """``id_column`` and ``quality`` from 0 to 1 for every row; a text that is null or blank has 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, **CHUNK):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(texts), pa.float64())],
                                             [id_column, "quality"])

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(id_column, F.col(text_column).alias("text")).mapInArrow(
        predict, f"`{id_column}` {kind}, quality double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document, and say which are worth keeping."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_quality(documents, "doc_id", "text")
    return score_quality(documents, "doc_id", "text", model).withColumn("keep", F.col("quality") >= 0.5)
