"""Language identification by the nearest centroid of character n-gram vectors.

A text becomes a normalised TF-IDF vector of its letter trigrams. Each language is described by
several centroids, found by clustering the vectors of labelled texts, because one language holds
unlike kinds of text. A text takes the language of the centroid with the highest cosine, and is
rejected when even that one is farther away than it is for nearly all labelled texts of like size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.llm.tasks import once_with_text, sample_by_label, text_chunks

BUCKETS = 4096
UNKNOWN = "und"
#: Labelled texts per language that a model is fitted on.
TEXTS_PER_LANGUAGE = 600
CENTROIDS = 4
#: A text is compared with this many labelled texts that have about as many different trigrams. Short and
#: repetitive texts have few, and a low cosine even in their own language.
PEERS = 100
#: It is rejected when its cosine is below this share of this quantile of theirs.
REJECT_QUANTILE = 0.01
REJECT_BELOW = 0.9

_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_ANY_LETTER = regex.compile(r"\p{L}")


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of hashed byte trigrams per lower-cased text; trigrams with two non-letters are left out."""
    joined = np.frombuffer(b"  ".join(texts) + b"   ", np.uint8)
    letter = _LETTER[joined]
    data = np.where(letter, joined, 0x20).astype(np.uint32)
    code = ((data[:-2] << 16) | (data[1:-1] << 8) | data[2:]) * np.uint32(2654435761)
    bucket = (code >> np.uint32(20)).astype(np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    sizes[-1] -= 1
    bucket += np.repeat(np.arange(len(texts)) * BUCKETS, sizes)
    filled = letter[:-2].astype(np.int8) + letter[1:-1] + letter[2:]
    counts = np.bincount(bucket[filled >= 2], minlength=len(texts) * BUCKETS)
    return counts.reshape(len(texts), BUCKETS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids with their language, the weight of each trigram, and the lowest accepted cosine by size."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    sizes: np.ndarray  # different trigrams of each labelled text, in order
    accept: np.ndarray  # one for every PEERS neighbours among them

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts.astype(np.float32)) * self.weights)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language number and cosine of the nearest centroid of each row."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return self.owner[best], cosines[np.arange(len(best)), best]

    def far(self, counts: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Whether each row is farther from its centroid than labelled texts of its size are."""
        rank = np.searchsorted(self.sizes, (counts > 0).sum(axis=1))
        return cosine < self.accept[np.clip(rank - PEERS // 2, 0, len(self.accept) - 1)]


def fit_languages(counts: np.ndarray, labels: list[str], centroids: int = CENTROIDS) -> LanguageModel:
    """Spherical k-means within each language, from a fixed start."""
    languages = sorted(set(labels))
    seen = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(counts)) / (1 + seen)).astype(np.float32) + 0.1
    model = LanguageModel(languages, weights, np.zeros((1, BUCKETS), np.float32), np.zeros(1, int),
                          np.zeros(0, int), np.zeros(1))
    vectors = model.vectors(counts)
    found, owner = [], []
    for number, language in enumerate(languages):
        own = vectors[[i for i, x in enumerate(labels) if x == language]]
        means = own[np.linspace(0, len(own) - 1, min(centroids, len(own))).astype(int)]
        for _ in range(12):
            nearest = (own @ means.T).argmax(axis=1)
            means = _unit(np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else means[k]
                                    for k in range(len(means))]))
        found.append(means)
        owner += [number] * len(means)
    if languages:
        model.centroids, model.owner = np.concatenate(found), np.array(owner)
        sizes = (counts > 0).sum(axis=1)
        order = np.argsort(sizes, kind="stable")
        peers = np.lib.stride_tricks.sliding_window_view(model.nearest(counts)[1][order], min(PEERS, len(order)))
        model.sizes, model.accept = sizes[order], REJECT_BELOW * np.quantile(peers, REJECT_QUANTILE, axis=1)
    return model


def train_languages(df: DataFrame, id_column: str, text_column: str, label_column: str,
                    per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on about ``per_language`` texts of each label, chosen by a hash of their id."""
    labels = df.select(id_column, F.col(label_column).cast("string").alias("_language"))
    chosen = sample_by_label(labels, id_column, "_language", per_language)
    texts = (df.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
             .join(F.broadcast(chosen), "_id").select("_text", "_label"))

    def count(batches):
        for batch, data in text_chunks(batches, "_text", lower=True):
            counts = trigram_counts(data)
            labels = batch.column(batch.schema.get_field_index("_label"))
            rows = [row.astype("<u4").tobytes() for row in counts]
            yield pa.RecordBatch.from_arrays([labels, pa.array(rows, pa.binary())], ["label", "counts"])

    rows = texts.mapInArrow(count, "label string, counts binary").collect()
    rows = sorted((r["label"], bytes(r["counts"])) for r in rows)
    counts = np.array([np.frombuffer(c, "<u4") for _, c in rows]).reshape(len(rows), BUCKETS)
    kept = counts.any(axis=1)
    return fit_languages(counts[kept], [x for (x, _), k in zip(rows, kept) if k])


def identify_languages(df: DataFrame, id_columns: list[str], text_column: str,
                       model: LanguageModel) -> DataFrame:
    """``id_columns`` with ``lang_pred``, ``score`` (the cosine) and ``rejected`` for every row.

    A text that is null or has no letter is ``und`` with score 0 and is rejected; so is every text of a
    model that was fitted on nothing. Very long texts are counted whole.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    keys = df.select(*id_columns)
    rows, name = once_with_text(df, id_columns, text_column)

    def predict(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch, data in text_chunks(batches, name, lower=True):
            counts = trigram_counts(data)
            language, cosine = model.nearest(counts)
            letters = np.array([bool(_ANY_LETTER.search(t.decode())) for t in data]) & bool(model.languages)
            language = np.where(letters, language, len(names) - 1)
            cosine = np.where(letters, np.clip(cosine, 0, 1), 0).astype(float)
            rejected = ~letters | model.far(counts, cosine)
            columns = [batch.column(i) for i in range(len(id_columns))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[language], pa.string()), pa.array(cosine), pa.array(rejected)],
                [*id_columns, "lang_pred", "score", "rejected"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema)
    return rows.mapInArrow(
        predict, f"{types}, lang_pred string, score double, rejected boolean")


def held_out(folds: int, fold: int) -> Column:
    """Rows kept away from training: those whose id's checksum leaves remainder ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document from a model that never saw the held-out quarter."""
    stored = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_languages(stored.where(~held_out(4, 2)), "doc_id", "text", "lang")
    found = identify_languages(stored, ["doc_id"], "text", model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected")
