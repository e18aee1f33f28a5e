"""Toxicity scores from a small recurrent network, trained in numpy and applied to whole texts.

A text is read through overlapping windows of words. Each word enters the network as the sum of a
word embedding and of embeddings of its character n-grams, so misspelt and inflected insults are
seen. A gated recurrent unit reads every window in both directions, attention pools its states, and
a logistic layer gives the window's score. A second logistic layer turns a text's window scores into
one score of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.llm.languages import held_out
from seaframe.llm.tasks import once_with_text, sample_by_label, text_chunks
from seaframe.llm.words import NOT_ALNUM, split_words

LENGTH, STRIDE = 32, 16
HIDDEN, EMBEDDED, ATTENTION = 8, 8, 8
BUCKETS = 1 << 13
#: Labelled texts of each class that the network is trained on, and the windows read from each.
TEXTS_PER_CLASS = 1500
WINDOWS_PER_TEXT = 12
#: Score from which a text counts as toxic.
TOXIC_FROM = 0.7

RIDGE = 0.02
#: Steps that training takes even on few texts.
LEAST_STEPS = 300
_BLOCK = 4096  # windows scored at once


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Tokens:
    """Inputs of consecutive words: word bucket, n-gram buckets and the word each n-gram belongs to."""

    word: np.ndarray
    gram: np.ndarray
    gram_word: np.ndarray
    bounds: np.ndarray


def read_tokens(texts: list[bytes]) -> Tokens:
    """Words of letters and digits, and their 5-byte n-grams, which may touch a word's borders."""
    words = split_words(texts, NOT_ALNUM)
    inside = ~NOT_ALNUM[words.data]
    data = np.where(inside, words.data, 0x20).astype(np.uint64)
    if len(data) < 5 or not len(words.start):
        none = np.empty(0, np.int64)
        return Tokens((words.hashes % np.uint64(BUCKETS)).astype(np.int64), none, none, words.bounds)
    whole = np.flatnonzero(inside[1:-3] & inside[2:-2] & inside[3:-1])
    code = sum(data[whole + k] << np.uint64(8 * k) for k in range(5)) * np.uint64(0x9E3779B97F4A7C15)
    return Tokens((words.hashes % np.uint64(BUCKETS)).astype(np.int64),
                  (code >> np.uint64(64 - 13)).astype(np.int64),
                  np.searchsorted(words.start, whole + 1, side="right") - 1, words.bounds)


def window_places(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, one row each, with -1 past the text's end; and each window's text."""
    counts = np.diff(bounds)
    windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - LENGTH) // STRIDE)), 0)
    doc = np.repeat(np.arange(len(counts)), windows)
    within = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = (bounds[:-1][doc] + within * STRIDE)[:, None] + np.arange(LENGTH)
    return np.where(place < bounds[1:][doc][:, None], place, -1), doc


class ToxicityNetwork:
    """The window network: forward pass, gradients and training."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)

        def start(*shape, scale):
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {
            "word": start(BUCKETS, EMBEDDED, scale=0.1), "gram": start(BUCKETS, EMBEDDED, scale=0.1),
            "attend": start(2 * HIDDEN, ATTENTION, scale=0.3), "focus": start(ATTENTION, scale=0.3),
            "out": start(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32),
        }
        for side in ("ahead", "back"):
            self.weights |= {f"{side}_in": start(EMBEDDED, 3 * HIDDEN, scale=0.3),
                             f"{side}_state": start(HIDDEN, 3 * HIDDEN, scale=0.3),
                             f"{side}_bias": np.zeros(3 * HIDDEN, np.float32)}

    def inputs(self, tokens: Tokens) -> np.ndarray:
        """A vector per word, and a last row for the places past a text's end."""
        x = np.zeros((len(tokens.word) + 1, EMBEDDED), np.float32)
        x[:-1] = self.weights["word"][tokens.word]
        if len(tokens.gram):
            firsts = np.flatnonzero(np.diff(tokens.gram_word, prepend=-1))
            x[tokens.gram_word[firsts]] += np.add.reduceat(self.weights["gram"][tokens.gram], firsts)
        return x

    def _gates(self, x: np.ndarray, side: str) -> np.ndarray:
        gates = x @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        gates[-1], gates[-1, :HIDDEN] = 0, 30  # past the end the state is kept as it is
        return gates

    def _read(self, gates: np.ndarray, place: np.ndarray, side: str, keep: list | None):
        """States after each place, from the first place to the last, or back from the last."""
        recurrent = self.weights[f"{side}_state"]
        state = np.zeros((len(place), HIDDEN), np.float32)
        states = np.empty((LENGTH, len(place), HIDDEN), np.float32)
        for t in range(LENGTH) if side == "ahead" else range(LENGTH - 1, -1, -1):
            given, own = gates[place[:, t]], state @ recurrent
            zr = _sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + r * own[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, state, z, r, new, own[:, 2 * HIDDEN:]))
            state = new + z * (state - new)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, place: np.ndarray):
        w = self.weights
        seen = np.tanh(states @ w["attend"])
        focus = np.where(place.T >= 0, seen @ w["focus"], -1e9)
        share = np.exp(focus - focus.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return seen, share, pooled, pooled @ w["out"] + w["bias"]

    def score(self, tokens: Tokens, place: np.ndarray) -> np.ndarray:
        """The score of every window, from 0 to 1."""
        x = self.inputs(tokens)
        gates = {side: self._gates(x, side) for side in ("ahead", "back")}
        out = np.empty(len(place), np.float32)
        for i in range(0, len(place), _BLOCK):
            part = place[i:i + _BLOCK]
            states = np.concatenate([self._read(gates[s], part, s, None) for s in gates], axis=2)
            out[i:i + _BLOCK] = _sigmoid(self._pool(states, part)[3])
        return out

    def gradients(self, tokens: Tokens, place: np.ndarray, labels: np.ndarray):
        """Mean cross-entropy of the windows and its gradient for every weight."""
        w, grad, kept = self.weights, {}, {"ahead": [], "back": []}
        x = self.inputs(tokens)
        states = np.concatenate([self._read(self._gates(x, s), place, s, kept[s]) for s in kept], axis=2)
        seen, share, pooled, logit = self._pool(states, place)
        loss = np.mean(np.logaddexp(0, logit) - labels * logit)
        d_logit = (_sigmoid(logit) - labels).astype(np.float32) / len(labels)
        grad["out"], grad["bias"] = d_logit @ pooled, d_logit.sum(keepdims=True)
        d_pooled = d_logit[:, None] * w["out"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_focus = share * (d_share - (share * d_share).sum(axis=0))
        grad["focus"] = np.einsum("tb,tba->a", d_focus, seen)
        d_seen = d_focus[:, :, None] * w["focus"] * (1 - seen ** 2)
        grad["attend"] = np.einsum("tbh,tba->ha", states, d_seen, optimize=True)
        d_states = share[:, :, None] * d_pooled + d_seen @ w["attend"].T
        d_x = np.zeros_like(x)
        for side, columns in (("ahead", slice(HIDDEN)), ("back", slice(HIDDEN, None))):
            recurrent = w[f"{side}_state"]
            d_recurrent, d_gates = np.zeros_like(recurrent), np.zeros((len(x), 3 * HIDDEN), np.float32)
            d_state = np.zeros((len(place), HIDDEN), np.float32)
            for t, before, z, r, new, own in reversed(kept[side]):
                d_state = d_state + d_states[t][:, columns]
                d_new = d_state * (1 - z) * (1 - new ** 2)
                d_z = d_state * (before - new) * z * (1 - z)
                d_r = d_new * own * r * (1 - r)
                d_own = np.concatenate([d_z, d_r, d_new * r], axis=1)
                d_recurrent += before.T @ d_own
                d_state = d_state * z + d_own @ recurrent.T
                d_gates[place[:, t]] += np.concatenate([d_z, d_r, d_new], axis=1)
            d_gates[-1] = 0
            grad[f"{side}_state"], grad[f"{side}_bias"] = d_recurrent, d_gates.sum(axis=0)
            grad[f"{side}_in"] = x.T @ d_gates
            d_x += d_gates @ w[f"{side}_in"].T
        for name, bucket, rows in (("word", tokens.word, d_x[:-1]), ("gram", tokens.gram, d_x[tokens.gram_word])):
            grad[name] = np.stack([np.bincount(bucket, rows[:, k], BUCKETS) for k in range(EMBEDDED)],
                                  axis=1).astype(np.float32)
        return loss, grad

    def train(self, texts: list[bytes], labels: np.ndarray, epochs: int = 4, batch: int = 256,
              rate: float = 0.02, decay: float = 4.0, seed: int = 0) -> None:
        """Adam with weight decay over windows given as texts of at most one window's words each.

        The decay holds back embeddings of rare words, which would else learn single texts by heart.
        """
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(texts))
        batches = []
        for i in range(0, len(order), batch):
            tokens = read_tokens([texts[k] for k in order[i:i + batch]])
            place, owner = window_places(tokens.bounds)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(first):
                batches.append((tokens, place[first], labels[order[i:i + batch]][owner[first]]))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(max(epochs, -(-LEAST_STEPS // max(1, len(batches))))):
            for b in draw.permutation(len(batches)):
                step += 1
                for k, g in self.gradients(*batches[b])[1].items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] *= 1 - rate * decay
                    self.weights[k] -= (rate * mean[k] / (1 - 0.9 ** step)
                                        / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6))


@dataclass
class ToxicityModel:
    """The window network and the logistic layer over what a text's windows say."""

    network: ToxicityNetwork
    layer: np.ndarray

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Mean and highest window score, the mean of scores over one half, and 1; all 0 without words."""
        tokens = read_tokens(texts)
        place, doc = window_places(tokens.bounds)
        out = np.zeros((len(texts), 4))
        out[:, 3] = 1
        if len(doc):
            scores = self.network.score(tokens, place).astype(float)
            count = np.maximum(1, np.bincount(doc, minlength=len(texts)))
            out[:, 0] = np.bincount(doc, scores, len(texts)) / count
            np.maximum.at(out[:, 1], doc, scores)
            out[:, 2] = np.bincount(doc, scores > 0.5, len(texts)) / count
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(self.features(texts) @ self.layer)


def fit_toxicity(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train on whole texts: the network on windows spread over each text, the layer on all windows.

    The layer learns from every third text, which the network has not seen, as scores of texts it knows
    are too sure.
    """
    model = ToxicityModel(ToxicityNetwork(seed), np.array([0.0, 0.0, 0.0, -4.0]))
    if not len(texts) or labels.min() == labels.max():
        return model
    windows, marks = [], []
    apart = np.arange(len(texts)) % 3 == 0
    for text, label in [(t, y) for t, y, a in zip(texts, labels, apart) if not a]:
        words = text.split()
        starts = np.arange(0, max(1, len(words) - STRIDE), STRIDE)
        for start in starts[np.linspace(0, len(starts) - 1, min(WINDOWS_PER_TEXT, len(starts))).astype(int)]:
            windows.append(b" ".join(words[start:start + LENGTH]))
            marks.append(label)
    model.network.train(windows, np.array(marks, np.float32), seed=seed)
    rest, y, layer = [t for t, a in zip(texts, apart) if a], labels[apart].astype(float), np.zeros(4)
    x = np.concatenate([model.features(rest[i:i + 200]) for i in range(0, len(rest), 200)])
    for _ in range(30):  # Newton steps, with a small penalty that keeps the weights finite
        p = _sigmoid(x @ layer)
        slope = x.T @ (y - p) - RIDGE * layer
        layer += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(4), slope)
    model.layer = layer
    return model


def train_toxicity(df: DataFrame, id_column: str, text_column: str, labels: DataFrame, label_column: str,
                   per_class: int = TEXTS_PER_CLASS, longest: int = 20_000) -> ToxicityModel:
    """Fit on about ``per_class`` texts of each label 0 and 1, chosen by a hash of their id.

    ``labels`` has ``id_column`` and ``label_column``. Texts of more than ``longest`` characters are not
    used for training, which bounds what the driver holds; scoring takes any length.
    """
    ids = df.where(F.length(text_column) <= longest).select(id_column)
    known = labels.select(id_column, F.col(label_column).cast("int").alias("_toxic")).where("_toxic in (0, 1)")
    chosen = sample_by_label(ids.join(known, id_column), id_column, "_toxic", per_class)
    # Only the chosen ids travel to the texts.
    rows = (df.select(F.col(id_column).alias("_id"), F.lower(text_column).alias("_text"))
            .where(F.length("_text") <= longest).join(F.broadcast(chosen), "_id").collect())
    rows = sorted((r["_id"], r["_text"], r["_label"]) for r in rows)
    return fit_toxicity([text.encode() for _, text, _ in rows], np.array([label for *_, label in rows]))


def score_toxicity(df: DataFrame, id_columns: list[str], text_column: str,
                   model: ToxicityModel) -> DataFrame:
    """``id_columns`` with ``score`` from 0 to 1 for every row; all windows of the whole text count.

    A null or empty text, or one without letters and digits, has the score of a text with no toxic
    window.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    keys = df.select(*id_columns)
    rows, name = once_with_text(df, id_columns, text_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, name, lower=True):
            scores = pa.array(shared.value.score(texts), pa.float64())
            columns = [batch.column(i) for i in range(len(id_columns))]
            yield pa.RecordBatch.from_arrays([*columns, scores], [*id_columns, "score"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema)
    return rows.mapInArrow(predict, f"{types}, score double")


def train_on_labels(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit on the labelled documents of a folder, without the third that is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return train_toxicity(documents.where(~held_out(3, 1)), "doc_id", "text", labels, "toxic")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a third of the labelled ones is held out of the training."""
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"], "text",
                            train_on_labels(spark, sf_dir))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
