"""Runs of periodically repeated words in texts, and texts without the repeats.

A suffix automaton knows every stretch of words that occurs in a text, and its suffix links form a tree. As
each word is appended, the stretches that end with it are the path from the new state to the tree's root.
Link-cut access gives that path the word's number as its colour: where the stretches ended last. The segments
that the path consists of before show where they ended before. Two ends that are ``d`` words apart, on a
segment that holds the stretch of ``d`` words, are a square: the same ``d`` words twice in a row. Squares of one
period that end at neighbouring words belong to one run.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaframe.llm.tasks import text_chunks
from seaframe.llm.words import mix, shingles, split_words

#: A run has at least so many words, and its period fits into it at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Every run repeats some stretch of so many words, as it is that much longer than its period.
GRAM = LEAST_WORDS - 1

RUN = "struct<start: bigint, length: bigint, period: bigint>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _automaton(word: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every state, and the state of each prefix."""
    length, link, steps, prefixes = [0], [-1], [{}], []
    last = 0
    for w in word:
        new, at = len(length), last
        length.append(length[last] + 1)
        link.append(0)
        steps.append({})
        while at >= 0 and w not in steps[at]:
            steps[at][w] = new
            at = link[at]
        if at >= 0:
            found = steps[at][w]
            if length[found] > length[at] + 1:
                # Only the shorter stretches of this state also end here; they get a state of their own.
                shorter = len(length)
                length.append(length[at] + 1)
                link.append(link[found])
                steps.append(dict(steps[found]))
                while at >= 0 and steps[at].get(w) == found:
                    steps[at][w] = shorter
                    at = link[at]
                link[found] = found = shorter
            link[new] = found
        prefixes.append(new)
        last = new
    return length, link, prefixes


class _LastEnds:
    """The link tree as coloured paths, each a splay tree ordered by depth, joined by their ``up`` links."""

    def __init__(self, link: list[int]):
        self.up = link.copy()
        self.left, self.right = [-1] * len(link), [-1] * len(link)
        self.colour = [-1] * len(link)  # of a whole path, kept at the root of its splay tree

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while True:
            p = up[x]
            if p < 0 or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            self.colour[x] = self.colour[g if inner else p]
            if inner:
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            left[p] = moved = right[x]
            right[x] = p
        else:
            right[p] = moved = left[x]
            left[x] = p
        if moved >= 0:
            up[moved] = p
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        up[p], up[x] = x, g

    def access(self, x: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from ``x`` to the root one colour; its old segments as (deepest state, colour)."""
        segments, below = [], -1
        while x >= 0:
            self._splay(x)
            segments.append((x, self.colour[x]))
            cut = self.right[x]
            if cut >= 0:
                self.colour[cut] = self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self.colour[below] = colour
        return segments


def word_runs(word: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of word numbers, by start and period."""
    length, link, prefixes = _automaton(word)
    ends = _LastEnds(link)
    squares: dict[int, list[int]] = {}  # period: first and last end of the newest row of squares
    runs = []

    def close(period, first, last):
        total = last - first + 2 * period
        if total >= max(LEAST_WORDS, LEAST_TIMES * period):
            runs.append((first - 2 * period + 1, total, period))

    for i, state in enumerate(prefixes):
        segments = ends.access(state, i)
        longer = 0  # from the root down, the longest stretch of the segments before
        for x, before in reversed(segments):
            if before >= 0 and longer < i - before <= length[x]:
                row = squares.get(i - before)
                if row and row[1] == i - 1:
                    row[1] = i
                else:
                    if row:
                        close(i - before, *row)
                    squares[i - before] = [i, i]
            longer = length[x]
    for period, row in squares.items():
        close(period, *row)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _stretches(words) -> list[tuple[int, int, int]]:
    """(text, first word, end) of the stretches that can hold a run; all other words are in none.

    Each stretch of ``GRAM`` words inside a run occurs again one period away, in the same run. So a run lies
    where such repeats follow each other without a gap, at most a quarter of that stretch apart.
    """
    grams, bounds = shingles(words, GRAM)
    if not len(grams):
        return []
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = mix(grams + mix(doc.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    never = len(grams) * LEAST_TIMES
    apart = np.where(keys[order[1:]] == keys[order[:-1]], np.diff(order), never)
    nearest = np.full(len(grams), never)
    nearest[order[1:]] = apart
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], apart)
    inside = nearest < never
    while True:
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | (doc[1:] != doc[:-1])
        first = np.flatnonzero(starts)
        if not len(first):
            return []
        size = np.add.reduceat(inside, first, dtype=np.int64)
        fits = inside.copy()
        fits[inside] = LEAST_TIMES * nearest[inside] <= np.repeat(size, size) + GRAM - 1
        if (fits == inside).all():
            break
        inside = fits
    text = doc[first]
    at = words.bounds[text] + first - bounds[text]
    return list(zip(text.tolist(), at.tolist(), (at + size + GRAM - 1).tolist()))


def texts_runs(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """For each text its runs and its words without their repeats, joined by one space."""
    words = split_words(texts, lower=False)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    for text, first, end in _stretches(words):
        numbers = np.unique(words.hashes[first:end], return_inverse=True)[1]
        for start, length, period in word_runs(numbers.tolist()):
            runs[text].append((int(first - words.bounds[text]) + start, length, period))
            change[first + start + period] += 1
            change[first + start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    data, collapsed = words.data.tobytes(), []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        here = np.flatnonzero(kept[a:b]) + a
        collapsed.append(b" ".join([data[s:e] for s, e in zip(words.start[here].tolist(), words.end[here].tolist())]))
    return runs, collapsed


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def collapse_repeats(df: DataFrame, id_columns: list[str], text_column: str) -> DataFrame:
    """``id_columns`` with ``runs``, ``strongest`` and ``collapsed`` for every row.

    Words are separated by ASCII white space and compared with regard to case. A run is a stretch of at least
    6 words that repeats its smallest period at least 4 times and that no neighbouring word continues; ``runs``
    are ordered by start, then period. ``strongest`` repeats its period most often (ties: first start, then
    smallest period; null if there is none). ``collapsed`` keeps each word that no run repeats, so a run leaves
    its first period. Null and empty texts have no run and collapse to an empty text. Repeated rows each get
    their result. A text is never cut; memory grows with the longest stretch of repeats in one text.
    """
    names = [*id_columns, "runs", "strongest", "collapsed"]

    def find(batches):
        for batch, texts in text_chunks(batches, "_text"):
            runs, collapsed = texts_runs(texts)
            columns = [batch.column(i) for i in range(len(id_columns))]
            found = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
            top = [(run := _strongest(own)) and dict(zip(("start", "length", "period"), run)) for own in runs]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.list_(_RUN_TYPE)), pa.array(top, _RUN_TYPE),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names)

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.select(*id_columns).schema)
    return df.select(*id_columns, F.col(text_column).alias("_text")).mapInArrow(
        find, f"{types}runs array<{RUN}>, strongest {RUN}, collapsed string")


def run_report(texts: DataFrame) -> DataFrame:
    """Per document of ``texts`` (doc_id, text) the number of runs, the strongest one and checksums."""
    found = collapse_repeats(texts, ["doc_id"], "text")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    top = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"),
        top["length"].alias("length"), top["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
