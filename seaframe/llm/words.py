"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

The hash of a word is a polynomial of its bytes modulo 2**64, summed for all words of a chunk by
one ``add.reduceat`` and then mixed. It depends on the bytes alone, so it is the same in every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that cannot be part of a word of letters and digits; other alphabets lie above 0x7F.
NOT_ALNUM = ~np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Words:
    """The words of a chunk of texts in order: hash, text number, and byte span in ``data``."""

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]
    data: np.ndarray


def split_words(texts: list[bytes], separator: np.ndarray = SPACE, lower: bool = True) -> Words:
    """Words of every text, with A-Z lower-cased unless ``lower`` is off."""
    joined = b" ".join(texts) + b" "
    if lower:
        joined = joined.lower()
    data = np.frombuffer(joined, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    firsts = np.concatenate([[0], np.cumsum(lengths + 1)])
    inside = np.empty(len(data) + 1, bool)
    inside[0], inside[1:] = False, ~separator[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    bounds = np.searchsorted(start, firsts)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    if not len(start):
        return Words(np.empty(0, np.uint64), doc, start, end, bounds, data)
    up, down = _powers(1 << max(19, int(len(data)).bit_length()))
    letters = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
    letters[separator] = 0
    hashes = np.add.reduceat(letters[data] * up[: len(data)], start) * down[start]
    return Words(mix(hashes), doc, start, end, bounds, data)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles in order, and each text's bounds among them.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(counts)), n)
    at = bounds[:-1][doc] + np.arange(len(doc)) - out_bounds[:-1][doc]
    width = np.minimum(counts, size)[doc]
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = h[np.minimum(at + k, len(h) - 1)] if len(h) else total
        total = np.where(k < width, mix((total + here) * _ODD + np.uint64(k + 1)), total)
    return total, out_bounds
