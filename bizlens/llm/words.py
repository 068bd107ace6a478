"""Words of many texts at once, found and hashed with numpy instead of a Python loop.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Its 64-bit hash depends on its bytes alone, so equal words have equal
hashes in every text, task and run.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _table(of: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(of.encode())] = True
    return out


_LETTERS, _MARKS = _table(string.ascii_letters), _table(string.punctuation)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[list(SPACES)] = 0
    return values


_powers: dict[bool, np.ndarray] = {}


def powers_up_to(n: int, inverse: bool = False) -> np.ndarray:
    """At least n powers of the hash base, or of its inverse, modulo 2**64. The longest table asked for is kept."""
    if len(_powers.get(inverse, ())) < n:
        table = np.full(1 << max(16, (n - 1).bit_length()), np.uint64(pow(_BASE, -1, 1 << 64) if inverse else _BASE))
        table[0] = 1
        _powers[inverse] = np.multiply.accumulate(table, out=table)
    return _powers[inverse]


@dataclass
class Pieces:
    """Pieces of a list of texts, in order: ``text[i]`` is the text that piece i stands in.

    ``start`` and ``end`` are places in ``data``, the texts with one separator after each.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    n_texts: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Number of pieces, or sum of ``weights`` over the pieces, of each text."""
        return np.bincount(self.text, weights, self.n_texts).astype(np.int64)


def hashes(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash the runs of ``values`` (64-bit, 0 for what doesn't count) that begin at ``start``, each up to the next."""
    if not len(start):
        return np.zeros(0, np.uint64)
    weighed = values * powers_up_to(len(values))[: len(values)]
    return mix(np.add.reduceat(weighed, start) * powers_up_to(len(values), inverse=True)[start])


def scan(texts: list[bytes], cut_marks: bool = False) -> Pieces:
    """Find and hash the words of ``texts``.

    With ``cut_marks`` a word also ends where an ASCII mark follows an ASCII letter.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    values = _byte_values()[data]
    inside = values != 0
    begins, ends = inside.copy(), inside.copy()
    if cut_marks:
        apart = _LETTERS[data[:-1]] & _MARKS[data[1:]]
        begins[1:] &= ~inside[:-1] | apart
        ends[:-1] &= ~inside[1:] | apart
    else:
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(np.cumsum(sizes + 1), start, side="right")
    return Pieces(data, start, end, text, hashes(values, start), len(texts))
