"""Encoding whole texts through a vocabulary, with the work for repeated words done once.

Natural text repeats its words, so a text is cut where the tokenizer itself always cuts,
each distinct piece is encoded once per worker, and the ids of a text are the ids of its
pieces in a row. The ids are the same as those of the whole text encoded at once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache, partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from bizlens.llm.words import Pieces, scan

# Pieces that a worker remembers; beyond it the memory is emptied and filled anew.
REMEMBERED = 300_000
# Longer pieces are encoded but not remembered.
LONGEST_REMEMBERED = 64
TOGETHER = 256  # words that are encoded as one text
WORD_END = "</w>"  # what tokens at the end of a word are marked with


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of vocabulary file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship(spark: SparkSession, path: str) -> Broadcast:
    """Send the vocabulary file at ``path`` (a few MB) to the executors, which need no copy of the folder."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class Remembered:
    """Values of distinct pieces, each found once by ``find``, which maps a list of pieces to a list of values."""

    def __init__(self, find: Callable[[list], Iterable]):
        self.find = find
        self.known: dict = {}

    def values(self, pieces: list) -> list:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = pieces
        self.known.update(zip(new, self.find(new)))
        found = list(map(self.known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return found


def in_a_row(pieces: Pieces, place: np.ndarray, values: list[bytes]) -> list[np.ndarray]:
    """The ids of each text, where piece i has the ids ``values[place[i]]`` (little-endian unsigned 32-bit)."""
    ids = np.frombuffer(b"".join(values), "<u4")
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
    first = np.cumsum(sizes) - sizes
    n = sizes[place]
    until = np.cumsum(n)
    out = ids[np.repeat(first[place] - until + n, n) + np.arange(until[-1] if len(until) else 0)]
    return np.split(out, np.cumsum(pieces.per_text(n))[:-1])


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: bytes):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
    return Tokenizer.from_str(vocabulary.decode())


def vocabulary_size(vocabulary: bytes) -> int:
    """Number of ids in a JSON file of the tokenizers library, special ones included."""
    return _tokenizer(vocabulary).get_vocab_size(with_added_tokens=True)


def _encode(vocabulary: bytes, texts: list[bytes]) -> list[bytes]:
    found = _tokenizer(vocabulary).encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
    return [np.array(e.ids, "<u4").tobytes() for e in found]


@lru_cache(maxsize=2)
def _ends_word(vocabulary: bytes) -> np.ndarray:
    """For each id of a vocabulary with marked word ends, whether it ends a word."""
    ends = np.zeros(vocabulary_size(vocabulary), bool)
    for token, at in _tokenizer(vocabulary).get_vocab().items():
        ends[at] = token.endswith(WORD_END)
    return ends


def _encode_words(vocabulary: bytes, words: list[bytes]) -> list[bytes]:
    """The ids of each word. Words of letters alone are encoded many at a time, as one text that is cut at their ends."""
    letters = [i for i, w in enumerate(words) if w.decode().isalpha()]
    found: list[bytes | None] = [None] * len(words)
    groups = [letters[at : at + TOGETHER] for at in range(0, len(letters), TOGETHER)]
    for group, joined in zip(groups, _encode(vocabulary, [b" ".join(map(words.__getitem__, g)) for g in groups])):
        ends = 4 * (np.flatnonzero(_ends_word(vocabulary)[np.frombuffer(joined, "<u4")]) + 1)
        if len(ends) == len(group):  # else the tokenizer cuts within a word, and each is encoded by itself
            for i, start, end in zip(group, [0, *ends.tolist()], ends.tolist()):
                found[i] = joined[start:end]
    others = [i for i, ids in enumerate(found) if ids is None]
    for i, ids in zip(others, _encode(vocabulary, [words[i] for i in others])):
        found[i] = ids
    return found


@lru_cache(maxsize=2)
def _word_memory(vocabulary: bytes) -> Remembered:
    return Remembered(partial(_encode_words, vocabulary))


def word_ids(vocabulary: bytes, texts: list[str]) -> list[np.ndarray]:
    """The ids of each text by a vocabulary that lowers case and drops white space.

    ``vocabulary`` is a JSON file of the tokenizers library. No token of it reaches over
    white space, or from a letter to a mark after it. A text that may hold a special
    string is encoded as one piece, since special strings do keep their case.
    """
    plain = [t.encode() for t in texts]
    special = {i: t for i, t in enumerate(plain) if b"<|" in t}
    pieces = scan([b"" if i in special else t.lower() for i, t in enumerate(plain)], cut_marks=True)
    _, at, place = np.unique(pieces.hash, return_index=True, return_inverse=True)
    data = pieces.data.tobytes()
    distinct = [data[a:b] for a, b in zip(pieces.start[at].tolist(), pieces.end[at].tolist())]
    ids = in_a_row(pieces, place, _word_memory(vocabulary).values(distinct))
    for i, found in zip(special, _encode(vocabulary, list(special.values()))):
        ids[i] = np.frombuffer(found, "<u4")
    return ids
