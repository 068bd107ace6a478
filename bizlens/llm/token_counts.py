"""Counting the tokens of byte-level byte-pair encoding with a finite-state transducer.

The encoding of a pre-token ends in exactly one token that can stand after the encoding of
what comes before it. So the number of tokens up to a byte follows from the numbers up to
a few earlier bytes, and only those from which a token may still grow matter. They are the
state. Each transition reads a byte and carries the number of tokens that it adds (it may
be negative: a longer token can replace several). Transitions are compiled when a text
first needs them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.arrow import slices, texts
from bizlens.llm.pretokens import distinct, pretokens
from bizlens.llm.vocabulary import Remembered, ship

TRANSITIONS = 400_000  # compiled ones that a worker keeps; beyond it they are compiled anew
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(other)}


class TokenCounter:
    """The transducer for a list of merges, each a pair of byte strings, in the order in which they apply."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.order = {pair: i for i, pair in enumerate(merges)}
        self.right = {bytes([b]): [(bytes([b]), NEVER)] for b in range(256)}
        self.left = dict(self.right)
        for i, (a, b) in enumerate(merges):
            self.left.setdefault(a + b, [*self.left[a][:-1], (a, i), (a + b, NEVER)])
            self.right.setdefault(a + b, [*self.right[b][:-1], (b, i), (a + b, NEVER)])
        self.begun = {token[:n] for token in self.right for n in range(1, len(token))}
        self.reset()

    def reset(self) -> None:
        start = ((b"", b"", 0),)
        self.states, self.ids = [start], {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def stand_apart(self, a: bytes, b: bytes) -> bool:
        """Whether tokens a and b stay two tokens when they are neighbours.

        Both grow out of single bytes. While the parts that meet at the seam are there, a
        merge of these two parts would join them if its turn came before their own merges.
        """
        if not a:
            return True
        ends, begins = iter(self.right[a]), iter(self.left[b])
        (x, x_until), (y, y_until) = next(ends), next(begins)
        while True:
            turn = self.order.get((x, y), NEVER)
            if turn < x_until and turn <= y_until:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                x, x_until = next(ends)
            else:
                y, y_until = next(begins)

    def compile(self, move: int) -> tuple[int, int]:
        """The transition from state ``move // 256`` on byte ``move % 256``: the next state and the tokens it adds."""
        letter = bytes([move % 256])
        grown = [(begun + letter, before, count) for begun, before, count in self.states[move // 256]]
        last, added = next((t, n + 1) for t, before, n in grown if t in self.right and self.stand_apart(before, t))
        state = (*((t, before, n - added) for t, before, n in grown if t in self.begun), (b"", last, 0))
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
        self.moves[move] = self.ids[state], added
        return self.moves[move]

    def count(self, text: bytes) -> int:
        """The number of tokens of one pre-token."""
        if len(self.moves) > TRANSITIONS:
            self.reset()
        state = total = 0
        known = self.moves.get
        for byte in text:
            move = state << 8 | byte
            state, added = known(move) or self.compile(move)
            total += added
        return total


@lru_cache(maxsize=1)
def _counts(vocabulary: bytes) -> tuple[Remembered, list[str]]:
    """Remembered token counts of pre-tokens, and the special strings, for a JSON file of the tokenizers library."""
    file = json.loads(vocabulary)
    letters = byte_letters()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
    counter = TokenCounter([tuple(bytes(map(letters.__getitem__, part)) for part in pair) for pair in pairs])
    return Remembered(lambda found: [counter.count(p.encode()) for p in found]), [t["content"] for t in file["added_tokens"]]


def count_tokens(vocabulary: bytes, texts: list[str]) -> np.ndarray:
    """The number of tokens of each text. A special string in a text is one token and parts what is around it."""
    memory, specials = _counts(vocabulary)
    parts, text, extra = [], [], np.zeros(len(texts), np.int64)
    for i, whole in enumerate(texts):
        found = [whole]
        for special in specials:
            found = [p for f in found for p in f.split(special)]
        parts += found
        text += [i] * len(found)
        extra[i] = len(found) - 1
    pieces, joined = pretokens(parts)
    each, place = distinct(pieces, joined)
    counts = np.array(memory.values(each), np.int64)
    return extra + np.bincount(text, pieces.per_text(counts[place]), len(texts)).astype(np.int64)


def with_token_counts(docs: DataFrame, vocabulary: str, limit: int = 512, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens); other columns stay.

    Columns of ``docs`` with these names are replaced. An empty or null text has no tokens.
    Repeated rows are counted alike; a table without rows gives none.
    """
    shared = ship(docs.sparkSession, vocabulary)
    rest = docs.drop("n_bytes", "n_tokens", "over_limit")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            counts = count_tokens(shared.value, texts(part, text))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts)], [*part.schema.names, "n_tokens"])

    counted = rest.mapInArrow(run, f"{schema}, n_tokens long")
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    return counted.select(*rest.columns, size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
