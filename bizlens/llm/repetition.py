"""Quality rules for texts: size, and repetition found with a suffix array over words.

The suffixes of a text are sorted by the words that they begin with. Neighbours in that
order share the longest beginnings, so the longest repeated run of words that starts at a
word is the longer of its two common prefixes. Runs that are not part of a longer one are
the maximal repeats; together their spans say how much of a text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.arrow import rows, slices, texts
from bizlens.llm.stored import free_name
from bizlens.llm.words import SPACES, Pieces, mix, powers_up_to, scan

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50  # shorter texts are rejected
MAX_WINDOW_PERCENT = 50  # most words, of 100, that may stand in repeated windows of three
MIN_REPEAT = 10  # words in a repeat that counts for the two limits below
MAX_COVERED = 0.1  # largest part of a text's words inside such repeats, all occurrences counted
MAX_REPEAT = 150  # most words in the longest repeat

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_covered_words long, longest_repeat long"


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``words``; return the order and the length that each shares with the one before it.

    Ranks double their depth in each step, and only suffixes that still tie are sorted again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.r_[True, words[order[1:]] != words[order[:-1]]][:n]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    common = np.where(new, 0, -1)
    depth = 1
    tied = np.flatnonzero(~new | np.r_[~new[1:], False])
    while len(tied):
        at = order[tied]
        group, then = rank[at], rank[np.minimum(at + depth, n)]
        by = np.lexsort((then, group))
        at, group, then = at[by], group[by], then[by]
        order[tied] = at
        head = np.r_[True, group[1:] != group[:-1]]
        split = ~head & np.r_[False, then[1:] != then[:-1]]
        common[tied[split]] = depth
        rank[at] = np.maximum.accumulate(np.where(head | split, tied, 0))
        whole = ~(head | split)
        tied = tied[whole | np.r_[whole[1:], False]]
        depth *= 2
    return order, _exact_common(words, order, common)


def _exact_common(words: np.ndarray, order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Sharpen common lengths known up to a factor of two, by comparing hashes of halves."""
    power = powers_up_to(len(words) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(words * power[: len(words)])]
    step = int(common.max(initial=0)) // 2
    low = common.copy()
    while step:
        at = np.flatnonzero(common >= 2 * step)
        a, b = order[at - 1] + low[at], order[at] + low[at]
        fits = np.maximum(a, b) + step <= len(words)
        at, a, b = at[fits], a[fits], b[fits]
        left, right = np.minimum(a, b), np.maximum(a, b)
        same = (sums[left + step] - sums[left]) * power[right - left] == sums[right + step] - sums[right]
        low[at[same]] += step
        step //= 2
    return low


def repeats(words: Pieces) -> np.ndarray:
    """For each word, how many words from it on occur elsewhere in the same text (0: not even itself)."""
    own = mix(words.hash + words.text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if not len(own):
        return np.zeros(0, np.int64)
    order, common = suffix_order(own)
    out = np.empty(len(own), np.int64)
    out[order] = np.maximum(common, np.r_[common[1:], 0])
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Mark the words, of n, inside the union of spans."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return np.cumsum(depth[:n]) > 0


def measure(texts: list[bytes], min_repeat: int = MIN_REPEAT) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for a list of UTF-8 texts."""
    words = scan(texts)
    n = len(words.start)
    length = repeats(words)
    window = np.flatnonzero(length >= 3)
    windows = covered(window, np.full(len(window), 3), n)
    reach = np.arange(n) + length
    maximal = (length >= min_repeat) & (reach > np.r_[0, reach[:-1]][:n])
    spans = np.flatnonzero(maximal)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.text, length)
    lead = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
    lines = [[x for x in t.split(b"\n") if x.strip(SPACES)] for t in texts]
    return {
        "n_words": words.per_text(),
        "word_chars": words.per_text(lead[words.end] - lead[words.start]),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": words.per_text(windows),
        "n_covered_words": words.per_text(covered(spans, length[spans], n)),
        "longest_repeat": longest,
    }


def quality(
    docs: DataFrame, text: str = "text", min_repeat: int = MIN_REPEAT,
    max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT,
) -> DataFrame:
    """Add the measures of each text, ``base_failed`` and ``kept``; all columns of ``docs`` stay.

    A column of ``docs`` that has the name of an added one is replaced. A null text counts
    as empty: it has no words and is not kept. Repeated rows are each judged alike, and a
    table without rows gives none.
    """
    added = [f.split()[0] for f in MEASURES.split(", ")]
    rest = docs.drop(*[c for c in docs.columns if c in {*added, "base_failed", "kept"}])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = measure([t.encode() for t in texts(part, text)], min_repeat)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *[pa.array(found[c], pa.int64()) for c in added]], [*part.schema.names, *added]
            )

    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * n)
    fine = (F.col("n_covered_words") <= max_covered * n) & (F.col("longest_repeat") <= max_repeat)
    return (
        rest.mapInArrow(run, f"{schema}, {MEASURES}")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & fine)
    )


def drop_poor(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows that :func:`quality` keeps, with all their columns as they were."""
    apart = {c: free_name(docs, f"_{c}") for c in docs.columns if c in {*(f.split()[0] for f in MEASURES.split(", ")), "base_failed", "kept"}}
    judged = quality(docs.withColumnsRenamed(apart), apart.get(text, text))
    return judged.where("kept").select(*[F.col(apart.get(c, c)).alias(c) for c in docs.columns])
