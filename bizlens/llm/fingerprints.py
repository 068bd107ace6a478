"""Fingerprints of texts from closed syncmers, all in Spark's own functions.

A run of five words is an anchor if the smallest of its word hashes belongs to its first or last word.
Whether a run is chosen depends on its own words alone, not on what stands around it. So two texts
that share a passage share its anchors, in the same order, wherever the passage stands, and no
stretch of nine words is without one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5  # of an anchor
# A character of a script that is written without spaces, or up to 24 letters and digits of any other.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}\p{N}]{1,24}"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once for each row however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _closed(hashes: Column) -> Column:
    """The anchors among word hashes in order, each once."""

    def chosen(i: Column) -> Column:
        run = [F.get(hashes, i + k) for k in range(WORDS)]
        return F.when(F.least(run[0], run[-1]) <= F.least(*run[1:-1]), F.xxhash64(*run))

    runs = F.when(F.size(hashes) >= WORDS, F.sequence(F.lit(0), F.size(hashes) - WORDS))
    return F.array_distinct(F.filter(F.transform(F.coalesce(runs, F.array().cast("array<int>")), chosen), lambda a: a.isNotNull()))


def anchors(text: Column) -> Column:
    """Hashes (32 bits) of the anchors of ``text`` in the order of the text.

    Case and marks don't matter. A text too short to have an anchor has one hash, of all its words,
    or of the text itself if it has no word. A null or empty text has none.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    found = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(
        _closed(h), lambda a: F.when(F.size(a) > 0, a).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array(F.xxhash64(text)))
    ))
    found = F.transform(found, lambda a: F.shiftright(a, 32).cast("int"))
    return F.when(F.length(text) > 0, found).otherwise(F.array().cast("array<int>"))


def fingerprint(found: Column) -> Column:
    """Anchors as a string of eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.hex(a.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of the anchors of two texts that both have, from 0 to 1; 1 if neither has any."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / F.greatest(both, F.lit(1)))
