"""Removing lines that are nearly the same as an earlier line, in the same text or another.

Two lines match if the Jaccard similarity of their sets of words is at least a threshold.
The words of a line are ordered by rarity. Lines that match share one of their rarest
words, so only lines that do are compared. A line of few words, in which a single word
makes too much of a difference, matches only lines with the same set. The places of that word, the sizes of the sets
and a parity map of each set (64 bits, or 128 for long lines) then bound the similarity from above and rule out
nearly all other pairs. What is left is verified on the texts. None of the filters loses
a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.arrow import slices, texts
from bizlens.llm.counts import SLOTS, hashed_counts, slot
from bizlens.llm.stored import free_name, stored
from bizlens.llm.words import mix, scan
from bizlens.session import run_dir

SIMILARITY = 0.8
WIDE_FROM = 64  # distinct words from which a line has a parity map of 128 bits: one of 64 would tell little


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(8)).astype(np.uint32).view(np.int32)


def word_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """How frequent words are, as a level from 0 (rare) for each hash slot.

    Words that share a slot count together. That can only make the order by rarity less
    apt; it stays one order for all lines.
    """
    counts = hashed_counts(docs, text, lambda found: scan(found).hash)
    return (4 * np.log2(counts + 1)).astype(np.uint8)


def _sets(texts: list[bytes], level: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct words of each line by rarity: hashes, their line, text and line number, and where a line begins."""
    words = scan(texts)
    breaks = np.cumsum(words.data == 10)
    line = breaks[words.start] if len(words.start) else words.start
    by = np.lexsort((words.hash, level[slot(words.hash)], line))
    found, line, text = words.hash[by], line[by], words.text[by]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (line[1:] != line[:-1])
    found, line, text = found[new], line[new], text[new]
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.r_[0, breaks[ends - 1]] if texts else np.zeros(1, np.int64)
    return found, begins, text[begins], line[begins] - first[text[begins]]


def describe_lines(texts: list[bytes], level: np.ndarray, similarity: float) -> dict[str, object]:
    """For each line that has a word: text, line number, a key of its set of words, size, parity map, rarest words.

    A word flips one bit of 128. ``parity`` is both halves of that map folded into one, and
    ``wide`` is the upper half, kept for long lines only.
    """
    found, begins, text, number = _sets(texts, level)
    if not len(begins):
        return {"text": text, "line": number, "words": [], "size": [], "parity": [], "wide": [], "rare": []}
    size = np.diff(np.r_[begins, len(found)])
    key = mix(np.add.reduceat(mix(found), begins)).view(np.int64)
    bit = np.uint64(1) << (found & np.uint64(63))
    parity = np.bitwise_xor.reduceat(bit, begins).view(np.int64)
    wide = np.bitwise_xor.reduceat(np.where(found & np.uint64(64), bit, np.uint64(0)), begins).view(np.int64)
    rare = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
    short = _short(found)
    rare[size < similarity * (size + 1) - 1e-9] = 0  # only an equal set can match
    return {
        "text": text, "line": number, "words": key, "size": size, "parity": parity,
        "wide": np.ma.array(wide, mask=size < WIDE_FROM),
        "rare": [short[b : b + n] for b, n in zip(begins.tolist(), rare.tolist())],
    }


def _rare_words(lines: DataFrame) -> DataFrame:
    """A row for each rare word of each line."""
    return lines.select("*", F.posexplode("rare").alias("place", "word")).drop("rare")


def _may_match(similarity: float) -> Column:
    """What every two lines that match fulfil, for one of the rare words that they share."""
    both = F.col("a.size") + F.col("b.size")
    needed = F.ceil(both * (similarity / (1 + similarity)) - 1e-9)
    shared = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    folded, upper = (F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}")) for c in ("parity", "wide"))
    different = F.coalesce(F.bit_count(upper) + F.bit_count(folded.bitwiseXOR(upper)), F.bit_count(folded))
    return (shared >= needed) & (different <= both - 2 * needed)


def _word_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``words`` and ``all``, short hashes of all words, for the ``wanted`` lines of ``docs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(SLOTS, np.uint8)
        for part in slices(batches, "text"):
            whole = [t.encode().split(b"\n") for t in texts(part, "text")]
            asked = part.column("lines").to_pylist()
            found, begins, _, _ = _sets([t[r["line"]] for t, at in zip(whole, asked) for r in at], nothing)
            keys = pa.array([r["words"] for at in asked for r in at], pa.int64())
            held = pa.ListArray.from_arrays(pa.array(np.r_[begins, len(found)], pa.int32()), pa.array(_short(found)))
            yield pa.RecordBatch.from_arrays([keys, held], ["words", "all"])

    by_text = wanted.groupBy("at.doc", "at.row").agg(F.collect_set(F.struct("at.line", "words")).alias("lines"))
    found = docs.join(by_text, (docs["row"] == by_text["row"]) & docs["doc"].eqNullSafe(by_text["doc"]))
    return found.select("text", "lines").mapInArrow(cut, "words long, all array<int>")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``words`` of the later lines of those ``pairs`` (``a`` earlier than ``b``) that do match."""
    a, b = (sets.select(F.col("words").alias(side), F.col("all").alias(f"all_{side}")) for side in "ab")
    shared, both = F.size(F.array_intersect("all_a", "all_b")), F.size("all_a") + F.size("all_b")
    alike = shared >= F.lit(similarity) * (both - shared) - 1e-9
    return pairs.distinct().join(a, "a").join(b, "b").where(alike).select(F.col("b").alias("words")).distinct()


def similar_lines(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines that match an earlier one: ``doc``, ``row``, ``line`` (from 0).

    ``doc`` is the key and ``row`` the xxhash64 of the text. Earlier means a smaller key
    (null first), then a smaller ``row``, then a smaller line. Rows that are equal in key
    and text are one text here: their lines are kept or removed alike. Null and empty
    texts have no lines. No pair of lines is ever written out: a line only needs to know
    whether an earlier match exists.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    level = spark.sparkContext.broadcast(word_frequencies(docs, "text"))
    names = ["doc", "row", "line", "words", "size", "parity", "wide", "rare"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = describe_lines([t.encode() for t in texts(part, "text")], level.value, similarity)
            at = pa.array(found["text"], pa.int64())
            columns = [part.column("doc").take(at), part.column("row").take(at), pa.array(found["line"], pa.int32())]
            columns += [pa.array(found[c], pa.int64()) for c in ("words", "size", "parity", "wide")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found["rare"], pa.list_(pa.int32()))], names)

    folder = run_dir(spark, "lines")
    described = docs.mapInArrow(describe, "doc long, row long, line int, words long, size long, parity long, wide long, rare array<int>")
    lines = stored(described, f"{folder}/lines")
    sets = lines.groupBy("words").agg(
        F.min(F.struct("doc", "row", "line")).alias("at"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("size", "parity", "wide", "rare")]
    )
    sets = stored(sets, f"{folder}/sets")

    # Of the rare words of each line, those that a possible match shares.
    rare = _rare_words(sets.select("words", "size", "parity", "wide", "rare"))
    same_word, may_match = F.col("a.word") == F.col("b.word"), _may_match(similarity)
    other = F.col("a.words") != F.col("b.words")
    met = rare.alias("a").join(rare.alias("b"), same_word & other & may_match, "left_semi")
    met = stored(met.join(sets.select("words", "at", "copies"), "words"), f"{folder}/met")
    full = stored(_word_sets(docs, met), f"{folder}/word-sets")

    # Most lines match the earliest or the most frequent line with the same rare word. Only the others are held
    # against all earlier lines, so that a large group of similar lines doesn't give a row for each pair.
    rare = met.repartition("word")  # dealt once for both the heads and the join
    whole = F.struct("at", "words", "size", "parity", "wide", "place")
    heads = rare.groupBy("word").agg(F.min(whole).alias("first"), F.max_by(whole, "copies").alias("common"))
    heads = heads.select("word", F.explode(F.array("first", "common")).alias("head")).select("word", "head.*")
    pair = F.col("a.words").alias("a"), F.col("b.words").alias("b")
    earlier = same_word & (F.col("a.at") < F.col("b.at")) & may_match
    matched = stored(_verified(heads.alias("a").join(rare.alias("b"), earlier).select(*pair), full, similarity), f"{folder}/matched")
    rest = rare.join(matched, "words", "left_anti")
    matched = matched.union(_verified(rare.alias("a").join(rest.alias("b"), earlier).select(*pair), full, similarity))
    # Only the first line of a set without an earlier match stays. Looked up by its place, as a set can have many copies.
    stays = sets.join(matched, "words", "left_anti").select("at.*").alias("b")
    same_line = F.col("a.doc").eqNullSafe(F.col("b.doc")) & (F.col("a.row") == F.col("b.row")) & (F.col("a.line") == F.col("b.line"))
    found = lines.select("doc", "row", "line").alias("a").join(stays, same_line, "left_anti")
    return stored(found, f"{folder}/found")


def drop_similar_lines(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that match an earlier one; every row and column stays.

    ``n_chars``, if there is such a column, is brought in line with the text. A text whose
    lines all go is empty afterwards; a null text stays null.
    """
    doc, row, lines = (free_name(docs, c) for c in ("_doc", "_row", "_lines"))
    gone = similar_lines(docs, similarity, key, text).groupBy("doc", "row").agg(F.collect_set("line").alias(lines))
    gone = gone.select(F.col("doc").alias(doc), F.col("row").alias(row), lines)
    same = F.col(key).cast("long").eqNullSafe(F.col(doc)) & F.xxhash64(text).eqNullSafe(F.col(row))
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(lines, i))
    left = F.when(F.col(lines).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    out = docs.join(gone, same, "left").withColumn(text, left)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
