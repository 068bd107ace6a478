"""Mining collocations: words that stand together far more often than chance.

Phrases are counted in stripes: each prefix of up to four words keys a counter of the words that
follow it, and the empty prefix one of single words. Tasks build stripes from their texts, and equal
ones are merged word by word. The merged stripes hold all that scoring needs: how often a phrase
occurs, how often its parts do, and how often its most frequent extension does.

A phrase can't be frequent unless all runs of two and three words in it are. So these are counted
first, by hash, and marked in a bitmap of fixed size. Chance hits in the bitmap cost work, never accuracy.
"""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.arrow import slices, texts
from bizlens.llm.stored import stored
from bizlens.llm.words import mix, scan
from bizlens.session import run_dir

LONGEST = 5  # words of a phrase
LEAST = 100  # occurrences of a phrase that is worth scoring
BEST = 2000  # phrases that are reported per language
UNKNOWN = "und"  # the language of texts without one
HELD = 250_000  # phrases that a task counts before it hands them on
HELD_RUNS = 2_000_000  # and runs of words
SLICE_BYTES = 700_000  # text that is worked on at once
RUN_BITS = 27  # the bitmap of frequent runs has 2**27 bits, 16 MB
SLICES = 64  # stripes of the shortest prefixes are long, so they are merged in this many parts
# Lower-cases A to Z, and turns all that ends a piece of text into a line feed.
FOLD = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\v\f\r", string.ascii_lowercase.encode() + b"\n" * 9)


class Words:
    """The words of one batch, with hashes that differ by language."""

    def __init__(self, batch: pa.RecordBatch):
        self.langs = batch.column("lang").to_pylist()
        found = scan([t.encode().translate(FOLD) for t in texts(batch, "text")])
        self.data, self.start, self.end, self.text = found.data.tobytes(), found.start, found.end, found.text
        of_lang = np.array([hash_of(lang) for lang in self.langs], np.uint64)
        self.hash = mix(found.hash + of_lang[found.text]) if len(found.text) else found.hash
        self.piece = np.cumsum(found.data == 10)[found.start]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word: a hash of the ``size`` words from it on, and whether they are in one piece."""
        whole, last = np.zeros(len(self.hash), bool), max(len(self.hash) - size + 1, 0)
        whole[:last] = self.piece[:last] == self.piece[size - 1 :]
        run = self.hash
        for k in range(1, size):
            run = mix(run * np.uint64(3) + np.roll(self.hash, -k))
        return run, whole

    def phrase(self, first: int, words: int) -> tuple[str, str, str]:
        """Language, prefix and last word of the phrase of ``words`` words at ``first``."""
        parts = [self.data[self.start[i] : self.end[i]].decode() for i in range(first, first + words)]
        return self.langs[self.text[first]], " ".join(parts[:-1]), parts[-1]


def hash_of(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


def _run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, n): hashes of runs of two and three words with their counts, combined before they are handed on."""
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        runs, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n.astype(np.int32))], ["run", "n"])

    for batch in batches:
        for part in slices([batch], "text", SLICE_BYTES):
            words = Words(part)
            held += [run[whole] for run, whole in map(words.runs, (2, 3))]
            if sum(map(len, held)) > HELD_RUNS:
                yield counted()
    yield counted()


def frequent_runs(docs: DataFrame, least: int) -> np.ndarray:
    """A bitmap over the top bits of run hashes, set where some run occurs at least ``least`` times."""
    # Tasks have combined their runs already, so these are dealt at once and not combined again before the shuffle.
    counts = docs.mapInArrow(_run_counts, "run long, n int").repartition("run").groupBy("run").agg(F.sum("n").alias("n"))
    slot = F.shiftrightunsigned("run", 64 - RUN_BITS) + 1
    maps = counts.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bits = np.zeros((1 << RUN_BITS) // 8, np.uint8)
    for row in maps.toLocalIterator():  # at most 4,096 maps of 4 KB
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["at"] - 1) * len(part) :][: len(part)] = part
    return bits


def stripes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, prefix, part, next): how often each word follows each prefix, as counted by single tasks.

    ``docs`` has ``lang`` and ``text``. Phrases with a run outside ``frequent`` are left out. The empty
    prefix counts single words, and under the empty word all of them.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent)

    def marked(words: Words, size: int) -> np.ndarray:
        run, whole = words.runs(size)
        slot = run >> np.uint64(64 - RUN_BITS)
        return whole & ((bitmap.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: dict[int, int] = defaultdict(int)
        names: dict[int, tuple[str, str, str]] = {}
        totals: dict[str, int] = defaultdict(int)

        def held() -> pa.RecordBatch:
            merged: dict[tuple, list] = defaultdict(list)
            for key, (lang, prefix, word) in names.items():
                part = key % SLICES if " " not in prefix else 0
                merged[lang, prefix, part].append((word, n[key]))
            for lang, total in totals.items():
                merged[lang, "", 0].append(("", total))
            for kept in (n, names, totals):
                kept.clear()
            keys = list(zip(*merged)) or [[], [], []]
            return pa.RecordBatch.from_arrays([
                pa.array(keys[0], pa.string()), pa.array(keys[1], pa.string()), pa.array(keys[2], pa.int32()),
                pa.array(list(merged.values()), pa.map_(pa.string(), pa.int64())),
            ], ["lang", "prefix", "part", "next"])

        for batch in batches:
            for part in slices([batch], "text", SLICE_BYTES):
                words = Words(part)
                for text, size in enumerate(np.bincount(words.text, minlength=len(words.langs)).tolist()):
                    totals[words.langs[text]] += size
                pairs, triples = marked(words, 2), marked(words, 3)
                first, phrase = np.arange(len(words.hash)), words.hash
                for size in range(1, LONGEST + 1):
                    keys, at, found = np.unique(phrase, return_index=True, return_counts=True)
                    for key, i, times in zip(keys.tolist(), first[at].tolist(), found.tolist()):
                        n[key] += times
                        if key not in names:
                            names[key] = words.phrase(i, size)
                    longer = pairs[first] if size == 1 else triples[first + size - 2]
                    first = first[longer]
                    phrase = mix(phrase[longer] * np.uint64(5) + words.hash[first + size])
                if len(names) > HELD:
                    yield held()
        yield held()

    return docs.mapInArrow(count, "lang string, prefix string, part int, next map<string,long>")


def merged_stripes(found: DataFrame, least: int) -> DataFrame:
    """(lang, prefix, word, n): equal stripes merged word by word, without words that follow less than ``least`` times."""
    together = found.repartition("lang", "prefix", "part").select("lang", "prefix", "part", F.explode("next").alias("word", "n"))
    return together.groupBy("lang", "prefix", "part", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("part")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST, best: int | None = BEST) -> DataFrame:
    """The ``best`` phrases of two to five words per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase lies within a piece of text between marks or line breaks and occurs ``a`` times, at
    least ``least``. It is cut in two where its parts, which occur ``l`` and ``r`` times, make it least
    surprising: ``score`` is 1000 * a * n / (l * r), rounded down, for ``n`` words of the language. A phrase
    that never occurs without the same word before or after it gives way to the longer one. ``best``
    None reports all. Texts without a language count as ``UNKNOWN``, null and empty ones as no words;
    equal texts count each; other columns don't matter; a table without rows gives none.
    """
    folder = run_dir(docs.sparkSession, "collocations")
    named = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    counted = stored(merged_stripes(stripes(named, frequent_runs(named, least)), least), f"{folder}/stripes")

    phrase = F.concat_ws(" ", F.when(F.col("prefix") != "", F.col("prefix")), "word")
    known = counted.where(F.col("word") != "").select("lang", phrase.alias("phrase"), "n")
    words = F.split("phrase", " ")
    longer = known.select("lang", "n", words.alias("words")).where(F.size("words") > 1)

    # The most frequent extension of a phrase by a word, after or before it.
    inner = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    extended = longer.select("lang", "n", inner.alias("inner")).groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(
        F.max("n").alias("extended")
    )

    cut = longer.select("lang", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "a", "cut", F.array_join("words", " ").alias("phrase"),
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")), " ").alias("right"),
    )
    parts = cut.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    totals = counted.where((F.col("prefix") == "") & (F.col("word") == "")).select("lang", F.col("n").alias("total"))
    exact = lambda c: f"CAST({c} AS DECIMAL(19,0))"
    score = F.expr(f"({exact('a')} * {exact('total')} * 1000BD) div ({exact('l')} * {exact('r')})")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "total")).alias("lowest")
    scored = parts.join(totals, "lang").groupBy("lang", "phrase", "a").agg(lowest)
    kept = scored.join(extended, ["lang", "phrase"], "left").where(F.coalesce(F.col("extended") < F.col("a"), F.lit(True)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", place.cast("long"))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", F.col("lowest.total").alias("n"), "lowest.score")
