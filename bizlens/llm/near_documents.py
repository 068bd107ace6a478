"""Groups of documents that are nearly the same.

A document is the set of its runs of five words, weighted by how often they occur in it and
how few documents hold them. Improved consistent weighted sampling (Ioffe, 2010) draws the
same sample from two documents with a probability equal to their weighted Jaccard
similarity. Documents that agree in all samples of a band are candidates, and these are
verified by the exact weighted similarity. Documents that verified pairs connect form a
group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.arrow import slices, texts
from bizlens.llm.counts import hashed_counts, slot
from bizlens.llm.graph import components, forest
from bizlens.llm.stored import free_name, stored
from bizlens.llm.words import mix, scan
from bizlens.session import run_dir

SIMILARITY = 0.8
WORDS = 5  # in a shingle
BANDS = 12
SAMPLES = 4  # in a band: a pair at the threshold is missed with a chance of 0.2 %
#: Runs that all documents hold still weigh this much. If they weighed less, the few changes
#: between the copies of a text would outweigh what they share where copies make up much of the data.
LEAST_WEIGHT = 0.7
SLICE = 1 << 20
TILE = 256  # documents that are compared at once
COLUMNS = 1 << 14  # runs that are compared at once


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of five words of each text, sorted by hash: hashes, how often each occurs, and its text.

    A text of fewer words has one run, all of its words; a text without words has none.
    """
    words = scan(texts)
    n = len(words.hash)
    run = np.zeros(n, np.uint64)
    for i in range(WORDS):
        same = np.zeros(n, bool)
        same[: n - i] = words.text[i:] == words.text[: n - i]
        run = run * np.uint64(0x9E3779B97F4A7C15) + np.where(same, np.roll(words.hash, -i), np.uint64(0))
    whole = same.copy()  # from the last loop: five words from here on are in the text
    first = np.ones(n, bool)
    first[1:] = words.text[1:] != words.text[:-1]
    whole |= first
    found, text = mix(run[whole]), words.text[whole]
    by = np.lexsort((found, text))
    found, text = found[by], text[by]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return found[at], np.diff(np.r_[at, len(found)]), text[at]


def weights(counts: np.ndarray, documents: int) -> np.ndarray:
    """The weight of a run by its hash slot: 1 while at most one document in a hundred holds it, less beyond.

    ``counts`` are those of all runs in a slot. What a slot holds on average is taken off,
    so that the estimate stays unbiased however many different runs there are.
    """
    held = np.maximum(counts - counts.mean(), 1)
    rarity = np.log1p(max(documents, 1) / held) / np.log(101)
    return (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * np.minimum(rarity, 1)).astype(np.float32)


@lru_cache(maxsize=1)
def _gamma() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution for 16-bit numbers, and their logarithms."""
    share, x = (np.arange(65536) + 0.5) / 65536, np.full(65536, 1.5)
    low, high = np.zeros(65536), np.full(65536, 40.0)
    for _ in range(60):  # the distribution function is 1 - (1 + x) exp(-x)
        x = (low + high) / 2
        below = 1 - (1 + x) * np.exp(-x) < share
        low, high = np.where(below, x, low), np.where(below, high, x)
    return x.astype(np.float32), np.log(x).astype(np.float32)


def bands(texts: list[bytes], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per band for each text that has words, and which texts these are."""
    found, times, text = shingles(texts)
    begins = np.flatnonzero(np.diff(text, prepend=-1))
    if not len(begins):
        return np.zeros((0, BANDS), np.int64), begins
    log_weight = np.log(weight[slot(found)] * times).astype(np.float32)
    gamma, log_gamma = _gamma()
    out = np.zeros((len(begins), BANDS), np.uint64)
    for i in range(BANDS * SAMPLES):
        seed = np.uint64((i + 1) * 0xD1342543DE82EF95 % 2**64)
        draw = (found ^ seed) * np.uint64(0x9FB21C651E98DF25)
        draw ^= draw >> np.uint64(32)
        draw *= np.uint64(0xD6E8FEB86659FD93)
        parts = draw.view(np.uint16).reshape(-1, 4)
        r, shift = gamma[parts[:, 1]], parts[:, 2] * np.float32(1 / 65536)
        level = np.floor(log_weight / r + shift)
        cost = log_gamma[parts[:, 3]] - r * (level - shift + 1) + np.float32(1024)  # positive, so its bits sort as it does
        sample = (draw >> np.uint64(7) ^ level.astype(np.int64).view(np.uint64)) & np.uint64(0xFFFFFFFF)
        least = np.minimum.reduceat(cost.view(np.uint32).astype(np.uint64) << np.uint64(32) | sample, begins)
        band = out[:, i // SAMPLES]
        band[:] = mix(band * np.uint64(31) + (least & np.uint64(0xFFFFFFFF)) + np.uint64(i))
    return out.view(np.int64), text[begins]


def similar_pairs(
    a: list[np.ndarray], b: list[np.ndarray], weight: np.ndarray, similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Which of the documents ``a`` and which of ``b`` have at least this weighted Jaccard similarity.

    A document is its run hashes (their top 32 bits), each as often as it occurs.
    """
    sizes = np.array([len(runs) for runs in (*a, *b)])
    runs, of = np.concatenate([*a, *b]).astype(np.uint64), np.repeat(np.arange(len(sizes)), sizes)
    by = np.lexsort((runs, of))
    runs, held = runs[by], weight[(runs[by] >> np.uint64(12)).astype(np.int64)]
    total = np.bincount(of, held, len(sizes))
    # The second time that a run occurs counts as another run, and so on.
    new = np.r_[True, (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])]
    at = np.arange(len(runs))
    _, column, times = np.unique(runs << np.uint64(32) | (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    columns, column = np.unique(column[shared], return_inverse=True)
    of, held = of[shared], np.sqrt(held[shared])
    common = np.zeros((len(a), len(b)))
    for first in range(0, len(columns), COLUMNS):
        part = (column >= first) & (column < first + COLUMNS)
        table = np.zeros((len(sizes), min(COLUMNS, len(columns) - first)), np.float32)
        table[of[part], column[part] - first] = held[part]
        common += table[: len(a)] @ table[len(a) :].T
    either = total[: len(a), None] + total[len(a) :] - common
    return np.nonzero(common >= similarity * either - 1e-4)


def near_groups(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: ``doc`` (the key), ``row`` (xxhash64 of the text), ``group`` and ``kept``.

    ``group`` is the smallest key of the documents that are connected by pairs with at
    least this similarity, and the row that has it is kept. Equal texts are always in one
    group; texts without words, null ones included, form one if they are equal. Of rows
    that share the smallest key, one is kept. A null key is larger than all others.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-documents")
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    counts = hashed_counts(docs, "text", lambda found: shingles(found)[0])
    weight = spark.sparkContext.broadcast(weights(counts, docs.count()))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            found, at = bands([t.encode() for t in texts(part, "text")], weight.value)
            held = [None] * part.num_rows
            for i, values in zip(at.tolist(), found):
                held[i] = values
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names[:3]), pa.array(held, pa.list_(pa.int64()))], names)

    names = ["doc", "row", "same", "bands"]
    keyed = docs.withColumn("same", F.unhex(F.md5("text")))
    signed = keyed.mapInArrow(sign, "doc long, row long, same binary, bands array<long>")
    signed = stored(signed.withColumn("n", F.monotonically_increasing_id()), f"{folder}/signed")

    distinct = signed.groupBy("same").agg(F.min(F.struct("n", "doc", "row", "bands")).alias("first")).select("same", "first.*")
    distinct = stored(distinct, f"{folder}/distinct")

    # Close copies agree in several bands: of buckets with the same members, one is enough.
    members = distinct.select("n", F.posexplode("bands").alias("band", "value"))
    held = members.groupBy("band", "value").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("n")).alias("members"), F.sum("n").alias("sum"))
    once = held.where("size > 1").groupBy("size", "members", "sum").agg(F.min(F.struct("band", "value")).alias("bucket"))
    buckets = stored(members.join(once.select("bucket.*", "size"), ["band", "value"]), f"{folder}/buckets")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            found, times, at = shingles([t.encode() for t in texts(part, "text")])
            runs = np.repeat((found >> np.uint64(32)).astype(np.uint32).view(np.int32), times)
            ends = np.cumsum(np.bincount(at, times, part.num_rows).astype(np.int32))
            held = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(runs))
            yield pa.RecordBatch.from_arrays([part.column("n"), held], ["n", "runs"])

    wanted = distinct.join(buckets.select("n").distinct(), "n").select("n", "doc", "row")
    found = docs.join(wanted, (docs["row"] == wanted["row"]) & docs["doc"].eqNullSafe(wanted["doc"]))
    runs = stored(found.select("n", "text").mapInArrow(cut, "n long, runs array<int>").dropDuplicates(["n"]), f"{folder}/runs")

    # A bucket is split into tiles, and each pair of tiles is compared on its own. Only a tree of links is passed on.
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    tiled = buckets.withColumn("tile", F.pmod(F.xxhash64("n"), tiles).cast("int"))
    met = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least(t, "tile").alias("low"), F.greatest(t, "tile").alias("high")))
    dealt = tiled.withColumn("pair", F.explode(met)).select("band", "value", "pair.*", "tile", "n").join(runs, "n")
    group = ["band", "value", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches
            for row in zip(
                zip(*(batch.column(c).to_pylist() for c in group)), batch.column("tile").to_pylist(), batch.column("n").to_pylist(),
                (r.values.to_numpy().view(np.uint32) for r in batch.column("runs")),
            )
        )
        for (_, _, low, high), found in groupby(rows, itemgetter(0)):
            sides: dict[int, list] = {low: [], high: []}
            for _, tile, n, held in found:
                sides[tile].append((n, held))
            if sides[low] and sides[high]:
                (a, runs_a), (b, runs_b) = (zip(*sides[side]) for side in (low, high))
                i, j = similar_pairs(runs_a, runs_b, weight.value, similarity)
                nodes, roots = forest(np.array(a)[i], np.array(b)[j])
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["a", "b"])

    links = dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long")
    group = components(links.where("a != b")).withColumnRenamed("node", "n")

    texts_grouped = distinct.select("n", "same").join(group, "n", "left").select("same", F.coalesce("component", "n").alias("component"))
    rows = signed.select("n", "doc", "row", "same").join(texts_grouped, "same")
    order = F.struct(F.col("doc").isNull().alias("last"), "doc", "n")
    first = rows.groupBy("component").agg(F.min(order).alias("first"))
    return rows.join(first, "component").select("doc", "row", F.col("first.doc").alias("group"), (F.col("n") == F.col("first.n")).alias("kept"))


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of nearly equal documents, with all its columns: the one that :func:`near_groups` keeps."""
    doc, row = free_name(docs, "_doc"), free_name(docs, "_row")
    own = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias(doc), F.xxhash64(text).alias(row)
    kept = near_groups(docs, similarity, key, text).where("kept")
    kept = kept.select(F.coalesce("doc", F.lit(-(2**63))).alias(doc), F.col("row").alias(row))
    left = docs.select("*", *own).join(kept, [doc, row])
    return left.dropDuplicates([doc, row]).select(*docs.columns)
