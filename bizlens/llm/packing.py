"""Packing pieces of token ids into as few sequences of a fixed capacity as possible.

How many pieces there are of each length is all that the plan needs, so it is made from a
histogram of at most ``capacity`` lengths, whatever the size of the table. The plan is a
linear program over configurations (sets of lengths that fit into one sequence).
Multiplicative weights solve it: every length has a price, a knapsack finds the most
valuable configurations at these prices, and lengths that they use become cheaper. Whole
multiples of full configurations are used, and best fit places the few pieces that are left
or were held back.
Each piece then looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.arrow import rows, slices, texts
from bizlens.llm.stored import free_name
from bizlens.llm.vocabulary import ship, word_ids
from bizlens.session import run_dir

CAPACITY = 4096
STEP = 0.25  # share of a length's pieces that a configuration may take before prices change
REST = 0.05  # share of the pieces, spread over all lengths, that is held back to fill gaps at the end
RATE = 0.5  # how strongly the share of pieces that have a place lowers a price


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 1, key: str = "doc_id",
    text: str = "text", with_ids: bool = True,
) -> DataFrame:
    """The token ids of each text and an end id, cut every ``capacity`` ids.

    One row per piece: the key, ``piece`` (from 0), ``start`` (ids of the text before it),
    ``length``, ``ids_crc32`` and, unless turned off, ``ids`` (little-endian unsigned 32-bit).
    An empty or null text has one piece, the end id. Repeated rows have pieces of their own.
    """
    shared = ship(docs.sparkSession, vocabulary)
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = [np.append(i, np.uint32(end_id)).astype("<u4") for i in word_ids(shared.value, texts(part, text))]
            cuts = [(n, at) for n, ids in enumerate(found) for at in range(0, len(ids), capacity)]
            ids = [found[n][at : at + capacity] for n, at in cuts]
            columns = [
                part.column(key).take(pa.array([n for n, _ in cuts], pa.int64())),
                pa.array([at // capacity for _, at in cuts], pa.int32()),
                pa.array([at for _, at in cuts], pa.int64()),
                pa.array(map(len, ids), pa.int64()),
                pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                *[pa.array([i.tobytes() for i in ids], pa.binary())] * with_ids,
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    return docs.select(key, text).mapInArrow(run, schema)


def _best_values(price: np.ndarray) -> np.ndarray:
    """For each room, the value of the best lengths that fill it exactly, minus infinity if none do.

    ``price[l]`` is the price of length l, minus infinity if there is no piece of it.
    """
    best = np.full(len(price), -np.inf)
    best[0] = 0
    for room in range(1, len(price)):
        best[room] = (price[1 : room + 1] + best[room - 1 :: -1]).max()
    return best


def _configuration(first: int, best: np.ndarray, price: np.ndarray, left: np.ndarray) -> Counter[int] | None:
    """The best lengths that fill a sequence together with ``first``, never more of one than are ``left``."""
    price, held, room = np.where(left > 0, price, -np.inf), Counter({first: 1}), len(price) - 1 - first
    if left[first] == 1:
        price[first] = -np.inf
    while room > 0:
        values = price[1 : room + 1] + best[room - 1 :: -1]
        length = int(values.argmax()) + 1
        if values[length - 1] == -np.inf:
            return None
        held[length] += 1
        room -= length
        if held[length] == left[length]:
            price[length] = -np.inf
    return held


def configurations(counts: np.ndarray) -> tuple[list[tuple[int, Counter[int]]], np.ndarray]:
    """How often to use which full configurations, and how many pieces of each length they leave.

    In each round a length's price falls by the share of its pieces that has a place, and one
    whose pieces all have a place is out. A configuration is used for at most ``STEP`` of the
    pieces of any of its lengths before prices change, rounded down but at least once.
    """
    left, weight, size = counts.astype(np.int64).copy(), np.ones(len(counts)), np.arange(len(counts)) / (len(counts) - 1)
    groups: list[tuple[int, Counter[int]]] = []
    while True:
        before = left.copy()
        price = np.where(left > 0, weight * size, -np.inf)
        best = _best_values(price)
        for first in np.flatnonzero(left)[::-1].tolist():
            held = _configuration(first, best, price, left) if left[first] else None
            if held:
                most = min(int(left[length]) // n for length, n in held.items())
                times = min(most, max(1, int(min(STEP * counts[length] / n for length, n in held.items()))))
                groups.append((times, held))
                for length, n in held.items():
                    left[length] -= times * n
        if (left == before).all():
            return groups, left
        weight *= np.exp(-RATE * np.divide(before - left, counts, out=np.zeros(len(counts)), where=counts > 0))


def plan(counts: np.ndarray) -> list[tuple[int, Counter[int]]]:
    """How many sequences to fill with which lengths; every piece in ``counts`` has a place in one."""
    held_back = np.diff(np.floor(np.cumsum(counts) * REST), prepend=0).astype(np.int64)
    groups, left = configurations(counts - held_back)
    return _best_fit(groups, left + held_back)


def _best_fit(groups: list[tuple[int, Counter[int]]], left: np.ndarray) -> list[tuple[int, Counter[int]]]:
    """Place what is left, longest first, where least room remains. Sequences that hold the same are handled at once."""
    capacity = len(left) - 1
    open_at: dict[int, list[tuple[int, Counter[int]]]] = defaultdict(list)
    for times, held in groups:
        open_at[capacity - sum(length * n for length, n in held.items())].append((times, held))
    free = np.zeros(capacity + 1, bool)
    free[list(open_at)] = True
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            room = length + int(free[length:].argmax())
            times, held = open_at[room].pop() if free[room] else (n, Counter())
            room = room if held else capacity
            free[room] = bool(open_at[room])
            each = min(room // length, n)
            filled = min(times, n // each)
            n -= filled * each
            open_at[room - each * length].append((filled, held + Counter({length: each})))
            free[room - each * length] = True
            if held and times > filled:
                open_at[room].append((times - filled, held))
                free[room] = True
    return [g for found in open_at.values() for g in found]


def _places(groups: list[tuple[int, Counter[int]]], capacity: int) -> dict[str, np.ndarray]:
    """For runs of pieces of one length, by rank: how many go into a sequence, the first sequence, and where in it."""
    runs, rank, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, held in groups:
        offset = 0
        for length, n in held.items():
            runs.append((length, rank[length], n, sequence, offset))
            rank[length] += times * n
            offset += length * n
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "each", "sequence", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``; other columns stay.

    Pieces fill each sequence from offset 0 without gaps. Equal rows each get a place. The
    pieces are written to the shared folder first, so that each keeps the rank it was given.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "packing")
    pieces = pieces.drop("sequence_id", "offset")
    part, row, ranked_at, ahead_at, place_at = (free_name(pieces, c) for c in ("_part", "_row", "_rank", "_ahead", "_place"))
    pieces.withColumn(part, F.spark_partition_id()).withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    counts = stored.groupBy("length", part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.withColumn(ahead_at, F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    histogram = np.zeros(capacity + 1, np.int64)
    for found in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # one row per length
        histogram[found["length"]] = found["n"]
    places = _places(plan(histogram), capacity)
    runs = spark.sparkContext.broadcast((places["length"] << 44) + places["rank"]), spark.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts, found = runs[0].value, runs[1].value
        at = np.searchsorted(starts, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        sequence, within = np.divmod(rank.to_numpy() - found["rank"][at], found["each"][at])
        return pd.DataFrame({
            "sequence_id": found["sequence"][at] + sequence,
            "offset": found["offset"][at] + within * length.to_numpy(),
        })

    rank = F.row_number().over(Window.partitionBy("length", part).orderBy(row)) - 1
    ranked = stored.withColumn(ranked_at, rank).join(ahead, ["length", part])
    placed = ranked.withColumn(place_at, place("length", F.col(ranked_at) + F.col(ahead_at)))
    return placed.select(*pieces.columns, f"{place_at}.sequence_id", f"{place_at}.offset")
