"""Finding all pairs of vectors with nearly the same direction.

Unit vectors with a cosine of at least c are no further apart than sqrt(2 - 2c). After a
rotation the dimensions are cut into blocks, and each block gets a share of the squared
distance in proportion to its dimensions. If two vectors were further apart than its share
in every block, they would be too far apart in all. So it is enough to find the pairs that
are close in some block: a range join over a grid on the first dimensions of the block.
The union of these candidates is verified by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.graph import components, forest
from bizlens.session import run_dir

COSINE = 0.98
BLOCK = 32  # dimensions of a block
GRID = 4  # of them, those that cells are cut along
CELL = 2.0  # side of a cell, in distances that a block may have
LEAST_CELL = 1e-3  # so that cells can be numbered even if only equal directions match
TILE = 1024  # vectors that are compared at once; larger cells are split into tiles
SLACK = 1e-6  # for rounding in the filters


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no block holds more of the differences than another."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(rotated: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, int, np.ndarray, bool]]:
    """For each block: which vectors lie in (own) or may reach into (guest) which cells.

    A vector is a guest only in neighbour cells that come later, so two vectors in
    neighbour cells meet once. A cell's number holds 16 bits for each dimension of the grid.
    """
    side = max(CELL * reach, LEAST_CELL)
    steps = [step for step in product((-1, 0, 1), repeat=GRID) if step >= (0,) * GRID]
    for block, first in enumerate(range(0, rotated.shape[1], BLOCK)):
        place = rotated[:, first : min(first + GRID, first + BLOCK)]
        place = np.pad(place, ((0, 0), (0, GRID - place.shape[1])))
        cell = np.floor(place / side)
        within = place - cell * side
        for step in steps:
            gap = np.where(np.array(step) > 0, side - within, np.where(np.array(step) < 0, within, 0))
            near = np.flatnonzero((gap**2).sum(axis=1) <= reach**2 + SLACK)
            number = (cell[near] + step).astype(np.int64) + (1 << 15)
            yield near, block, number @ (1 << 16 * np.arange(GRID, dtype=np.int64)), not any(step)


def _matches(own: np.ndarray, other: np.ndarray, block: int, turn: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that match and for which ``block`` is the first block in which they are close."""
    budget = 2 - 2 * cosine
    a, b = unit(own) @ turn, unit(other) @ turn
    size = a.shape[1]

    def far(x: np.ndarray, y: np.ndarray, at: int) -> np.ndarray:
        part = slice(at * BLOCK, (at + 1) * BLOCK)
        return ((x[:, part] - y[:, part]) ** 2).sum(axis=1) > budget * min(BLOCK, size - at * BLOCK) / size + SLACK

    part = slice(block * BLOCK, (block + 1) * BLOCK)
    x, y = a[:, part], b[:, part]
    rough = (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T
    i, j = np.nonzero(rough <= budget * x.shape[1] / size + 2 * SLACK)
    keep = ~far(a[i], b[j], block)
    i, j = i[keep], j[keep]
    for before in range(block):
        keep = far(a[i], b[j], before)
        i, j = i[keep], j[keep]
    dot = np.einsum("ij,ij->i", own[i], other[j])
    keep = dot / (np.linalg.norm(own[i], axis=1) * np.linalg.norm(other[j], axis=1)) >= cosine
    return i[keep], j[keep]


def link_vectors(
    vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each vector: the key, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels are equal and not null and their cosine is at least
    ``cosine``. ``component_id`` is the smallest key that links lead to, and a vector is
    kept if that is its own. A vector that is null, zero, or holds a null or non-finite
    component has no links. Lengths must agree for a link. Keys are expected to be unique
    and not null; rows with the same key count as one vector with the links of all.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "vectors")
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"  # such vectors are passed on as they are
    entry = "float" if single else "double"
    named = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
        F.col(vector).cast(f"array<{entry}>").alias("v"),
    )
    fit = named.where(
        F.col("label").isNotNull() & F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (b.to_pandas() for b in batches):
            for size, rows in frame.groupby(frame["v"].map(len)):
                rotated = unit(np.stack(rows["v"]).astype(float)) @ rotation(size)
                for near, block, cell, own in _cells(rotated, np.sqrt((2 - 2 * cosine) * min(1, BLOCK / size))):
                    out = rows.iloc[near].assign(size=size, block=block, cell=cell, own=own)
                    yield pa.RecordBatch.from_pandas(out, schema=dealt, preserve_index=False)

    dealt = pa.schema([
        ("id", pa.int64()), ("label", pa.string()), ("v", pa.list_(pa.float32() if single else pa.float64())), ("size", pa.int32()),
        ("block", pa.int32()), ("cell", pa.int64()), ("own", pa.bool_()),
    ])
    cell = ["label", "size", "block", "cell"]
    fit.mapInArrow(deal, f"id long, label string, v array<{entry}>, size int, block int, cell long, own boolean").write.parquet(f"{folder}/cells")
    members = spark.read.parquet(f"{folder}/cells")

    # A cell of n vectors is split into tiles, and each pair of tiles is a group of its own. Guests alone don't meet.
    tiles = members.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count_if("own").alias("owners"), F.count("*").alias("n"))
    tiles = tiles.where("owners > 0 AND n > 1").drop("owners", "n")
    split = members.join(tiles, cell).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    other = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, "tile").alias("low"), F.greatest(t, "tile").alias("high")))
    pairs = split.withColumn("pair", F.explode(other)).select("*", "pair.*").drop("pair", "tiles")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        size, block, low, high = (int(group[c].iloc[0]) for c in ("size", "block", "low", "high"))
        turn, found = rotation(size), []
        ids, own, tile, v = group["id"].to_numpy(), group["own"].to_numpy(), group["tile"].to_numpy(), np.stack(group["v"]).astype(float)
        first = np.flatnonzero(own & (tile == low))
        second = np.flatnonzero(own & (tile == high))
        guests = np.flatnonzero(~own & (tile == high)), np.flatnonzero(~own & (tile == low))
        for a, b, same in ((first, second, low == high), (first, guests[0], False), *[(second, guests[1], False)] * (low != high)):
            if len(a) and len(b):
                i, j = _matches(v[a], v[b], block, turn, cosine)
                i, j = (i[i < j], j[i < j]) if same else (i, j)
                found.append((ids[a][i], ids[b][j]))
        a, b = (np.concatenate([f[side] for f in found] or [np.zeros(0, np.int64)]) for side in (0, 1))
        different = a != b
        a, b = a[different], b[different]
        nodes, root = forest(a, b)
        return pd.DataFrame({"id": nodes, "n": np.bincount(np.searchsorted(nodes, np.r_[a, b]), minlength=len(nodes)), "root": root})

    pairs.groupBy(*cell, "low", "high").applyInPandas(compare, "id long, n long, root long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    classes = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    own = F.coalesce("component", "id")
    return (
        named.select("id").join(counts, "id", "left").join(classes, "id", "left")
        .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), (F.col("id") == own).alias("kept"))
    )
