"""Counting hashed things over a whole table in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bizlens.llm.arrow import slices, texts

SLOTS = 1 << 20  # whatever the size of the data; things in one slot are counted together


def slot(hashes: np.ndarray) -> np.ndarray:
    """The slot of 64-bit hashes: their top 20 bits."""
    return (hashes >> np.uint64(44)).astype(np.int64)


def hashed_counts(docs: DataFrame, text: str, hashes: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """How many of the ``hashes`` of all texts fall into each slot. Partial tables are added up in a tree."""

    def total(tables: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for table in tables:
            counts += table
        yield pa.RecordBatch.from_pydict({"counts": pa.array([counts.tobytes()], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (hashes([t.encode() for t in texts(part, text)]) for part in slices(batches, text))
        return total(np.bincount(slot(f), minlength=SLOTS) for f in found)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(c, np.int64) for b in batches for c in b.column("counts").to_pylist())

    parts = docs.rdd.getNumPartitions()
    tables = docs.select(text).mapInArrow(count, "counts binary")
    while parts > 1:
        parts = -(-parts // 16)
        tables = tables.repartition(parts).mapInArrow(add, "counts binary")
    held = tables.first()
    return np.frombuffer(held["counts"], np.int64) if held else np.zeros(SLOTS, np.int64)
