"""Reading text out of Arrow batches in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Text that is worked on at once in one Python worker.
SLICE_BYTES = 2_000_000


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` into runs of rows whose ``column`` holds about ``max_bytes`` of text.

    A single text is never cut, so a slice is larger only when one text alone is.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + (size or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < len(sizes):
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of one slice; a null text reads as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def rows(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    """A record batch of ``schema`` from one sequence per column."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
