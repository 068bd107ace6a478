"""Calibrating scores: probabilities that agree with the observed share of positives.

The calibrated value is the isotonic regression of the label on the score: of all functions
that never fall as the score rises, the one with the least squared error. It is found by
pooling neighbouring scores wherever a higher one has no higher share of positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.evaluation import score_counts
from bizlens.operators.ordered import quantile_bucket
from bizlens.session import run_dir

BUCKETS = 1024
MERGED = 32  # neighbouring ranges that are merged at a time


def pool_violators(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Pool neighbours until the share of positives strictly rises, separately for each key.

    ``rows`` are (key, score, pos, n), ordered by key and score. A pooled block keeps its lowest
    score. Shares are compared as exact integers.
    """
    blocks: list[tuple] = []
    for key, score, pos, n in rows:
        if blocks and blocks[-1][0] != key:
            yield from blocks
            blocks.clear()
        while blocks and blocks[-1][2] * n >= pos * blocks[-1][3]:
            _, score, below_pos, below_n = blocks.pop()
            pos, n = pos + below_pos, n + below_n
        blocks.append((key, score, pos, n))
    yield from blocks


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`pool_violators` over Arrow batches of (group, range, score, pos, n)."""
    schema = None

    def rows() -> Iterator[tuple]:
        nonlocal schema
        for batch in batches:
            schema = batch.schema
            for *key, score, pos, n in zip(*(c.to_pylist() for c in batch.columns)):
                yield key, score, pos, n

    pooled = pool_violators(rows())
    while part := list(islice(pooled, 50_000)):
        columns = zip(*((*key, score, pos, n) for key, score, pos, n in part))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def isotonic_blocks(counts: DataFrame, group: str, buckets: int = BUCKETS) -> DataFrame:
    """(group, score, pos, n): the pooled blocks of each group, each with its lowest score.

    ``counts`` has ``pos`` and ``n`` per group, score and ``_bucket``, its range of scores. Every
    range is pooled by itself, then ``MERGED`` ranges at a time, since neighbours that are pooled in
    a range are pooled in the whole. The last task of a group doesn't hold all of its scores:
    shares rise from block to block, and fewer than N^(2/3) different fractions have denominators
    that add up to N rows.
    """
    blocks = counts.select(group, F.col("_bucket").cast("int").alias("_bucket"), "score", "pos", "n")
    while True:
        ordered = blocks.repartition(group, "_bucket").sortWithinPartitions(group, "_bucket", "score")
        blocks = ordered.mapInArrow(_pool_batches, blocks.schema)
        if buckets == 1:
            return blocks.drop("_bucket")
        buckets = -(-buckets // MERGED)
        blocks = blocks.withColumn("_bucket", F.floor(F.col("_bucket") / MERGED).cast("int"))


def calibrated(scored: DataFrame, group: str = "model", buckets: int = BUCKETS) -> DataFrame:
    """``scored`` (group, ``label``, ``score`` and other columns) with ``calibrated``, a value from 0 to 1.

    Rows with equal scores get equal values; among the rows that share a value, the share of
    positives equals it. Rows with a null score are left out.
    """
    scored = scored.where(F.col("score").isNotNull())
    counts = score_counts(scored, group).select(group, "score", "pos", (F.col("pos") + F.col("neg")).alias("n"))
    counts = quantile_bucket(counts, [group], "score", buckets)
    starts = isotonic_blocks(counts, group, buckets).select(group, "score", (F.col("pos") / F.col("n")).alias("_value"))

    # Values rise with the score, so each score has the highest value that starts at or below it.
    marked = counts.select(group, "_bucket", "score").join(starts, [group, "score"], "left")
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(group, "_bucket").agg(F.max("_value").alias("_top"))  # one row per range
    carried = carried.select(group, "_bucket", F.max("_top").over(earlier).alias("_before"))
    inside = Window.partitionBy(group, "_bucket").orderBy("score")
    values = marked.withColumn("_here", F.max("_value").over(inside)).join(carried, [group, "_bucket"]).select(
        group, "score", F.greatest("_here", "_before").alias("calibrated")
    )
    # Stored, so that Spark knows its size: a small table is broadcast, and a large one shuffled.
    folder = run_dir(scored.sparkSession, "calibration")
    values.write.parquet(folder)
    return scored.join(scored.sparkSession.read.parquet(folder), [group, "score"])
