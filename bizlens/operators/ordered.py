"""Running totals and positions in a global order, without a single-task window.

A window ordered over a whole group (all scores of a model, all rows of a class)
runs in one task. Here the order is cut into buckets: totals per bucket form a
small table whose prefix sums give each bucket's offset, and the running total
inside a bucket is a window partitioned by (group, bucket). The caller supplies a
bucket column that is consistent with the order, so that ordering by
``(bucket, *order)`` is the wanted order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKETS = 1024


def prefix_sums(
    df: DataFrame,
    groups: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    values: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows up to and including this one.

    Rows are ordered by ``bucket`` and then by ``order`` within each group; ties in
    ``order`` are broken arbitrarily, so pass a unique order when that matters.
    """
    groups = list(groups)
    per_bucket = df.groupBy(*groups, bucket).agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *groups, bucket, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    inside = (
        Window.partitionBy(*groups, bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = df.join(offsets, [*groups, bucket])
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(inside)).alias(f"{prefix}{v}") for v in values],
    )


def range_bucket(
    df: DataFrame, groups: Sequence[str], col: str, buckets: int = DEFAULT_BUCKETS,
    descending: bool = False, name: str = "_bucket",
) -> DataFrame:
    """Add an equal-width bucket of ``col`` over each group's own range.

    Bucket numbers grow with ``col`` (or fall, with ``descending``), so they are
    consistent with ordering by ``col``.
    """
    groups = list(groups)
    bounds = df.groupBy(*groups).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    # One row per group, and groups are few and large (models, classes), so they must not be a shuffle key.
    with_bounds = df.join(F.broadcast(bounds), groups) if groups else df.crossJoin(bounds)
    width = F.col("_hi") - F.col("_lo")
    raw = F.when(width > 0, F.floor((F.col(col) - F.col("_lo")) / width * buckets)).otherwise(F.lit(0))
    b = F.least(F.lit(buckets - 1), raw.cast("int"))
    if descending:
        b = F.lit(buckets - 1) - b
    return with_bounds.withColumn(name, b).drop("_lo", "_hi")


def quantile_edges(df: DataFrame, groups: Sequence[str], col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``_edges``, the ``buckets`` - 1 approximate quantiles of ``col`` in each group, as a fixed small table.

    ``buckets`` is a power of two. The edges are computed at once, since a later
    recomputation could give slightly other ones.
    """
    shares = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*groups).agg(F.percentile_approx(col, shares, 20 * buckets).alias("_edges"))
    return df.sparkSession.createDataFrame(edges.collect(), edges.schema)


def quantile_bucket(
    df: DataFrame, groups: Sequence[str], col: str, buckets: int = DEFAULT_BUCKETS, name: str = "_bucket",
    split_ties: bool = False,
) -> DataFrame:
    """Add a bucket of ``col`` that grows with it and holds nearly equal numbers of each group's rows.

    Clustered values and outliers leave the buckets even. Rows of one value share a bucket; with
    ``split_ties`` a value that is an edge itself has a bucket of its own, and there are twice as many.
    """
    edges = quantile_edges(df, groups, col, buckets)
    steps, step = [], buckets // 2
    while step:
        steps.append(step)
        step //= 2
    at = F.aggregate(  # binary search: how many edges are at most the value
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda below, step: below + F.when(F.element_at("_edges", below + step) <= F.col(col), step).otherwise(0),
    )
    placed = df.join(F.broadcast(edges), list(groups)).withColumn(name, at)
    if split_ties:
        edge = F.when(F.col(name) > 0, F.element_at("_edges", F.greatest(F.col(name), F.lit(1))))
        placed = placed.withColumn(name, F.col(name) * 2 + F.when(edge == F.col(col), 0).otherwise(1))
    return placed.drop("_edges")


def positions(
    df: DataFrame, groups: Sequence[str], key: Column, tiebreak: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``pos``, a 0-based position of each row within its group.

    The order is given by the 64-bit ``key`` (a seeded hash, for a repeatable
    shuffle): rows are bucketed by ``pmod(key, buckets)`` and ordered by key inside.
    ``tiebreak`` columns order rows with equal keys, so with a unique tiebreak the
    result does not depend on partitioning.
    """
    keyed = df.withColumn("_key", key).withColumn("_bucket", F.pmod(F.col("_key"), F.lit(buckets)))
    keyed = keyed.withColumn("_one", F.lit(1))
    order = [F.col("_key"), *[F.col(c) for c in tiebreak]]
    out = prefix_sums(keyed, groups, "_bucket", order, ["_one"])
    return out.withColumn("pos", F.col("cum__one") - 1).drop("_key", "_bucket", "_one", "cum__one")


def weighted_median(
    df: DataFrame, value: str, weight: str, groups: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact median of ``value`` where each row stands for ``weight`` equal values.

    With W the total weight, the median is the mean of the values at ranks
    floor((W+1)/2) and ceil((W+1)/2); ranks come from bucketed prefix sums, so the
    distinct values are never gathered in one task. One row per group, ``median``.
    """
    groups = list(groups)
    keyed = df.select(*groups, value, weight)
    if not groups:
        keyed = keyed.withColumn("_all", F.lit(0))
        groups = ["_all"]
    bucketed = range_bucket(keyed, groups, value, buckets)
    cum = prefix_sums(bucketed, groups, "_bucket", [F.col(value)], [weight])
    totals = keyed.groupBy(*groups).agg(F.sum(weight).alias("_w"))
    ranked = cum.join(totals, groups)
    lo_rank = F.floor((F.col("_w") + 1) / 2)
    hi_rank = F.ceil((F.col("_w") + 1) / 2)
    at = ranked.groupBy(*groups).agg(
        F.min(F.when(F.col(f"cum_{weight}") >= lo_rank, F.col(value))).alias("_lo"),
        F.min(F.when(F.col(f"cum_{weight}") >= hi_rank, F.col(value))).alias("_hi"),
    )
    result = at.select(*groups, ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median"))
    if groups == ["_all"]:
        totals_all = df.agg(F.count(F.lit(1)).alias("_rows"))
        result = totals_all.join(result.drop("_all"), how="left").select("median")
    return result
