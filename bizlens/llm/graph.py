"""Connected components of a graph that is given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import run_dir


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links a-b with the smallest node that they lead to."""
    nodes, at = np.unique(np.r_[a, b], return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[x], least[y])
        new = least.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        np.minimum.at(new, least[x], low)
        np.minimum.at(new, least[y], low)
        new = new[new]
        if (new == least).all():
            return nodes, nodes[least]
        least = new


def components(links: DataFrame) -> DataFrame:
    """The ``component`` of each ``node``: the smallest node that links ``a``-``b`` lead to.

    In turns, each node hands its larger neighbours, and then its smaller ones, on to the
    smallest node it knows. This keeps components together and turns them into stars in a
    number of turns that grows with the logarithm of their diameter. Every turn is written
    to the shared folder. Nodes without a link to another node have no row.
    """
    spark, folder, turn = links.sparkSession, run_dir(links.sparkSession, "components"), 0

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        nonlocal turn
        turn += 1
        df.write.parquet(f"{folder}/{turn}")
        df = spark.read.parquet(f"{folder}/{turn}")
        return df, df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    both = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars, state = stored(links.where(F.col("a") != F.col("b")).select(*both).distinct())
    while True:
        # Every node learns the smallest of itself and its neighbours; larger neighbours are linked to that.
        ways = stars.union(stars.select(F.col("b"), F.col("a")))
        least = ways.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = ways.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        # Then a node's smaller neighbours, and the node itself, are linked to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars, now = stored(small.where(F.col("a") != F.col("b")).distinct())
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
