"""Intermediate tables in the shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy, which survives lost executors.

    Spark deletes shuffle files once the plan that made them is garbage. A job of many
    steps would otherwise hold those of all its steps on disk, so garbage is collected here.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, for a helper column beside the user's own."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
