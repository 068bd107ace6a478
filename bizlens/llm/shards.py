"""Contiguous shards of nearly equal bytes.

Each stored partition adds up its own bytes; running sums over these totals say where a
partition begins in the whole table, and running sums inside it place each row. A shard is
an equal share of the whole range, so every row finds its shard without a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.stored import free_name
from bizlens.session import run_dir

ROW_BYTES = 16  # what a row takes besides its text


def text_bytes(text: str = "text", row_bytes: int = ROW_BYTES) -> Column:
    """UTF-8 bytes of a text (null: none) and a fixed size per row."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + F.lit(row_bytes)


def shard_by_bytes(rows: DataFrame, shards: int, size: Column) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0.

    Shards follow the order in which the rows are stored and differ in bytes by less than
    two rows. ``size`` must be positive. Equal rows are separate rows; columns of ``rows``
    named like the added ones are replaced; a table without rows gives none. The rows are
    written to the shared folder first, so that their order can't change between steps:
    select no more columns than the result needs. Places are worked out from sizes alone and
    joined to the rows in the end.
    """
    folder = run_dir(rows.sparkSession, "shards")
    sized = rows.withColumn("size", size).drop("shard", "slot")
    at = free_name(sized, "_row")
    sized.withColumn(at, F.monotonically_increasing_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    # An id counts the rows of a partition in its lower 33 bits, below the number of the partition.
    places = stored.select(F.shiftright(at, 33).cast("int").alias("part"), F.col(at).alias("row"), "size")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = places.groupBy("part").agg(F.sum("size").alias("bytes"))
    ahead = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("ahead"), F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    begin = F.col("ahead") + F.sum("size").over(Window.partitionBy("part").orderBy("row")) - F.col("size")
    placed = (
        places.join(ahead, "part")
        .withColumn("shard", F.floor(begin * F.lit(shards) / F.col("total")).cast("int"))
        .withColumn("slot", F.row_number().over(Window.partitionBy("part", "shard").orderBy("row")) - 1)
    )
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    found = placed.join(first, ["shard", "part"]).select(F.col("row").alias(at), "shard", (F.col("first") + F.col("slot")).alias("slot"))
    return stored.join(found, at).select(*sized.columns, "shard", "slot")
