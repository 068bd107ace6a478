"""Per-arm users and converting users, kept current as the assignment log streams in.

Users are counted once per arm by streaming deduplication on (experiment, group,
user); converting users likewise among rows with a conversion. No watermark is
used, so rows assigned days earlier than others still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import run_dir
from bizlens.streaming.common import complete_aggregate, stream_table, table_source

KEYS = ["experiment", "group", "user_id"]


def conversion_stream(
    spark: SparkSession, source: str, checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Process the available log files and return (experiment, group, n, conversions, rate)."""
    log = stream_table(spark, source, "experiment_users", max_files).where(
        F.col("group").isNotNull() & F.col("converted").isNotNull()
    )
    users = log.select(*KEYS).dropDuplicates(KEYS).groupBy("experiment", "group").agg(
        F.count(F.lit(1)).alias("n")
    )
    converters = (
        log.where(F.col("converted") == 1)
        .select(*KEYS)
        .dropDuplicates(KEYS)
        .groupBy("experiment", "group")
        .agg(F.count(F.lit(1)).alias("conversions"))
    )
    complete_aggregate(users, f"{checkpoint}/users", f"{out}/users")
    complete_aggregate(converters, f"{checkpoint}/converters", f"{out}/converters")
    n = spark.read.parquet(f"{out}/users")
    x = spark.read.parquet(f"{out}/converters")
    return (
        n.join(x, ["experiment", "group"], "left")
        .select(
            "experiment", "group", F.col("n").cast("bigint").alias("n"),
            F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
        )
        .withColumn("rate", F.col("conversions") / F.col("n"))
        .orderBy("experiment", "group")
    )


def experiment_conversion_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Per-arm users, converters and rate from the assignment log read as a stream."""
    run = run_dir(spark, "experiment_conversion_stream")
    return conversion_stream(
        spark, table_source(root, "experiment_users"), f"{run}/checkpoint", f"{run}/arms", max_files
    )
