"""Scoring credit applications with the fixed scorecard as they arrive.

Scored rows are appended to a Parquet table by the file sink, whose commit log
makes each micro-batch visible exactly once, so a stop and restart never writes an
application twice or loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators.scoring import risk_scorecard
from bizlens.session import run_dir
from bizlens.streaming.common import run_to_end, stream_table, table_source


def scoring_stream(
    spark: SparkSession, source: str, checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Score the available application files into ``out`` and return the scored table."""
    apps = stream_table(spark, source, "credit_applications", max_files)
    query = (
        risk_scorecard(apps)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(out)


def application_scoring_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Applications scored by the scorecard, appended as they stream in."""
    run = run_dir(spark, "application_scoring_stream")
    return scoring_stream(
        spark, table_source(root, "credit_applications"), f"{run}/checkpoint", f"{run}/scored", max_files
    )
