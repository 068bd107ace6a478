"""Weekly ticket counts and the service summary, maintained over a streamed export.

Exact copies are removed across batches by streaming deduplication on all raw
columns; the aggregates then count each distinct row once, late rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import week_end
from bizlens.operators import cleaning, service
from bizlens.operators.ordered import weighted_median
from bizlens.session import run_dir
from bizlens.streaming.common import complete_aggregate, stream_table, table_source


def _clean_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """Cleaned tickets from the stream, exact copies dropped across batches.

    The deduplication state holds a 32-byte digest of each distinct raw row rather
    than the row itself.
    """
    raw = stream_table(spark, source, "ticket_export", max_files)
    keyed = raw.withColumn("_row", cleaning.row_digest(raw, cleaning.RAW_COLUMNS))
    return cleaning.clean(keyed.dropDuplicates(["_row"]).drop("_row"))


def week_counts_stream(
    spark: SparkSession, source: str, checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Process the available export files and return the current weekly report."""
    counts = (
        _clean_stream(spark, source, max_files)
        .where(F.col("created").isNotNull())
        .groupBy(week_end(F.col("created")).alias("week_end"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    complete_aggregate(counts, checkpoint, out)
    return service.fill_weeks(spark.read.parquet(out))


def ticket_week_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Weekly ticket counts, zeros included, from the export read as a stream."""
    run = run_dir(spark, "ticket_week_stream")
    return week_counts_stream(
        spark, table_source(root, "ticket_export"), f"{run}/checkpoint", f"{run}/weekly", max_files
    )


def _status_class(status):
    return (
        F.when(status == F.lit(service.RESOLVED), F.lit("resolved"))
        .when(status == F.lit(service.IN_PROGRESS), F.lit("in_progress"))
        .when(status == F.lit(service.REJECTED), F.lit("rejected"))
        .otherwise(F.lit("other"))
    )


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """The nine summary metrics from counts per (status class, seconds, rating)."""
    n = F.col("n")
    closed = F.col("seconds").isNotNull()
    parts = counts.agg(
        F.sum(n).alias("total"),
        F.sum(F.when(F.col("status_class") == "resolved", n).otherwise(0)).alias("resolved"),
        F.sum(F.when(F.col("status_class") == "in_progress", n).otherwise(0)).alias("in_progress"),
        F.sum(F.when(F.col("status_class") == "rejected", n).otherwise(0)).alias("rejected"),
        F.sum(F.when(closed, n).otherwise(0)).alias("closed"),
        F.sum(n * F.col("seconds")).alias("seconds"),
        F.sum(F.when(closed & (F.col("seconds") <= cleaning.SLA_HOURS * 3600), n).otherwise(0)).alias("in_sla"),
        F.sum(n * F.col("rating")).alias("rating_sum"),
        F.sum(F.when(F.col("rating").isNotNull(), n).otherwise(0)).alias("rated"),
        F.sum(F.when(F.col("rating").isNull(), n).otherwise(0)).alias("unrated"),
    )
    median = weighted_median(counts.where(closed), "seconds", "n").select(
        F.col("median").alias("median_seconds")
    )
    return service.summary_from_parts(parts.crossJoin(median))


def summary_stream(
    spark: SparkSession, source: str, checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Process the available export files and return the current nine-metric summary."""
    counts = (
        _clean_stream(spark, source, max_files)
        .groupBy(_status_class(F.col("status")).alias("status_class"), "seconds", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    complete_aggregate(counts, checkpoint, out)
    return summary_from_counts(spark.read.parquet(out))


def ticket_summary_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The service summary with an exact median, from the export read as a stream."""
    run = run_dir(spark, "ticket_summary_stream")
    return summary_stream(
        spark, table_source(root, "ticket_export"), f"{run}/checkpoint", f"{run}/counts", max_files
    )
