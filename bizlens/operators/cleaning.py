"""Cleaning of a raw help-desk export.

The export arrives as text: labels in many spellings, two timestamp layouts mixed
row by row, free-text ratings and exact copies of rows. Deduplication happens on
the raw values first; every other step is a per-row projection, so the whole
cleaning is one shuffle (the deduplication) plus one pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.dates import parse_minute_timestamp, seconds_between
from bizlens.functions.text import fill_blank, normalize_label

RAW_COLUMNS = ("ticket_id", "created", "closed", "department", "type", "status", "operator", "rating")
UNASSIGNED = "Не назначен"  # label for tickets without an operator ("not assigned")
SLA_HOURS = 24
# A rating counts only when the raw value is exactly one digit.
RATING_PATTERN = r"\A[0-9]\z"


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal to another on every column, nulls equal, text as stored.

    The aggregation combines copies map-side before the shuffle, so a row copied
    many times costs no more than the partitions it appears in.
    """
    return df.dropDuplicates()


def row_digest(df: DataFrame, columns=None):
    """SHA-256 of a row's values: nulls, empty strings and padding all distinguished.

    A compact key for deduplicating rows where the full row would be costly to keep,
    such as the state of a streaming deduplication.
    """
    cols = list(columns or df.columns)
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def dedupe_audit(raw: DataFrame) -> DataFrame:
    """Rows read and exact copies removed, in one row, from a single aggregation."""
    groups = raw.groupBy(*raw.columns).count()
    return groups.agg(
        F.sum("count").cast("bigint").alias("loaded"),
        F.sum(F.col("count") - 1).cast("bigint").alias("removed"),
    ).select(F.coalesce("loaded", F.lit(0)).alias("loaded"), F.coalesce("removed", F.lit(0)).alias("removed"))


def extract_rating(c, pattern: str = RATING_PATTERN):
    """The integer value of a one-digit rating; anything else is null."""
    return F.when(c.rlike(pattern), c.cast("int"))


def clean(deduped: DataFrame, sla_hours: float = SLA_HOURS) -> DataFrame:
    """Typed, normalised tickets with resolution hours and the SLA flag.

    ``hours`` is null unless both timestamps parse; ``in_sla`` is false then.
    The exact duration in seconds is kept as ``seconds`` for exact aggregates.
    """
    created = parse_minute_timestamp(F.col("created"))
    closed = parse_minute_timestamp(F.col("closed"))
    typed = deduped.select(
        "ticket_id",
        created.alias("created"),
        closed.alias("closed"),
        normalize_label(F.col("department")).alias("department"),
        "type",
        normalize_label(F.col("status")).alias("status"),
        fill_blank(F.col("operator"), UNASSIGNED).alias("operator"),
        extract_rating(F.col("rating")).alias("rating"),
    )
    seconds = seconds_between(F.col("created"), F.col("closed"))
    return typed.withColumn("seconds", seconds).withColumns(
        {
            "hours": F.col("seconds") / F.lit(3600.0),
            "in_sla": F.coalesce(F.col("seconds") <= F.lit(sla_hours * 3600), F.lit(False)),
        }
    ).select(*typed.columns, "hours", "in_sla", "seconds")


def clean_tickets(raw: DataFrame, sla_hours: float = SLA_HOURS) -> DataFrame:
    """Deduplicate the raw export, then clean it (without the helper column)."""
    return clean(dedupe_rows(raw), sla_hours).drop("seconds")
