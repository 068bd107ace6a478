"""Service-level reports over cleaned tickets.

All ratios are rounded exactly and half to even: hours come from whole seconds,
shares from counts. Each report is one aggregation; the weekly report adds a
calendar of consecutive weeks generated from the aggregated range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import week_end
from bizlens.functions.rounding import round_ratio
from bizlens.operators.ordered import weighted_median

RESOLVED = "Решено"  # resolved
IN_PROGRESS = "В работе"  # in progress
REJECTED = "Отклонено"  # rejected

SUMMARY_METRICS = (
    "total", "resolved", "in_progress", "rejected", "mean_hours",
    "median_hours", "sla_pct", "mean_rating", "unrated",
)


def _even(num, den, digits):
    return round_ratio(num, den, digits, half="even").cast("double")


def summary_from_parts(parts: DataFrame) -> DataFrame:
    """Nine (metric, value) rows from the one-row aggregate of :func:`summary_parts`."""
    closed = F.col("closed")
    values = {
        "total": F.col("total").cast("double"),
        "resolved": F.col("resolved").cast("double"),
        "in_progress": F.col("in_progress").cast("double"),
        "rejected": F.col("rejected").cast("double"),
        "mean_hours": _even(F.col("seconds"), closed * 3600, 1),
        "median_hours": _even(F.col("median_seconds") * 2, F.lit(7200), 1),
        "sla_pct": _even(F.col("in_sla") * 100, closed, 1),
        "mean_rating": _even(F.col("rating_sum"), F.col("rated"), 2),
        "unrated": F.col("unrated").cast("double"),
    }
    rows = F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value")) for k, v in values.items()])
    return parts.select(F.inline(rows))


def summary_parts(tickets: DataFrame) -> DataFrame:
    """One row of exact counts and sums behind the summary metrics, all but the median."""
    status = F.col("status")
    has_hours = F.col("seconds").isNotNull()
    return tickets.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == F.lit(RESOLVED)).alias("resolved"),
        F.count_if(status == F.lit(IN_PROGRESS)).alias("in_progress"),
        F.count_if(status == F.lit(REJECTED)).alias("rejected"),
        F.count("seconds").alias("closed"),
        F.sum("seconds").alias("seconds"),
        F.count_if(has_hours & F.col("in_sla")).alias("in_sla"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
        F.count_if(F.col("rating").isNull()).alias("unrated"),
    )


def ticket_summary(tickets: DataFrame) -> DataFrame:
    """Nine headline metrics; time metrics over closed tickets (hours present).

    The exact median comes from counts per duration, so durations never meet in one task.
    """
    durations = tickets.where(F.col("seconds").isNotNull()).groupBy("seconds").agg(F.count(F.lit(1)).alias("n"))
    median = weighted_median(durations, "seconds", "n").withColumnRenamed("median", "median_seconds")
    return summary_from_parts(summary_parts(tickets).crossJoin(median))


def tickets_by_department(tickets: DataFrame) -> DataFrame:
    """Closed tickets per department: count, mean hours, SLA percent, mean rating."""
    closed = tickets.where(F.col("seconds").isNotNull() & F.col("department").isNotNull())
    agg = closed.groupBy("department").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("seconds").alias("seconds"),
        F.count_if("in_sla").alias("in_sla"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )
    share = round_ratio(F.col("in_sla"), F.col("tickets"), 2, half="even")
    return agg.select(
        "department",
        "tickets",
        _even(F.col("seconds"), F.col("tickets") * 3600, 2).alias("avg_hours"),
        (share * 100).cast("double").alias("sla_pct"),
        _even(F.col("rating_sum"), F.col("rated"), 2).alias("avg_rating"),
    ).orderBy("department")


def tickets_by_type(tickets: DataFrame) -> DataFrame:
    """All tickets per request type with their mean rating."""
    agg = tickets.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )
    return agg.select(
        "type", "tickets", _even(F.col("rating_sum"), F.col("rated"), 2).alias("avg_rating")
    ).orderBy("type")


def weekly_counts(tickets: DataFrame) -> DataFrame:
    """Tickets created per week, keyed by the week's Sunday."""
    return (
        tickets.where(F.col("created").isNotNull())
        .groupBy(week_end(F.col("created")).alias("week_end"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def fill_weeks(counts: DataFrame) -> DataFrame:
    """Every week from the first to the last of ``counts``, empty weeks as 0, labelled dd.MM."""
    calendar = counts.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )
    return (
        calendar.join(counts, "week_end", "left")
        .select(
            "week_end",
            F.date_format("week_end", "dd.MM").alias("week_label"),
            F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        )
        .orderBy("week_end")
    )


def tickets_by_week(tickets: DataFrame) -> DataFrame:
    """Tickets opened per Monday-to-Sunday week, consecutive weeks, zeros included."""
    return fill_weeks(weekly_counts(tickets))


def approx_median_resolution(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median hours per department and over all closed tickets.

    One pass with grouping sets: the per-department rows and the total row
    (department null) come from the same shuffle of mergeable quantile sketches.
    """
    closed = tickets.where(F.col("hours").isNotNull())
    return (
        closed.rollup("department")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.percentile_approx("hours", 0.5, accuracy).alias("median_hours"),
            F.grouping_id().alias("gid"),
        )
        .where((F.col("gid") == 1) | F.col("department").isNotNull())
        .select("department", "tickets", "median_hours")
        .orderBy(F.asc_nulls_last("department"))
    )


def operator_workload(tickets: DataFrame) -> DataFrame:
    """Per cleaned operator: tickets, closed tickets, mean hours, SLA percent, mean rating.

    Time measures are over the operator's closed tickets; rounding is exact, half to even.
    """
    closed = F.col("seconds").isNotNull()
    agg = tickets.groupBy("operator").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("seconds").alias("closed"),
        F.sum("seconds").alias("seconds"),
        F.count_if(closed & F.col("in_sla")).alias("in_sla"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )
    return agg.select(
        "operator",
        "tickets",
        "closed",
        _even(F.col("seconds"), F.col("closed") * 3600, 2).alias("avg_hours"),
        _even(F.col("in_sla") * 100, F.col("closed"), 1).alias("sla_pct"),
        _even(F.col("rating_sum"), F.col("rated"), 2).alias("avg_rating"),
    ).orderBy(F.desc("tickets"), "operator")


def weekly_sla_trend(tickets: DataFrame) -> DataFrame:
    """Per week of creation: tickets closed, mean hours and SLA percent of those closed.

    Only weeks with closed tickets appear; rounding is exact, half to even.
    """
    closed = tickets.where(F.col("created").isNotNull() & F.col("seconds").isNotNull())
    agg = closed.groupBy(week_end(F.col("created")).alias("week_end")).agg(
        F.count(F.lit(1)).alias("closed"),
        F.sum("seconds").alias("seconds"),
        F.count_if("in_sla").alias("in_sla"),
    )
    return agg.select(
        "week_end",
        F.date_format("week_end", "dd.MM").alias("week_label"),
        "closed",
        _even(F.col("seconds"), F.col("closed") * 3600, 2).alias("avg_hours"),
        _even(F.col("in_sla") * 100, F.col("closed"), 1).alias("sla_pct"),
    ).orderBy("week_end")


def ticket_backlog(tickets: DataFrame) -> DataFrame:
    """Tickets opened, closed and still open at the end of each calendar day.

    Every ticket adds one on the day it was opened and takes one away on the day it was closed;
    running sums over the days give the backlog. Tickets without a creation time, closed before
    they were created, or neither closed nor in progress are left out.
    """
    closed, waiting = F.col("closed"), F.col("status") == F.lit(IN_PROGRESS)
    counted = tickets.where(F.col("created").isNotNull() & F.coalesce(closed >= F.col("created"), waiting))
    events = counted.select(F.inline(F.array(
        F.struct(F.to_date("created").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.to_date("closed").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))).where(F.col("day").isNotNull())
    per_day = events.groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    calendar = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    return calendar.join(per_day, "day", "left").fillna(0, ["opened", "closed"]).select(
        "day", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end")
    ).orderBy("day")
