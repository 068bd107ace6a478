"""Risk slices over scored applications: filters, flags, KPIs and review queues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.operators.evaluation import score_histogram

HIGH_RISK = "Высокий риск"  # high risk
LOW_RISK = "Низкий риск"  # low risk


def filter_domains(scored: DataFrame) -> DataFrame:
    """(field, kind, value): distinct regions and employment types, lowest and highest age."""
    options = (
        scored.select(
            F.inline(F.array(
                F.struct(F.lit("region").alias("field"), F.col("region").alias("value")),
                F.struct(F.lit("employment_type").alias("field"), F.col("employment_type").alias("value")),
            ))
        )
        .where(F.col("value").isNotNull())
        .distinct()
        .select("field", F.lit("option").alias("kind"), "value")
    )
    ages = scored.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).select(
        F.inline(F.array(
            F.struct(F.lit("age").alias("field"), F.lit("min").alias("kind"), F.col("lo").cast("string").alias("value")),
            F.struct(F.lit("age").alias("field"), F.lit("max").alias("kind"), F.col("hi").cast("string").alias("value")),
        ))
    ).where(F.col("value").isNotNull())
    return options.unionByName(ages).orderBy("field", "kind", "value")


def _member(col: str, values: Sequence[str] | None) -> Column:
    if values is None:
        return F.col(col).isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return F.col(col).isin(list(values))


def slice_applications(
    scored: DataFrame,
    regions: Sequence[str] | None = None,
    employment: Sequence[str] | None = None,
    age_min: int | None = None,
    age_max: int | None = None,
) -> DataFrame:
    """Rows whose region and employment type are chosen and whose age is in range.

    ``None`` means every offered value (every non-null value, or the observed age
    range); an empty list keeps nothing; a null never matches.
    """
    age = F.col("age").isNotNull()
    if age_min is not None:
        age = age & (F.col("age") >= F.lit(age_min))
    if age_max is not None:
        age = age & (F.col("age") <= F.lit(age_max))
    return scored.where(_member("region", regions) & _member("employment_type", employment) & age)


def risk_flag_column(threshold: float = 0.5) -> Column:
    return F.when(F.col("default_proba") >= F.lit(threshold), F.lit(HIGH_RISK)).otherwise(F.lit(LOW_RISK))


def risk_flag(slice_: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each slice row with ``risk_flag`` high when ``default_proba >= threshold``."""
    return slice_.select("application_id", "default_proba", risk_flag_column(threshold).alias("risk_flag"))


def slice_kpis(slice_: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Applications, mean probability, high-risk count and defaults of a slice."""
    return slice_.agg(
        F.count(F.lit(1)).alias("applications"),
        F.avg("default_proba").alias("mean_proba"),
        F.count_if(F.col("default_proba") >= F.lit(threshold)).alias("high_risk"),
        F.coalesce(F.sum("default_true"), F.lit(0)).cast("bigint").alias("defaults"),
    )


def risk_by_segment(slice_: DataFrame, by: str = "employment_type") -> DataFrame:
    """Mean default probability per value of ``by``, lowest first."""
    return (
        slice_.groupBy(F.col(by).alias("segment"))
        .agg(F.avg("default_proba").alias("mean_proba"))
        .orderBy("mean_proba", "segment")
    )


def high_risk_queue(slice_: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every high-risk row of the slice, riskiest first, without a limit."""
    return (
        slice_.where(F.col("default_proba") >= F.lit(threshold))
        .select("application_id", "age", "income", "employment_type", "region", "existing_loans", "default_proba")
        .orderBy(F.desc("default_proba"), F.asc("application_id"))
    )


def slice_score_histogram(slice_: DataFrame, bins: int = 25) -> DataFrame:
    """Per true class of the slice, an equal-width histogram of default probability."""
    scored = slice_.select(F.col("default_true").alias("label"), F.col("default_proba").alias("score"))
    return score_histogram(scored, bins, groups=())
