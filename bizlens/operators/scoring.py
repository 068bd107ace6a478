"""Fixed default scorecard and the joins that attach scores to applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "age", "income", "experience_years", "credit_history_years",
    "existing_loans", "loan_amount", "region", "employment_type",
)
NUMERIC_FEATURES = FEATURES[:6]
CATEGORICAL_FEATURES = FEATURES[6:]

# Scorecard weights of the linear risk score.
WEIGHTS = {
    "income": -0.00002,
    "existing_loans": 0.35,
    "debt_to_income": 2.2,
    "credit_history_years": -0.05,
    "experience_years": -0.02,
}
# Extra risk for employment types: unemployed ("Не работает") and self-employed ("Самозанятость").
EMPLOYMENT_OFFSETS = {"Не работает": 1.4, "Самозанятость": 0.3}
INTERCEPT = 1.2


def risk_scorecard(apps: DataFrame) -> DataFrame:
    """Debt-to-income, linear risk score and default probability per application.

    A null numeric input makes the dependent outputs null; unknown or null
    employment types add no offset.
    """
    dti = F.col("loan_amount") / (F.col("income") * 12 + 1)
    offset = F.lit(0.0)
    for value, extra in EMPLOYMENT_OFFSETS.items():
        offset = F.when(F.col("employment_type") == F.lit(value), F.lit(extra)).otherwise(offset)
    score = (
        F.lit(WEIGHTS["income"]) * F.col("income")
        + F.lit(WEIGHTS["existing_loans"]) * F.col("existing_loans")
        + F.lit(WEIGHTS["debt_to_income"]) * F.col("debt_to_income")
        + F.lit(WEIGHTS["credit_history_years"]) * F.col("credit_history_years")
        + F.lit(WEIGHTS["experience_years"]) * F.col("experience_years")
        + offset
    )
    return (
        apps.withColumn("debt_to_income", dti.cast("double"))
        .withColumn("risk_score", score.cast("double"))
        .withColumn("probability", 1 / (1 + F.exp(-(F.col("risk_score") - F.lit(INTERCEPT)))))
        .select("application_id", "debt_to_income", "risk_score", "probability")
    )


def scored_labels(apps: DataFrame, scores: DataFrame) -> DataFrame:
    """(model, application_id, label, score) for stored scores, null scores skipped."""
    labels = apps.select("application_id", F.col("default").alias("label"))
    return (
        scores.where(F.col("default_proba").isNotNull())
        .select("application_id", "model", F.col("default_proba").alias("score"))
        .join(labels, "application_id")
    )


def scored_applications(apps: DataFrame, scores: DataFrame, model: str = "boosted") -> DataFrame:
    """Applications with one model's non-null score: eight features, default_true, default_proba."""
    chosen = scores.where((F.col("model") == F.lit(model)) & F.col("default_proba").isNotNull()).select(
        "application_id", "default_proba"
    )
    return apps.join(chosen, "application_id").select(
        "application_id", *FEATURES, F.col("default").alias("default_true"), "default_proba"
    )
