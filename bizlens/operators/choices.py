"""Choosing cut-offs and models from stored scores: by cost, and by a test of ranking quality."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.stats import two_sided_z
from bizlens.operators.evaluation import roc_points
from bizlens.operators.ordered import prefix_sums, quantile_bucket

COST = "decimal(38,2)"


def cheapest_cutoff(scored: DataFrame, margin: float = 0.2, group: str = "model", amount: str = "loan_amount") -> DataFrame:
    """Per model: the score from which applications should be refused so that mistakes cost least.

    An accepted default costs its ``amount``, a refused reliable client ``margin`` times theirs.
    Refusing nobody, a null cut-off, is a candidate too; of equally cheap ones the one that refuses
    fewest is chosen. Amounts are added up per distinct score, from the highest score down.
    """
    share = F.lit(Decimal(str(margin)))
    bad, money = F.col("label") == 1, F.col(amount).cast("decimal(20,0)")
    counts = scored.groupBy(group, "score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad"),
        F.sum(F.when(bad, money).otherwise(0)).alias("lost"), F.sum(F.when(~bad, money).otherwise(0)).alias("missed"),
    )
    totals = counts.groupBy(group).agg(
        F.sum("bad").alias("all_bad"), F.sum("lost").alias("all_lost"),
        F.sum(F.when(F.col("score") >= 0.5, F.col("missed") * share).otherwise(F.col("lost"))).cast(COST).alias("cost_at_half"),
    )
    ranged = quantile_bucket(counts, [group], "score").withColumn("_bucket", -F.col("_bucket"))
    refused = prefix_sums(ranged, [group], "_bucket", [F.desc("score")], ["n", "bad", "lost", "missed"])
    cost = F.col("all_lost") - F.col("cum_lost") + F.col("cum_missed") * share
    options = refused.join(F.broadcast(totals), group).groupBy(group).agg(F.min(F.struct(  # one row of totals per model
        cost.cast(COST).alias("cost"), F.col("cum_n").alias("refused"), F.col("score").alias("cutoff"),
        (F.col("all_bad") - F.col("cum_bad")).alias("missed_defaults"),
    )).alias("best"))
    nobody = F.struct(
        F.col("all_lost").cast(COST).alias("cost"), F.lit(0).cast("bigint").alias("refused"),
        F.lit(None).cast("double").alias("cutoff"), F.col("all_bad").alias("missed_defaults"),
    )
    return options.join(totals, group).withColumn("best", F.least("best", nobody)).select(
        group, "best.cutoff", "best.cost", "best.refused", "best.missed_defaults", "cost_at_half",
        F.col("all_lost").cast(COST).alias("cost_accept_all"),
    ).orderBy(group)


def model_gain_test(
    scored: DataFrame, better: str = "boosted", base: str = "baseline", alpha: float = 0.05, key: str = "application_id"
) -> DataFrame:
    """Whether model ``better`` ranks defaults higher than model ``base``, or the gap may be chance.

    The areas under both ROC curves are compared over the applications that both have scored, with
    DeLong's standard error: the spread over applications of the difference between the two models'
    shares of the other class that each ranks correctly. One row; what a missing class leaves
    undefined is null.
    """
    pair = scored.where(F.col("model").isin(better, base)).groupBy(key).agg(
        F.first("label").alias("label"),
        F.max(F.when(F.col("model") == F.lit(better), F.col("score"))).alias("better"),
        F.max(F.when(F.col("model") == F.lit(base), F.col("score"))).alias("base"),
    ).where(F.col("better").isNotNull() & F.col("base").isNotNull())
    long = pair.select("label", F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("score")) for m in ("better", "base")])))
    points = roc_points(long, "model")
    shares = points.select(
        "model", "score",
        F.when(F.col("N") > 0, (F.col("N") - F.col("cum_neg") + F.col("neg") / 2) / F.col("N")).alias("_bad"),
        F.when(F.col("P") > 0, (F.col("cum_pos") - F.col("pos") / 2) / F.col("P")).alias("_good"),
    )
    for m in ("better", "base"):
        side = shares.where(F.col("model") == m).select(F.col("score").alias(m), F.col("_bad").alias(f"{m}_bad"), F.col("_good").alias(f"{m}_good"))
        pair = pair.join(side, m)
    bad = F.col("label") == 1
    gain = F.when(bad, F.col("better_bad") - F.col("base_bad")), F.when(~bad, F.col("better_good") - F.col("base_good"))
    parts = pair.agg(
        F.count_if(bad).alias("defaults"), F.count_if(~bad).alias("non_defaults"),
        F.avg(F.when(bad, F.col("better_bad"))).alias("auc_boosted"), F.avg(F.when(bad, F.col("base_bad"))).alias("auc_baseline"),
        F.var_samp(gain[0]).alias("_s1"), F.var_samp(gain[1]).alias("_s0"),
    )
    diff = F.col("auc_boosted") - F.col("auc_baseline")
    m, k = (F.when(F.col(c) > 0, F.col(c)) for c in ("defaults", "non_defaults"))
    margin = F.lit(round(two_sided_z(alpha), 6)) * F.col("se")
    return parts.withColumn("diff", diff).withColumn("se", F.sqrt(F.col("_s1") / m + F.col("_s0") / k)).select(
        "defaults", "non_defaults", "auc_boosted", "auc_baseline", "diff", "se", (F.col("diff") - margin).alias("ci_low"),
        (F.col("diff") + margin).alias("ci_high"), (F.col("diff") - margin > 0).alias("better"),
    )
