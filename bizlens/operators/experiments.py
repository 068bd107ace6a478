"""A/B-test statistics for many experiments at once.

Every statistic derives from four numbers per experiment: users and converting
users of the control and test arms. Those come from two aggregations: one row
per (experiment, arm, user), which collapses repeated log rows and is keyed by
user so a dominant experiment spreads over all tasks, then a partial-aggregated
count per arm. The statistics are column arithmetic on one row per experiment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.stats import normal_quantile, two_sided_p, two_sided_z
from bizlens.functions.text import strip

CONTROL = "control"
TEST = "test"
ALPHA = 0.05
MDE = 0.15
POWER = 0.8
MIXTURE = 0.01  # typical size of a difference in rates that repeated looks are tuned to


def user_arms(users: DataFrame, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """One row per (by, group, user) with ``converted`` = 1 if any of its rows converted.

    Rows with a null group or null conversion flag are ignored.
    """
    valid = users.where(F.col("group").isNotNull() & F.col("converted").isNotNull())
    return valid.groupBy(*by, "group", "user_id").agg(
        F.max((F.col("converted") == 1).cast("int")).alias("converted")
    )


def arm_totals(per_user: DataFrame, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Users and converting users per (by, group)."""
    return per_user.groupBy(*by, "group").agg(
        F.count(F.lit(1)).alias("n"), F.sum("converted").cast("bigint").alias("conversions")
    )


def conversion_by_group(users: DataFrame, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Users, converters and conversion rate of every arm, groups as stored."""
    arms = arm_totals(user_arms(users, by), by)
    return arms.select(
        *by, "group", "n", "conversions", (F.col("conversions") / F.col("n")).alias("rate")
    ).orderBy(*by, "group")


def control_vs_test(
    users: DataFrame,
    by: Sequence[str] = ("experiment",),
    control: str = CONTROL,
    test: str = TEST,
) -> DataFrame:
    """One row per experiment with n_c, x_c, n_t, x_t (null for a missing arm)."""
    arms = arm_totals(user_arms(users, by), by)

    def pick(arm: str, col: str):
        return F.max(F.when(F.col("group") == F.lit(arm), F.col(col)))

    pivoted = arms.groupBy(*by).agg(
        pick(control, "n").alias("n_c"),
        pick(control, "conversions").alias("x_c"),
        pick(test, "n").alias("n_t"),
        pick(test, "conversions").alias("x_t"),
    )
    experiments = users.select(*by).distinct()
    return experiments.join(pivoted, list(by), "left")


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"p_c": F.col("x_c") / F.col("n_c"), "p_t": F.col("x_t") / F.col("n_t")}
    )


def _z_columns(alpha: float) -> dict:
    n_c, n_t = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    q = (F.col("x_c") + F.col("x_t")) / (n_c + n_t)
    valid = F.col("n_c").isNotNull() & F.col("n_t").isNotNull() & (q > 0) & (q < 1)
    z = F.when(valid, (F.col("p_t") - F.col("p_c")) / F.sqrt(q * (1 - q) * (1 / n_c + 1 / n_t)))
    p = two_sided_p(z)
    return {"z": z, "p_value": p, "significant": p < F.lit(alpha)}


def proportion_ztest(users: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Pooled two-proportion z-test of test against control, two-sided."""
    stats = _rates(control_vs_test(users, by)).withColumns(_z_columns(alpha))
    return stats.select(*by, "z", "p_value", "significant").orderBy(*by)


def _interval_columns(alpha: float) -> dict:
    z_star = two_sided_z(alpha)
    p_c, p_t = F.col("p_c"), F.col("p_t")
    both = F.col("n_c").isNotNull() & F.col("n_t").isNotNull()
    diff = F.when(both, p_t - p_c)
    se = F.sqrt(p_c * (1 - p_c) / F.col("n_c") + p_t * (1 - p_t) / F.col("n_t"))
    return {
        "diff": diff,
        "ci_low": diff - F.lit(z_star) * se,
        "ci_high": diff + F.lit(z_star) * se,
        "relative_uplift": F.when(p_c != 0, diff / p_c),
    }


def uplift_interval(users: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Test minus control conversion with its unpooled interval and relative uplift."""
    stats = _rates(control_vs_test(users, by)).withColumns(_interval_columns(alpha))
    return stats.select(*by, "diff", "ci_low", "ci_high", "relative_uplift").orderBy(*by)


def wilson_interval(users: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Wilson score interval of each arm's conversion rate."""
    z = two_sided_z(alpha)
    arms = conversion_by_group(users, by)
    n, p = F.col("n").cast("double"), F.col("rate")
    centre = p + F.lit(z * z) / (2 * n)
    margin = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z * z) / (4 * n * n))
    denom = 1 + F.lit(z * z) / n
    return arms.select(
        *by, "group", "rate",
        F.least(p, F.greatest(F.lit(0.0), (centre - margin) / denom)).alias("low"),
        F.greatest(p, F.least(F.lit(1.0), (centre + margin) / denom)).alias("high"),
    ).orderBy(*by, "group")


def _required_n(mde: float, power: float, alpha: float):
    k = (two_sided_z(alpha) + normal_quantile(power)) ** 2
    p_c = F.col("p_c")
    return F.when(F.col("n_c").isNotNull() & (p_c != 0), F.lit(k) * p_c * (1 - p_c) / ((F.lit(mde) * p_c) ** 2))


def sample_adequacy(
    users: DataFrame, mde: float = MDE, power: float = POWER, alpha: float = ALPHA,
    by: Sequence[str] = ("experiment",),
) -> DataFrame:
    """Users needed per arm to detect a relative lift ``mde``, next to the users collected.

    ``required_n`` is the one-sample formula; two independent arms need about twice
    as many users each, reported as ``required_n_two_sample``.
    """
    stats = _rates(control_vs_test(users, by)).withColumn("required_n", _required_n(mde, power, alpha))
    return stats.select(
        *by,
        "required_n",
        (F.col("required_n") * 2).alias("required_n_two_sample"),
        F.coalesce("n_c", F.lit(0)).cast("bigint").alias("n_control"),
        F.coalesce("n_t", F.lit(0)).cast("bigint").alias("n_test"),
    ).orderBy(*by)


def chi_square_test(users: DataFrame, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """2×2 chi-square test of arm against conversion, without continuity correction.

    Computed in doubles, so products of large counts cannot overflow; equals z².
    """
    return chi_square_of_counts(control_vs_test(users, by), by)


def chi_square_of_counts(d: DataFrame, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Chi-square statistic and p-value from per-experiment n_c, x_c, n_t, x_t."""
    a = F.col("x_c").cast("double")
    b = (F.col("n_c") - F.col("x_c")).cast("double")
    c = F.col("x_t").cast("double")
    dd = (F.col("n_t") - F.col("x_t")).cast("double")
    margins = (a + b) * (c + dd) * (a + c) * (b + dd)
    chi2 = F.when(margins > 0, (a + b + c + dd) * (a * dd - b * c) ** 2 / margins)
    return d.select(*by, chi2.alias("chi2")).select(
        *by, "chi2", two_sided_p(F.sqrt("chi2")).alias("p_value")
    ).orderBy(*by)


def ab_test_report(
    users: DataFrame, alpha: float = ALPHA, mde: float = MDE, power: float = POWER,
    by: Sequence[str] = ("experiment",),
) -> DataFrame:
    """Rates, pooled z-test, unpooled interval, uplift and required sample per experiment."""
    stats = (
        _rates(control_vs_test(users, by))
        .withColumns(_z_columns(alpha))
        .withColumns(_interval_columns(alpha))
        .withColumn("required_n", _required_n(mde, power, alpha))
    )
    return stats.select(
        *by,
        F.col("n_c").alias("n_control"),
        F.col("n_t").alias("n_test"),
        F.col("p_c").alias("rate_control"),
        F.col("p_t").alias("rate_test"),
        "z", "p_value", "significant", "diff", "ci_low", "ci_high",
        F.col("relative_uplift").alias("uplift"),
        "required_n",
    ).orderBy(*by)


def sample_ratio_mismatch(
    users: DataFrame, threshold: float = 0.001, by: Sequence[str] = ("experiment",),
    control: str = CONTROL, test: str = TEST,
) -> DataFrame:
    """Chi-square test of control and test sizes against an even split, per experiment.

    Arm sizes are distinct users with a group, whatever their conversion flag.
    chi2 = (n_c − n_t)² / (n_c + n_t) with one degree of freedom; ``mismatch`` flags
    p-values below ``threshold``, a sign that assignment or logging is broken.
    """
    arms = (
        users.where(F.col("group").isNotNull())
        .groupBy(*by, "group", "user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(*by, "group")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pivoted = arms.groupBy(*by).agg(
        F.max(F.when(F.col("group") == F.lit(control), F.col("n"))).alias("n_c"),
        F.max(F.when(F.col("group") == F.lit(test), F.col("n"))).alias("n_t"),
    )
    experiments = users.select(*by).distinct()
    d = experiments.join(pivoted, list(by), "left")
    total = (F.col("n_c") + F.col("n_t")).cast("double")
    chi2 = F.when(total > 0, (F.col("n_c") - F.col("n_t")).cast("double") ** 2 / total)
    p = two_sided_p(F.sqrt(chi2))
    return d.select(
        *by,
        F.col("n_c").alias("n_control"),
        F.col("n_t").alias("n_test"),
        (F.col("n_c") / total).alias("control_share"),
        chi2.alias("chi2"),
        p.alias("p_value"),
        (p < F.lit(threshold)).alias("mismatch"),
    ).orderBy(*by)


def all_arms_report(users: DataFrame, alpha: float = ALPHA, control: str = CONTROL) -> DataFrame:
    """Pooled z-test of every other arm of each experiment against its control.

    Arm names are compared without surrounding space and in lower case. ``p_adjusted`` is the
    p-value times the number of arms compared (Bonferroni), at most 1, and decides significance.
    An experiment without control has null statistics.
    """
    name = F.lower(strip(F.col("group")))
    arms = arm_totals(user_arms(users.withColumn("group", F.when(name != "", name))))  # one row per arm from here on
    others = arms.where(F.col("group") != F.lit(control)).select(
        "experiment", F.col("group").alias("arm"), F.col("n").alias("n_t"), F.col("conversions").alias("x_t"),
        F.count(F.lit(1)).over(Window.partitionBy("experiment")).alias("_arms"),
    )
    base = arms.where(F.col("group") == F.lit(control)).select(
        "experiment", F.col("n").alias("n_c"), F.col("conversions").alias("x_c")
    )
    stats = _rates(others.join(base, "experiment", "left")).withColumns(_z_columns(alpha))
    adjusted = F.when(F.col("p_value").isNotNull(), F.least(F.col("p_value") * F.col("_arms"), F.lit(1.0)))
    return stats.withColumn("p_adjusted", adjusted).select(
        "experiment", "arm", F.col("n_t").alias("n_arm"), F.coalesce("n_c", F.lit(0)).cast("bigint").alias("n_control"),
        F.col("p_t").alias("rate_arm"), F.col("p_c").alias("rate_control"), (F.col("p_t") - F.col("p_c")).alias("diff"), "z",
        F.round("p_value", 10).alias("p_value"), F.round("p_adjusted", 10).alias("p_adjusted"),
        (F.col("p_adjusted") < F.lit(alpha)).alias("significant"),
    ).orderBy("experiment", "arm")


def late_assignments(users: DataFrame, share_of_busiest: int = 10) -> DataFrame:
    """Per experiment: when its main assignment period starts, and the share of rows over a day before it.

    The period starts with the first day that has at least 1/``share_of_busiest`` of the rows of the
    busiest day, so a few stray early rows don't move it. A row more than 24 hours before the start of
    a day lies before the day ahead of it, so counts per day are all that is needed.
    """
    per_day = users.groupBy("experiment", F.to_date("assigned_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    busiest = F.max("n").over(Window.partitionBy("experiment"))
    busy = F.when(F.col("n") * share_of_busiest >= busiest, F.col("day"))
    dated = per_day.withColumn("_busy", busy).withColumn("main_start", F.min("_busy").over(Window.partitionBy("experiment")))
    late = F.when(F.col("day") < F.date_sub("main_start", 1), F.col("n")).otherwise(0)
    return dated.groupBy("experiment", "main_start").agg(F.sum("n").alias("n_rows"), F.sum(late).alias("late_rows")).select(
        "experiment", "main_start", "n_rows", "late_rows", (F.col("late_rows") / F.col("n_rows")).alias("late_share")
    ).orderBy("experiment")


def sequential_ab_test(
    users: DataFrame, alpha: float = ALPHA, mixture: float = MIXTURE, control: str = CONTROL, test: str = TEST
) -> DataFrame:
    """Each experiment day by day, with a p-value that stays valid however often one looks.

    The p-value is that of the mixture sequential probability ratio test, with a normal mixture of
    standard deviation ``mixture`` over the difference in rates. It never rises, and a test may stop
    as soon as it is below ``alpha``. A user counts from their first day, and as converted from the
    first day with a conversion, so every user is one row with few days.
    """
    rows = users.where(F.col("group").isin(control, test) & F.col("converted").isNotNull())
    day = F.to_date("assigned_at")
    per_user = rows.groupBy("experiment", "group", "user_id").agg(
        F.collect_set(day).alias("days"), F.min(day).alias("_first"), F.min(F.when(F.col("converted") == 1, day)).alias("_won")
    )
    seen = per_user.select("experiment", "group", "_first", "_won", F.explode("days").alias("day"))

    def on(arm: str, since: str) -> Column:
        return F.count_if((F.col("group") == F.lit(arm)) & (F.col("day") == F.col(since)))

    daily = seen.groupBy("experiment", "day").agg(
        on(control, "_first").alias("n_c"), on(control, "_won").alias("x_c"), on(test, "_first").alias("n_t"), on(test, "_won").alias("x_t")
    )
    so_far = Window.partitionBy("experiment").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = daily.select("experiment", "day", *[F.sum(c).over(so_far).alias(c) for c in ("n_c", "x_c", "n_t", "x_t")])
    n_c, n_t, x_c, x_t = (F.col(c).cast("double") for c in ("n_c", "n_t", "x_c", "x_t"))
    rate = total.withColumns({"p_c": F.when(n_c > 0, x_c / n_c), "p_t": F.when(n_t > 0, x_t / n_t)})
    q = F.when((n_c > 0) & (n_t > 0), (x_c + x_t) / (n_c + n_t))
    v = F.when((q > 0) & (q < 1), q * (1 - q) * (1 / n_c + 1 / n_t))
    var, diff, tau2 = F.col("_v"), F.col("p_t") - F.col("p_c"), F.lit(mixture * mixture)
    value = F.sqrt((var + tau2) / var) * F.exp(-diff * diff * tau2 / (2 * var * (var + tau2)))
    lowest = F.round(F.least(F.min("_value").over(so_far), F.lit(1.0)), 10)
    p_value = F.when(F.min("_value").over(so_far).isNotNull(), lowest)
    return rate.withColumn("_v", v).withColumn("_value", value).withColumn("p_value", p_value).select(
        "experiment", "day", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_test"),
        F.col("p_c").alias("rate_control"), F.col("p_t").alias("rate_test"), "p_value",
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("can_stop"),
    ).orderBy("experiment", "day")
