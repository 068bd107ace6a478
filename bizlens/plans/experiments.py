"""Experiment jobs over the assignment log ``experiment_users``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from bizlens.functions.stats import erfc_sql, normal_quantile, two_sided_z
from bizlens.operators import experiments as ex
from bizlens.sources.tables import read_table


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiment_users")


def conversion_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Users, converters and conversion rate of every arm of every experiment."""
    return ex.conversion_by_group(_users(spark, root))


def proportion_ztest(spark: SparkSession, root: str, alpha: float = ex.ALPHA) -> DataFrame:
    """Pooled two-proportion z-test of test against control per experiment."""
    return ex.proportion_ztest(_users(spark, root), alpha)


def uplift_interval(spark: SparkSession, root: str, alpha: float = ex.ALPHA) -> DataFrame:
    """Test minus control conversion with its unpooled interval and relative uplift."""
    return ex.uplift_interval(_users(spark, root), alpha)


def wilson_interval(spark: SparkSession, root: str, alpha: float = ex.ALPHA) -> DataFrame:
    """Wilson score interval of each arm's conversion rate."""
    return ex.wilson_interval(_users(spark, root), alpha)


def sample_adequacy(spark: SparkSession, root: str) -> DataFrame:
    """Users needed per arm for a 15% relative lift at 80% power, next to users collected."""
    return ex.sample_adequacy(_users(spark, root))


def chi_square_test(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of arm against conversion (control and test) per experiment."""
    return ex.chi_square_test(_users(spark, root))


def ab_test_report(spark: SparkSession, root: str) -> DataFrame:
    """Rates, pooled z-test, unpooled interval, uplift and required sample per experiment."""
    return ex.ab_test_report(_users(spark, root))


def all_arms_report(spark: SparkSession, root: str, alpha: float = ex.ALPHA) -> DataFrame:
    """Every arm of every experiment against its control, corrected for the number of arms."""
    return ex.all_arms_report(_users(spark, root), alpha)


def late_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Share of assignment rows more than a day before their experiment's main period."""
    return ex.late_assignments(_users(spark, root))


def sequential_ab_test(spark: SparkSession, root: str, alpha: float = ex.ALPHA) -> DataFrame:
    """Each experiment day by day, and from when it may stop early without false alarms."""
    return ex.sequential_ab_test(_users(spark, root), alpha)


# DuckDB SQL over views named as the tables, stating what each report returns.
_Z = two_sided_z(0.05)
_K = (two_sided_z(0.05) + normal_quantile(0.8)) ** 2
_SQRT2 = math.sqrt(2.0)

CONVERSION_BY_GROUP_SQL = """
WITH u AS (SELECT experiment, "group", user_id, max(CASE WHEN converted = 1 THEN 1 ELSE 0 END) AS conv
           FROM experiment_users WHERE "group" IS NOT NULL AND converted IS NOT NULL
           GROUP BY experiment, "group", user_id)
SELECT experiment, "group", count(*) AS n, CAST(sum(conv) AS BIGINT) AS conversions, sum(conv) / count(*) AS rate
FROM u GROUP BY experiment, "group" ORDER BY experiment, "group"
"""

_ARMS_SQL = f"""
a AS ({CONVERSION_BY_GROUP_SQL}),
e AS (SELECT DISTINCT experiment FROM experiment_users),
s AS (SELECT e.experiment,
             max(CASE WHEN a."group" = 'control' THEN a.n END) AS n_c,
             max(CASE WHEN a."group" = 'control' THEN a.conversions END) AS x_c,
             max(CASE WHEN a."group" = 'test' THEN a.n END) AS n_t,
             max(CASE WHEN a."group" = 'test' THEN a.conversions END) AS x_t
      FROM e LEFT JOIN a ON a.experiment = e.experiment GROUP BY e.experiment),
r AS (SELECT *, x_c / n_c AS p_c, x_t / n_t AS p_t, (x_c + x_t) / (n_c + n_t) AS q FROM s),
z AS (SELECT *, CASE WHEN q > 0 AND q < 1
                     THEN (p_t - p_c) / sqrt(q * (1 - q) * (1.0 / n_c + 1.0 / n_t)) END AS z,
             CASE WHEN n_c IS NOT NULL AND n_t IS NOT NULL THEN p_t - p_c END AS diff,
             sqrt(p_c * (1 - p_c) / n_c + p_t * (1 - p_t) / n_t) AS se
      FROM r)
"""

_P_SQL = f"""
zx AS (SELECT *, abs(z) / {_SQRT2} AS x FROM z),
pv AS (SELECT *, {erfc_sql('x')} AS p_value FROM zx)
"""

PROPORTION_ZTEST_SQL = f"""
WITH {_ARMS_SQL}, {_P_SQL}
SELECT experiment, z, p_value, p_value < 0.05 AS significant
FROM pv ORDER BY experiment
"""

UPLIFT_INTERVAL_SQL = f"""
WITH {_ARMS_SQL}
SELECT experiment, diff, diff - {_Z} * se AS ci_low, diff + {_Z} * se AS ci_high,
       CASE WHEN p_c <> 0 THEN diff / p_c END AS relative_uplift
FROM z ORDER BY experiment
"""

WILSON_INTERVAL_SQL = f"""
WITH a AS ({CONVERSION_BY_GROUP_SQL})
SELECT experiment, "group", rate,
       least(rate, greatest(0.0, (rate + {_Z ** 2} / (2 * n)
             - {_Z} * sqrt(rate * (1 - rate) / n + {_Z ** 2} / (4.0 * n * n))) / (1 + {_Z ** 2} / n))) AS low,
       greatest(rate, least(1.0, (rate + {_Z ** 2} / (2 * n)
             + {_Z} * sqrt(rate * (1 - rate) / n + {_Z ** 2} / (4.0 * n * n))) / (1 + {_Z ** 2} / n))) AS high
FROM a ORDER BY experiment, "group"
"""

SAMPLE_ADEQUACY_SQL = f"""
WITH {_ARMS_SQL}
SELECT experiment,
       CASE WHEN n_c IS NOT NULL AND p_c <> 0 THEN {_K} * p_c * (1 - p_c) / ((0.15 * p_c) * (0.15 * p_c)) END
         AS required_n,
       2 * CASE WHEN n_c IS NOT NULL AND p_c <> 0 THEN {_K} * p_c * (1 - p_c) / ((0.15 * p_c) * (0.15 * p_c)) END
         AS required_n_two_sample,
       CAST(coalesce(n_c, 0) AS BIGINT) AS n_control, CAST(coalesce(n_t, 0) AS BIGINT) AS n_test
FROM z ORDER BY experiment
"""

CHI_SQUARE_TEST_SQL = f"""
WITH {_ARMS_SQL},
t AS (SELECT experiment, CAST(x_c AS DOUBLE) AS a, CAST(n_c - x_c AS DOUBLE) AS b,
             CAST(x_t AS DOUBLE) AS c, CAST(n_t - x_t AS DOUBLE) AS d FROM z),
k AS (SELECT experiment, CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) > 0
             THEN (a + b + c + d) * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi2
      FROM t),
kx AS (SELECT *, sqrt(chi2) / {_SQRT2} AS x FROM k)
SELECT experiment, chi2, {erfc_sql('x')} AS p_value FROM kx ORDER BY experiment
"""

AB_TEST_REPORT_SQL = f"""
WITH {_ARMS_SQL}, {_P_SQL}
SELECT experiment, n_c AS n_control, n_t AS n_test, p_c AS rate_control, p_t AS rate_test, z,
       p_value, p_value < 0.05 AS significant,
       diff, diff - {_Z} * se AS ci_low, diff + {_Z} * se AS ci_high,
       CASE WHEN p_c <> 0 THEN diff / p_c END AS uplift,
       CASE WHEN n_c IS NOT NULL AND p_c <> 0 THEN {_K} * p_c * (1 - p_c) / ((0.15 * p_c) * (0.15 * p_c)) END
         AS required_n
FROM pv ORDER BY experiment
"""


def sample_ratio_mismatch(spark: SparkSession, root: str, threshold: float = 0.001) -> DataFrame:
    """Per experiment, a chi-square test of the control and test sizes against an even split."""
    return ex.sample_ratio_mismatch(_users(spark, root), threshold)


SAMPLE_RATIO_MISMATCH_SQL = f"""
WITH u AS (SELECT DISTINCT experiment, "group", user_id FROM experiment_users WHERE "group" IS NOT NULL),
a AS (SELECT experiment, "group", count(*) AS n FROM u GROUP BY experiment, "group"),
e AS (SELECT DISTINCT experiment FROM experiment_users),
s AS (SELECT e.experiment, max(CASE WHEN a."group" = 'control' THEN a.n END) AS n_c,
             max(CASE WHEN a."group" = 'test' THEN a.n END) AS n_t
      FROM e LEFT JOIN a ON a.experiment = e.experiment GROUP BY e.experiment),
k AS (SELECT *, CAST(n_c + n_t AS DOUBLE) AS tot,
             CASE WHEN n_c + n_t > 0 THEN CAST(n_c - n_t AS DOUBLE) ^ 2 / (n_c + n_t) END AS chi2 FROM s),
kx AS (SELECT *, sqrt(chi2) / {_SQRT2} AS x FROM k),
kp AS (SELECT *, {erfc_sql('x')} AS p_value FROM kx)
SELECT experiment, n_c AS n_control, n_t AS n_test, n_c / tot AS control_share, chi2,
       p_value, p_value < 0.001 AS mismatch
FROM kp ORDER BY experiment
"""

_ARM_Z = "CASE WHEN q > 0 AND q < 1 THEN (x / n - xc / nc) / sqrt(q * (1 - q) * (1.0 / n + 1.0 / nc)) END"
ALL_ARMS_REPORT_SQL = f"""
WITH r AS (SELECT experiment, lower(regexp_replace("group", '^\\s+|\\s+$', '', 'g')) AS arm, user_id, converted
           FROM experiment_users WHERE converted IS NOT NULL),
u AS (SELECT experiment, arm, user_id, max(CASE WHEN converted = 1 THEN 1 ELSE 0 END) AS won FROM r WHERE arm <> '' GROUP BY ALL),
a AS (SELECT experiment, arm, CAST(count(*) AS DOUBLE) AS n, CAST(sum(won) AS DOUBLE) AS x FROM u GROUP BY ALL),
j AS (SELECT t.*, c.n AS nc, c.x AS xc, (t.x + c.x) / (t.n + c.n) AS q, count(*) OVER (PARTITION BY t.experiment) AS arms
      FROM a t LEFT JOIN a c ON c.experiment = t.experiment AND c.arm = 'control' WHERE t.arm <> 'control'),
z AS (SELECT *, {_ARM_Z} AS z FROM j),
p AS (SELECT *, {erfc_sql("abs(z) / " + repr(_SQRT2))} AS p FROM z WHERE z IS NOT NULL UNION ALL SELECT *, NULL FROM z WHERE z IS NULL)
SELECT experiment, arm, CAST(n AS BIGINT) AS n_arm, CAST(coalesce(nc, 0) AS BIGINT) AS n_control, x / n AS rate_arm,
       xc / nc AS rate_control, x / n - xc / nc AS diff, z, round(p, 10) AS p_value,
       CASE WHEN p IS NOT NULL THEN round(least(p * arms, 1), 10) END AS p_adjusted, p * arms < 0.05 AS significant
FROM p ORDER BY experiment, arm
"""

LATE_ASSIGNMENTS_SQL = """
WITH d AS (SELECT experiment, CAST(assigned_at AS DATE) AS day, count(*) AS n FROM experiment_users GROUP BY ALL),
m AS (SELECT experiment, min(day) AS main_start FROM (SELECT *, max(n) OVER (PARTITION BY experiment) AS top FROM d)
      WHERE 10 * n >= top GROUP BY experiment)
SELECT experiment, main_start, count(*) AS n_rows,
       count(*) FILTER (WHERE assigned_at < CAST(main_start AS TIMESTAMP) - INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE assigned_at < CAST(main_start AS TIMESTAMP) - INTERVAL 24 HOUR) / count(*) AS late_share
FROM experiment_users JOIN m USING (experiment) GROUP BY ALL ORDER BY experiment
"""

SEQUENTIAL_AB_TEST_SQL = """
WITH r AS (SELECT experiment, "group" AS arm, user_id, converted, CAST(assigned_at AS DATE) AS day FROM experiment_users
           WHERE "group" IN ('control', 'test') AND converted IS NOT NULL),
d AS (SELECT DISTINCT experiment, day FROM r),
u AS (SELECT experiment, arm, user_id, min(day) AS first_day, min(day) FILTER (WHERE converted = 1) AS won FROM r GROUP BY ALL),
t AS (SELECT d.experiment, d.day, count(*) FILTER (WHERE arm = 'control') AS nc, count(*) FILTER (WHERE arm = 'test') AS nt,
             CAST(count(*) FILTER (WHERE arm = 'control' AND won <= d.day) AS DOUBLE) AS xc,
             CAST(count(*) FILTER (WHERE arm = 'test' AND won <= d.day) AS DOUBLE) AS xt
      FROM d JOIN u ON u.experiment = d.experiment AND u.first_day <= d.day GROUP BY ALL),
q AS (SELECT *, (xc + xt) / (nc + nt) AS q, xt / nullif(nt, 0) - xc / nullif(nc, 0) AS diff FROM t),
v AS (SELECT *, CASE WHEN nc > 0 AND nt > 0 AND q > 0 AND q < 1 THEN q * (1 - q) * (1.0 / nc + 1.0 / nt) END AS v FROM q),
e AS (SELECT *, sqrt((v + 0.0001) / v) * exp(-diff * diff * 0.0001 / (2 * v * (v + 0.0001))) AS value FROM v),
p AS (SELECT *, min(value) OVER (PARTITION BY experiment ORDER BY day) AS low FROM e)
SELECT experiment, day, nc AS n_control, nt AS n_test, xc / nullif(nc, 0) AS rate_control, xt / nullif(nt, 0) AS rate_test,
       CASE WHEN low IS NOT NULL THEN round(least(low, 1), 10) END AS p_value,
       coalesce(round(low, 10) < 0.05, false) AS can_stop
FROM p ORDER BY experiment, day
"""
