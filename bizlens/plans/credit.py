"""Credit jobs without model fitting: the scorecard, score evaluation and risk slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import calibration, choices, scoring, slices
from bizlens.operators import evaluation as ev
from bizlens.session import run_dir
from bizlens.sources.csv import read_csv, write_csv
from bizlens.sources.store import replace_tables
from bizlens.sources.tables import read_table

EXPORT_SCHEMA = (
    "application_id BIGINT, age INT, income BIGINT, experience_years INT, credit_history_years INT, "
    "existing_loans INT, loan_amount BIGINT, region STRING, employment_type STRING, default_true INT, "
    "default_proba DOUBLE, risk_flag STRING"
)


def _apps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "credit_applications")


def _labelled_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scored_labels(_apps(spark, root), read_table(spark, root, "application_scores"))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scored_applications(_apps(spark, root), read_table(spark, root, "application_scores"))


def risk_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Debt-to-income, risk score and default probability of every application."""
    return scoring.risk_scorecard(_apps(spark, root))


def binary_metrics(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 of predicted defaults at ``threshold`` per scoring model."""
    return ev.binary_metrics(_labelled_scores(spark, root), threshold)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False and true positive rates at every distinct score, per scoring model."""
    return ev.roc_curve(_labelled_scores(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve per scoring model (ties count half)."""
    return ev.roc_auc(_labelled_scores(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC per scoring model from fine score bins, within 0.005 of the exact area."""
    return ev.approx_roc_auc(_labelled_scores(spark, root))


def score_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width score histogram per scoring model and true class, each over its own range."""
    return ev.score_histogram(_labelled_scores(spark, root), bins)


def default_confusion_matrix(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Two-by-two counts of actual against predicted default per scoring model."""
    return ev.confusion_2x2(_labelled_scores(spark, root), threshold)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Flagged rows, precision, recall and F1 at thresholds 0, 0.01, ..., 1 per scoring model."""
    return ev.threshold_sweep(_labelled_scores(spark, root))


def credit_model_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """AUC and metrics at 0.5 per model; ROC points, 2×2 counts and histograms are published."""
    out = out or run_dir(spark, "credit_model_report")
    scored = _labelled_scores(spark, root).persist()
    replace_tables(
        {
            "roc_curve": ev.roc_curve(scored),
            "confusion": ev.confusion_2x2(scored),
            "histogram": ev.score_histogram(scored),
            "summary": ev.roc_auc(scored).join(ev.binary_metrics(scored), "model"),
        },
        out,
    )
    scored.unpersist()
    return spark.read.parquet(f"{out}/summary").select("model", "auc", "precision", "recall", "f1").orderBy("model")


def calibrated_default_proba(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores with the default probability that observed defaults give them."""
    values = calibration.calibrated(_labelled_scores(spark, root))
    return values.select("application_id", "model", F.col("score").alias("default_proba"), F.col("calibrated").alias("calibrated_proba"))


def cheapest_cutoff(spark: SparkSession, root: str, margin: float = 0.2) -> DataFrame:
    """Per model: the cut-off at which missed defaults and refused reliable clients cost least."""
    amounts = _apps(spark, root).select("application_id", "loan_amount")
    return choices.cheapest_cutoff(_labelled_scores(spark, root).join(amounts, "application_id"), margin)


def model_gain_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether the boosted model ranks applications better than the baseline, or the gap may be chance."""
    return choices.model_gain_test(_labelled_scores(spark, root))


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    """Regions, employment types and the age range offered as filters over boosted-model scores."""
    return slices.filter_domains(_scored(spark, root))


def _slice(spark, root, regions, employment, age_min, age_max) -> DataFrame:
    return slices.slice_applications(_scored(spark, root), regions, employment, age_min, age_max)


def slice_applications(
    spark: SparkSession, root: str, regions: Sequence[str] | None = None,
    employment: Sequence[str] | None = None, age_min: int | None = None, age_max: int | None = None,
) -> DataFrame:
    """Boosted-model scored applications matching the chosen regions, employment and ages."""
    return _slice(spark, root, regions, employment, age_min, age_max)


def risk_flag(
    spark: SparkSession, root: str, regions=None, employment=None, age_min=None, age_max=None,
    threshold: float = 0.5,
) -> DataFrame:
    """High or low risk of each slice row at ``threshold``."""
    return slices.risk_flag(_slice(spark, root, regions, employment, age_min, age_max), threshold)


def risk_by_segment(
    spark: SparkSession, root: str, regions=None, employment=None, age_min=None, age_max=None,
    by: str = "employment_type",
) -> DataFrame:
    """Mean default probability per value of ``by`` within the slice, lowest first."""
    return slices.risk_by_segment(_slice(spark, root, regions, employment, age_min, age_max), by)


def high_risk_queue(
    spark: SparkSession, root: str, regions=None, employment=None, age_min=None, age_max=None,
    threshold: float = 0.5,
) -> DataFrame:
    """Every high-risk application of the slice, riskiest first, for manual review."""
    return slices.high_risk_queue(_slice(spark, root, regions, employment, age_min, age_max), threshold)


def slice_score_histogram(
    spark: SparkSession, root: str, regions=None, employment=None, age_min=None, age_max=None,
    bins: int = 25,
) -> DataFrame:
    """Histogram of default probability per true class within the slice."""
    return slices.slice_score_histogram(_slice(spark, root, regions, employment, age_min, age_max), bins)


def filtered_applications_export(
    spark: SparkSession, root: str, regions=None, employment=None, age_min=None, age_max=None,
    threshold: float = 0.5, path: str | None = None,
) -> DataFrame:
    """Write the flagged slice as CSV with a header and return it read back under declared types."""
    path = path or f"{run_dir(spark, 'filtered_applications_export')}/slice_csv"
    flagged = _slice(spark, root, regions, employment, age_min, age_max).withColumn(
        "risk_flag", slices.risk_flag_column(threshold)
    )
    write_csv(flagged, path)
    return read_csv(spark, path, EXPORT_SCHEMA)


def risk_dashboard(
    spark: SparkSession, root: str, regions=None, employment=None, age_min=None, age_max=None,
    threshold: float = 0.5, out: str | None = None,
) -> DataFrame:
    """Slice KPIs; the slice's histograms, segment means, queue and CSV are published."""
    out = out or run_dir(spark, "risk_dashboard")
    slice_ = _slice(spark, root, regions, employment, age_min, age_max).persist()
    replace_tables(
        {
            "histogram": slices.slice_score_histogram(slice_),
            "by_employment": slices.risk_by_segment(slice_),
            "high_risk_queue": slices.high_risk_queue(slice_, threshold),
            "kpis": slices.slice_kpis(slice_, threshold),
        },
        out,
    )
    write_csv(slice_.withColumn("risk_flag", slices.risk_flag_column(threshold)), f"{out}/slice_csv")
    slice_.unpersist()
    return spark.read.parquet(f"{out}/kpis")


# DuckDB SQL over views named as the tables, stating what each report returns.
RISK_SCORECARD_SQL = """
WITH d AS (SELECT *, loan_amount / (12 * income + 1) AS dti FROM credit_applications),
s AS (SELECT application_id, dti,
             -0.00002 * income + 0.35 * existing_loans + 2.2 * dti - 0.05 * credit_history_years
             - 0.02 * experience_years
             + CASE employment_type WHEN 'Не работает' THEN 1.4 WHEN 'Самозанятость' THEN 0.3 ELSE 0 END AS score
      FROM d)
SELECT application_id, dti AS debt_to_income, score AS risk_score, 1 / (1 + exp(-(score - 1.2))) AS probability FROM s
"""

_SCORED = """
sc AS (SELECT s.model, a."default" AS label, s.default_proba AS score
       FROM application_scores s JOIN credit_applications a USING (application_id)
       WHERE s.default_proba IS NOT NULL)
"""

BINARY_METRICS_SQL = f"""
WITH {_SCORED},
c AS (SELECT model, count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn FROM sc GROUP BY model)
SELECT model, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM c ORDER BY model
"""

_ROC = f"""
{_SCORED},
d AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM sc GROUP BY model, score),
r AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
             sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
      FROM d WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
"""

ROC_CURVE_SQL = f"""
WITH {_ROC}
SELECT model, score AS threshold, CASE WHEN N > 0 THEN cum_neg / N END AS fpr,
       CASE WHEN P > 0 THEN cum_pos / P END AS tpr
FROM r ORDER BY model, threshold DESC
"""

ROC_AUC_SQL = f"""
WITH {_ROC}
SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0
                   THEN sum(pos * (N - cum_neg + neg / 2.0)) / (max(P) * max(N)) END AS auc
FROM r GROUP BY model ORDER BY model
"""

DEFAULT_CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED},
g AS (SELECT DISTINCT model, a.actual, p.predicted FROM sc, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT g.model, g.actual, g.predicted,
       count(sc.score) AS n
FROM g LEFT JOIN sc ON sc.model = g.model AND (sc.label = 1) = (g.actual = 1) AND (sc.score >= 0.5) = (g.predicted = 1)
GROUP BY g.model, g.actual, g.predicted ORDER BY 1, 2, 3
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORED},
g AS (SELECT DISTINCT model, CAST(k AS DOUBLE) / 100.0 AS t FROM sc, range(0, 101) r(k)),
c AS (SELECT g.model, g.t, count(sc.score) AS flagged, count(sc.score) FILTER (WHERE sc.label = 1) AS tp,
             (SELECT count(*) FROM sc s2 WHERE s2.model = g.model AND s2.label = 1) AS P
      FROM g LEFT JOIN sc ON sc.model = g.model AND sc.score >= g.t GROUP BY g.model, g.t)
SELECT model, t AS threshold, flagged,
       CASE WHEN flagged > 0 THEN tp / flagged ELSE 0 END AS precision,
       CASE WHEN P > 0 THEN tp / P ELSE 0 END AS recall,
       CASE WHEN flagged + P > 0 THEN 2 * tp / (flagged + P) ELSE 0 END AS f1
FROM c ORDER BY model, threshold
"""


def _histogram_sql(source: str, keys: str, bins: int) -> str:
    on_bw = " AND ".join(f"s.{k} = bw.{k}" for k in keys.split(", "))
    return f"""
b0 AS (SELECT {keys}, min(score) AS lo, max(score) AS hi FROM {source} GROUP BY {keys}),
b AS (SELECT {keys}, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo0,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi0 FROM b0),
bw AS (SELECT *, (hi0 - lo0) / {bins} AS w FROM b),
k0 AS (SELECT s.*, bw.lo0, bw.hi0, bw.w,
              least({bins - 1}, CAST(floor((s.score - bw.lo0) / bw.w) AS INTEGER)) AS k0
       FROM {source} s JOIN bw ON {on_bw}),
k1 AS (SELECT *, CASE WHEN score < lo0 + k0 * w THEN k0 - 1
                      WHEN k0 <> {bins - 1} AND score >= (CASE WHEN k0 + 1 >= {bins} THEN hi0 ELSE lo0 + (k0 + 1) * w END)
                      THEN k0 + 1 ELSE k0 END AS bin FROM k0),
cnt AS (SELECT {keys}, bin, count(*) AS n FROM k1 GROUP BY {keys}, bin),
grid AS (SELECT bw.*, g.bin FROM bw, range(0, {bins}) g(bin))
SELECT {', '.join('grid.' + k for k in keys.split(', '))}, CAST(grid.bin AS INTEGER) AS bin,
       grid.lo0 + grid.bin * grid.w AS lo, grid.lo0 + grid.bin * grid.w + grid.w AS hi,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN cnt ON {' AND '.join(f'grid.{k} = cnt.{k}' for k in keys.split(', '))} AND grid.bin = cnt.bin
ORDER BY {', '.join('grid.' + k for k in keys.split(', '))}, bin
"""


SCORE_HISTOGRAM_SQL = f"WITH {_SCORED}, {_histogram_sql('sc', 'model, label', 30)}"

CREDIT_MODEL_REPORT_SQL = f"""
WITH a AS ({ROC_AUC_SQL}), m AS ({BINARY_METRICS_SQL})
SELECT a.model, a.auc, m.precision, m.recall, m.f1 FROM a JOIN m USING (model) ORDER BY model
"""

_SCORED_APPS = """
sa AS (SELECT a.application_id, a.age, a.income, a.experience_years, a.credit_history_years, a.existing_loans,
              a.loan_amount, a.region, a.employment_type, a."default" AS default_true, s.default_proba
       FROM credit_applications a JOIN application_scores s USING (application_id)
       WHERE s.model = 'boosted' AND s.default_proba IS NOT NULL),
sl AS (SELECT * FROM sa WHERE region IS NOT NULL AND employment_type IS NOT NULL AND age IS NOT NULL)
"""

FILTER_DOMAINS_SQL = f"""
WITH {_SCORED_APPS}
SELECT DISTINCT 'region' AS field, 'option' AS kind, region AS value FROM sa WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'employment_type', 'option', employment_type FROM sa WHERE employment_type IS NOT NULL
UNION ALL SELECT 'age', 'min', CAST(min(age) AS VARCHAR) FROM sa HAVING min(age) IS NOT NULL
UNION ALL SELECT 'age', 'max', CAST(max(age) AS VARCHAR) FROM sa HAVING max(age) IS NOT NULL
"""

SLICE_APPLICATIONS_SQL = f"WITH {_SCORED_APPS} SELECT * FROM sl"

RISK_FLAG_SQL = f"""
WITH {_SCORED_APPS}
SELECT application_id, default_proba,
       CASE WHEN default_proba >= 0.5 THEN 'Высокий риск' ELSE 'Низкий риск' END AS risk_flag FROM sl
"""

RISK_BY_SEGMENT_SQL = f"""
WITH {_SCORED_APPS}
SELECT employment_type AS segment, avg(default_proba) AS mean_proba FROM sl
GROUP BY employment_type ORDER BY mean_proba, segment
"""

HIGH_RISK_QUEUE_SQL = f"""
WITH {_SCORED_APPS}
SELECT application_id, age, income, employment_type, region, existing_loans, default_proba FROM sl
WHERE default_proba >= 0.5 ORDER BY default_proba DESC, application_id
"""

FILTERED_APPLICATIONS_EXPORT_SQL = f"""
WITH {_SCORED_APPS}
SELECT *, CASE WHEN default_proba >= 0.5 THEN 'Высокий риск' ELSE 'Низкий риск' END AS risk_flag FROM sl
"""

SLICE_SCORE_HISTOGRAM_SQL = f"""
WITH {_SCORED_APPS}, hs AS (SELECT default_true AS label, default_proba AS score FROM sl),
{_histogram_sql('hs', 'label', 25)}
"""

RISK_DASHBOARD_SQL = f"""
WITH {_SCORED_APPS}
SELECT count(*) AS applications, avg(default_proba) AS mean_proba,
       count(*) FILTER (WHERE default_proba >= 0.5) AS high_risk,
       CAST(coalesce(sum(default_true), 0) AS BIGINT) AS defaults
FROM sl
"""


def score_calibration(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Per model and probability bin: rows, mean predicted probability and observed default rate."""
    return ev.score_calibration(_labelled_scores(spark, root), bins)


SCORE_CALIBRATION_SQL = f"""
WITH {_SCORED},
b AS (SELECT *, least(9, greatest(0, CAST(floor(score * 10) AS INTEGER))) AS bin FROM sc)
SELECT model, bin, bin / 10.0 AS lo, (bin + 1) / 10.0 AS hi, count(*) AS n, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS default_rate
FROM b GROUP BY model, bin ORDER BY model, bin
"""

CHEAPEST_CUTOFF_SQL = """
WITH s AS (SELECT model, default_proba AS score, "default" AS bad, loan_amount FROM application_scores
           JOIN credit_applications USING (application_id) WHERE default_proba IS NOT NULL),
t AS (SELECT model, score, count(*) AS n, sum(bad) AS bad, sum(bad * loan_amount) AS lost, sum((1 - bad) * loan_amount) AS missed
      FROM s GROUP BY ALL),
c AS (SELECT model, score AS cutoff, sum(n) OVER w AS refused, sum(bad) OVER m - sum(bad) OVER w AS missed_defaults,
             sum(lost) OVER m - sum(lost) OVER w + sum(missed) OVER w * 0.2 AS cost
      FROM t WINDOW w AS (PARTITION BY model ORDER BY score DESC), m AS (PARTITION BY model)
      UNION ALL SELECT model, NULL, 0, sum(bad), sum(lost) FROM t GROUP BY model),
b AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY cost, refused) AS place FROM c),
a AS (SELECT model, sum(lost) AS lost, sum(CASE WHEN score >= 0.5 THEN missed * 0.2 ELSE lost END) AS half FROM t GROUP BY model)
SELECT model, cutoff, CAST(cost AS DECIMAL(38,2)) AS cost, CAST(refused AS BIGINT) AS refused,
       CAST(missed_defaults AS BIGINT) AS missed_defaults, CAST(half AS DECIMAL(38,2)) AS cost_at_half,
       CAST(lost AS DECIMAL(38,2)) AS cost_accept_all
FROM b JOIN a USING (model) WHERE place = 1 ORDER BY model
"""

MODEL_GAIN_TEST_SQL = """
WITH p AS (SELECT application_id, "default" AS bad, b.default_proba AS x, l.default_proba AS y FROM credit_applications
           JOIN application_scores b USING (application_id) JOIN application_scores l USING (application_id)
           WHERE b.model = 'boosted' AND l.model = 'baseline' AND b.default_proba IS NOT NULL AND l.default_proba IS NOT NULL),
s AS (SELECT a.application_id, a.bad,
             avg(CASE WHEN a.x = o.x THEN 0.5 WHEN (a.x > o.x) = (a.bad = 1) THEN 1 ELSE 0 END) AS x,
             avg(CASE WHEN a.y = o.y THEN 0.5 WHEN (a.y > o.y) = (a.bad = 1) THEN 1 ELSE 0 END) AS y
      FROM p a JOIN p o ON a.bad <> o.bad GROUP BY ALL),
r AS (SELECT (SELECT count(*) FROM p WHERE bad = 1) AS m, (SELECT count(*) FROM p WHERE bad = 0) AS k,
             avg(x) FILTER (WHERE bad = 1) AS ax, avg(y) FILTER (WHERE bad = 1) AS ay,
             var_samp(x - y) FILTER (WHERE bad = 1) AS s1, var_samp(x - y) FILTER (WHERE bad = 0) AS s0 FROM s),
e AS (SELECT *, sqrt(s1 / nullif(m, 0) + s0 / nullif(k, 0)) AS se FROM r)
SELECT m AS defaults, k AS non_defaults, ax AS auc_boosted, ay AS auc_baseline, ax - ay AS diff, se,
       ax - ay - 1.959964 * se AS ci_low, ax - ay + 1.959964 * se AS ci_high, ax - ay - 1.959964 * se > 0 AS better
FROM e
"""
