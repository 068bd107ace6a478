"""Scorecard, score evaluation and risk slices: DuckDB oracles and edge cases."""

from __future__ import annotations

import pytest

from bizlens.operators import evaluation as ev
from bizlens.operators import slices
from bizlens.plans import credit
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (credit.risk_scorecard, credit.RISK_SCORECARD_SQL, False),
    (credit.binary_metrics, credit.BINARY_METRICS_SQL, True),
    (credit.roc_curve, credit.ROC_CURVE_SQL, True),
    (credit.roc_auc, credit.ROC_AUC_SQL, True),
    (credit.default_confusion_matrix, credit.DEFAULT_CONFUSION_MATRIX_SQL, True),
    (credit.threshold_sweep, credit.THRESHOLD_SWEEP_SQL, True),
    (credit.score_histogram, credit.SCORE_HISTOGRAM_SQL, True),
    (credit.credit_model_report, credit.CREDIT_MODEL_REPORT_SQL, True),
    (credit.filter_domains, credit.FILTER_DOMAINS_SQL, False),
    (credit.slice_applications, credit.SLICE_APPLICATIONS_SQL, False),
    (credit.risk_flag, credit.RISK_FLAG_SQL, False),
    (credit.risk_by_segment, credit.RISK_BY_SEGMENT_SQL, True),
    (credit.high_risk_queue, credit.HIGH_RISK_QUEUE_SQL, True),
    (credit.filtered_applications_export, credit.FILTERED_APPLICATIONS_EXPORT_SQL, False),
    (credit.slice_score_histogram, credit.SLICE_SCORE_HISTOGRAM_SQL, True),
    (credit.risk_dashboard, credit.RISK_DASHBOARD_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql, ordered):
    assert_same_rows(rows_of(job(spark, root)), duck_rows(duck, sql), ordered=ordered)


def test_approx_auc_close_to_exact(spark, root):
    exact = dict(rows_of(credit.roc_auc(spark, root)))
    approx = dict(rows_of(credit.approx_roc_auc(spark, root)))
    assert exact.keys() == approx.keys()
    for m, a in exact.items():
        assert abs(approx[m] - a) <= 0.005


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, label int, score double")


def test_auc_ties_one_class_and_mllib(spark):
    rows = [("m", 1, 0.9), ("m", 0, 0.9), ("m", 1, 0.5), ("m", 0, 0.1), ("m", 0, 0.5),
            ("one", 1, 0.3), ("one", 1, 0.6)]
    auc = dict(rows_of(ev.roc_auc(_scored(spark, rows))))
    # pairs: (0.9 vs 0.9) 0.5, (0.9 vs 0.1) 1, (0.9 vs 0.5) 1, (0.5 vs 0.9) 0, (0.5 vs 0.1) 1, (0.5 vs 0.5) 0.5
    assert auc["m"] == pytest.approx(4 / 6) and auc["one"] is None
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    df = _scored(spark, rows).where("model = 'm'").selectExpr("cast(label as double) label", "score")
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(df)
    assert auc["m"] == pytest.approx(mllib)
    curve = rows_of(ev.roc_curve(_scored(spark, rows)).where("model = 'm'"))
    assert curve[-1][2:] == (1.0, 1.0)
    assert [r[1] for r in curve] == [0.9, 0.5, 0.1]


def test_histogram_edges_and_constant(spark):
    rows = [("m", 0, 0.0), ("m", 0, 0.5), ("m", 0, 1.0), ("m", 1, 0.7), ("m", 1, 0.7)]
    h = rows_of(ev.score_histogram(_scored(spark, rows), bins=4))
    neg = [r for r in h if r[1] == 0]
    assert [r[5] for r in neg] == [1, 0, 1, 1]  # 0.5 starts bin 2, the maximum is in the last bin
    pos = [r for r in h if r[1] == 1]
    assert pos[0][3] == pytest.approx(0.2) and pos[-1][4] == pytest.approx(1.2)
    assert sum(r[5] for r in pos) == 2


def test_sweep_boundaries(spark):
    rows = [("m", 1, 0.29), ("m", 0, 0.57), ("m", 1, 1.0), ("m", 0, 0.0)]
    sweep = {round(r[1], 2): r for r in rows_of(ev.threshold_sweep(_scored(spark, rows)))}
    assert len(sweep) == 101
    assert sweep[0.0][2] == 4 and sweep[0.29][2] == 3 and sweep[0.3][2] == 2
    assert sweep[0.57][2] == 2 and sweep[0.58][2] == 1 and sweep[1.0][2] == 1
    assert sweep[0.0][4] == 1.0


def test_slice_empty_list_and_bounds(spark):
    scored = spark.createDataFrame(
        [(1, 30, "A", "x", 0.2, 0), (2, 40, "B", "y", 0.7, 1), (3, None, "A", "x", 0.9, 1), (4, 50, None, "x", 0.5, 0)],
        "application_id bigint, age int, region string, employment_type string, default_proba double, default_true int",
    )
    assert slices.slice_applications(scored, regions=[]).count() == 0
    assert {r.application_id for r in slices.slice_applications(scored, age_min=30, age_max=40).collect()} == {1, 2}
    empty = slices.slice_kpis(slices.slice_applications(scored, regions=[])).collect()[0]
    assert (empty.applications, empty.mean_proba, empty.high_risk, empty.defaults) == (0, None, 0, 0)
    flags = {r.application_id: r.risk_flag for r in slices.risk_flag(scored, 0.0).collect()}
    assert set(flags.values()) == {slices.HIGH_RISK}
