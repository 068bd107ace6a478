"""Calibration, cut-offs and comparison of scoring models against brute force and worked cases."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from bizlens.operators import calibration, choices
from bizlens.operators import evaluation as ev
from bizlens.plans import credit
from tests.conftest import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("job,sql", [
    (credit.cheapest_cutoff, credit.CHEAPEST_CUTOFF_SQL), (credit.model_gain_test, credit.MODEL_GAIN_TEST_SQL),
], ids=["cheapest_cutoff", "model_gain_test"])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(rows_of(job(spark, root)), duck_rows(duck, sql))


def _isotonic(points: dict[float, list[int]]) -> dict[float, float]:
    """Isotonic regression by its min-max formula: the highest low mean of any range that ends at or after the score."""
    scores = sorted(points)
    means = {(i, j): sum(sum(points[s]) for s in scores[i : j + 1]) / sum(len(points[s]) for s in scores[i : j + 1])
             for i in range(len(scores)) for j in range(i, len(scores))}
    return {s: max(min(means[i, j] for j in range(at, len(scores))) for i in range(at + 1)) for at, s in enumerate(scores)}


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_calibration_equals_brute_force(spark, buckets):
    random.seed(buckets)
    rows = [(m, i, int(random.random() < x * x), x) for m in ("a", "b") for i in range(300) for x in [round(random.random(), random.choice([1, 3]))]]
    rows += [("one", 0, 1, 0.5), ("none", 0, 0, 0.1), ("none", 1, 0, 0.1), ("a", 999, 1, None), ("a", 1000, 0, 1e6)]
    scored = spark.createDataFrame(rows, "model string, id long, label int, score double")
    got = {(r.model, r.id): r.calibrated for r in calibration.calibrated(scored, buckets=buckets).collect()}
    assert len(got) == len(rows) - 1
    for model in {r[0] for r in rows}:
        points: dict[float, list[int]] = {}
        for m, _, label, score in rows:
            if m == model and score is not None:
                points.setdefault(score, []).append(label)
        expected = _isotonic(points)
        for m, i, _, score in rows:
            if m == model and score is not None:
                assert got[m, i] == pytest.approx(expected[score], abs=1e-12)


def test_stored_scores_keep_the_laws_of_calibration(spark, root):
    rows = credit.calibrated_default_proba(spark, root).toPandas()
    labels = spark.read.parquet(f"{root}/credit_applications.parquet").select("application_id", "default").toPandas()
    for _, group in rows.merge(labels, on="application_id").groupby("model"):
        assert group.sort_values("default_proba")["calibrated_proba"].is_monotonic_increasing
        assert group.groupby("default_proba")["calibrated_proba"].nunique().max() == 1
        shares = group.groupby("calibrated_proba")["default"].mean()
        assert abs(shares - shares.index).max() < 1e-12


def test_approximate_area_with_clustered_scores_and_an_outlier(spark):
    random.seed(3)
    rows = [("m", label, 0.5 + 1e-6 * (random.random() + label)) for label in (int(random.random() < 0.1) for _ in range(5000))]
    rows += [("m", 0, 0.5)] * 2000 + [("m", 0, 1e9)]
    scored = spark.createDataFrame(rows, "model string, label int, score double")
    assert ev.approx_roc_auc(scored).first().auc == pytest.approx(ev.roc_auc(scored).first().auc, abs=0.005)


def test_cheapest_cutoff_worked_by_hand(spark):
    rows = [("m", 1, 0.9, 1000), ("m", 0, 0.8, 500), ("m", 1, 0.4, 100), ("m", 0, 0.4, 2000), ("good", 0, 0.7, 300)]
    scored = spark.createDataFrame(rows, "model string, label int, score double, loan_amount long")
    good, m = rows_of(choices.cheapest_cutoff(scored))
    # refusing from 0.9 on leaves the default of 100; from 0.8 on also costs 0.2 * 500
    assert m == ("m", 0.9, Decimal(100), 1, 1, Decimal(200), Decimal(1100))
    assert good == ("good", None, Decimal(0), 0, 0, Decimal(60), Decimal(0))


def test_model_gain_worked_by_hand_and_without_a_class(spark):
    scores = {1: (1, 0.9, 0.2), 2: (1, 0.6, 0.6), 3: (0, 0.6, 0.5), 4: (0, 0.1, 0.1)}
    rows = [(i, m, label, s) for i, (label, *both) in scores.items() for m, s in zip(("boosted", "baseline"), both)]
    schema = "application_id long, model string, label int, score double"
    got = choices.model_gain_test(spark.createDataFrame([*rows, (5, "boosted", 1, 0.1)], schema)).first()
    # defaults: boosted 1 and 0.75, baseline 0.5 and 1; others: boosted 0.75 and 1, baseline 0.5 and 1
    assert (got.defaults, got.non_defaults, got.auc_boosted, got.auc_baseline) == (2, 2, 0.875, 0.75)
    assert got.se == pytest.approx(((0.75 ** 2 / 2) / 2 + (0.25 ** 2 / 2) / 2) ** 0.5) and got.better is False
    only = choices.model_gain_test(spark.createDataFrame([r for r in rows if r[2] == 0], schema)).first()
    assert (only.defaults, only.non_defaults) == (0, 2) and only[2:] == (None,) * 7
