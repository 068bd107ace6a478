"""Experiment statistics: DuckDB oracles, the published known answer, and edge cases."""

from __future__ import annotations

import pytest

from bizlens.operators import experiments as ex
from bizlens.plans import experiments
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (experiments.conversion_by_group, experiments.CONVERSION_BY_GROUP_SQL),
    (experiments.proportion_ztest, experiments.PROPORTION_ZTEST_SQL),
    (experiments.uplift_interval, experiments.UPLIFT_INTERVAL_SQL),
    (experiments.wilson_interval, experiments.WILSON_INTERVAL_SQL),
    (experiments.sample_adequacy, experiments.SAMPLE_ADEQUACY_SQL),
    (experiments.chi_square_test, experiments.CHI_SQUARE_TEST_SQL),
    (experiments.ab_test_report, experiments.AB_TEST_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(rows_of(job(spark, root)), duck_rows(duck, sql), ordered=True)


def _log(spark, arms):
    rows, uid = [], 0
    for exp, group, n, x in arms:
        for i in range(n):
            uid += 1
            rows.append((uid, exp, group, 1 if i < x else 0))
    return spark.createDataFrame(rows, "user_id bigint, experiment string, group string, converted int")


def test_known_answer(spark):
    # 429 of 5,200 control users and 552 of 5,150 test users convert
    users = _log(spark, [("e", "control", 5200, 429), ("e", "test", 5150, 552)])
    (r,) = ex.ab_test_report(users).collect()
    assert r.diff == pytest.approx(0.024684, abs=1e-6)
    assert r.uplift == pytest.approx(0.299206, abs=1e-6)
    assert (r.ci_low, r.ci_high) == (pytest.approx(0.013402, abs=1e-6), pytest.approx(0.035967, abs=1e-6))
    assert r.z == pytest.approx(4.286650, abs=1e-6)
    assert r.p_value == pytest.approx(1.813873e-5, rel=1e-5)
    assert r.required_n == pytest.approx(3879.51, abs=0.01)
    (c,) = ex.chi_square_test(users).collect()
    assert c.chi2 == pytest.approx(r.z ** 2, rel=1e-9)
    assert c.p_value == pytest.approx(r.p_value, rel=1e-9)


def test_edge_arms(spark):
    users = _log(spark, [
        ("none", "control", 50, 0), ("none", "test", 40, 0),
        ("only", "control", 30, 3),
        ("three", "control", 100, 10), ("three", "test", 100, 20), ("three", "test_b", 100, 30),
        ("zero_c", "control", 60, 0), ("zero_c", "test", 60, 6),
    ])
    z = {r.experiment: r for r in ex.proportion_ztest(users).collect()}
    assert z["none"].z is None and z["none"].significant is None
    assert z["only"].z is None and z["three"].z is not None
    up = {r.experiment: r for r in ex.uplift_interval(users).collect()}
    assert up["only"].diff is None and up["zero_c"].relative_uplift is None and up["zero_c"].diff == 0.1
    sa = {r.experiment: r for r in ex.sample_adequacy(users).collect()}
    assert sa["only"].n_test == 0 and sa["zero_c"].required_n is None
    w = {(r.experiment, r.group): r for r in ex.wilson_interval(users).collect()}
    assert w[("none", "control")].low == 0.0
    for r in w.values():
        assert 0 <= r.low <= r.rate <= r.high <= 1
    chi = {r.experiment: r.chi2 for r in ex.chi_square_test(users).collect()}
    assert chi["none"] is None and chi["only"] is None


def test_copies_and_dirty_groups_count_once(spark):
    rows = [(1, "e", "control", 0), (1, "e", "control", 0), (1, "e", "control", 1),
            (2, "e", "Test", 1), (3, "e", None, 1), (4, "e", "test", None), (5, "e", "test", 0)]
    users = spark.createDataFrame(rows, "user_id bigint, experiment string, group string, converted int")
    arms = {r.group: (r.n, r.conversions) for r in ex.conversion_by_group(users).collect()}
    assert arms == {"control": (1, 1), "Test": (1, 1), "test": (1, 0)}


def test_large_counts_do_not_overflow(spark):
    counts = spark.createDataFrame(
        [("e", 3_000_000_000, 1_000_000_000, 3_000_000_000, 1_000_100_000)],
        "experiment string, n_c bigint, x_c bigint, n_t bigint, x_t bigint",
    )
    (r,) = ex.chi_square_of_counts(counts).collect()
    a, b, c, d = 1e9, 2e9, 1.0001e9, 1.9999e9
    expected = (a + b + c + d) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert r.chi2 == pytest.approx(expected, rel=1e-12) and r.chi2 > 0
