"""Audit and monitoring reports: DuckDB oracles and small hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bizlens.operators import experiments as ex
from bizlens.operators import shop as ops
from bizlens.plans import credit, experiments, shop, tickets
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (shop.shop_data_quality, shop.SHOP_DATA_QUALITY_SQL),
    (tickets.operator_workload, tickets.OPERATOR_WORKLOAD_SQL),
    (experiments.sample_ratio_mismatch, experiments.SAMPLE_RATIO_MISMATCH_SQL),
    (credit.score_calibration, credit.SCORE_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(rows_of(job(spark, root)), duck_rows(duck, sql), ordered=True)


def test_data_quality_hand_built(spark):
    orders = spark.createDataFrame(
        [(1, 10, dt.date(2024, 1, 2), "delivered"), (2, 99, dt.date(2024, 1, 3), None),
         (3, 10, dt.date(2023, 12, 1), "delivered"), (4, 10, dt.date(2024, 1, 9), "cancelled")],
        "order_id bigint, customer_id bigint, order_date date, status string")
    lines = spark.createDataFrame([(1, 1, 7, 2), (2, 1, 5001, 1), (3, 2, 7, 0), (4, 3, 7, None), (5, 77, 7, -1), (6, 78, 7, 1)],
                                  "item_id bigint, order_id bigint, product_id bigint, quantity int")
    shoppers = spark.createDataFrame([(10, "A", "X", dt.date(2024, 1, 1))],
                                     "customer_id bigint, name string, city string, signup_date date")
    products = spark.createDataFrame([(7, "P", "c", Decimal("1.00"))],
                                     "product_id bigint, name string, category string, price decimal(18,2)")
    got = {r.month: r for r in ops.data_quality(orders, lines, shoppers, products).collect()}
    jan, dec = got["2024-01"], got["2023-12"]
    assert (jan.orders, jan.unknown_customer, jan.null_status, jan.without_lines) == (3, 1, 1, 1)
    assert (jan.lines, jan.unknown_product_lines, jan.bad_quantity_lines) == (3, 1, 1)
    assert (dec.before_signup, dec.bad_quantity_lines) == (1, 1)
    # Lines 5 and 6 name orders that don't exist.
    assert tuple(got[None]) == (None, 0, 0, 0, 0, 0, 2, 0, 1)


def test_sample_ratio_mismatch_flags_uneven_split(spark):
    rows = [(i, "e", "control" if i < 700 else "test", 0) for i in range(1000)]
    rows += [(i, "f", "control" if i % 2 else "test", 0) for i in range(1000)]
    users = spark.createDataFrame(rows, "user_id bigint, experiment string, group string, converted int")
    got = {r.experiment: r for r in ex.sample_ratio_mismatch(users).collect()}
    assert got["e"].mismatch is True and got["e"].chi2 == pytest.approx(160.0)
    assert got["f"].mismatch is False and got["f"].chi2 == 0.0


ADDED = [
    (shop.signup_cohort_repeat, shop.SIGNUP_COHORT_REPEAT_SQL),
    (tickets.weekly_sla_trend, tickets.WEEKLY_SLA_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
def test_more_reports_match_sql(spark, root, duck, job, sql):
    assert_same_rows(rows_of(job(spark, root)), duck_rows(duck, sql), ordered=True)


def test_label_conflicts_brute_force(spark, root):
    from collections import defaultdict

    from bizlens.plans import reviews

    rows = spark.read.parquet(f"{root}/reviews.parquet").collect()
    groups = defaultdict(list)
    for r in rows:
        if r.text is not None:
            groups[r.text].append(r)
    expected = {}
    for text, rs in groups.items():
        cats = sorted({r.category for r in rs if r.category is not None})
        sents = sorted({r.sentiment for r in rs if r.sentiment is not None})
        if len(rs) > 1 and (len(cats) > 1 or len(sents) > 1):
            expected[text] = (len(rs), cats, sents)
    got = {r.text: (r.copies, list(r.category_labels), list(r.sentiment_labels))
           for r in reviews.review_label_conflicts(spark, root).collect()}
    assert got == expected and got
