"""Baskets, retention, backlog, cities and experiment follow-ups: SQL over the tables and worked cases."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from bizlens.operators import experiments as ex
from bizlens.operators import service, shop as ops
from bizlens.plans import experiments, shop, tickets
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (shop.bought_together, shop.BOUGHT_TOGETHER_SQL), (shop.cohort_retention, shop.COHORT_RETENTION_SQL),
    (shop.revenue_by_city, shop.REVENUE_BY_CITY_SQL), (tickets.ticket_backlog, tickets.TICKET_BACKLOG_SQL),
    (experiments.all_arms_report, experiments.ALL_ARMS_REPORT_SQL), (experiments.late_assignments, experiments.LATE_ASSIGNMENTS_SQL),
    (experiments.sequential_ab_test, experiments.SEQUENTIAL_AB_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(rows_of(job(spark, root)), duck_rows(duck, sql))


def test_baskets_in_slices(spark):
    lines = [(1, p, 1) for p in range(1, 8)] + [(2, 1, 2), (2, 2, 1), (2, 2, 5), (3, 1, 1), (3, 3, 0), (3, 99, 1), (4, 2, None)]
    lines = spark.createDataFrame(lines, "order_id long, product_id long, quantity int")
    products = spark.createDataFrame([(p, "same name") for p in range(1, 8)], "product_id long, name string")
    whole, sliced = (rows_of(ops.bought_together(lines, products, size)) for size in (1000, 2))
    assert whole == sliced and len(whole) == 7 * 6 // 2
    assert whole[0] == (1, 2, "same name", "same name", 2, 3, 2, 2 * 3 / (3 * 2))
    assert whole[1] == (1, 3, "same name", "same name", 1, 3, 1, 1.0)


def test_many_lines_are_dealt_by_order(spark, monkeypatch):
    monkeypatch.setattr(ops, "LINES_PER_TASK", 10)
    many = 10 * (spark.sparkContext.defaultParallelism + 5)
    lines = spark.range(many).selectExpr("id AS item_id", "id div 4 AS order_id", "id % 7 AS product_id", "1 AS quantity")
    orders = spark.range(many).selectExpr("id AS order_id", "id AS customer_id", "DATE '2024-01-01' AS order_date", "'delivered' AS status")
    delivered = ops.delivered_lines(lines, orders)
    assert delivered.count() == many and delivered.rdd.getNumPartitions() >= many // 10


def test_many_baskets_are_paired_in_as_many_tasks(spark):
    parts = spark.sparkContext.defaultParallelism + 5
    lines = spark.range(40).selectExpr("id div 4 AS order_id", "id % 7 AS product_id", "1 AS quantity")
    products = spark.range(7).selectExpr("id AS product_id", "'same name' AS name")
    few, many = (ops.bought_together(lines, products, parts=n) for n in (1, parts))
    assert rows_of(few) == rows_of(many)
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(rf"RepartitionByExpression .*_slice.*, {parts}\b", plan)) == 2


def test_retention_has_months_without_orders(spark):
    day = dt.date
    orders = [(1, day(2023, 11, 3), "delivered"), (1, day(2023, 11, 9), "delivered"), (1, day(2024, 2, 1), "delivered"), (2, day(2023, 11, 30), "delivered"),
              (2, day(2023, 12, 1), "cancelled"), (3, day(2023, 11, 1), "delivered"), (3, day(2024, 1, 1), None), (4, day(2024, 1, 31), "delivered")]
    got = rows_of(ops.cohort_retention(spark.createDataFrame(orders, "customer_id long, order_date date, status string")))
    assert got == [("2023-11", 0, 3, 3, 100.0), ("2023-11", 1, 3, 0, 0.0), ("2023-11", 2, 3, 0, 0.0), ("2023-11", 3, 3, 1, 33.3),
                   ("2024-01", 0, 1, 1, 100.0), ("2024-01", 1, 1, 0, 0.0)]


def test_backlog_day_by_day(spark):
    at = lambda day, hour=9: dt.datetime(2024, 3, day, hour)
    rows = [(at(1), at(1, 10), "Решено"), (at(1), at(4), "Отклонено"), (at(2), None, "В работе"), (at(2), None, "Отклонено"),
            (at(3), at(2), "Решено"), (None, at(3), "Решено"), (at(2), None, None)]
    got = rows_of(service.ticket_backlog(spark.createDataFrame(rows, "created timestamp_ntz, closed timestamp_ntz, status string")))
    day = lambda d: dt.date(2024, 3, d)
    assert got == [(day(1), 2, 1, 1), (day(2), 1, 0, 2), (day(3), 0, 0, 2), (day(4), 0, 1, 1)]
    assert service.ticket_backlog(spark.createDataFrame([], "created timestamp_ntz, closed timestamp_ntz, status string")).count() == 0


def test_city_revenue_of_unknown_customers_and_split_orders(spark):
    sales = [(1, 10, "a", Decimal("10.00")), (1, 10, "b", Decimal("20.00")), (2, 10, "a", None), (3, 99, None, Decimal("70.00"))]
    sales = spark.createDataFrame(sales, "order_id long, customer_id long, category string, revenue decimal(38,2)")
    shoppers = spark.createDataFrame([(10, " X")], "customer_id long, city string")
    got = {r[:3]: r[3:] for r in rows_of(ops.revenue_by_city(sales, shoppers))}
    assert got == {("category", " X", "a"): (2, Decimal(10), 10.0), ("category", " X", "b"): (1, Decimal(20), 20.0), ("category", None, None): (1, Decimal(70), 70.0),
                   ("city", " X", None): (2, Decimal(30), 30.0), ("city", None, None): (1, Decimal(70), 70.0)}


SCHEMA = "user_id long, experiment string, group string, converted int, assigned_at timestamp_ntz"


def test_arms_are_compared_under_one_name(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [(u, "e", arm, int(u % 10 < won), day) for arm, won in ((" Control", 2), ("TEST", 5), ("test_b\t", 2)) for u in range(100)]
    rows += [(1, "e", "control", 1, day), (1, "alone", "test", 1, day), (2, "e", " ", 1, day), (3, "e", "test", None, day)]
    got = {r.experiment + r.arm: r for r in ex.all_arms_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"etest", "etest_b", "alonetest"}
    assert (got["etest"].n_arm, got["etest"].n_control, got["etest"].rate_arm, got["etest"].significant) == (100, 100, 0.5, True)
    assert got["etest"].p_adjusted == pytest.approx(2 * got["etest"].p_value, abs=1e-9)
    assert got["etest_b"].p_adjusted == 1 and got["etest_b"].significant is False
    assert got["alonetest"].n_control == 0 and got["alonetest"].z is None and got["alonetest"].significant is None


def test_late_rows_around_exactly_a_day(spark):
    start = dt.datetime(2024, 3, 10)
    times = [start + dt.timedelta(hours=h) for h in range(20)] + [start - dt.timedelta(hours=24), start - dt.timedelta(hours=24, microseconds=1), dt.datetime(2024, 2, 20)]
    rows = [(i, "e", None, None, t) for i, t in enumerate(times)]
    assert rows_of(ex.late_assignments(spark.createDataFrame(rows, SCHEMA))) == [("e", start.date(), 23, 2, 2 / 23)]


def test_repeated_looks_never_raise_the_p_value(spark):
    rows = [(1000 * day + u, "e", arm, int(u % 10 < won), dt.datetime(2024, 3, day)) for day in (1, 2, 4) for arm, won in (("control", 1), ("test", 4)) for u in range(300)]
    rows += [(1001, "e", "test", 1, dt.datetime(2024, 3, 5)), (7, "none", "control", 1, dt.datetime(2024, 3, 1))]
    got = rows_of(ex.sequential_ab_test(spark.createDataFrame(rows, SCHEMA)))
    assert [(r[1].day, r[2], r[3]) for r in got if r[0] == "e"] == [(1, 300, 300), (2, 600, 600), (4, 900, 900), (5, 900, 900)]
    values = [r[6] for r in got if r[0] == "e"]
    assert values == sorted(values, reverse=True) and got[-2][7] is True
    assert got[-1] == ("none", dt.date(2024, 3, 1), 1, 0, 1.0, None, None, False)
