"""Shop reports against DuckDB over the sf0.01 tables, and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bizlens.operators import shop as ops
from bizlens.plans import shop
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (shop.delivered_sales, shop.DELIVERED_SALES_SQL, False),
    (shop.shop_overview, shop.SHOP_OVERVIEW_SQL, False),
    (shop.revenue_by_category, shop.REVENUE_BY_CATEGORY_SQL, True),
    (shop.city_avg_check, shop.CITY_AVG_CHECK_SQL, True),
    (shop.top_customers, shop.TOP_CUSTOMERS_SQL, True),
    (shop.monthly_revenue, shop.MONTHLY_REVENUE_SQL, True),
    (shop.monthly_avg_check, shop.MONTHLY_AVG_CHECK_SQL, True),
    (shop.product_rank, shop.PRODUCT_RANK_SQL, False),
    (shop.cumulative_revenue, shop.CUMULATIVE_REVENUE_SQL, True),
    (shop.repeat_rate, shop.REPEAT_RATE_SQL, False),
    (shop.monthly_cancel_rate, shop.MONTHLY_CANCEL_RATE_SQL, True),
    (shop.period_totals, shop.PERIOD_TOTALS_SQL, False),
    (shop.shop_metrics_report, shop.SHOP_METRICS_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql, ordered):
    assert_same_rows(rows_of(job(spark, root)), duck_rows(duck, sql), ordered=ordered)


def test_schema_of_sales(spark, root):
    df = shop.delivered_sales(spark, root)
    assert df.schema.simpleString() == (
        "struct<item_id:bigint,order_id:bigint,customer_id:bigint,order_date:date,month:string,"
        "product_id:bigint,name:string,category:string,quantity:int,price:decimal(18,2),"
        "revenue:decimal(38,2)>"
    )


def test_table_load_counts_and_replaces(spark, root, tmp_path):
    target = str(tmp_path / "shop")
    first = dict(rows_of(shop.shop_table_load(spark, root, target)))
    again = dict(rows_of(shop.shop_table_load(spark, root, target)))
    assert first == again
    for name in ("shoppers", "products", "shop_orders", "order_lines"):
        assert first[name] == spark.read.parquet(f"{root}/{name}.parquet").count()


def test_approx_orders_within_five_percent(spark, root):
    exact = dict((m, n) for m, n, _ in rows_of(shop.monthly_revenue(spark, root)))
    approx = rows_of(shop.approx_monthly_orders(spark, root))
    assert len(approx) == len(exact)
    close = sum(abs(n - exact[m]) <= 0.05 * exact[m] for m, n, _ in approx)
    assert close >= 0.95 * len(approx)


@pytest.fixture()
def tiny(spark):
    # Made-up shop rows for the test: repeated names, a null category and price,
    # an unknown product, a null quantity and an order from December 2023.
    products = spark.createDataFrame(
        [(1, "Lamp", "home", Decimal("10.00")), (2, "Lamp", "home", Decimal("10.00")),
         (3, "Book", None, Decimal("0.01")), (4, "Odd", "misc", None)],
        "product_id bigint, name string, category string, price decimal(18,2)",
    )
    orders = spark.createDataFrame(
        [(10, 100, dt.date(2024, 1, 5), "delivered"), (11, 100, dt.date(2024, 1, 9), "delivered"),
         (12, 101, dt.date(2024, 2, 1), "cancelled"), (13, 101, dt.date(2023, 12, 30), "delivered"),
         (14, 102, dt.date(2024, 2, 2), "Delivered"), (15, 999, dt.date(2024, 2, 3), None),
         (16, 103, dt.date(2024, 2, 4), "delivered")],
        "order_id bigint, customer_id bigint, order_date date, status string",
    )
    lines = spark.createDataFrame(
        [(1, 10, 1, 2), (2, 10, 1, 1), (3, 11, 2, 3), (4, 13, 3, 1), (5, 13, 4, 2),
         (6, 14, 1, 5), (7, 12, 1, 1), (8, 16, 5001, 1), (9, 11, 3, None)],
        "item_id bigint, order_id bigint, product_id bigint, quantity int",
    )
    return lines, products, orders


def test_hand_built_sales(tiny):
    lines, products, orders = tiny
    sales = ops.delivered_sales(lines, products, orders)
    assert sorted(r.item_id for r in sales.collect()) == [1, 2, 3, 4, 5, 9]
    by_cat = {r.category: (r.revenue, r.units) for r in ops.revenue_by_category(
        ops.product_sales(ops.delivered_lines(lines, orders), products)).collect()}
    assert by_cat == {"home": (Decimal("60.00"), 6), None: (Decimal("0.01"), 1), "misc": (None, 2)}
    ranks = {r.product_id: (r.rank_in_category, r.pct_of_category) for r in ops.product_rank(
        ops.product_sales(ops.delivered_lines(lines, orders), products)).collect()}
    assert ranks[1] == (1, 50.0) and ranks[2] == (1, 50.0)
    months = [(r.month, r.orders, r.revenue) for r in ops.monthly_revenue(ops.order_totals(sales)).collect()]
    assert months == [("2023-12", 1, Decimal("0.01")), ("2024-01", 2, Decimal("60.00"))]


def test_repeat_rate_and_cancel_rate(tiny):
    _, _, orders = tiny
    (r,) = ops.repeat_rate(orders).collect()
    assert (r.active_customers, r.repeat_customers, r.repeat_rate) == (3, 1, 33.3)
    rates = {x.month: (x.total_orders, x.cancelled, x.cancel_rate) for x in ops.monthly_cancel_rate(orders).collect()}
    assert rates["2024-02"] == (4, 1, 25.0)
