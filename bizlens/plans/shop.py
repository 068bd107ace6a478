"""Shop sales jobs: the sales base, ten reports, the yearly summary and the table load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import shop
from bizlens.session import run_dir
from bizlens.sources.store import replace_tables
from bizlens.sources.tables import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    lines, products, orders = (
        read_table(spark, root, n) for n in ("order_lines", "products", "shop_orders")
    )
    return shop.delivered_sales(lines, products, orders)


def _product_totals(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "order_lines")
    orders = read_table(spark, root, "shop_orders")
    products = read_table(spark, root, "products")
    return shop.product_sales(shop.delivered_lines(lines, orders), products)


def _order_totals(spark: SparkSession, root: str) -> DataFrame:
    return shop.order_totals(_sales(spark, root))


def delivered_sales(spark: SparkSession, root: str) -> DataFrame:
    """Delivered order lines with product, order, customer and exact line revenue."""
    return _sales(spark, root)


def shop_overview(spark: SparkSession, root: str) -> DataFrame:
    """Counts of shoppers, orders and delivered orders."""
    return shop.shop_overview(read_table(spark, root, "shoppers"), read_table(spark, root, "shop_orders"))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue and units per product category, highest revenue first."""
    return shop.revenue_by_category(_product_totals(spark, root))


def city_avg_check(spark: SparkSession, root: str, above: float = 20000) -> DataFrame:
    """Cities whose average delivered order value exceeds ``above``, highest first."""
    return shop.city_avg_check(_order_totals(spark, root), read_table(spark, root, "shoppers"), above)


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` shoppers with the highest delivered revenue."""
    return shop.top_customers(_order_totals(spark, root), read_table(spark, root, "shoppers"), k)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders and revenue per month."""
    return shop.monthly_revenue(_order_totals(spark, root))


def monthly_avg_check(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivered order value per month, from per-order totals."""
    return shop.monthly_avg_check(_order_totals(spark, root))


def product_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank and share of each sold product within its category."""
    return shop.product_rank(_product_totals(spark, root))


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivered revenue with its running total."""
    return shop.cumulative_revenue(_order_totals(spark, root))


def repeat_rate(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """Share of customers with a delivered order who have at least ``min_orders``."""
    return shop.repeat_rate(read_table(spark, root, "shop_orders"), min_orders)


def monthly_cancel_rate(spark: SparkSession, root: str) -> DataFrame:
    """All orders, cancelled orders and the cancelled percentage per month."""
    return shop.monthly_cancel_rate(read_table(spark, root, "shop_orders"))


def period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total delivered revenue and the unweighted mean of monthly average checks."""
    totals = _order_totals(spark, root)
    return shop.period_totals(shop.monthly_revenue(totals), shop.monthly_avg_check(totals))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of their first delivered order, and how many order again in each later month."""
    return shop.cohort_retention(read_table(spark, root, "shop_orders"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that orders contain together, and how much more often than chance."""
    order_lines = read_table(spark, root, "order_lines")
    lines = shop.delivered_lines(order_lines, read_table(spark, root, "shop_orders"))
    return shop.bought_together(lines, read_table(spark, root, "products"), parts=shop.parts_of(order_lines))


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue over cities and, within each city, over product categories."""
    return shop.revenue_by_city(_sales(spark, root), read_table(spark, root, "shoppers"))


def approx_monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivered revenue with a sketch estimate of distinct orders."""
    return shop.approx_monthly_orders(_sales(spark, root))


def shop_metrics_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The yearly summary; also publishes the category, monthly and cancellation tables.

    Sales are built once and persisted; the four report tables are written to
    ``out`` (a fresh folder under the shared folder by default), replacing earlier
    copies, and the one-row summary is returned.
    """
    out = out or run_dir(spark, "shop_metrics_report")
    orders = read_table(spark, root, "shop_orders")
    lines = read_table(spark, root, "order_lines")
    products = read_table(spark, root, "products")
    delivered = shop.delivered_lines(lines, orders).persist()
    totals = shop.order_totals(shop.sales_of_lines(delivered, products)).persist()
    monthly = shop.monthly_revenue(totals)
    checks = shop.monthly_avg_check(totals)
    replace_tables(
        {
            "revenue_by_category": shop.revenue_by_category(shop.product_sales(delivered, products)),
            "monthly_revenue": monthly,
            "monthly_avg_check": checks,
            "monthly_cancel_rate": shop.monthly_cancel_rate(orders),
        },
        out,
    )
    spark_read = spark.read
    summary = shop.period_totals(
        spark_read.parquet(f"{out}/monthly_revenue"), spark_read.parquet(f"{out}/monthly_avg_check")
    ).crossJoin(shop.repeat_rate(orders))
    delivered.unpersist()
    totals.unpersist()
    return summary.select(
        "total_revenue", "mean_monthly_check", "active_customers", "repeat_customers", "repeat_rate"
    )


def shop_table_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the four shop tables under their declared types and count them back."""
    target = target or run_dir(spark, "shop_table_load")
    names = ("shoppers", "products", "shop_orders", "order_lines")
    return replace_tables({n: read_table(spark, root, n) for n in names}, target, count_back=True)


# DuckDB SQL over views named as the tables, stating what each report returns.
DELIVERED_SALES_SQL = """
SELECT l.item_id, l.order_id, o.customer_id, o.order_date, strftime(o.order_date, '%Y-%m') AS month,
       l.product_id, p.name, p.category, l.quantity, p.price,
       CAST(l.quantity * p.price AS DECIMAL(38,2)) AS revenue
FROM order_lines l JOIN products p ON l.product_id = p.product_id
JOIN shop_orders o ON l.order_id = o.order_id
WHERE o.status = 'delivered'
"""

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM shop_orders WHERE status = 'delivered'),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(generate_series(0, datediff('month', cohort, (SELECT max(month) FROM m)))) AS k FROM sizes),
a AS (SELECT cohort, datediff('month', cohort, month) AS k, count(*) AS active FROM m JOIN c USING (customer_id) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(k AS INTEGER) AS months_since, customers, coalesce(active, 0) AS active,
       CAST((2000 * coalesce(active, 0) + customers) // (2 * customers) AS DOUBLE) / 10 AS retention
FROM grid LEFT JOIN a USING (cohort, k) ORDER BY 1, 2
"""

BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({DELIVERED_SALES_SQL}) WHERE quantity > 0),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT a AS product_a, b AS product_b, pa.name AS name_a, pb.name AS name_b, together AS orders_together,
       na.orders AS orders_a, nb.orders AS orders_b,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM t JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = b
JOIN products pa ON pa.product_id = a JOIN products pb ON pb.product_id = b
ORDER BY together DESC, a, b
"""

REVENUE_BY_CITY_SQL = f"""
WITH s AS (SELECT s.*, c.city FROM ({DELIVERED_SALES_SQL}) s LEFT JOIN shoppers c USING (customer_id)),
g AS (SELECT 'category' AS level, city, category, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue FROM s GROUP BY city, category
      UNION ALL
      SELECT 'city', city, NULL, count(DISTINCT order_id), sum(revenue) FROM s GROUP BY city),
t AS (SELECT CAST(nullif(sum(revenue), 0) * 100 AS HUGEINT) AS total FROM s)
SELECT level, city, category, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST((2000 * CAST(revenue * 100 AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 10 AS pct
FROM g, t
"""

SHOP_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM shoppers) AS customers, count(*) AS orders,
       count(*) FILTER (WHERE status = 'delivered') AS delivered
FROM shop_orders
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH s AS ({DELIVERED_SALES_SQL})
SELECT category, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM s GROUP BY category ORDER BY revenue DESC NULLS LAST, category
"""

CITY_AVG_CHECK_SQL = f"""
WITH s AS ({DELIVERED_SALES_SQL}),
c AS (SELECT c.city, count(DISTINCT s.order_id) AS orders,
             CAST(sum(s.revenue) * 100 AS HUGEINT) AS cents
      FROM s JOIN shoppers c ON s.customer_id = c.customer_id GROUP BY c.city)
SELECT city, orders,
       CAST(CAST((2 * cents + orders) // (2 * orders) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS avg_check
FROM c
WHERE cents IS NOT NULL AND (2 * cents + orders) // (2 * orders) > 20000 * 100
ORDER BY avg_check DESC, city
"""

TOP_CUSTOMERS_SQL = f"""
WITH s AS ({DELIVERED_SALES_SQL})
SELECT c.customer_id, c.name, c.city, count(DISTINCT s.order_id) AS orders,
       CAST(round(sum(s.revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.name, c.city
ORDER BY revenue DESC NULLS LAST, c.customer_id LIMIT 10
"""

MONTHLY_REVENUE_SQL = f"""
WITH s AS ({DELIVERED_SALES_SQL})
SELECT month, count(DISTINCT order_id) AS orders, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY month ORDER BY month
"""

MONTHLY_AVG_CHECK_SQL = f"""
WITH s AS ({DELIVERED_SALES_SQL}),
t AS (SELECT order_id, month, sum(revenue) AS total FROM s GROUP BY order_id, month),
m AS (SELECT month, count(*) AS orders, CAST(sum(total) * 100 AS HUGEINT) AS cents,
             count(total) AS priced FROM t GROUP BY month)
SELECT month, orders,
       CAST(CAST((2 * cents + priced) // (2 * priced) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS avg_check
FROM m ORDER BY month
"""

PRODUCT_RANK_SQL = f"""
WITH s AS ({DELIVERED_SALES_SQL}),
p AS (SELECT product_id, category, name, sum(revenue) AS revenue FROM s
      GROUP BY product_id, category, name),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS rk,
             sum(revenue) OVER (PARTITION BY category) AS cat FROM p)
SELECT product_id, category, name, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(rk AS INTEGER) AS rank_in_category,
       CAST((2 * CAST(revenue * 100000 AS HUGEINT) + CAST(cat * 100 AS HUGEINT))
            // (2 * CAST(cat * 100 AS HUGEINT)) AS DOUBLE) / 10 AS pct_of_category
FROM r ORDER BY category, rank_in_category, product_id
"""

CUMULATIVE_REVENUE_SQL = f"""
WITH s AS ({DELIVERED_SALES_SQL}),
m AS (SELECT month, sum(revenue) AS revenue FROM s GROUP BY month)
SELECT month, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)
            AS DECIMAL(38,2)) AS cumulative_revenue
FROM m ORDER BY month
"""

REPEAT_RATE_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n FROM shop_orders WHERE status = 'delivered' GROUP BY customer_id)
SELECT count(*) AS active_customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST((2000 * count(*) FILTER (WHERE n >= 2) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS repeat_rate
FROM c
"""

MONTHLY_CANCEL_RATE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST((2000 * count(*) FILTER (WHERE status = 'cancelled') + count(*)) // (2 * count(*)) AS DOUBLE) / 10
         AS cancel_rate
FROM shop_orders GROUP BY month ORDER BY month
"""

PERIOD_TOTALS_SQL = f"""
WITH r AS ({MONTHLY_REVENUE_SQL}), a AS ({MONTHLY_AVG_CHECK_SQL}),
ca AS (SELECT CAST(sum(avg_check) * 100 AS HUGEINT) AS cents, count(avg_check) AS months FROM a)
SELECT (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) FROM r) AS total_revenue,
       CAST((2 * cents + months) // (2 * months) AS DOUBLE) / 100 AS mean_monthly_check
FROM ca
"""

SHOP_METRICS_REPORT_SQL = f"""
WITH p AS ({PERIOD_TOTALS_SQL}), q AS ({REPEAT_RATE_SQL})
SELECT p.total_revenue, p.mean_monthly_check, q.active_customers, q.repeat_customers, q.repeat_rate
FROM p CROSS JOIN q
"""


def shop_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per month: orders and lines that the revenue reports drop, by reason."""
    orders, lines, shoppers, products = (
        read_table(spark, root, n) for n in ("shop_orders", "order_lines", "shoppers", "products")
    )
    return shop.data_quality(orders, lines, shoppers, products)


SHOP_DATA_QUALITY_SQL = """
WITH o AS (SELECT *, strftime(order_date, '%Y-%m') AS month FROM shop_orders),
c AS (SELECT o.month, count(*) FILTER (WHERE s.customer_id IS NULL) AS unknown_customer,
             count(*) FILTER (WHERE o.order_date < s.signup_date) AS before_signup
      FROM o LEFT JOIN shoppers s ON o.customer_id = s.customer_id GROUP BY o.month),
l AS (SELECT l.order_id, count(*) AS lines, count(*) FILTER (WHERE p.product_id IS NULL) AS unknown_product_lines,
             count(*) FILTER (WHERE l.quantity IS NULL OR l.quantity <= 0) AS bad_quantity_lines
      FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id GROUP BY l.order_id),
b AS (SELECT o.month, count(o.order_id) AS orders,
             count(*) FILTER (WHERE o.order_id IS NOT NULL AND o.status IS NULL) AS null_status,
             count(*) FILTER (WHERE l.lines IS NULL) AS without_lines, coalesce(sum(l.lines), 0) AS lines,
             coalesce(sum(l.unknown_product_lines), 0) AS unknown_product_lines,
             coalesce(sum(l.bad_quantity_lines), 0) AS bad_quantity_lines
      FROM o FULL JOIN l ON o.order_id = l.order_id GROUP BY o.month)
SELECT b.month, b.orders, coalesce(c.unknown_customer, 0) AS unknown_customer,
       coalesce(c.before_signup, 0) AS before_signup, b.null_status, b.without_lines,
       CAST(b.lines AS BIGINT) AS lines, CAST(b.unknown_product_lines AS BIGINT) AS unknown_product_lines,
       CAST(b.bad_quantity_lines AS BIGINT) AS bad_quantity_lines
FROM b LEFT JOIN c ON b.month = c.month ORDER BY b.month NULLS FIRST
"""


def signup_cohort_repeat(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """Repeat-customer share of shoppers grouped by the month they signed up."""
    return shop.signup_cohort_repeat(read_table(spark, root, "shop_orders"), read_table(spark, root, "shoppers"), min_orders)


SIGNUP_COHORT_REPEAT_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n FROM shop_orders WHERE status = 'delivered' GROUP BY customer_id),
s AS (SELECT strftime(s.signup_date, '%Y-%m') AS cohort, c.n FROM shoppers s LEFT JOIN c USING (customer_id)),
a AS (SELECT cohort, count(*) AS shoppers, count(*) FILTER (WHERE n >= 1) AS active_customers,
             count(*) FILTER (WHERE n >= 2) AS repeat_customers FROM s GROUP BY cohort)
SELECT cohort, shoppers, active_customers, repeat_customers,
       CASE WHEN active_customers > 0
            THEN CAST((2000 * repeat_customers + active_customers) // (2 * active_customers) AS DOUBLE) / 10 END
         AS repeat_rate
FROM a ORDER BY cohort NULLS LAST
"""
