"""Shop sales analytics over orders, order lines, products and shoppers.

*Sales* are order lines of delivered orders joined to the catalogue; a line's
revenue is ``quantity * price`` at the catalogue price, computed exactly as a
decimal. Every report aggregates as early as the semantics allow: per order or per
product first, so that the joins and windows that follow see aggregated rows, and
a bestselling product or a wholesale customer never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.rounding import money, round_ratio, to_cents
from bizlens.operators.joins import small_side

DELIVERED = "delivered"
CANCELLED = "cancelled"
MONTH_FORMAT = "yyyy-MM"

REVENUE = "decimal(38,2)"
LINES_PER_TASK = 1_000_000  # order lines that one task joins with their orders; sorting them takes about 200 MB
BASKET_SLICE = 1000  # products of one order that one task pairs with all its others


def month_of(date_col: str = "order_date"):
    return F.date_format(F.col(date_col), MONTH_FORMAT)


def delivered_orders(orders: DataFrame, delivered: str = DELIVERED) -> DataFrame:
    """Orders whose status is exactly ``delivered`` (the filter reaches the scan)."""
    return orders.where(F.col("status") == F.lit(delivered)).select(
        "order_id", "customer_id", "order_date", month_of().alias("month")
    )


def deal(tables: list[DataFrame], parts: int, *keys: str) -> list[DataFrame]:
    """``tables``, dealt by ``keys`` over ``parts`` tasks if the cores can't take that many at once.

    A planner sizes tasks by compressed bytes. Ids compress so well that the rows of such a task fill gigabytes.
    """
    many = parts > tables[0].sparkSession.sparkContext.defaultParallelism
    return [table.repartition(parts, *keys) for table in tables] if many else tables


def parts_of(order_lines: DataFrame) -> int:
    """How many tasks ``order_lines`` are for."""
    return -(-order_lines.count() // LINES_PER_TASK)


def delivered_lines(
    order_lines: DataFrame, orders: DataFrame, delivered: str = DELIVERED
) -> DataFrame:
    """Order lines of delivered orders, with the order's customer and dates."""
    lines, found = deal([order_lines, delivered_orders(orders, delivered)], parts_of(order_lines), "order_id")
    return lines.join(found, "order_id")


def delivered_sales(
    order_lines: DataFrame, products: DataFrame, orders: DataFrame, delivered: str = DELIVERED
) -> DataFrame:
    """One row per delivered order line with product, order, customer and revenue."""
    return sales_of_lines(delivered_lines(order_lines, orders, delivered), products)


def sales_of_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered lines joined to the catalogue (broadcast when proven small)."""
    catalogue = small_side(products.select("product_id", "name", "category", "price"))
    return lines.join(catalogue, "product_id").select(
        "item_id",
        "order_id",
        "customer_id",
        "order_date",
        "month",
        "product_id",
        "name",
        "category",
        "quantity",
        "price",
        (F.col("quantity") * F.col("price")).cast(REVENUE).alias("revenue"),
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """One row per order with sales: its customer, month and total revenue.

    The total is null when all of the order's line revenues are null.
    """
    return sales.groupBy("order_id", "customer_id", "month").agg(
        F.sum("revenue").alias("total")
    )


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per sold product.

    Quantities are summed per product before the catalogue join, since
    ``sum(quantity * price) = price * sum(quantity)`` for a product's single price.
    """
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    catalogue = products.select("product_id", "name", "category", "price")
    return units.join(catalogue, "product_id").select(
        "product_id",
        "name",
        "category",
        "units",
        (F.col("units") * F.col("price")).cast(REVENUE).alias("revenue"),
    )


def shop_overview(shoppers: DataFrame, orders: DataFrame, delivered: str = DELIVERED) -> DataFrame:
    """Counts of shoppers, of all orders, and of delivered orders, in one row."""
    order_counts = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == F.lit(delivered)).alias("delivered"),
    )
    customers = shoppers.agg(F.count(F.lit(1)).alias("customers"))
    return customers.crossJoin(order_counts).select("customers", "orders", "delivered")


def revenue_by_category(product_totals: DataFrame) -> DataFrame:
    """Revenue (2 dp) and units per category, highest revenue first."""
    return (
        product_totals.groupBy("category")
        .agg(money(F.sum("revenue")).alias("revenue"), F.sum("units").cast("bigint").alias("units"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc("category"))
    )


def _customer_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )


def city_avg_check(totals: DataFrame, shoppers: DataFrame, above: float = 20000) -> DataFrame:
    """Cities whose average delivered order value, rounded to cents, exceeds ``above``.

    Orders belong to one customer, so a city's distinct orders are the sum of its
    customers' order counts; the shopper join therefore sees one row per customer.
    """
    per_customer = _customer_totals(totals).join(
        shoppers.select("customer_id", "city"), "customer_id"
    )
    per_city = per_customer.groupBy("city").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").alias("revenue")
    )
    avg_check = round_ratio(to_cents(F.col("revenue")), F.col("orders") * 100, 2)
    return (
        per_city.select("city", "orders", avg_check.cast(REVENUE).alias("avg_check"))
        .where(F.col("avg_check") > F.lit(above))
        .orderBy(F.desc("avg_check"), F.asc("city"))
    )


def top_customers(totals: DataFrame, shoppers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest delivered revenue; ties by customer_id."""
    per_customer = _customer_totals(totals).join(
        shoppers.select("customer_id", "name", "city"), "customer_id"
    )
    return (
        per_customer.select(
            "customer_id",
            "name",
            "city",
            F.col("orders").cast("bigint").alias("orders"),
            money(F.col("revenue")).alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id"))
        .limit(k)
    )


def monthly_revenue(totals: DataFrame) -> DataFrame:
    """Delivered orders and revenue (2 dp) per month with sales."""
    return (
        totals.groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"), money(F.sum("total")).alias("revenue"))
        .orderBy("month")
    )


def monthly_avg_check(totals: DataFrame) -> DataFrame:
    """Mean order total per month (2 dp, half away from zero) and the month's orders."""
    agg = totals.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(to_cents(F.col("total"))).alias("cents"),
        F.count("total").alias("priced"),
    )
    return agg.select(
        "month",
        "orders",
        round_ratio(F.col("cents"), F.col("priced") * 100, 2).cast(REVENUE).alias("avg_check"),
    ).orderBy("month")


def product_rank(product_totals: DataFrame) -> DataFrame:
    """Rank with gaps and share (1 dp) of each product within its category.

    The window runs over one row per sold product.
    """
    by_category = Window.partitionBy("category")
    ranked = product_totals.select(
        "product_id",
        "category",
        "name",
        "revenue",
        F.rank().over(by_category.orderBy(F.desc_nulls_last("revenue"))).alias("rank_in_category"),
        F.sum("revenue").over(by_category).alias("category_revenue"),
    )
    share = round_ratio(
        to_cents(F.col("revenue")) * 100, to_cents(F.col("category_revenue")), 1
    ).cast("double")
    return ranked.select(
        "product_id",
        "category",
        "name",
        money(F.col("revenue")).alias("revenue"),
        F.col("rank_in_category").cast("int").alias("rank_in_category"),
        share.alias("pct_of_category"),
    ).orderBy("category", "rank_in_category", "product_id")


def cumulative_revenue(totals: DataFrame) -> DataFrame:
    """Monthly revenue with its running total; the window sees one row per month."""
    monthly = totals.groupBy("month").agg(F.sum("total").alias("revenue"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        money(F.col("revenue")).alias("revenue"),
        money(F.sum("revenue").over(running)).alias("cumulative_revenue"),
    ).orderBy("month")


def repeat_rate(orders: DataFrame, min_orders: int = 2, delivered: str = DELIVERED) -> DataFrame:
    """Customers with a delivered order, those with at least ``min_orders``, and the share."""
    per_customer = (
        orders.where(F.col("status") == F.lit(delivered)).groupBy("customer_id").count()
    )
    agg = per_customer.agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("count") >= F.lit(min_orders)).alias("repeat_customers"),
    )
    return agg.select(
        "active_customers",
        "repeat_customers",
        round_ratio(F.col("repeat_customers") * 100, F.col("active_customers"), 1)
        .cast("double")
        .alias("repeat_rate"),
    )


def monthly_cancel_rate(orders: DataFrame, cancelled: str = CANCELLED) -> DataFrame:
    """All orders, cancelled orders and the cancelled percentage (1 dp) per month."""
    agg = orders.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("status") == F.lit(cancelled)).alias("cancelled"),
    )
    return agg.select(
        "month",
        "total_orders",
        "cancelled",
        round_ratio(F.col("cancelled") * 100, F.col("total_orders"), 1)
        .cast("double")
        .alias("cancel_rate"),
    ).orderBy("month")


def period_totals(monthly: DataFrame, monthly_checks: DataFrame) -> DataFrame:
    """Sum of rounded monthly revenue and the unweighted mean of monthly average checks."""
    revenue = monthly.agg(money(F.sum("revenue")).alias("total_revenue"))
    checks = monthly_checks.agg(
        F.sum(to_cents(F.col("avg_check"))).alias("cents"),
        F.count("avg_check").alias("months"),
    ).select(
        round_ratio(F.col("cents"), F.col("months") * 100, 2)
        .cast("double")
        .alias("mean_monthly_check")
    )
    return revenue.crossJoin(checks)


def approx_monthly_orders(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact monthly revenue with a HyperLogLog++ estimate of distinct orders.

    Aggregates sales lines straight to months: the sketch merges per partition,
    so no per-order shuffle and no exact distinct set is ever built.
    """
    return (
        sales.groupBy("month")
        .agg(
            F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
            money(F.sum("revenue")).alias("revenue"),
        )
        .orderBy("month")
    )


def data_quality(
    orders: DataFrame, order_lines: DataFrame, shoppers: DataFrame, products: DataFrame
) -> DataFrame:
    """Per month of order date: counts of orders and lines that reports silently drop.

    Orders of customers absent from ``shoppers``, orders dated before the shopper's
    sign-up, orders without status, orders without lines; lines naming an unknown
    product, and lines with a missing, zero or negative quantity. Lines whose order
    doesn't exist are counted in a row without a month. Orders are first
    counted per (customer, day), so a wholesale customer is one row per day in the
    shopper join; lines are counted per order before meeting the orders.
    """
    o = orders.select("order_id", "customer_id", "order_date", "status", month_of().alias("month"), F.lit(True).alias("_order"))
    known = shoppers.select("customer_id", "signup_date", F.lit(True).alias("_known"))
    per_day = o.groupBy("customer_id", "order_date", "month").agg(F.count(F.lit(1)).alias("n"))
    by_customer = per_day.join(known, "customer_id", "left").groupBy("month").agg(
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("unknown_customer"),
        F.sum(F.when(F.col("order_date") < F.col("signup_date"), F.col("n")).otherwise(0)).alias("before_signup"),
    )
    catalogue = small_side(products.select("product_id", F.lit(True).alias("_product")))
    per_order = (
        order_lines.join(catalogue, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_product").isNull()).alias("unknown_product_lines"),
            F.count_if(F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias("bad_quantity_lines"),
        )
    )
    by_order = o.join(per_order, "order_id", "full").groupBy("month").agg(
        F.count("_order").alias("orders"),
        F.count_if(F.col("_order") & F.col("status").isNull()).alias("null_status"),
        F.count_if(F.col("lines").isNull()).alias("without_lines"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("unknown_product_lines"), F.lit(0)).alias("unknown_product_lines"),
        F.coalesce(F.sum("bad_quantity_lines"), F.lit(0)).alias("bad_quantity_lines"),
    )
    counts = [
        "orders", "unknown_customer", "before_signup", "null_status", "without_lines",
        "lines", "unknown_product_lines", "bad_quantity_lines",
    ]
    return (
        by_order.join(by_customer, "month", "left")
        .select("month", *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in counts])
        .orderBy("month")
    )


def signup_cohort_repeat(
    orders: DataFrame, shoppers: DataFrame, min_orders: int = 2, delivered: str = DELIVERED
) -> DataFrame:
    """Per sign-up month: shoppers, those with a delivered order, repeat customers and the share.

    Delivered orders are counted per customer first, so the shopper join sees one
    row per customer. Shoppers without a sign-up date form the null cohort.
    """
    per_customer = (
        orders.where(F.col("status") == F.lit(delivered)).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    )
    cohorts = shoppers.select("customer_id", month_of("signup_date").alias("cohort")).join(
        per_customer, "customer_id", "left"
    )
    agg = cohorts.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count_if(F.col("n") >= 1).alias("active_customers"),
        F.count_if(F.col("n") >= F.lit(min_orders)).alias("repeat_customers"),
    )
    return agg.select(
        "cohort", "shoppers", "active_customers", "repeat_customers",
        round_ratio(F.col("repeat_customers") * 100, F.col("active_customers"), 1).cast("double").alias("repeat_rate"),
    ).orderBy(F.asc_nulls_last("cohort"))


def cohort_retention(orders: DataFrame, delivered: str = DELIVERED) -> DataFrame:
    """Per month of the first delivered order: how many of its customers order in each later month.

    Every cohort has a row for each month up to the latest one with a delivered order, with
    ``active`` 0 where nobody ordered. Orders are reduced to one row per customer and month
    first, so a wholesale customer weighs no more than the number of months.
    """
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")  # months since year 0
    active = orders.where(F.col("status") == F.lit(delivered)).select("customer_id", month).distinct()
    since = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = since.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )  # one row per pair of months from here on
    last = F.max(F.col("cohort") + F.col("months_since")).over(Window.partitionBy())
    grid = counts.withColumn("last", last).where(F.col("months_since") == 0).select(
        "cohort", F.col("active").alias("customers"),
        F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("months_since"),
    )
    found = F.coalesce("active", F.lit(0)).cast("bigint")
    name = F.date_format(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)), MONTH_FORMAT)
    return grid.join(counts, ["cohort", "months_since"], "left").select(
        name.alias("cohort"), F.col("months_since").cast("int").alias("months_since"), "customers", found.alias("active"),
        round_ratio(found * 100, F.col("customers"), 1).cast("double").alias("retention"),
    ).orderBy("cohort", "months_since")


def bought_together(lines: DataFrame, products: DataFrame, basket_slice: int = BASKET_SLICE, parts: int = 1) -> DataFrame:
    """Pairs of catalogue products that delivered orders contain together, and their lift over chance.

    ``lines`` are delivered order lines; those without a positive quantity don't count, and repeated
    products count once. Every order pairs its products by a join on the order. An order of more than
    ``basket_slice`` products is cut into slices, each joined with the whole order in its own task.
    ``parts`` is the least number of tasks for all orders together, see :func:`parts_of`.
    """
    catalogue = products.select("product_id", "name")
    baskets = lines.where(F.col("quantity") > 0).select("order_id", "product_id").distinct()
    baskets = baskets.join(small_side(catalogue.select("product_id")), "product_id", "left_semi")
    sized = baskets.withColumn("_slices", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / basket_slice))
    sliced = sized.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "_slices").alias("_slice"))
    whole = sized.select(
        "order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1)).alias("_slice")
    )
    sliced, whole = deal([sliced, whole], parts, "order_id", "_slice")
    together = (
        sliced.join(whole, ["order_id", "_slice"]).where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).join(catalogue, "product_id")
    orders = baskets.agg(F.count_distinct("order_id").cast("double").alias("_all"))
    for side in ("a", "b"):
        together = together.join(each.toDF(f"product_{side}", f"orders_{side}", f"name_{side}"), f"product_{side}")
    lift = F.col("orders_together") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.crossJoin(orders).select(
        "product_a", "product_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    ).orderBy(F.desc("orders_together"), "product_a", "product_b")


def revenue_by_city(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Delivered revenue per city and, within each city, per product category.

    Sales of customers that aren't in ``shoppers`` belong to the null city. Sales are reduced to one
    row per order and category before they meet the shoppers; city rows add up their category rows.
    """
    per_order = sales.groupBy("order_id", "customer_id", "category").agg(F.sum("revenue").alias("revenue"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    counted = per_order.withColumn("_first", first.cast("int"))
    by_category = (
        counted.join(shoppers.select("customer_id", "city"), "customer_id", "left").groupBy("city", "category")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_first").alias("_orders"), F.sum("revenue").alias("revenue"))
    )
    by_city = by_category.groupBy("city").agg(F.sum("_orders").alias("orders"), F.sum("revenue").alias("revenue"))
    total = by_city.agg(F.sum("revenue").alias("_total"))
    rows = by_category.select(F.lit("category").alias("level"), "city", "category", "orders", "revenue").unionByName(
        by_city.select(F.lit("city").alias("level"), "city", F.lit(None).cast("string").alias("category"), "orders", "revenue")
    )
    pct = round_ratio(to_cents(F.col("revenue")) * 100, to_cents(F.col("_total")), 1).cast("double")
    return rows.crossJoin(total).select(
        "level", "city", "category", "orders", F.col("revenue").cast(REVENUE).alias("revenue"), pct.alias("pct")
    ).orderBy(F.desc("level"), F.desc_nulls_last("revenue"), "city", "category")
