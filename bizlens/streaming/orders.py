"""Monthly delivered revenue and orders, kept current as order lines stream in.

Lines are joined to the complete order and product tables (a stream-static join).
Revenue is additive and is summed per month in one stateful query; distinct orders
need deduplication, so a second query keeps one state entry per (month, order) and
counts them. The two small monthly tables are joined when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.rounding import money
from bizlens.operators import shop
from bizlens.session import run_dir
from bizlens.sources.tables import read_table
from bizlens.streaming.common import complete_aggregate, stream_table, table_source


def monthly_revenue_stream(
    spark: SparkSession, lines_source: str, orders: DataFrame, products: DataFrame,
    checkpoint: str, out: str, max_files: int | None = None,
) -> DataFrame:
    """Process the available order-line files and return (month, orders, revenue)."""
    lines = stream_table(spark, lines_source, "order_lines", max_files)
    sales = shop.sales_of_lines(lines.join(shop.delivered_orders(orders), "order_id"), products)
    revenue = sales.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    orders_seen = sales.select("month", "order_id").dropDuplicates(["month", "order_id"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders")
    )
    complete_aggregate(revenue, f"{checkpoint}/revenue", f"{out}/revenue")
    complete_aggregate(orders_seen, f"{checkpoint}/orders", f"{out}/orders")
    rev = spark.read.parquet(f"{out}/revenue")
    cnt = spark.read.parquet(f"{out}/orders")
    return cnt.join(rev, "month").select(
        "month", F.col("orders").cast("bigint").alias("orders"), money(F.col("revenue")).alias("revenue")
    ).orderBy("month")


def order_revenue_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Monthly delivered orders and revenue from order lines read as a stream."""
    run = run_dir(spark, "order_revenue_stream")
    return monthly_revenue_stream(
        spark,
        table_source(root, "order_lines"),
        read_table(spark, root, "shop_orders"),
        read_table(spark, root, "products"),
        f"{run}/checkpoint",
        f"{run}/monthly",
        max_files,
    )
