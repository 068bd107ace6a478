"""Declared schemas of the input tables and a typed Parquet reader.

A *root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Reading selects the declared columns under their declared
types, so Catalyst prunes every other column at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column types of every table the jobs read.
SCHEMAS: dict[str, str] = {
    "products": "product_id BIGINT, name STRING, category STRING, price DECIMAL(18,2)",
    "shoppers": "customer_id BIGINT, name STRING, city STRING, signup_date DATE",
    "shop_orders": "order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING",
    "order_lines": "item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT",
    "ticket_export": (
        "ticket_id BIGINT, created STRING, closed STRING, department STRING, "
        "type STRING, status STRING, operator STRING, rating STRING"
    ),
    "reviews": "id BIGINT, text STRING, category STRING, sentiment STRING",
    "review_predictions": "id BIGINT, category STRING, sentiment STRING",
    "credit_applications": (
        "application_id BIGINT, age INT, income BIGINT, experience_years INT, "
        "credit_history_years INT, existing_loans INT, loan_amount BIGINT, "
        "region STRING, employment_type STRING, default INT"
    ),
    "application_scores": (
        "application_id BIGINT, model STRING, default_proba DOUBLE, scored_at TIMESTAMP_NTZ"
    ),
    "experiment_users": (
        "user_id BIGINT, experiment STRING, group STRING, converted INT, "
        "assigned_at TIMESTAMP_NTZ"
    ),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name`` as a StructType."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` under their declared types."""
    return df.select(
        [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema_of(name).fields]
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` under its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), name)
