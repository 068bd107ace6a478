"""Jobs that start from CSV files and jobs that hand results on as CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators import evaluation as ev
from bizlens.operators import scoring
from bizlens.plans.reviews import TARGETS, align_review_predictions
from bizlens.session import run_dir
from bizlens.sources.csv import read_csv, write_csv
from bizlens.sources.store import replace_tables
from bizlens.sources.tables import SCHEMAS, read_table, schema_of, table_path

CSV_TABLES = ("ticket_export", "reviews", "review_predictions", "credit_applications", "application_scores", "experiment_users")


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Per column: rows of the table, values that aren't null, and the lowest and highest as text (not for DOUBLE)."""
    columns = []
    for field in df.schema:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampNTZType):
            text = lambda v: F.date_format(v, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(field.dataType, T.DoubleType):
            text = lambda v: F.lit(None).cast("string")
        else:
            text = lambda v: v.cast("string")
        columns.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
            F.count(c).alias("filled"), text(F.min(c)).alias("lowest"), text(F.max(c)).alias("highest"),
        ))
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def import_csv_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load six CSV exports, ``<table>.csv`` in ``root``, as typed tables, and profile what arrived.

    Columns are found by their header names. The tables are written to ``target`` as
    ``<table>.parquet``, replacing earlier copies, so ``target`` can be the root of other jobs.
    Line breaks inside values keep Spark from splitting a file: export large tables as folders of
    many files.
    """
    target = target or run_dir(spark, "import_csv_tables")
    replace_tables({f"{n}.parquet": read_csv(spark, f"{root.rstrip('/')}/{n}.csv", schema_of(n)) for n in CSV_TABLES}, target)
    profiles = [column_profile(spark.read.parquet(table_path(target, n)), n) for n in CSV_TABLES]
    return reduce(DataFrame.unionByName, profiles)


def prediction_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write review predictions, review errors and scored applications as CSV, and list what the files hold.

    Each output is a folder ``<name>.csv`` in ``out``, replacing an earlier one. Reviews without a
    matching prediction aren't errors; a null label counts as different.
    """
    out = out or run_dir(spark, "prediction_csv_export")
    outputs = {
        "review_predictions": read_table(spark, root, "review_predictions"),
        "review_errors": ev.misclassified(align_review_predictions(spark, root), TARGETS),
        "scored_applications": scoring.scored_applications(
            read_table(spark, root, "credit_applications"), read_table(spark, root, "application_scores")
        ),
    }
    found = []
    for name, df in outputs.items():
        write_csv(df, f"{out}/{name}.csv")
        texts = T.StructType([T.StructField(c, T.StringType()) for c in df.columns])
        places = F.create_map(*[F.lit(v) for i, c in enumerate(df.columns) for v in (c, i + 1)])
        found.append(column_profile(read_csv(spark, f"{out}/{name}.csv", texts), name).select(
            F.col("table_name").alias("file_name"), places[F.col("column_name")].alias("position"), "column_name", "n_rows", "filled"
        ))
    return reduce(DataFrame.unionByName, found)


# DuckDB SQL over views named as the tables, stating what each report returns.
def _profile_sql(name: str) -> str:
    parts = []
    for column, kind in (field.split() for field in SCHEMAS[name].split(", ")):
        c = f'nullif("{column}", \'\')' if kind == "STRING" else f'"{column}"'
        ends = {
            "DOUBLE": "NULL, NULL",
            "TIMESTAMP_NTZ": f"strftime(min({c}), '%Y-%m-%d %H:%M:%S.%f'), strftime(max({c}), '%Y-%m-%d %H:%M:%S.%f')",
        }.get(kind, f"CAST(min({c}) AS VARCHAR), CAST(max({c}) AS VARCHAR)")
        parts.append(f"SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count({c}) AS filled, {ends} FROM {name}")
    return "\nUNION ALL ".join(parts)


IMPORTED_TABLES_SQL = "\nUNION ALL ".join(map(_profile_sql, CSV_TABLES))

_EXPORTS = {
    "review_predictions": "SELECT id, category, sentiment FROM review_predictions",
    "review_errors": """SELECT id, text, r.category AS category_true, r.sentiment AS sentiment_true, p.category AS category_pred,
                               p.sentiment AS sentiment_pred
                        FROM reviews r JOIN review_predictions p USING (id)
                        WHERE coalesce(r.category <> p.category, true) OR coalesce(r.sentiment <> p.sentiment, true)""",
    "scored_applications": """SELECT application_id, age, income, experience_years, credit_history_years, existing_loans, loan_amount,
                                     region, employment_type, "default" AS default_true, default_proba
                              FROM credit_applications JOIN application_scores USING (application_id)
                              WHERE model = 'boosted' AND default_proba IS NOT NULL""",
}
_EXPORT_COLUMNS = {
    "review_predictions": ("id", "category", "sentiment"),
    "review_errors": ("id", "text", "category_true", "sentiment_true", "category_pred", "sentiment_pred"),
    "scored_applications": (*("application_id", *scoring.FEATURES), "default_true", "default_proba"),
}
PREDICTION_CSV_EXPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS file_name, {i + 1} AS position, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(nullif(CAST({c} AS VARCHAR), '')) AS filled FROM ({sql})"
    for name, sql in _EXPORTS.items() for i, c in enumerate(_EXPORT_COLUMNS[name])
)
