"""Publishing tables: several DataFrames written together, each replacing its old copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_tables(
    tables: dict[str, DataFrame], target: str, count_back: bool = False
) -> DataFrame | None:
    """Write each DataFrame as Parquet to ``target/<name>``, overwriting earlier copies.

    With ``count_back`` the result is a DataFrame ``(table_name, n)`` of row counts
    read back from the stored copies.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")
    if not count_back:
        return None
    spark = next(iter(tables.values())).sparkSession
    counts = [
        spark.read.parquet(f"{target.rstrip('/')}/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n")
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)
