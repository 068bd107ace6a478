"""How jobs read what they are given: CSV columns, timestamps, stream files, run folders."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from bizlens.functions.dates import parse_minute_timestamp
from bizlens.operators.cleaning import RATING_PATTERN
from bizlens.session import run_dir
from bizlens.sources.csv import read_csv
from bizlens.streaming.common import stream_table


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text("status,extra,id\r\nopen,x,1\r\n")
    assert read_csv(spark, str(tmp_path / "t.csv"), "id INT, status STRING").collect() == [(1, "open")]


def test_trailing_line_break_is_not_part_of_a_value(spark):
    df = spark.createDataFrame([("2024-03-05 09:15", "5"), ("2024-03-05 09:15\n", "5\n")], "t string, r string")
    assert [tuple(r) for r in df.select(parse_minute_timestamp(F.col("t")).isNull(), F.col("r").rlike(RATING_PATTERN)).collect()] == [(False, True), (True, False)]


def test_stream_reads_files_of_any_name(spark, root, tmp_path):
    one = f"{root}/products.parquet"
    folder = tmp_path / "products.parquet"
    folder.mkdir()
    shutil.copy(one, folder / "a.parquet")
    shutil.copy(one, folder / "b")
    query = stream_table(spark, str(folder), "products").writeStream.format("memory").queryName("any_name").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("any_name").count() == spark.read.parquet(str(folder)).count()


def test_stream_reads_columns_from_folder_names(spark, root, tmp_path):
    orders = spark.read.parquet(f"{root}/shop_orders.parquet").where("status IS NOT NULL")
    orders.write.partitionBy("status").parquet(str(tmp_path / "orders"))
    query = stream_table(spark, str(tmp_path / "orders"), "shop_orders").writeStream.format("memory").queryName("partitioned").trigger(availableNow=True).start()
    query.awaitTermination()
    count = lambda df: sorted(tuple(r) for r in df.groupBy("status").count().collect())
    assert count(spark.table("partitioned")) == count(orders)


def test_run_folder_is_left_to_the_writer(spark):
    assert not os.path.exists(run_dir(spark, "test").removeprefix("file:"))
