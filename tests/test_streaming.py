"""Streaming jobs: results over files arriving in batches, with a restart, equal the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizlens.operators import cleaning, experiments, scoring, service, shop
from bizlens.streaming import applications, orders
from bizlens.streaming import experiments as exp_stream
from bizlens.streaming import tickets as ticket_stream
from tests.conftest import assert_same_rows, rows_of


def _chunks(df, path, parts=3, repeat_first=True):
    """Write ``df`` as ``parts`` files in shuffled order; the last also repeats rows of the first."""
    keyed = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    files = []
    for i in reversed(range(parts)):
        chunk = keyed.where(F.col("_k") == i).drop("_k")
        if repeat_first and i == 0:
            chunk = chunk.unionByName(keyed.where(F.col("_k") == parts - 1).drop("_k").limit(50))
        target = f"{path}/batch{parts - i}"
        chunk.coalesce(1).write.parquet(target)
        files.append(target)
    return files


def _two_phase(spark, tmp_path, table_df, run):
    """Write the first chunks, run, add the rest, run again on the same checkpoint."""
    staged = str(tmp_path / "staged")
    src = tmp_path / "source"
    src.mkdir()
    files = _chunks(table_df, staged)
    import shutil

    shutil.copytree(files[0], src / "b1")
    first = run(str(src))
    first.collect()
    for i, f in enumerate(files[1:], start=2):
        shutil.copytree(f, src / f"b{i}")
    return run(str(src))


def test_ticket_week_stream_restart(spark, root, tmp_path):
    raw = spark.read.parquet(f"{root}/ticket_export.parquet")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    got = _two_phase(spark, tmp_path, raw, lambda s: ticket_stream.week_counts_stream(spark, s, ck, out, 1))
    expected = service.tickets_by_week(cleaning.clean(cleaning.dedupe_rows(raw)))
    assert_same_rows(rows_of(got), rows_of(expected), ordered=True)


def test_ticket_summary_stream_restart(spark, root, tmp_path):
    raw = spark.read.parquet(f"{root}/ticket_export.parquet")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    got = _two_phase(spark, tmp_path, raw, lambda s: ticket_stream.summary_stream(spark, s, ck, out, 1))
    expected = service.ticket_summary(cleaning.clean(cleaning.dedupe_rows(raw)))
    assert_same_rows(rows_of(got), rows_of(expected), ordered=True)


def test_order_revenue_stream_restart(spark, root, tmp_path):
    lines = spark.read.parquet(f"{root}/order_lines.parquet")
    orders_df = spark.read.parquet(f"{root}/shop_orders.parquet")
    products = spark.read.parquet(f"{root}/products.parquet")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")

    staged = str(tmp_path / "staged")
    src = tmp_path / "source"
    src.mkdir()
    files = _chunks(lines, staged, repeat_first=False)
    import shutil

    shutil.copytree(files[0], src / "b1")
    orders.monthly_revenue_stream(spark, str(src), orders_df, products, ck, out, 1).collect()
    for i, f in enumerate(files[1:], start=2):
        shutil.copytree(f, src / f"b{i}")
    got = orders.monthly_revenue_stream(spark, str(src), orders_df, products, ck, out, 1)
    expected = shop.monthly_revenue(shop.order_totals(shop.delivered_sales(lines, products, orders_df)))
    assert_same_rows(rows_of(got), rows_of(expected), ordered=True)


def test_experiment_stream_restart(spark, root, tmp_path):
    log = spark.read.parquet(f"{root}/experiment_users.parquet")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    got = _two_phase(spark, tmp_path, log, lambda s: exp_stream.conversion_stream(spark, s, ck, out, 1))
    assert_same_rows(rows_of(got), rows_of(experiments.conversion_by_group(log)), ordered=True)


def test_application_scoring_stream_restart(spark, root, tmp_path):
    apps = spark.read.parquet(f"{root}/credit_applications.parquet")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    staged = str(tmp_path / "staged")
    src = tmp_path / "source"
    src.mkdir()
    files = _chunks(apps, staged, repeat_first=False)
    import shutil

    shutil.copytree(files[0], src / "b1")
    applications.scoring_stream(spark, str(src), ck, out, 1).collect()
    for i, f in enumerate(files[1:], start=2):
        shutil.copytree(f, src / f"b{i}")
    got = applications.scoring_stream(spark, str(src), ck, out, 1)
    assert got.count() == got.select("application_id").distinct().count() == apps.count()
    assert_same_rows(rows_of(got), rows_of(scoring.risk_scorecard(apps)))


@pytest.mark.parametrize("job", [
    ticket_stream.ticket_week_stream, ticket_stream.ticket_summary_stream,
    orders.order_revenue_stream, exp_stream.experiment_conversion_stream,
    applications.application_scoring_stream,
])
def test_registered_streams_run_on_table_files(spark, root, job):
    assert job(spark, root).count() > 0
