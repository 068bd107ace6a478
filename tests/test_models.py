"""Model jobs: split and weight laws, quality floors, determinism and save/reload."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from bizlens.plans import models as jobs
from tests.conftest import assert_same_rows, data_root, duck_rows, rows_of


def _auc(df, label, score):
    prepared = df.select(F.col(label).cast("double").alias("label"), F.col(score).alias("s"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", numBins=0).evaluate(prepared)


def test_split_and_weights(spark, root):
    split = jobs.split_applications(spark, root)
    apps = spark.read.parquet(f"{root}/credit_applications.parquet")
    n = apps.count()
    counts = dict(rows_of(split.groupBy("split").count()))
    assert counts["test"] == math.ceil(0.25 * n)
    per = split.join(apps, "application_id").groupBy("default").agg(
        F.count_if(F.col("split") == "test").alias("t"), F.count("*").alias("n")).collect()
    for r in per:
        assert abs(r.t - 0.25 * r.n) <= 1
    assert rows_of(split.orderBy("application_id")) == rows_of(jobs.split_applications(spark, root).orderBy("application_id"))
    w = jobs.training_weights(spark, root)
    (r,) = w.agg(F.sum(F.when(F.col("default") == 1, F.col("weight"))).alias("wp"),
                 F.count_if(F.col("default") == 0).alias("neg")).collect()
    assert r.wp == pytest.approx(r.neg)
    assert w.count() == counts["train"]


def test_encode_features_matches_sql(spark, root, duck):
    assert_same_rows(rows_of(jobs.encode_features(spark, root)), duck_rows(duck, jobs.ENCODE_FEATURES_SQL))


def test_logistic_baseline_quality(spark, root):
    base = jobs.logistic_baseline(spark, root)
    assert _auc(base, "default_true", "probability") >= 0.6
    assert base.where("probability < 0 OR probability > 1").count() == 0


@pytest.fixture(scope="module")
def small_root():
    return data_root("sf0.001")


def test_text_classifiers(spark, small_root):
    reviews = spark.read.parquet(f"{small_root}/reviews.parquet")
    for job, target, floor in ((jobs.review_category_classifier, "category", 0.65),
                               (jobs.review_sentiment_classifier, "sentiment", 0.6)):
        pred = job(spark, small_root)
        assert pred.count() == reviews.where("text IS NOT NULL").count()
        train_labels = {r[0] for r in reviews.where(f"text IS NOT NULL AND {target} IS NOT NULL").select(target).distinct().collect()}
        assert {r[0] for r in pred.select(target).distinct().collect()} <= train_labels
        acc = pred.join(reviews.select("id", F.col(target).alias("truth")), "id").where("truth IS NOT NULL").select(
            F.avg((F.col(target) == F.col("truth")).cast("int"))).first()[0]
        assert acc >= floor


def test_out_of_fold_training(spark, small_root, tmp_path):
    out = str(tmp_path / "oof")
    pred = jobs.review_classifier_training(spark, small_root, out=out)
    reviews = spark.read.parquet(f"{small_root}/reviews.parquet").where(
        "text IS NOT NULL AND category IS NOT NULL AND sentiment IS NOT NULL")
    assert pred.count() == reviews.count() == pred.select("id").distinct().count()
    acc = dict(rows_of(spark.read.parquet(f"{out}/accuracy")))
    assert acc["category"] >= 0.6 and acc["sentiment"] >= 0.55


def _applications(spark, n, regions):
    """Applications made up for the test: those of odd number default."""
    return spark.range(n).select(
        F.col("id").alias("application_id"), (30 + F.col("id") % 20).cast("int").alias("age"), (F.col("id") * 100).alias("income"),
        *[F.lit(3).alias(c) for c in ("experience_years", "credit_history_years", "existing_loans")], F.lit(1000).cast("long").alias("loan_amount"),
        F.concat(F.lit("region "), F.col("id") % regions).alias("region"), F.lit("employed").alias("employment_type"),
        (F.col("id") % 2).cast("int").alias("default"),
    )


def test_model_follows_the_table_and_takes_many_categories(spark, tmp_path):
    path = str(tmp_path / "credit_applications.parquet")
    _applications(spark, 400, 40).write.parquet(path)
    first, _ = jobs.boosted_model(spark, str(tmp_path), iterations=2)
    _applications(spark, 400, 40).withColumn("default", 1 - F.col("default")).write.mode("append").parquet(path)
    second, split = jobs.boosted_model(spark, str(tmp_path), iterations=2)
    assert split.count() == 800
    assert first.stages[-1].toDebugString != second.stages[-1].toDebugString


def test_best_iteration_without_a_class(spark, tmp_path):
    rows = _applications(spark, 40, 2).withColumn("default", (F.col("application_id") == 1).cast("int"))
    rows.write.parquet(str(tmp_path / "credit_applications.parquet"))
    table = rows_of(jobs.best_boosting_iteration(spark, str(tmp_path), out=str(tmp_path / "out"), iterations=2))
    assert table == [(1, None, False), (2, None, False)]


def test_review_queue(spark, small_root, tmp_path):
    queue = jobs.review_check_queue(spark, small_root, out=str(tmp_path))
    rows = rows_of(queue)
    labelled = spark.read.parquet(f"{small_root}/reviews.parquet").where("text IS NOT NULL AND category IS NOT NULL AND sentiment IS NOT NULL")
    assert len(rows) == labelled.count() == len({r[0] for r in rows})
    assert rows == sorted(rows, key=lambda r: (r[5], r[0])) and all(r[5] == min(r[3:5]) for r in rows)
