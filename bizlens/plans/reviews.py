"""Review jobs: prediction quality reports, n-gram features, tf-idf and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import evaluation as ev
from bizlens.operators import sampling, text
from bizlens.session import run_dir
from bizlens.sources.store import replace_tables
from bizlens.sources.tables import read_table

TARGETS = ("category", "sentiment")


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def _aligned(spark: SparkSession, root: str) -> DataFrame:
    return ev.align_predictions(_reviews(spark, root), read_table(spark, root, "review_predictions"), "id", TARGETS)


def align_review_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each review's true labels next to its predicted labels."""
    return _aligned(spark, root).select(
        "id", "text", "category_true", "sentiment_true", "category_pred", "sentiment_pred"
    )


def review_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of reviews whose predicted label equals the true one, per target."""
    return ev.accuracy(_aligned(spark, root), TARGETS)


def review_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Support, precision, recall and F1 per target and true label."""
    return ev.class_report(_aligned(spark, root), TARGETS)


def review_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every (true, predicted) label pair per target, zeros included."""
    return ev.confusion_matrix(_aligned(spark, root), TARGETS)


def misclassified_reviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reviews wrong on any target, written to ``out`` and returned as read back."""
    out = out or run_dir(spark, "misclassified_reviews")
    errors = ev.misclassified(align_review_predictions(spark, root), TARGETS)
    errors.write.mode("overwrite").parquet(f"{out}/errors")
    return spark.read.parquet(f"{out}/errors")


def review_quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-label report; accuracy, confusion counts and the errors file are published."""
    out = out or run_dir(spark, "review_quality_report")
    aligned = align_review_predictions(spark, root).persist()
    replace_tables(
        {
            "class_report": ev.class_report(aligned, TARGETS),
            "accuracy": ev.accuracy(aligned, TARGETS),
            "confusion": ev.confusion_matrix(aligned, TARGETS),
            "errors": ev.misclassified(aligned, TARGETS),
        },
        out,
    )
    aligned.unpersist()
    return spark.read.parquet(f"{out}/class_report").orderBy("target", "label")


def char_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Character 3-5-gram counts inside space-padded words of each review."""
    return text.char_ngrams(_reviews(spark, root))


def word_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Word unigram and bigram counts of each review."""
    return text.word_ngrams(_reviews(spark, root))


def review_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed tf-idf weights of character and word terms per review, each block L2-normalised."""
    return text.tfidf(_reviews(spark, root))


def stratified_folds(spark: SparkSession, root: str, label: str = "category", k: int = 5) -> DataFrame:
    """Five label-stratified folds of the reviews with text and a label."""
    labelled = _reviews(spark, root).where(F.col("text").isNotNull() & F.col(label).isNotNull())
    return sampling.stratified_folds(labelled, "id", label, k).select("id", "fold")


# DuckDB SQL over views named as the tables, stating what each report returns.
ALIGN_REVIEW_PREDICTIONS_SQL = """
SELECT r.id, r.text, r.category AS category_true, r.sentiment AS sentiment_true,
       p.category AS category_pred, p.sentiment AS sentiment_pred
FROM reviews r JOIN review_predictions p USING (id)
"""

_PAIRS = f"""
a AS ({ALIGN_REVIEW_PREDICTIONS_SQL}),
pr AS (SELECT 'category' AS target, category_true AS actual, category_pred AS predicted FROM a
       UNION ALL SELECT 'sentiment', sentiment_true, sentiment_pred FROM a)
"""

REVIEW_ACCURACY_SQL = f"""
WITH {_PAIRS}
SELECT target, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE actual = predicted) / count(*) END AS accuracy
FROM pr GROUP BY target ORDER BY target
"""

REVIEW_CLASS_REPORT_SQL = f"""
WITH {_PAIRS},
l AS (SELECT DISTINCT target, actual AS label FROM pr WHERE actual IS NOT NULL),
c AS (SELECT l.target, l.label,
             (SELECT count(*) FROM pr WHERE pr.target = l.target AND actual = l.label AND predicted = l.label) AS tp,
             (SELECT count(*) FROM pr WHERE pr.target = l.target AND actual = l.label) AS support,
             (SELECT count(*) FROM pr WHERE pr.target = l.target AND predicted = l.label) AS pred
      FROM l)
SELECT target, label, support,
       CASE WHEN pred > 0 THEN round(tp / pred, 3) ELSE 0 END AS precision,
       CASE WHEN support > 0 THEN round(tp / support, 3) ELSE 0 END AS recall,
       CASE WHEN support + pred > 0 THEN round(2 * tp / (support + pred), 3) ELSE 0 END AS f1
FROM c ORDER BY target, label
"""

REVIEW_CONFUSION_MATRIX_SQL = f"""
WITH {_PAIRS},
u AS (SELECT * FROM pr WHERE actual IS NOT NULL AND predicted IS NOT NULL),
l AS (SELECT DISTINCT target, actual AS label FROM u UNION SELECT DISTINCT target, predicted FROM u)
SELECT x.target, x.label AS actual, y.label AS predicted,
       (SELECT count(*) FROM u WHERE u.target = x.target AND u.actual = x.label AND u.predicted = y.label) AS n
FROM l x JOIN l y ON x.target = y.target ORDER BY 1, 2, 3
"""

MISCLASSIFIED_REVIEWS_SQL = f"""
WITH a AS ({ALIGN_REVIEW_PREDICTIONS_SQL})
SELECT * FROM a WHERE category_true IS DISTINCT FROM category_pred OR sentiment_true IS DISTINCT FROM sentiment_pred
   OR category_true IS NULL OR sentiment_true IS NULL
"""

REVIEW_QUALITY_REPORT_SQL = REVIEW_CLASS_REPORT_SQL


def review_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Review texts repeated with different labels: copies and the labels they carry."""
    return ev.label_conflicts(_reviews(spark, root), "text", TARGETS)
