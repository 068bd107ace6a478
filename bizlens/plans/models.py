"""Model jobs: the boosted default model and its reports, and the review text classifiers.

Fitting the boosted model is the slowest step of the library (one distributed pass per tree
level and iteration). Every job fits it anew on the current table, unless ``model_path``
names a saved one.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import evaluation as ev
from bizlens.operators import models, sampling
from bizlens.operators.explanations import explain_boosted
from bizlens.operators.scoring import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from bizlens.plans.reviews import TARGETS
from bizlens.session import run_dir
from bizlens.sources.csv import read_csv, write_csv
from bizlens.sources.store import replace_tables
from bizlens.sources.tables import read_table

BOOSTED = {"iterations": 300, "depth": 4, "rate": 0.05, "seed": 42}


def _split(spark: SparkSession, root: str, test: float = 0.25, seed: int = 42) -> DataFrame:
    apps = read_table(spark, root, "credit_applications")
    return sampling.stratified_split(apps, "application_id", "default", test, seed)


def split_applications(spark: SparkSession, root: str) -> DataFrame:
    """Every application with ``split`` 'train' or 'test' (25% test, default rate kept)."""
    return _split(spark, root).select("application_id", "split")


def training_weights(spark: SparkSession, root: str) -> DataFrame:
    """Training applications with weights that balance defaults against non-defaults."""
    train = _split(spark, root).where(F.col("split") == "train")
    return sampling.class_weights(train, "default").select("application_id", "default", "weight")


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features as they are and the categorical columns as stable indices."""
    apps = read_table(spark, root, "credit_applications")
    indexed = models.category_indexer().fit(apps).transform(apps)
    return indexed.select(
        "application_id", *NUMERIC_FEATURES,
        *[F.col(models.INDEX_COLUMNS[c]).cast("int").alias(models.INDEX_COLUMNS[c]) for c in CATEGORICAL_FEATURES],
    )


def _fit(train: DataFrame, settings: dict) -> PipelineModel:
    """The boosted model of the applications in ``train``, weighted by class."""
    weighted = sampling.class_weights(train, "default").withColumn("label", F.col("default").cast("double"))
    weighted = weighted.persist()
    model = models.fit_boosted(weighted, **settings)
    weighted.unpersist()
    return model


def boosted_model(spark: SparkSession, root: str, model_path: str | None = None, **params) -> tuple[PipelineModel, DataFrame]:
    """The class-weighted boosted model and the split; the model is fitted on the training part or loaded."""
    settings = {**BOOSTED, **params}
    split = _split(spark, root, seed=settings["seed"])
    if model_path:
        return PipelineModel.load(model_path), split
    return _fit(split.where(F.col("split") == "train"), settings), split


def _scores(model: PipelineModel, df: DataFrame, digits: int | None = 3) -> DataFrame:
    p = F.col("proba")
    if digits is not None:
        p = F.round(p, digits)
    return models.positive_probability(model, df).select(
        "application_id", F.col("default").alias("default_true"), p.alias("default_proba")
    )


def score_applications(spark: SparkSession, root: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Every application scored by the boosted model (3 dp); the scored table is written."""
    out = out or run_dir(spark, "score_applications")
    model, split = boosted_model(spark, root, model_path)
    _scores(model, split).write.mode("overwrite").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def feature_importance(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Importance of each of the eight features in percent (1 dp), largest first."""
    model, _ = boosted_model(spark, root, model_path)
    return _importance_table(spark, model)


def _importance_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    df = spark.createDataFrame(models.feature_importance(model), "feature string, importance double")
    return df.select("feature", F.round("importance", 1).alias("importance")).orderBy(
        F.desc("importance"), "feature"
    )


def best_boosting_iteration(
    spark: SparkSession, root: str, out: str | None = None, model_path: str | None = None, **params
) -> DataFrame:
    """Exact AUC on the holdout after every boosting iteration, and the one with the highest.

    The model is fitted once on the training part, without a view of the holdout. Published under
    ``out``: ``auc``, the returned table, and ``model``, cut after its best iteration (whole if the
    holdout lacks a class).
    """
    out = out or run_dir(spark, "best_boosting_iteration")
    model, split = boosted_model(spark, root, model_path, **params)
    holdout = split.where(F.col("split") == "test").withColumn("label", F.col("default"))
    areas = models.staged_auc(model, holdout, "label").orderBy("iteration").toPandas()  # one row per iteration
    best = areas["auc"].idxmax() if areas["auc"].notna().any() else None
    n = int(areas["iteration"][best]) if best is not None else model.stages[-1].getNumTrees
    models.first_trees(model, n).write().overwrite().save(f"{out}/model")
    table = [(i, auc if auc == auc else None, i == n and best is not None) for i, auc in zip(areas["iteration"].tolist(), areas["auc"].tolist())]
    spark.createDataFrame(table, "iteration int, auc double, best boolean").write.mode("overwrite").parquet(f"{out}/auc")
    return spark.read.parquet(f"{out}/auc").orderBy("iteration")


def default_explanations(spark: SparkSession, root: str, model_path: str | None = None, **params) -> DataFrame:
    """What each feature adds to the log-odds of default of every application."""
    model, split = boosted_model(spark, root, model_path, **params)
    return explain_boosted(model, split, "application_id")


def default_model_tuning(
    spark: SparkSession, root: str, out: str | None = None, depths: Sequence[int] = (4, 6), rates: Sequence[float] = (0.05, 0.1),
    folds: int = 3, parallelism: int = 6, **params,
) -> DataFrame:
    """Mean AUC over the folds for each tree depth and learning rate, and the holdout AUC of the best pair.

    Only the training part takes part in the choice. The fits are independent Spark jobs, and
    ``parallelism`` of them run at once. Of equal pairs the smaller depth, then the smaller rate,
    is best. Published under ``out``: ``tuning``, the returned table, and ``model``, fitted with
    the best pair on the whole training part. A fold without both classes is left out.
    """
    out = out or run_dir(spark, "default_model_tuning")
    settings = {**BOOSTED, **params}
    train = _split(spark, root, seed=settings["seed"]).where(F.col("split") == "train")
    sampling.stratified_folds(train, "application_id", "default", folds, settings["seed"]).write.mode("overwrite").parquet(f"{out}/folds")
    folded = spark.read.parquet(f"{out}/folds")
    pairs = [(depth, rate) for depth in sorted(depths) for rate in sorted(rates)]

    def score(run: int) -> None:
        (depth, rate), fold = pairs[run // folds], run % folds
        model = _fit(folded.where(F.col("fold") != fold), {**settings, "depth": depth, "rate": rate})
        scored = models.positive_probability(model, folded.where(F.col("fold") == fold))
        scored.select(F.col("default").alias("label"), F.col("proba").alias("score")).write.mode("overwrite").parquet(f"{out}/scores/run={run}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(score, range(len(pairs) * folds)))
    areas = ev.roc_auc(spark.read.parquet(f"{out}/scores"), "run").collect()  # one row per fit
    held = [[r["auc"] for r in areas if r["run"] // folds == i and r["auc"] is not None] for i in range(len(pairs))]
    means = [sum(found) / len(found) if found else None for found in held]
    best = max(range(len(pairs)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
    model, split = boosted_model(spark, root, **{**settings, "depth": pairs[best][0], "rate": pairs[best][1]})
    model.write().overwrite().save(f"{out}/model")
    holdout = models.positive_probability(model, split.where(F.col("split") == "test"))
    area = ev.roc_auc(holdout.select(F.lit("best").alias("model"), F.col("default").alias("label"), F.col("proba").alias("score"))).first()
    table = [(*pair, means[i], i == best, area["auc"] if area and i == best else None) for i, pair in enumerate(pairs)]
    schema = "depth int, learning_rate double, mean_auc double, best boolean, test_auc double"
    spark.createDataFrame(table, schema).write.mode("overwrite").parquet(f"{out}/tuning")
    return spark.read.parquet(f"{out}/tuning").orderBy("depth", "learning_rate")


def saved_model_scoring(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the model (overwriting), reload it in a new session, and score with the copy."""
    path = path or f"{run_dir(spark, 'saved_model_scoring')}/model"
    model, _ = boosted_model(spark, root)
    model.write().overwrite().save(path)
    fresh = spark.newSession()
    reloaded = PipelineModel.load(path)
    apps = read_table(fresh, root, "credit_applications")
    return models.positive_probability(reloaded, apps).select("application_id", F.col("proba").alias("default_proba"))


def logistic_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted logistic regression on the numeric features, scored on the holdout."""
    split = _split(spark, root)
    complete = F.lit(True)
    for c in NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull()
    usable = split.where(complete).withColumn("label", F.col("default").cast("double"))
    train = usable.where(F.col("split") == "train").persist()
    fitted = models.logistic_pipeline(n_train=train.count()).fit(train)
    train.unpersist()
    test = usable.where(F.col("split") == "test")
    return models.positive_probability(fitted, test).select(
        "application_id", F.col("default").alias("default_true"), F.col("proba").alias("probability")
    )


def credit_model_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit, score the holdout, compare with the baseline, report and save; returns holdout scores.

    Published under ``out``: ``holdout`` predictions, ``metrics`` (AUC of both
    models, precision, recall and F1 at 0.5), ``importance`` and the saved ``model``.
    """
    out = out or run_dir(spark, "credit_model_training")
    model, split = boosted_model(spark, root)
    holdout = _scores(model, split.where(F.col("split") == "test"), digits=None).persist()
    baseline = logistic_baseline(spark, root)
    as_eval = holdout.select(F.lit("boosted").alias("model"), F.col("default_true").alias("label"),
                             F.col("default_proba").alias("score"))
    base_eval = baseline.select(F.lit("baseline").alias("model"), F.col("default_true").alias("label"),
                                F.col("probability").alias("score"))
    both = as_eval.unionByName(base_eval)
    metrics = ev.roc_auc(both).join(ev.binary_metrics(both), "model")
    model.write().overwrite().save(f"{out}/model")
    replace_tables(
        {
            "holdout": holdout.select("application_id", "default_true", F.round("default_proba", 3).alias("default_proba")),
            "metrics": metrics,
            "importance": _importance_table(spark, model),
        },
        out,
    )
    holdout.unpersist()
    return spark.read.parquet(f"{out}/holdout")


# ---------------------------------------------------------------- reviews


def _labelled_reviews(spark: SparkSession, root: str, labels: tuple[str, ...]) -> DataFrame:
    cond = F.col("text").isNotNull()
    for lab in labels:
        cond = cond & F.col(lab).isNotNull()
    return read_table(spark, root, "reviews").where(cond)


def _classify_all(spark: SparkSession, root: str, target: str, method: str) -> DataFrame:
    fitted = models.fit_text_classifier(_labelled_reviews(spark, root, (target,)), target, method)
    everyone = models.with_terms(read_table(spark, root, "reviews").where(F.col("text").isNotNull()))
    return fitted.transform(everyone).select("id", F.col("prediction_label").alias(target))


def review_category_classifier(spark: SparkSession, root: str, method: str = "logistic") -> DataFrame:
    """Predicted category of every review with text, from a linear tf-idf classifier."""
    return _classify_all(spark, root, "category", method)


def review_sentiment_classifier(spark: SparkSession, root: str, method: str = "logistic") -> DataFrame:
    """Predicted sentiment of every review with text, from a linear tf-idf classifier."""
    return _classify_all(spark, root, "sentiment", method)


def out_of_fold_predictions(
    labelled: DataFrame, target: str, path: str, k: int = 5, method: str = "logistic",
    parallelism: int | None = None, with_score: bool = False,
) -> DataFrame:
    """(id, target prediction, fold) where each row is predicted by a model fitted without its fold.

    Vocabulary, idf and classifier are all learned on the other folds only. The k
    fits are independent Spark jobs and run concurrently (``parallelism`` of them,
    all by default); each writes its fold's predictions under ``path``. ``with_score`` adds
    ``score``, the probability that the logistic classifier gives the label.
    """
    spark = labelled.sparkSession
    folded = sampling.stratified_folds(labelled, "id", target, k).persist()
    folded.count()

    def fit_fold(f: int) -> None:
        fitted = models.fit_text_classifier(folded.where(F.col("fold") != f), target, method)
        score = [F.array_max(vector_to_array("probability")).alias("score")] if with_score else []
        pred = fitted.transform(models.with_terms(folded.where(F.col("fold") == f))).select(
            "id", F.col("prediction_label").alias(target), *score
        )
        pred.write.mode("overwrite").parquet(f"{path}/fold={f}")

    with ThreadPoolExecutor(max_workers=parallelism or k) as pool:
        list(pool.map(fit_fold, range(k)))
    folded.unpersist()
    return spark.read.parquet(path)


def review_classifier_training(
    spark: SparkSession, root: str, out: str | None = None, k: int = 5, method: str = "logistic",
) -> DataFrame:
    """Out-of-fold category and sentiment predictions, written with their accuracy.

    Published under ``out``: ``predictions`` (id, category, sentiment) and
    ``accuracy`` per target against the true labels.
    """
    out = out or run_dir(spark, "review_classifier_training")
    labelled = _labelled_reviews(spark, root, TARGETS).select("id", "text", *TARGETS)
    preds = None
    for target in TARGETS:
        p = out_of_fold_predictions(labelled, target, f"{out}/oof_{target}", k, method).select("id", target)
        preds = p if preds is None else preds.join(p, "id")
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    aligned = ev.align_predictions(labelled, predictions, "id", TARGETS)
    ev.accuracy(aligned, TARGETS).write.mode("overwrite").parquet(f"{out}/accuracy")
    return predictions


def review_check_queue(spark: SparkSession, root: str, out: str | None = None, k: int = 5) -> DataFrame:
    """Every labelled review with predicted labels and their certainty, least certain first.

    Labels are predicted out of fold, and their certainty is learned on the other folds too. The
    queue is written as CSV to ``queue.csv`` in ``out``.
    """
    out = out or run_dir(spark, "review_check_queue")
    labelled = _labelled_reviews(spark, root, TARGETS).select("id", "text", *TARGETS)
    queue = None
    for target in TARGETS:
        found = out_of_fold_predictions(labelled, target, f"{out}/oof_{target}", k, with_score=True)
        truth = labelled.select("id", F.col(target).alias("truth"))
        found = found.join(truth, "id").withColumn("right", (F.col(target) == F.col("truth")).cast("int"))
        judged = models.certainty_of_labels(found, k).select("id", target, F.col("certainty").alias(f"{target}_certainty"))
        queue = judged if queue is None else queue.join(judged, "id")
    lowest = F.least(*[f"{t}_certainty" for t in TARGETS])
    ordered = queue.select("id", *TARGETS, *[f"{t}_certainty" for t in TARGETS], lowest.alias("certainty")).orderBy("certainty", "id")
    write_csv(ordered, f"{out}/queue.csv")
    return read_csv(spark, f"{out}/queue.csv", ordered.schema).orderBy("certainty", "id")


# DuckDB SQL over views named as the tables, stating what each report returns.
ENCODE_FEATURES_SQL = """
WITH r AS (SELECT region, row_number() OVER (ORDER BY region) - 1 AS i
           FROM (SELECT DISTINCT region FROM credit_applications WHERE region IS NOT NULL)),
e AS (SELECT employment_type, row_number() OVER (ORDER BY employment_type) - 1 AS i
      FROM (SELECT DISTINCT employment_type FROM credit_applications WHERE employment_type IS NOT NULL))
SELECT a.application_id, a.age, a.income, a.experience_years, a.credit_history_years, a.existing_loans,
       a.loan_amount,
       CAST(coalesce(r.i, (SELECT count(*) FROM r)) AS INTEGER) AS region_index,
       CAST(coalesce(e.i, (SELECT count(*) FROM e)) AS INTEGER) AS employment_index
FROM credit_applications a LEFT JOIN r USING (region) LEFT JOIN e USING (employment_type)
"""
