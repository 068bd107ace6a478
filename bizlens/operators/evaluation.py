"""Evaluation of predictions: classification reports and score-based metrics.

Score metrics work per model on a table of (model, label, score). They first
collapse rows to one per (model, distinct score) with positive and negative counts
(a partial aggregation), then take running totals with the bucketed prefix sums of
``ordered``, so the ROC curve and the exact AUC never need a whole model in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.rounding import round_ratio
from bizlens.operators.ordered import prefix_sums, quantile_bucket

# ---------------------------------------------------------------- labels vs labels


def align_predictions(truth: DataFrame, pred: DataFrame, key: str, targets: Sequence[str]) -> DataFrame:
    """Inner join on ``key``; each target appears as ``<t>_true`` and ``<t>_pred``."""
    t = truth.withColumnsRenamed({c: f"{c}_true" for c in targets})
    p = pred.select(key, *targets).withColumnsRenamed({c: f"{c}_pred" for c in targets})
    return t.join(p, key, "inner")


def _same(a, b):
    return F.coalesce(a == b, F.lit(False))


def accuracy(aligned: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Share of rows whose predicted label equals the true one (null counts as wrong)."""
    agg = aligned.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_same(F.col(f"{t}_true"), F.col(f"{t}_pred"))).alias(t) for t in targets],
    )
    rows = F.array(*[
        F.struct(F.lit(t).alias("target"), (F.col(t) / F.when(F.col("_n") > 0, F.col("_n"))).alias("accuracy"))
        for t in targets
    ])
    return agg.select(F.inline(rows))


def _long_pairs(aligned: DataFrame, targets: Sequence[str]) -> DataFrame:
    """(target, actual, predicted, n) counts of every observed label pair."""
    pairs = F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"{t}_true").alias("actual"), F.col(f"{t}_pred").alias("predicted"))
        for t in targets
    ])
    return aligned.select(F.inline(pairs)).groupBy("target", "actual", "predicted").agg(
        F.count(F.lit(1)).alias("n")
    )


def class_report(aligned: DataFrame, targets: Sequence[str], digits: int = 3) -> DataFrame:
    """Support, precision, recall and F1 per target and non-null true label.

    All counts come from one table of label-pair counts; a zero denominator gives 0.
    """
    pairs = _long_pairs(aligned, targets)
    tp = pairs.where(_same(F.col("actual"), F.col("predicted"))).select(
        "target", F.col("actual").alias("label"), F.col("n").alias("tp")
    )
    support = pairs.where(F.col("actual").isNotNull()).groupBy("target", F.col("actual").alias("label")).agg(
        F.sum("n").alias("support")
    )
    predicted = pairs.where(F.col("predicted").isNotNull()).groupBy(
        "target", F.col("predicted").alias("label")
    ).agg(F.sum("n").alias("predicted"))
    rep = support.join(tp, ["target", "label"], "left").join(predicted, ["target", "label"], "left")
    rep = rep.fillna(0, ["tp", "predicted"])

    def ratio(num, den):
        return F.coalesce(round_ratio(num, den, digits).cast("double"), F.lit(0.0))

    f1 = ratio(F.col("tp") * 2, F.col("support") + F.col("predicted"))
    return rep.select(
        "target",
        "label",
        F.col("support").cast("bigint").alias("support"),
        ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        ratio(F.col("tp"), F.col("support")).alias("recall"),
        f1.alias("f1"),
    ).orderBy("target", "label")


def confusion_matrix(aligned: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Counts for every (actual, predicted) pair of each target's label set, zeros included.

    The label set is the union of true and predicted values of rows where both are
    non-null; it is small, so the full grid is a cross product of two small tables.
    """
    pairs = _long_pairs(aligned, targets).where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    labels = (
        pairs.select("target", F.col("actual").alias("label"))
        .union(pairs.select("target", F.col("predicted").alias("label")))
        .distinct()
    )
    grid = labels.withColumnRenamed("label", "actual").join(
        labels.withColumnRenamed("label", "predicted"), "target"
    )
    return (
        grid.join(pairs, ["target", "actual", "predicted"], "left")
        .select("target", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("target", "actual", "predicted")
    )


def misclassified(aligned: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Rows wrong on any target; a null on either side counts as wrong."""
    wrong = None
    for t in targets:
        w = ~_same(F.col(f"{t}_true"), F.col(f"{t}_pred"))
        wrong = w if wrong is None else (wrong | w)
    return aligned.where(wrong)


# ---------------------------------------------------------------- scores vs labels


def _metrics(tp, fp, fn):
    def safe(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    return (
        safe(tp, tp + fp).alias("precision"),
        safe(tp, tp + fn).alias("recall"),
        safe(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def binary_metrics(scored: DataFrame, threshold: float = 0.5, group: str = "model") -> DataFrame:
    """Precision, recall and F1 of the positive class at ``score >= threshold``."""
    hit = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    agg = scored.groupBy(group).agg(
        F.count_if(hit & pos).alias("tp"), F.count_if(hit & ~pos).alias("fp"), F.count_if(~hit & pos).alias("fn")
    )
    return agg.select(group, *_metrics(F.col("tp"), F.col("fp"), F.col("fn"))).orderBy(group)


def confusion_2x2(scored: DataFrame, threshold: float = 0.5, group: str = "model") -> DataFrame:
    """Four (actual, predicted) counts per group at ``threshold``, zeros included."""
    hit = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    cells = {(a, p): F.count_if((pos if a else ~pos) & (hit if p else ~hit)) for a in (0, 1) for p in (0, 1)}
    agg = scored.groupBy(group).agg(*[c.alias(f"c{a}{p}") for (a, p), c in cells.items()])
    rows = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").cast("bigint").alias("n"))
        for (a, p) in cells
    ])
    return agg.select(group, F.inline(rows)).orderBy(group, "actual", "predicted")


def score_counts(scored: DataFrame, group: str = "model", weight: str | None = None) -> DataFrame:
    """Positives and negatives per (group, distinct score); a row stands for ``weight`` equal ones."""
    n = F.col(weight) if weight else F.lit(1)
    return scored.groupBy(group, "score").agg(
        F.sum(F.when(F.col("label") == 1, n).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") != 1, n).otherwise(0)).alias("neg"),
    )


def roc_points(scored: DataFrame, group: str, buckets: int = 1024, weight: str | None = None) -> DataFrame:
    """Per group and distinct score: positives and negatives at it (``pos``, ``neg``), at or above it, and in all (``P``, ``N``)."""
    counts = score_counts(scored, group, weight)
    bucketed = quantile_bucket(counts, [group], "score", buckets).withColumn("_bucket", -F.col("_bucket"))
    cum = prefix_sums(bucketed, [group], "_bucket", [F.desc("score")], ["pos", "neg"])
    totals = counts.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(F.broadcast(totals), group)  # one row per model


def roc_curve(scored: DataFrame, group: str = "model", buckets: int = 1024) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score; rates are shares with score >= threshold."""
    pts = roc_points(scored, group, buckets)
    return pts.select(
        group,
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
    ).orderBy(group, F.desc("threshold"))


def roc_auc(scored: DataFrame, group: str = "model", buckets: int = 1024, weight: str | None = None) -> DataFrame:
    """Exact area under the ROC curve: P(positive scores above negative), ties half."""
    pts = roc_points(scored, group, buckets, weight)
    below = F.col("N") - F.col("cum_neg")
    area = F.col("pos").cast("double") * (below + F.col("neg") / 2.0)
    agg = pts.groupBy(group).agg(F.sum(area).alias("_a"), F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(
        group, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P") * F.col("N"))).alias("auc")
    ).orderBy(group)


def approx_roc_auc(scored: DataFrame, group: str = "model", bins: int = 1024) -> DataFrame:
    """AUC from score bins between quantiles, ties within a bin counted half.

    A value that fills a bin by itself is an exact tie. Every other bin holds about 1/``bins`` of the
    scores, so at most 2/``bins`` of the larger class, which bounds the error by about 1/``bins``
    however the scores are spread. ``bins`` is a power of two.
    """
    b = quantile_bucket(scored, [group], "score", bins, "bin", split_ties=True)
    per_bin = b.groupBy(group, "bin").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )
    w = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    with_below = per_bin.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = with_below.groupBy(group).agg(
        F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") / 2.0)).alias("_a"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return agg.select(
        group, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P") * F.col("N"))).alias("auc")
    ).orderBy(group)


def threshold_sweep(scored: DataFrame, steps: int = 100, group: str = "model") -> DataFrame:
    """Flagged rows, precision, recall and F1 at thresholds k/steps, k = 0..steps.

    Each score maps to the highest threshold index it reaches, counts are taken per
    index, and cumulative counts from the top give every threshold at once.
    """
    s = F.col("score")
    k0 = F.floor(s * steps).cast("int")

    def t(k):
        return k.cast("double") / F.lit(float(steps))

    k = F.when(t(k0 + 1) <= s, k0 + 1).when(t(k0) > s, k0 - 1).otherwise(k0)
    k = F.greatest(F.lit(-1), F.least(F.lit(steps), k))
    per_k = scored.groupBy(group, k.alias("k")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("pos")
    )
    models = scored.groupBy(group).agg(F.count_if(F.col("label") == 1).alias("P"))
    grid = models.select(group, "P", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
    full = grid.join(per_k, [group, "k"], "left").fillna(0, ["rows", "pos"])
    top = Window.partitionBy(group).orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = full.select(
        group, "k", "P", F.sum("rows").over(top).alias("flagged"), F.sum("pos").over(top).alias("tp")
    )
    tp, fp, fn = F.col("tp"), F.col("flagged") - F.col("tp"), F.col("P") - F.col("tp")
    return cum.select(
        group, t(F.col("k")).alias("threshold"), F.col("flagged").cast("bigint").alias("flagged"),
        *_metrics(tp, fp, fn),
    ).orderBy(group, "threshold")


def score_histogram(scored: DataFrame, bins: int = 30, groups: Sequence[str] = ("model",)) -> DataFrame:
    """Equal-width histogram of scores per group and label, each over its own range.

    Bin k covers [lo0 + k·w, lo0 + (k+1)·w), the last bin also holds the maximum,
    a constant group is widened by ±0.5, and empty bins are kept.
    """
    keys = [*groups, "label"]
    bounds = scored.groupBy(*keys).agg(F.min("score").alias("lo0"), F.max("score").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = bounds.select(
        *keys,
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo0"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi0"),
    ).withColumn("w", (F.col("hi0") - F.col("lo0")) / bins)

    def edge(k):
        return F.when(k >= bins, F.col("hi0")).otherwise(F.col("lo0") + k * F.col("w"))

    # One row per histogram, and the result has ``bins`` rows per histogram, so this
    # side is always smaller than the output; broadcasting it avoids shuffling the
    # scores by a handful of keys.
    with_b = scored.join(F.broadcast(bounds), keys)
    k0 = F.least(F.lit(bins - 1), F.floor((F.col("score") - F.col("lo0")) / F.col("w")).cast("int"))
    k = (
        F.when(F.col("score") < edge(k0), k0 - 1)
        .when((F.col("score") >= edge(k0 + 1)) & (k0 != bins - 1), k0 + 1)
        .otherwise(k0)
    )
    counts = with_b.groupBy(*keys, k.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*keys, "lo0", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo = F.col("lo0") + F.col("bin") * F.col("w")
    return (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *keys, "bin", lo.alias("lo"), (lo + F.col("w")).alias("hi"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy(*keys, "bin")
    )


def score_calibration(scored: DataFrame, bins: int = 10, group: str = "model") -> DataFrame:
    """Mean predicted probability against the observed positive rate per probability bin.

    Bin k covers [k/bins, (k+1)/bins); the last bin also holds 1, and scores outside
    [0, 1] fall into the end bins. Only bins with rows appear.
    """
    k = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor(F.col("score") * bins).cast("int")))
    agg = scored.groupBy(group, k.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("label") == 1).cast("double")).alias("default_rate"),
    )
    return agg.select(
        group, "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lo"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("hi"),
        "n", "mean_score", "default_rate",
    ).orderBy(group, "bin")


def label_conflicts(labelled: DataFrame, text_col: str, targets: Sequence[str]) -> DataFrame:
    """Texts that occur more than once with different labels on some target.

    One row per such text: its number of copies and the sorted distinct non-null
    labels of each target. Copies are combined map-side, so a text repeated very
    often costs no more than the partitions it occurs in.
    """
    agg = labelled.where(F.col(text_col).isNotNull()).groupBy(text_col).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.array_sort(F.collect_set(t)).alias(f"{t}_labels") for t in targets],
    )
    conflict = None
    for t in targets:
        c = F.size(f"{t}_labels") > 1
        conflict = c if conflict is None else (conflict | c)
    return agg.where((F.col("copies") > 1) & conflict).orderBy(F.desc("copies"), text_col)
