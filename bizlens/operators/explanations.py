"""How much each feature raises or lowers what boosted trees predict, as exact Shapley values.

If only some features are known, a tree expects the value that is reached by following the
known ones; where it asks for an unknown one, both sides count by their share of the training
weight. A leaf then contributes a product over the features on its way: 1 or 0 for a known
one, a share for an unknown one. The Shapley values of such a product depend only on which of
these features lead to the leaf, so each leaf has a small table of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.scoring import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from bizlens.session import spread

FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)  # in the order in which the model takes them


class Question(NamedTuple):
    """A split: whether ``feature`` is at most ``limit`` or, if there are any, one of ``categories``."""

    feature: int
    limit: float
    categories: tuple[float, ...]

    def ask(self, x: np.ndarray) -> np.ndarray:
        value = x[:, self.feature]
        return np.isin(value, self.categories) if self.categories else value <= self.limit


class Leaf(NamedTuple):
    """``way[i]`` are the answers that ``features[i]`` must give; ``parts`` has a row for each set of features that do."""

    features: np.ndarray
    way: list[list[tuple[Question, bool]]]
    parts: np.ndarray
    expected: float


def shapley_of_product(shares: Sequence[float], value: float) -> np.ndarray:
    """Shapley values of ``value`` times a factor for each feature: ``shares[i]`` if unknown, else 1 or 0.

    Bit i of the row number tells whether feature i, once known, has the factor 1.
    """
    k = len(shares)
    known = (np.arange(1 << k)[:, None] >> np.arange(k)) & 1
    weights = np.array([factorial(n) * factorial(k - n - 1) / factorial(k) for n in range(k)])
    parts = np.zeros((1 << k, k))
    for i in range(k):
        products = np.zeros((1 << k, k))  # summed over all sets of other known features, by the size of the set
        products[:, 0] = 1
        for j in range(k):
            if j != i:
                grown = np.roll(products, 1, axis=1) * known[:, [j]]
                products = products * shares[j] + grown
        parts[:, i] = value * (known[:, i] - shares[i]) * (products @ weights)
    return parts


def _leaves(node: JavaObject, scale: float, way: tuple[tuple[Question, bool, float], ...] = ()) -> Iterator[Leaf]:
    """The leaves below ``node``, which is reached by the answers and shares in ``way``."""
    if node.subtreeDepth() == 0:
        features = sorted({q.feature for q, _, _ in way})
        shares = [float(np.prod([share for q, _, share in way if q.feature == f])) for f in features]
        value = scale * node.prediction()
        asked = [[(q, answer) for q, answer, _ in way if q.feature == f] for f in features]
        yield Leaf(np.array(features, int), asked, shapley_of_product(shares, value), value * float(np.prod(shares)))
        return
    split, whole = node.split(), node.impurityStats().count()
    if split.getClass().getSimpleName() == "CategoricalSplit":
        question = Question(split.featureIndex(), 0.0, tuple(split.leftCategories()))
    else:
        question = Question(split.featureIndex(), split.threshold(), ())
    for side, answer in ((node.leftChild(), True), (node.rightChild(), False)):
        yield from _leaves(side, scale, (*way, (question, answer, side.impurityStats().count() / whole)))


def contributions(leaves: list[Leaf], x: np.ndarray) -> np.ndarray:
    """For each row of ``x``, what each feature adds to the expected value."""
    found = np.zeros(x.shape[::-1])  # a row for each feature, since leaves add to whole features
    answers: dict[tuple[Question, bool], np.ndarray] = {}
    for leaf in leaves:
        leads = np.zeros(len(x), np.uint8 if len(leaf.way) <= 8 else np.int64)
        for i, way in enumerate(leaf.way):
            for question, answer in way:
                if (question, answer) not in answers:
                    yes = question.ask(x)
                    answers[question, True], answers[question, False] = yes.view(np.uint8), (~yes).view(np.uint8)
            fits = answers[way[0]]
            for asked in way[1:]:
                fits = fits & answers[asked]
            leads |= fits << i
        rows = leads.astype(np.intp)
        for feature, parts in zip(leaf.features, leaf.parts.T):
            found[feature] += parts.take(rows)
    return found.T


def explain_boosted(model: PipelineModel, df: DataFrame, key: str) -> DataFrame:
    """A row for each row of ``df`` and feature: ``key``, ``feature``, ``contribution``, ``base``, ``log_odds``.

    ``log_odds`` are those of the probability of class 1, and equal ``base`` plus the row's
    contributions. ``base`` is the same everywhere: what the model expects of an unknown row.
    """
    trees = model.stages[-1]
    # A boosted classifier's probability has twice its score as log-odds.
    leaves = [leaf for tree, weight in zip(trees.trees, trees.treeWeights) for leaf in _leaves(tree._java_obj.rootNode(), 2 * weight)]
    base = sum(leaf.expected for leaf in leaves)
    shared = df.sparkSession.sparkContext.broadcast(leaves)

    @F.pandas_udf("array<double>")
    def explain(features: pd.Series) -> pd.Series:
        return pd.Series(list(contributions(shared.value, np.stack(features)))) if len(features) else pd.Series([], dtype=object)

    scored = model.transform(spread(df)).select(
        key, (2 * vector_to_array("rawPrediction")[1]).alias("log_odds"), explain(vector_to_array("features")).alias("parts")
    )
    named = F.arrays_zip(F.array(*map(F.lit, FEATURES)).alias("feature"), F.col("parts").alias("contribution"))
    return scored.select(key, "log_odds", F.inline(named).alias("feature", "contribution")).select(
        key, "feature", "contribution", F.lit(base).alias("base"), "log_odds"
    )
