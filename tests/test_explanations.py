"""Shapley values of boosted trees, against every order in which features can become known."""

from __future__ import annotations

import numpy as np
import pytest
from bizlens.operators.explanations import FEATURES, shapley_of_product


def _copied(node):
    """A tree as nested tuples: weight and value, or weight, feature, test for left, left and right."""
    weight = node.impurityStats().count()
    if node.subtreeDepth() == 0:
        return weight, node.prediction()
    split = node.split()
    if "Categorical" in split.getClass().getName():
        left = set(split.leftCategories()).__contains__
    else:
        left = split.threshold().__ge__
    return weight, split.featureIndex(), left, _copied(node.leftChild()), _copied(node.rightChild())


def _expected(tree, x, known):
    if len(tree) == 2:
        return tree[1]
    weight, feature, left, yes, no = tree
    if feature in known:
        return _expected(yes if left(x[feature]) else no, x, known)
    return (yes[0] * _expected(yes, x, known) + no[0] * _expected(no, x, known)) / weight


def test_product_of_two_features():
    # The first adds 8 * 0.5 * 0.25 if it is known first and 8 * 0.5 * 1 if it is known last.
    assert shapley_of_product([0.5, 0.25], 8.0)[3].tolist() == [2.5, 4.5]
    assert shapley_of_product([], 3.0).shape == (1, 0)
