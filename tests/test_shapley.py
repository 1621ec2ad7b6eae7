"""Shapley values of random trees against the sum over all feature subsets."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np

from downfield.operators.shapley import shapley_values


def grow(rng, features, depth):
    """A random tree whose paths may test a feature twice; some branches end early, some saw no training row."""
    size = 2 ** (depth + 1) - 1
    tree = {"feat": [-1] * size, "thr": [0.0] * size, "val": rng.normal(size=size).tolist(), "cover": [0.0] * size}
    tree["cover"][0] = 100.0
    for node in range(2 ** depth - 1):
        if node and (tree["feat"][(node - 1) // 2] < 0 or rng.random() < 0.2):
            continue
        left = rng.choice([0.0, 0.3, 0.5, 0.9]) * tree["cover"][node]
        tree["feat"][node], tree["thr"][node] = int(rng.integers(features)), float(rng.normal())
        tree["cover"][2 * node + 1], tree["cover"][2 * node + 2] = left, tree["cover"][node] - left
    return tree


def expectation(tree, row, known, node=0):
    """Output of a tree for a row of which only the features in ``known`` are given."""
    feature = tree["feat"][node]
    if feature < 0:
        return tree["val"][node]
    left, right = (expectation(tree, row, known, 2 * node + side) for side in (1, 2))
    if feature in known:
        return left if row[feature] <= tree["thr"][node] else right
    a, b = tree["cover"][2 * node + 1], tree["cover"][2 * node + 2]
    return (a * left + b * right) / (a + b) if a + b else (left + right) / 2


def test_equals_enumeration():
    rng = np.random.default_rng(6)
    trees, rows, m = [grow(rng, 5, 4) for _ in range(6)], rng.normal(size=(8, 5)), 5
    phi, expected = shapley_values(trees, 0.3, rows)
    for row, got in zip(rows, phi):
        for j in range(m):
            others = [f for f in range(m) if f != j]
            want = sum((expectation(t, row, {*s, j}) - expectation(t, row, set(s))) / (m * math.comb(m - 1, k))
                       for t in trees for k in range(m) for s in combinations(others, k))
            assert math.isclose(got[j], 0.3 * want, abs_tol=1e-9)
    assert math.isclose(expected, 0.3 * sum(expectation(t, rows[0], set()) for t in trees), abs_tol=1e-9)


def test_many_features_and_no_rows():
    rng = np.random.default_rng(7)
    trees, rows = [grow(rng, 40, 5) for _ in range(50)], rng.normal(size=(500, 40))
    phi, expected = shapley_values(trees, 1.0, rows)
    outputs = [sum(expectation(t, row, range(40)) for t in trees) for row in rows]
    assert np.allclose(expected + phi.sum(axis=1), outputs)
    empty, same = shapley_values(trees, 1.0, rows[:0])
    assert empty.shape == (0, 40) and math.isclose(same, expected)
