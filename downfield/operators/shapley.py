"""Exact path-dependent Shapley values of boosted-tree ensembles.

For a tree, the value of a feature subset S at row x is the tree's expected
output when features in S follow x and the others are averaged over the
training cover of each branch (Lundberg et al. 2018). A leaf only depends on the
features on its path, and the sums over their subsets are the coefficients of a
product of one linear factor per feature, so the work grows with leaves and depth,
not with the number of features. Rows are processed per partition with NumPy on Arrow batches; the trees travel with the task (a few kilobytes per
model), and only per-(model, feature) sums leave each task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Functions of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _leaves(tree: dict) -> Iterator[tuple[float, dict[int, tuple[float, list[tuple[float, bool]]]]]]:
    """Each leaf's value and, per feature on its path, the share of cover that goes its way and the tests a row must pass."""
    waiting = [(0, {})]
    while waiting:
        node, path = waiting.pop()
        feature = tree["feat"][node]
        if feature < 0:
            yield tree["val"][node], path
            continue
        cover = [tree["cover"][2 * node + side] or 0.0 for side in (1, 2)]
        total = sum(cover)
        share, tests = path.get(feature, (1.0, []))
        for side, below in ((1, True), (2, False)):
            part = cover[side - 1] / total if total > 0 else 0.5
            waiting.append((2 * node + side, {**path, feature: (share * part, [*tests, (tree["thr"][node], below)])}))


def shapley_values(trees: list[dict], learning_rate: float, X: np.ndarray) -> tuple[np.ndarray, float]:
    """(phi, expected raw score offset): phi[r, j] for each row and feature.

    The raw score of a row equals base + expected + phi[r].sum().
    """
    phi, expected = np.zeros(X.shape), 0.0
    for tree in trees:
        for value, path in _leaves(tree):
            expected += learning_rate * value * math.prod(share for share, _ in path.values())
            follows = {f: np.all([(X[:, f] <= limit) == below for limit, below in tests], axis=0).astype(float) for f, (_, tests) in path.items()}
            size = len(path)
            for feature, (share, _) in path.items():
                # Coefficient k sums up, over all sets of k other features, the odds of this leaf if they follow the row.
                sums = np.ones((1, len(X)))
                for other in path.keys() - {feature}:
                    longer = np.zeros((len(sums) + 1, len(X)))
                    longer[:-1] += sums * path[other][0]
                    longer[1:] += sums * follows[other]
                    sums = longer
                weights = [1 / (size * math.comb(size - 1, k)) for k in range(size)]
                phi[:, feature] += learning_rate * value * (follows[feature] - share) * (weights @ sums)
    return phi, expected


def partition_sums(ensembles: dict[str, list[dict]], learning_rate: float, features: list[str]):
    """A ``mapInPandas`` function: per batch, sum |phi| and row counts per (model, feature)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for key, group in pdf.groupby("model"):
                trees = ensembles.get(key)
                if not trees:
                    continue
                X = np.nan_to_num(group[features].to_numpy(dtype=float), nan=0.0)
                phi, _ = shapley_values(trees, learning_rate, X)
                sums = np.abs(phi).sum(axis=0)
                out += [(key, f, float(s), len(group)) for f, s in zip(features, sums)]
            yield pd.DataFrame(out, columns=["model", "feature", "abs_sum", "n"])

    return run
