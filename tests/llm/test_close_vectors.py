"""The vector join against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from downfield.llm import close_vectors as close
from tests.conftest import data_dir


def brute_force(rows, threshold):
    """rows: (id, label, vector), with unique ids."""
    good = [(i, label, np.array(v, float)) for i, label, v in rows
            if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and np.array(v, float).any()]
    near = {i: set() for i, _, _ in rows}
    for key in {(label, len(v)) for _, label, v in good}:
        ids = [i for i, label, v in good if (label, len(v)) == key]
        x = np.array([v for _, label, v in good if (label, len(v)) == key])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(x @ x.T >= threshold)):
            if a != b:
                near[ids[a]].add(ids[b])
    out, root = [], {}
    for i in sorted(near):
        todo = [] if i in root else [i]
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += near[j]
        out.append((i, len(near[i]), root[i], root[i] == i))
    return out


def test_whole_table(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    got = sorted(map(tuple, close.embedding_components(spark, data_dir("sf0.1")).collect()))
    assert got == brute_force(rows, close.SIMILAR)


@pytest.mark.parametrize("part", [60, 10_000])
@pytest.mark.parametrize("size", [3, 24])
def test_clusters_in_small_parts(spark, monkeypatch, part, size):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, size))
    spread = rng.choice([0.0, 0.05, 0.2, 1.0], (900, 1))
    x = (centres[np.minimum(rng.geometric(0.3, 900), 12) - 1] + rng.normal(size=(900, size)) * spread) * rng.choice([1e-3, 1, 1e6], (900, 1))
    rows = [(i, "big" if i % 3 else "small", v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label string, embedding array<double>, node int")
    monkeypatch.setattr(close, "PART", part)
    monkeypatch.setattr(close, "ROWS", 16)
    monkeypatch.setattr(close, "COLUMNS", 64)
    assert sorted(map(tuple, close.vector_components(df).collect())) == brute_force(rows, close.SIMILAR)


def test_odd_rows(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1e300, 1e300], [2e300, 2e300], [1.0, 1.0], [-1.0, -1.0], [1.0], [3.0]]
    rows = [(i, label, v) for i, (label, v) in enumerate((label, v) for label in (None, "a", "b") for v in odd)]
    df = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")
    with np.errstate(all="ignore"):
        want = brute_force([(i, label, [x / 1e300 for x in v] if v and v[0] and v[0] > 1e200 and v[0] < float("inf") else v) for i, label, v in rows], 0.93)
    assert sorted(map(tuple, close.vector_components(df).collect())) == want
    repeated = spark.createDataFrame([(1, "a", [1.0]), (1, "a", [1.0]), (None, "a", [1.0]), (None, None, [1.0])], df.schema)
    assert sorted(map(str, map(tuple, close.vector_components(repeated).collect()))) == sorted(map(str, [(1, 2, 1, True)] * 2 + [(None, 2, 1, False), (None, 0, None, True)]))
    assert close.vector_components(df.limit(0)).count() == 0
