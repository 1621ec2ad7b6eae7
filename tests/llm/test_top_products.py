"""Top-k products against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from downfield.llm import top_products as search
from tests.conftest import data_dir


def brute_force(vectors, queries, k=5):
    out = []
    for q, x in queries.items():
        scores = sorted((-int(np.dot(x, y)), v) for v, y in vectors.items() if v != q)[:k]
        out += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)]
    return sorted(out)


def test_whole_table(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.floor(256 * np.array(r.embedding, dtype=float)) for r in rows}
    got = search.nearest_vectors(spark, data_dir("sf0.1")).collect()
    assert sorted(map(tuple, got)) == brute_force(vectors, {v: x for v, x in vectors.items() if v % 50 == 0})


def test_odd_table_runs(spark):
    rows = search.nearest_vectors(spark, data_dir("odd")).collect()
    assert rows and len({(r.query_id, r.rank) for r in rows}) == len(rows)


@pytest.mark.parametrize("spread", [0.05, 1.0, 30.0])
def test_lengths_and_clusters(spark, spread, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8)) * 100
    found = np.round((centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 8)) * spread) * rng.choice([0, 0.1, 1, 5], (700, 1)))
    vectors = dict(enumerate(found))
    df = spark.createDataFrame([(i, x.tolist(), "x") for i, x in vectors.items()], "vec_id long, embedding array<double>, score string")
    monkeypatch.setattr(search, "BUCKET", 64)
    monkeypatch.setattr(search, "QUERY_BLOCK", 16)
    got = search.top_products(df, df.where("vec_id % 7 = 0")).collect()
    assert sorted(map(tuple, got)) == brute_force(vectors, {v: x for v, x in vectors.items() if v % 7 == 0})


def test_odd_rows(spark):
    bad = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    good = [(5, [2.0, 1.0]), (6, [3.0]), (7, []), (8, [2.0, 1.0]), (8, [2.0, 1.0]), (9, [-1.0, -1.0])]
    df = spark.createDataFrame(bad + good, "vec_id long, embedding array<double>")
    got = search.top_products(df, df.where("vec_id = 5 or vec_id < 5"), k=3).collect()
    assert sorted(map(tuple, got)) == [(5, 1, 6, 6), (5, 2, 8, 5), (5, 3, 7, 0)]
    assert search.top_products(df.limit(0), df).count() == 0
    assert search.top_products(df, df.limit(0)).count() == 0
