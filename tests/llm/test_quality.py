"""Chain marginals against enumeration of all state sequences, and accuracy on held-out labels."""

from __future__ import annotations

from itertools import product

import numpy as np

from downfield.llm.quality import chain_marginals, fit_quality, quality_scores, score_quality
from tests.conftest import data_dir


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    lengths, ties = np.array([3, 1, 5, 2, 5]), rng.normal(size=(2, 2)) * 2
    votes = rng.normal(size=lengths.sum()) * 3
    good, pairs = chain_marginals(votes, lengths, ties)
    at = 0
    for d, n in enumerate(lengths):
        total, sums, joint = 0.0, np.zeros(n), np.zeros((2, 2))
        for states in product((0, 1), repeat=int(n)):
            weight = np.exp(sum(v for v, s in zip(votes[at:at + n], states) if s) + sum(ties[a, b] for a, b in zip(states, states[1:])))
            total, sums = total + weight, sums + weight * np.array(states)
            for a, b in zip(states, states[1:]):
                joint[a, b] += weight
        assert np.allclose(good[at:at + n], sums / total) and np.allclose(pairs[d], joint / total)
        at += n


def test_held_out_accuracy(spark):
    rows = (quality_scores(spark, data_dir("sf0.1")).where("held_out")
            .join(spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet"), "doc_id").select("predicted", "quality").collect())
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert sum(own) / len(own) > 0.9


def test_odd_rows(spark):
    fine, junk = "A calm line of plain words.\nThen one more of them here.", "BUY $$$ BUY $$$\nBUY $$$ BUY $$$\nBUY $$$ BUY $$$"
    texts = [fine] * 20 + [junk] * 20 + [None, "", "\n" * 30_000, "w " * 300_000, junk + "\n" + fine]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] + [(3, None), (None, 0)], "doc_id int, quality int")
    rows = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    assert min(rows[i].score for i in range(20)) > 0.7 > 0.3 > max(rows[i].score for i in range(20, 40))
    assert rows[40].score == rows[41].score and rows[42].n_lines == 30_001
    for some in (labels.limit(0), labels.where("quality = 1")):
        assert len({r.score for r in score_quality(docs, fit_quality(docs, some)).collect()}) == 1
    assert score_quality(docs.limit(0), fit_quality(docs, labels)).count() == 0
