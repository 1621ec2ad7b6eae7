"""Mixes meet the source targets, keep the copy limit, and agree between reruns."""

from __future__ import annotations

import re

import numpy as np
import pytest

from downfield.llm.mixing import mix_sources, round_in_pairs, source_mix, source_targets
from tests.conftest import data_dir


def water_fill(sizes, weights, most=3.0):
    """Targets by sharing again and again what stopped sources can't take."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_ and left > 1e-9:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else level * weights[i]
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


@pytest.mark.parametrize("sizes", [[100, 200, 300], [1, 1000, 1, 5000], [1000, 1, 1, 1, 1], [7], [0, 10, 0, 3]])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = [r.target for r in source_targets(rows, "source").orderBy("source").collect()]
    assert got == pytest.approx(water_fill(sizes, [1 + i % 3 for i in range(len(sizes))]))


def test_rounding_keeps_words_and_expectation():
    rng = np.random.default_rng(3)
    sizes, parts = rng.integers(1, 500, 40).astype(float), rng.random(40)
    total = np.zeros(40)
    for _ in range(4000):
        out, held = round_in_pairs(sizes, parts, rng.random(40))
        assert (out * sizes).sum() == pytest.approx((parts * sizes).sum())
        assert sum(0 < p < 1 for p in out) <= 1 and (held >= 0 or not any(0 < p < 1 for p in out))
        total += out
    assert np.abs(total / 4000 - parts).max() < 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    rows = source_mix(spark, data_dir(folder)).collect()
    texts = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text", "source").collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.size) for r in rows), key=key) == sorted(((r.doc_id, words(r.text)) for r in texts), key=key)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    again = source_mix(spark, data_dir(folder)).repartition(3).collect()
    order = lambda r: tuple((x is None, x or 0) for x in r[:5])
    assert sorted(map(tuple, rows), key=order) == sorted(map(tuple, again), key=order)


def test_odd_rows_and_many_buckets(spark):
    docs = spark.createDataFrame([(i % 900, (i * 37) % 50 or None, None if i % 3 else "a", "x") for i in range(1000)],
                                 "doc_id int, n int, source string, target string")
    rows = mix_sources(docs, "n", bucket_rows=10, fan_in=3).collect()
    assert len(rows) == 1000
    for source in ("a", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * (r.n or 0) for r in own) - own[0].target) <= 50
    assert all(r.copies == 0 for r in rows if not r.n)
    assert mix_sources(docs.limit(0), "n").count() == 0
