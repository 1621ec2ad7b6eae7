"""Classes against the connected components of all pairs that are similar enough."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from downfield.llm.near_duplicates import WeightedSampler, connected, drop_duplicates, duplicate_classes, similarity, weighted_shingles, word_rarity
from tests.conftest import data_dir


def brute_force(rows, rarity, threshold=0.8):
    """Smallest id per document over components of pairs that share a shingle and reach the threshold."""
    by_text = defaultdict(list)
    for doc_id, text in rows:
        by_text[text].append(doc_id)
    shingles = {t: weighted_shingles(t.encode() if t else None, rarity) for t in by_text}
    texts = [t for t in by_text if len(shingles[t][0])]
    holders, parent = defaultdict(list), {t: t for t in texts}

    def top(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for t in texts:
        shared = Counter(other for key in shingles[t][0] for other in holders[key])
        for other, n in shared.items():
            if n > 0.3 * min(len(shingles[t][0]), len(shingles[other][0])) and top(t) != top(other) and similarity(shingles[t], shingles[other]) >= threshold:
                parent[top(t)] = top(other)
        for key in shingles[t][0]:
            holders[key].append(t)
    members = defaultdict(list)
    for t in texts:
        members[top(t)] += by_text[t]
    out = {d: min(ids) for ids in members.values() for d in ids}
    return {d: out.get(d, d) for d, _ in rows}


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()}
    want = brute_force([tuple(r) for r in docs.collect()], word_rarity(docs.select("text")))
    assert got == want
    assert drop_duplicates(docs).count() == len(set(want.values())) < len(want)


def test_pairs_inside_a_family_with_one_template(spark):
    rng = np.random.default_rng(4)
    template, texts = [f"word{i}" for i in range(600)], []
    for _ in range(150):
        places = rng.choice(60, 16, replace=False) * 10
        for own in (places[:10], [*places[:4], *places[10:]]):  # alike to 0.82; any other two texts to about 0.72
            words = template.copy()
            for p in own:
                words[p] = template[rng.integers(600)] if p not in places[:4] else template[(p * 7 + places[0]) % 600]
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = brute_force(list(enumerate(texts)), word_rarity(docs.select("text")))
    assert 100 < len(set(want.values())) < 200
    assert {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()} == want


def test_samples_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(8)
    sampler, agreed, expected = WeightedSampler(), 0, []
    for _ in range(400):
        keys = np.unique(rng.integers(0, 2**63, 60).astype(np.uint64))
        weights = rng.uniform(1, 9, len(keys))
        changed = np.where(rng.random(len(keys)) < 0.1, weights * rng.uniform(0.2, 1, len(keys)), weights)
        expected.append(similarity((keys, weights), (keys, changed)) ** 4)
        agreed += (sampler.bands(keys, weights) == sampler.bands(keys, changed)).mean()
    assert agreed / 400 == pytest.approx(np.mean(expected), abs=0.03)


def test_components(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 55), (70, 50), (80, 81), (81, 80)]
    labels = {r.node: r.root for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert labels == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys((60, 55, 70), 50), 81: 80} | {k: k for k in (0, 50, 80) if k in labels}


def test_pairs_join_components_found_before(spark):
    known = [(i, i + 1) for i in range(10, 20)] + [(30, 31), (31, 32), (40, 41)]
    later = {"between": [(20, 32), (31, 5), (5, 6), (60, 61), (41, 70), (70, 3)], "inside": [(10, 20), (32, 30)], "none": []}
    labels = connected(spark.createDataFrame(known, "a long, b long"))
    for more in later.values():
        found = connected(spark.createDataFrame(more, "a long, b long"), labels).collect()
        at_once = connected(spark.createDataFrame(known + more, "a long, b long")).collect()
        assert sorted(r for r in found if r.node != r.root) == sorted(r for r in at_once if r.node != r.root)


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(120))
    near = text.replace("word60", "other")
    rows = [(9, text), (3, near), (4, text.upper() + "!"), (5, None), (6, None), (7, ""), (8, "..."), (10, "two words"), (11, "two  words"),
            (12, " ".join(f"x{i}" for i in range(100_000))), (None, text), (13, "only here"), (13, "only here"), (14, "same same"), (14, "other text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class_id string")
    found = duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    classes = {(r.doc_id, r.class_id) for r in found}
    assert classes == {(9, 3), (3, 3), (4, 3), (None, 3), (5, 5), (6, 6), (7, 7), (8, 8), (10, 10), (11, 10), (12, 12), (13, 13), (14, 14)}
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 7, 8, 10, 12, 13, 14, 14]
    assert duplicate_classes(docs.limit(0)).count() == 0 and drop_duplicates(docs.where("doc_id = 13")).count() == 1
