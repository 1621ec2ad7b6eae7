"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from downfield.llm import spelling
from tests.conftest import data_dir

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def neighbours(words):
    """Words one letter apart share a pattern with one letter left out or replaced by a blank."""
    groups, near = defaultdict(set), defaultdict(set)
    for w in words:
        groups[w].add(w)
        for i in range(len(w)):
            groups[w[:i] + w[i + 1:]].add(w)
            groups[w[:i] + " " + w[i + 1:]].add(w)
    for pattern, found in groups.items():
        for a in found:
            for b in found:
                if a != b and (" " in pattern or pattern in (a, b)):
                    near[a].add(b)
    return near


def brute_force(texts, shortest=7, ratio=10):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n > 1}
    near, forms = neighbours(counts), {}
    for w, n in counts.items():
        if near[w]:
            best = min(near[w], key=lambda o: (-counts[o], o))
            if counts[best] >= ratio * n:
                forms[w] = best
    out = []
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out.append((w, forms.get(w), root, n, len(near[w]), counts[forms[w]] if w in forms else None))
    return sorted(out)


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == brute_force([r.text for r in docs.select("text").collect()])


def test_dense_alphabet_and_odd_rows(spark):
    rng = random.Random(7)
    # Invented words over few letters, so that most have many neighbours, in the middle and at both ends.
    words = ["".join(rng.choice("aBé") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    words += ["z" * 3_000, "z" * 3_001, "z" * 2_999, "z" * 1_500 + "y" + "z" * 1_499] * 2 + ["abababab"] * 200 + ["ababababa"] * 15
    texts = [" ".join(words), None, "", "12 ÷ ×", "x" * 50_000]
    df = spark.createDataFrame([(t, "x") for t in texts] * 2, "text string, word string")
    for shortest in (2, 3, 7):
        assert sorted(map(tuple, spelling.spelling_variants(df, shortest=shortest, ratio=3).collect())) == brute_force(texts * 2, shortest, 3)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_a_word_walks_once_over_each_letter(spark):
    df = spark.createDataFrame([(1, "letters"), (2, "leters"), (3, "lettars")], "id long, word string")
    rows = spelling.shorter_paths(df).collect()
    assert len(rows) == 8 + 7 + 8
    nodes = {(r.id, r.place): r.node for r in rows}
    assert nodes[1, 3] == nodes[1, 4] == nodes[2, 0] and nodes[1, 5] == nodes[3, 5] and len(set(nodes.values())) == 23 - 4
