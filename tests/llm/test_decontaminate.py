"""Benchmark windows against a brute-force search, on whole tables and on rows built here."""

from __future__ import annotations

import re

import pytest

from downfield.llm.decontaminate import drop_contaminated, mark_benchmark_text
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=13):
    windows = {}
    for item_id, text in items:
        item = split(text)
        size = min(window, len(item))
        for at in range(len(item) - size + 1 if item else 0):
            windows.setdefault(tuple(item[at:at + size]), set()).add(str(item_id))
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        doc, hit, found = split(text), set(), set()
        for size in lengths:
            for at in range(len(doc) - size + 1):
                labels = windows.get(tuple(doc[at:at + size]))
                if labels:
                    hit.update(range(at, at + size))
                    found |= labels
        yield doc_id, len(doc), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(doc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_words", [250_000, 100])
def test_whole_tables(spark, folder, block_words):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir(folder)}/benchmark.parquet")
    got = mark_benchmark_text(docs, items, block_words=block_words, keep=["doc_id"]).collect()
    want = brute_force(docs.collect(), items.select("item_id", "text").collect())
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert any(r.n_hit for r in got)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    items = spark.createDataFrame([(1, passage), (1, passage), (2, "Short one"), (3, None), (4, "")], "item_id int, text string")
    docs = spark.createDataFrame([
        (1, None, "x"), (2, "", "x"), (3, passage.upper() + " tail", "x"), (4, "a SHORT, one", "x"),
        (5, " ".join(["clean"] * 200_000) + " short one", "x"), (6, passage[:-4], "x"), (6, passage[:-4], "x"),
        (7, " ".join(["w"] * 38 + ["short one"]), "x"), (8, " ".join(["w"] * 39 + ["short one"]), "x"),
    ], "id int, text string, n_hit string")
    got = {r.id: r for r in mark_benchmark_text(docs, items).collect()}
    assert [(i, got[i].n_hit, got[i].hit_items, got[i].contaminated) for i in sorted(got)] == [
        (1, 0, [], False), (2, 0, [], False), (3, 13, ["1"], True), (4, 2, ["2"], True), (5, 2, ["2"], False),
        (6, 0, [], False), (7, 2, ["2"], True), (8, 2, ["2"], False)]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.id for r in kept.collect()) == [1, 2, 5, 6, 6, 8]
    assert mark_benchmark_text(docs, items.limit(0)).where("contaminated").count() == 0
    assert mark_benchmark_text(docs.limit(0), items).count() == 0
