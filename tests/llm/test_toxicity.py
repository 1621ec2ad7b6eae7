"""Exact neighbours against a full scan, and accuracy on held-out labels."""

from __future__ import annotations

import resource
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from downfield.llm.toxicity import CosineIndex, drop_toxic, fit_toxicity, score_toxicity, toxicity_scores
from tests.conftest import data_dir


def test_index_equals_full_scan():
    """Terms 0 to 5 are in very many vectors, the others in few; some vectors are empty and some equal."""
    rng = np.random.default_rng(2)
    dense = np.zeros((900, 60))
    for vector in dense:
        terms = np.unique(np.append(rng.choice(6, rng.integers(0, 3)), rng.choice(60, rng.integers(0, 5))).astype(int))
        vector[terms] = rng.integers(1, 4, len(terms))
        vector /= np.linalg.norm(vector) or 1
    vectors, terms = np.nonzero(dense)
    index = CosineIndex(vectors, terms, dense[vectors, terms], len(dense))
    assert 0 < len(index.common) < 60
    queries = [(np.flatnonzero(v), v[v > 0]) for v in dense[:150]]
    for but, near in enumerate(index.nearest(queries, 7, range(150))):
        cosines = dense @ dense[but]
        cosines[but] = 0
        assert np.allclose([c for c, _ in near], [c for c in np.sort(cosines)[::-1][:7] if c > 0])
        assert all(abs(cosines[i] - c) < 1e-9 for c, i in near) and len({i for _, i in near}) == len(near)


def test_every_text_with_known_words_has_evidence(spark):
    rows = toxicity_scores(spark, data_dir("sf0.01")).join(spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet"), "doc_id")
    assert rows.where("size(evidence) < 20 and length(text) > 200").count() == 0


def test_held_out_accuracy(spark):
    rows = (toxicity_scores(spark, data_dir("sf0.1")).where("held_out")
            .join(spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet"), "doc_id").select("predicted", "toxic").collect())
    caught = sum(r.predicted and r.toxic for r in rows)
    assert caught / sum(r.toxic for r in rows) > 0.8
    assert caught / sum(r.predicted for r in rows) > 0.95


def test_words_in_few_toxic_examples(spark):
    """Each of 103 offensive words is in about 39 of 4,000 toxic examples; the words are made up for the test."""
    rows = [(i, f"you grob{i // 2 % 103} there n{i}" if i % 2 else f"you friend there n{i}") for i in range(8_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    assert min(model.score([f"oh you grob{i}".encode() for i in range(103)])[0]) > 0.7 > model.score([b"oh you friend"])[0][0]


def test_fit_gives_back_the_memory_of_tables_it_read(spark):
    def resident():
        return int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize() / 1e6

    text = F.expr("array_join(transform(sequence(1, 300), k -> concat('word', pmod(xxhash64(doc_id, k), 100000))), ' ')")
    docs = spark.range(0, 6_000, 1, 40).select(F.col("id").alias("doc_id")).withColumn("text", text)
    fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    before = resident()
    pa.default_memory_pool().release_unused()
    assert before - resident() < 4


def test_odd_rows(spark):
    texts = ["you grobble fool today"] * 8 + ["what a fine calm day"] * 30 + [None, "", "grobble " * 50_000, "!!"]
    docs = spark.createDataFrame([(i, f"{t} n{i}" if t and i < 38 else t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 8)) for i in range(38)] + [(3, 1), (None, 1), (5, None), (99, 1)], "doc_id int, toxic int")
    model = fit_toxicity(docs, labels)
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    assert min(rows[i].score for i in range(8)) > 0.7 > max(rows[i].score for i in (*range(8, 38), 38, 39, 41))
    assert all(e.toxic for e in rows[0].evidence[:7])
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(8, 40))
    for some in (labels.limit(0), labels.where(F.col("toxic") == 0)):
        assert drop_toxic(docs, fit_toxicity(docs, some)).count() == len(texts)
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
