"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Every word of the examples counts. How rare it is comes from all documents; words that don't
separate toxic from harmless examples weigh little, so that they decide only where nothing
else does. The examples lie in an inverted index cut into blocks, each with its largest weight
per word; words of many examples are multiplied as a matrix instead, for several texts at once. A
search visits the blocks that could hold the nearest vectors first and leaves out those that
can't reach the k-th neighbour found, so the result is that of a full scan. Votes weighted
by closeness, calibrated on examples left out of their own vote, give the score; the neighbours
are its evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from downfield.llm.batches import Shared, annotate, keep_texts, name, pieces, words
from downfield.llm.examples import fold, labelled_sample

EXAMPLES = 4_000  # of each label
NEIGHBOURS = 20
LEAST_EXAMPLES = 5  # that hold a separating word
LEAST_CHI_SQUARE = 20.0
FAINT = 0.15  # weight of a word that doesn't separate the labels, against one that does
BLOCK = 64
FIRST_BLOCKS = 4
COMMON = 0.05  # share of the examples that hold a common word
TOGETHER = 32  # texts searched for at once


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of many ranges end to end, and the range that each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner], owner


class CosineIndex:
    """Inverted index over unit vectors with the largest weight per term and block."""

    def __init__(self, vectors: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int):
        """One entry per vector and term it holds; ``size`` is the number of vectors."""
        most = np.zeros(size)
        np.maximum.at(most, vectors, weights)
        top = np.flatnonzero(weights == most[vectors])
        strongest = np.full(size, -1)
        strongest[vectors[top]] = terms[top]
        self.order = np.argsort(strongest, kind="stable")  # neighbours share blocks
        self.place = np.empty(size, np.int32)
        self.place[self.order] = np.arange(size)
        self.blocks = -(-size // BLOCK)
        held = np.bincount(terms)
        self.row = np.where(held > COMMON * size, np.cumsum(held > COMMON * size) - 1, -1).astype(np.int32)
        # Postings of all rarer words; each run of one term within one block is an entry of the upper level.
        at = np.flatnonzero(self.row[terms] < 0)
        at = at[np.lexsort((self.place[vectors[at]], terms[at]))]
        rarer, self.places, self.weights = terms[at], self.place[vectors[at]], weights[at]
        block = self.places // BLOCK
        first = np.flatnonzero(np.append(True, (rarer[1:] != rarer[:-1]) | (block[1:] != block[:-1]))[:len(rarer)])
        self.block, self.edges = block[first], np.append(first, len(rarer))
        self.most = np.maximum.reduceat(self.weights, first) if len(first) else np.empty(0)
        self.starts = np.searchsorted(rarer[first], np.arange(len(held) + 1))
        del rarer, block, first
        at = np.flatnonzero(self.row[terms] >= 0)
        self.frequent = self.row[terms[at]], self.place[vectors[at]], weights[at]

    @cached_property
    def common(self) -> np.ndarray:
        """Weights of the common words as a matrix (word, vector); made where the index is searched."""
        made = np.zeros((self.row.max(initial=-1) + 1, self.blocks * BLOCK))
        made[self.frequent[:2]] = self.frequent[2]
        return made

    def nearest(self, queries: Sequence[tuple[np.ndarray, np.ndarray]], k: int, but: Sequence[int] | None = None) -> Iterator[list[tuple[float, int]]]:
        """For each query, given as terms and weights, its k highest positive cosines as (cosine, vector).

        Ties come in index order. ``but`` names a vector to leave out for each query.
        """
        for at in range(0, len(queries), TOGETHER):
            part = queries[at:at + TOGETHER]
            dense = np.zeros((len(part), len(self.common)))
            for i, (terms, weights) in enumerate(part):
                row = self.row[terms]
                dense[i, row[row >= 0]] = weights[row >= 0]
            base = dense @ self.common
            most = base.reshape(len(part), self.blocks, BLOCK).max(axis=2)
            for i, query in enumerate(part):
                yield self._nearest(*query, base[i], most[i], k, but[at + i] if but is not None else -1)

    def _nearest(self, terms, weights, base: np.ndarray, most: np.ndarray, k: int, but: int) -> list[tuple[float, int]]:
        """Neighbours of one query, whose products over the common words are in ``base`` and their block maxima in ``most``."""
        entries, owner = _ranges(self.starts[terms], self.starts[terms + 1])
        block, weight = self.block[entries], weights[owner]
        bound = most + np.bincount(block, weight * self.most[entries], self.blocks) + 1e-9
        found = np.empty(0), np.empty(0, np.int64)
        wanted = np.zeros(self.blocks, bool)
        wanted[np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]] = True
        done = ~wanted
        for _ in range(2):
            at = np.flatnonzero(wanted[block])
            spots, run = _ranges(self.edges[entries[at]], self.edges[entries[at] + 1])
            scores = base + np.bincount(self.places[spots], weight[at][run] * self.weights[spots], len(base))
            scores = (scores.reshape(-1, BLOCK) * wanted[:, None]).ravel().round(11)
            if but >= 0:
                scores[self.place[but]] = 0
            places = np.flatnonzero(scores)
            if len(places) > k:
                places = places[scores[places] >= np.partition(scores[places], -k)[-k]]
            scores, places = np.append(found[0], scores[places]), np.append(found[1], places)
            best = np.lexsort((places, -scores))[:k]
            found = scores[best], places[best]
            # The other blocks that may hold a nearer vector, or an equal one that comes first, are scored together.
            wanted = done & (bound >= (found[0][-1] if len(best) == k else 0))
            if not wanted.any():
                break
        return list(zip(found[0].tolist(), self.order[found[1]].tolist()))


class ToxicityModel:
    """Examples, word weights and calibration; picklable."""

    def __init__(self, terms: pa.Array, weights: np.ndarray, unknown: float, ids: list, labels: list[int], worth: dict[int, float],
                 held: tuple[np.ndarray, np.ndarray, np.ndarray], k: int = NEIGHBOURS):
        """``weights`` of ``terms``, and that of words no example holds; ``worth``: labelled rows that an example of each
        label stands for; ``held``: where each example's words begin, and term and count of every word in the examples."""
        self.terms, self.weights, self.unknown, self.ids, self.labels, self.k = terms, weights, unknown, ids, labels, k
        self.worth = [worth[y] for y in labels]
        total = sum(self.worth)
        self.rate = (sum(w * y for w, y in zip(self.worth, labels)) + 0.5) / (total + 1)
        self.slope, self.shift = 1.0, 0.0
        edges, term, count = held
        example = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(edges))
        raw = np.sqrt(count)
        raw *= weights[term]
        raw /= np.sqrt(np.bincount(example, raw * raw, len(ids)))[example]
        self.index = CosineIndex(example, term, raw, len(ids))
        self.own = edges, term, raw

    def own_votes(self, examples: Sequence[int]) -> list[float]:
        """Votes of all other examples on the given ones; only before the calibration."""
        edges, term, raw = self.own
        own = [(term[edges[i]:edges[i + 1]], raw[edges[i]:edges[i + 1]]) for i in examples]
        return [self._vote(near) for near in self.index.nearest(own, self.k, examples)]

    def calibrate(self, votes: np.ndarray) -> None:
        """Logistic fit of labels on the log odds of their own votes, by Newton steps with a weak pull to the votes themselves."""
        del self.own
        if not len(votes):
            return
        x, y, w = np.log(votes / (1 - votes)), np.array(self.labels, float), np.array(self.worth)
        a = np.stack([x, np.ones_like(x)], axis=1)
        theta, start = np.array([1.0, 0.0]), np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(a @ theta, -30, 30)))
            gradient = a.T @ (w * (p - y)) + (theta - start)
            theta = theta - np.linalg.solve((a * (w * p * (1 - p))[:, None]).T @ a + np.eye(2), gradient)
        if np.isfinite(theta).all() and theta[0] > 0:
            self.slope, self.shift = map(float, theta)

    @cached_property
    def places(self) -> dict[bytes, int]:
        """Number of each term; made where texts are scored."""
        return dict(zip(self.terms.to_pylist(), range(len(self.terms))))

    def _vector(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a text and their weights in its unit vector."""
        counts = Counter(words(text))
        known = np.array([(self.places[t], n) for t, n in counts.items() if t in self.places], np.int64).reshape(-1, 2)
        terms, numbers = known.T
        raw = np.sqrt(numbers) * self.weights[terms]
        others = counts.total() - numbers.sum()
        return terms, raw / np.sqrt(raw @ raw + others * self.unknown ** 2 + 1e-300)

    def _vote(self, near: list[tuple[float, int]]) -> float:
        """Share of toxic rows among those the neighbours stand for; one row at the rate of all is added."""
        top = near[0][0] if near else 1.0
        total = sum((c / top) ** 2 * self.worth[i] for c, i in near)
        toxic = sum((c / top) ** 2 * self.worth[i] * self.labels[i] for c, i in near)
        return (toxic + 0.05 * self.rate) / (total + 0.05)

    def score(self, texts: list[bytes | None]) -> tuple[list[float], list[list[dict]]]:
        """Probability that each text is toxic, and its neighbours."""
        found = list(self.index.nearest([self._vector(t) for t in texts], self.k))
        votes = np.array([self._vote(near) for near in found])
        scores = 1 / (1 + np.exp(-(self.slope * np.log(votes / (1 - votes)) + self.shift)))
        return scores.tolist(), [[{"id": self.ids[i], "cosine": c, "toxic": self.labels[i]} for c, i in near] for near in found]


def _held_words(batches):
    """Words and their counts of each text; passes on id and label."""
    for batch in pieces(batches):
        found = [Counter(words(t)) for t in batch.column(2).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([list(c) for c in found], pa.list_(pa.binary())),
                                          pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], names=["id", "label", "terms", "counts"])


def _document_counts(texts: DataFrame, terms: pa.Array) -> DataFrame:
    """Number of texts that hold each of ``terms``, summed up within each batch first."""
    shared = Shared(texts.sparkSession, terms)

    def run(batches):
        counted = frozenset(shared.value.to_pylist())
        for batch in batches:
            held: Counter = Counter()
            for part in pieces([batch]):
                for text in part.column(0).cast(pa.binary()).to_pylist():
                    held.update(counted.intersection(words(text)))
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["term", "n"])

    return texts.mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _read_examples(sample: DataFrame) -> tuple[list, np.ndarray, pa.Array, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids and labels of the examples by id, their different words, and where each one's words begin, with word and count of all."""
    id_type = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(_held_words, f"id {id_type}, label int, terms array<binary>, counts array<int>").toArrow()
    order = pc.sort_indices(rows["id"])
    ids, labels = rows["id"].take(order).to_pylist(), rows["label"].take(order).to_numpy().astype(np.int64)
    # Words become numbers before the rows are put in order, so that their text is copied only once.
    sizes = pc.list_value_length(rows["terms"]).to_numpy()
    found = pc.list_flatten(rows["terms"]).combine_chunks().dictionary_encode()  # else each part of the table has a dictionary of its own
    terms, term = found.dictionary, found.indices.to_numpy()
    count = pc.list_flatten(rows["counts"]).to_numpy()
    del rows, found
    ends, order = np.cumsum(sizes), order.to_numpy()
    at, _ = _ranges((ends - sizes)[order], ends[order])
    term, count = term[at], count[at]
    del at
    first = np.argsort(np.unique(term, return_index=True)[1])  # words are numbered as they first occur
    number = np.empty(len(terms), np.int32)
    number[first] = np.arange(len(terms))
    return ids, labels, terms.take(pa.array(first)), (np.append(0, np.cumsum(sizes[order])), number[term], count)


def _rarity(docs: DataFrame, terms: pa.Array, text_col: str) -> tuple[np.ndarray, float]:
    """Inverse document frequency of ``terms`` over all documents, and that of a word no document holds."""
    everything = docs.count() if len(terms) else 0
    number = np.zeros(len(terms))
    if len(terms):
        seen = _document_counts(docs.select(name(text_col).cast("string")), terms).toArrow()
        places = pc.index_in(seen["term"], value_set=terms).to_numpy()
        number[places] = seen["n"].to_numpy()
    return np.log((1 + everything) / (1 + number)) + 1, float(np.log(1 + everything) + 1)


def _own_votes(spark: SparkSession, model: ToxicityModel) -> np.ndarray:
    """Vote on each example by the others, searched for by all cores."""
    shared = Shared(spark, model)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.own_votes(batch.column(0).to_pylist()), pa.float64())], names=["example", "vote"])

    votes = spark.range(len(model.ids)).mapInArrow(run, "example long, vote double").toArrow().sort_by("example")["vote"].to_numpy()
    shared.packed.destroy()
    return votes


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column | None = None, examples: int = EXAMPLES, neighbours: int = NEIGHBOURS,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Model from up to ``examples`` labelled documents of each kind and the word counts of all documents.

    A word separates the labels if its chi-square over the examples is high; all others weigh
    ``FAINT`` as much. Without labels every document scores 0.5.
    """
    sample, worth = labelled_sample(docs, labels, label_col, F.lit(True) if train is None else train, examples, id_col, text_col)
    ids, toxic, terms, held = _read_examples(sample)
    pa.default_memory_pool().release_unused()  # Arrow would keep the memory of the tables read
    edges, term, _ = held
    size, n1 = len(ids), int(toxic.sum())
    n0 = size - n1
    bad = np.bincount(term, np.repeat(toxic, np.diff(edges)), len(terms))
    good = np.bincount(term, minlength=len(terms)) - bad
    chi = size * (bad * n0 - good * n1) ** 2 / ((bad + good) * max(1, n1 * n0) * (size - bad - good + 1e-9))
    separating = (bad + good >= LEAST_EXAMPLES) & (chi >= LEAST_CHI_SQUARE)

    rarity, unknown = _rarity(docs, terms, text_col)
    model = ToxicityModel(terms, rarity * np.where(separating, 1.0, FAINT), FAINT * unknown, ids, toxic.tolist(), worth, held, neighbours)
    model.calibrate(_own_votes(docs.sparkSession, model))
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document with its toxicity ``score`` (0 to 1) and ``evidence``, the nearest examples.

    Null and empty texts, and those without any word of the examples, get the rate of toxic labels
    and no evidence. Input columns named like a result column give way to it.
    """
    shared = Shared(docs.sparkSession, model)
    near = StructType([StructField("id", LongType()), StructField("cosine", DoubleType()), StructField("toxic", IntegerType())])
    fields = [StructField("score", DoubleType()), StructField("evidence", ArrayType(near))]
    return annotate(docs, text_col, fields, lambda: lambda texts: shared.value.score(texts), keep)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    shared = Shared(docs.sparkSession, model)
    return keep_texts(docs, text_col, lambda: lambda texts: [s < threshold for s in shared.value.score(texts)[0]])


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never sees the labels of fold 1 of 3."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), fold("doc_id", 3) != 1)
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
