"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its own form and that of its neighbours vote for a state, and
transition weights tie neighbouring lines together. Labels exist for whole documents only:
lines of good documents are good, those of bad ones are first judged by form alone, and the
chain is then fitted to these line labels. The share of text in good lines, by
forward-backward marginals weighted by length, gives the document's calibrated score.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from downfield.llm.batches import Shared, annotate
from downfield.llm.examples import fold, labelled_sample

EXAMPLES = 2_000  # of each label
STEPS = 150
BINS = 6
BATCH = 4_000_000  # bytes of text whose lines are scored together

_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SYMBOLS = b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"


def line_forms(text: bytes) -> list[tuple]:
    """Measures of every line: length, shares of capitals, digits and symbols, variety and length of words, end, repeats."""
    seen, forms = set(), []
    for line in text.split(b"\n"):
        found, size = line.lower().split(), len(line)
        count = len(found)
        pairs = len(set(zip(found, found[1:])))
        forms.append((
            size,
            (size - len(line.translate(None, _UPPER))) / (size or 1),
            (size - len(line.translate(None, _DIGITS))) / (size or 1),
            (size - len(line.translate(None, _SYMBOLS))) / (size or 1),
            len(set(found)) / count if count else 1.0,
            pairs / (count - 1) if count > 1 else 1.0,
            size / (count or 1),
            float(line.rstrip().endswith((b".", b"?"))),
            float(size > 0 and line in seen),
        ))
        seen.add(line)
    return forms


def chain_marginals(votes: np.ndarray, lengths: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line of many documents end to end, and expected counts of state pairs per document.

    ``votes`` holds each line's weight for good, ``ties`` the 2 x 2 transition weights.
    """
    order = np.argsort(-lengths, kind="stable")
    sizes, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
    own = np.exp(np.stack([np.minimum(0, -votes), np.minimum(0, votes)], axis=1))
    step = np.exp(ties - ties.max())
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, longest + 1), side="right")
    forward = np.empty((len(votes), 2))
    a = None
    for t in range(longest):
        at = starts[:active[t]] + t
        a = own[at] if a is None else (a[:active[t]] @ step) * own[at]
        a = a / a.sum(axis=1, keepdims=True)
        forward[at] = a
    good, pairs = np.empty(len(votes)), np.zeros((len(lengths), 2, 2))
    back = np.ones((0, 2))
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        back = np.concatenate([back, np.ones((n - len(back), 2))])
        both = forward[at] * back
        good[at] = both[:, 1] / both.sum(axis=1)
        if t:
            after = own[at] * back
            joint = forward[at - 1][:, :, None] * step * after[:, None, :]
            pairs[order[:n]] += joint / joint.sum(axis=(1, 2), keepdims=True)
            back = after @ step.T
            back = back / back.sum(axis=1, keepdims=True)
    return good, pairs


class QualityModel:
    """Line weights, transition weights and calibration; picklable."""

    def __init__(self, texts: list[bytes], labels: list[int], worth: dict[int, float], steps: int = STEPS):
        """``worth``: labelled rows that an example of each label stands for."""
        self.edges, self.weights, self.ties = None, None, np.zeros((2, 2))
        y, w = np.array(labels, float), np.array([worth[k] for k in labels], float)
        self.slope, self.shift = 0.0, float(np.log(((y * w).sum() + 1) / (((1 - y) * w).sum() + 1)))
        if len(set(labels)) < 2:
            return
        forms, lengths = self._forms(texts)
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in forms.T]
        places = self._places(forms, lengths)
        line_label = np.repeat(y, lengths)
        share = np.repeat(np.where(y == 1, (y == 0).sum(), (y == 1).sum()) / lengths / len(y), lengths)
        self.weights = np.zeros(places.max() + 1)
        self._fit(places, line_label, lengths, share, steps, tied=False)
        alone = self._votes(places)
        starts = np.cumsum(lengths) - lengths
        worst = alone == np.repeat(np.minimum.reduceat(alone, starts), lengths)
        line_label = np.where((line_label == 0) & (alone > 0) & ~worst, 1.0, line_label)
        self._fit(places, line_label, lengths, share, steps, tied=True)
        self._calibrate(self._share(forms, places, lengths), y, w)

    @staticmethod
    def _forms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        forms = [line_forms(t or b"") for t in texts]
        return np.array([f for doc in forms for f in doc], float).reshape(-1, 9), np.array([len(f) for f in forms])

    def _places(self, forms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Places in the weight vector of every line: the bins of its measures and of its neighbours' measures."""
        bins = np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, forms.T)], axis=1)
        missing = np.full((1, bins.shape[1]), BINS)
        before, after = np.concatenate([missing, bins[:-1]]), np.concatenate([bins[1:], missing])
        ends = np.cumsum(lengths)
        before[ends - lengths], after[ends - 1] = BINS, BINS
        every = np.concatenate([bins, before, after], axis=1)
        return every + np.arange(every.shape[1]) * (BINS + 1)

    def _votes(self, places: np.ndarray) -> np.ndarray:
        return self.weights[np.minimum(places, len(self.weights) - 1)].sum(axis=1)

    def _fit(self, places, labels, lengths, share, steps: int, tied: bool) -> None:
        """Gradient steps (Adam) on the conditional likelihood, each document weighing the same within its label."""
        inner = np.ones(len(labels), bool)
        inner[np.cumsum(lengths) - lengths] = False
        seen = np.zeros((2, 2))
        at = np.flatnonzero(inner)
        np.add.at(seen, (labels[at - 1].astype(int), labels[at].astype(int)), share[at])
        document = share[np.cumsum(lengths) - 1]
        size = len(self.weights)
        theta = np.concatenate([self.weights, self.ties.ravel()])
        m, v = np.zeros_like(theta), np.zeros_like(theta)
        for k in range(1, steps + 1):
            self.weights, self.ties = theta[:size], theta[size:].reshape(2, 2)
            good, pairs = chain_marginals(self._votes(places), lengths, self.ties)
            pull = np.repeat(((labels - good) * share)[:, None], places.shape[1], axis=1)
            gradient = np.bincount(places.ravel(), pull.ravel(), minlength=size)
            tie = (seen - (pairs * document[:, None, None]).sum(axis=0)).ravel() if tied else np.zeros(4)
            g = np.concatenate([gradient, tie]) / len(lengths) - 1e-4 * theta
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            theta = theta + 0.1 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
        self.weights, self.ties = theta[:size], theta[size:].reshape(2, 2)

    def _share(self, forms, places, lengths) -> np.ndarray:
        """Share of each document's characters that lie in good lines."""
        good, _ = chain_marginals(self._votes(places), lengths, self.ties)
        starts, weight = np.cumsum(lengths) - lengths, forms[:, 0] + 1
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def _calibrate(self, share: np.ndarray, y: np.ndarray, w: np.ndarray) -> None:
        """Logistic fit of the labels on the share of good text, each example weighing as many rows as it stands for."""
        a = np.stack([share, np.ones_like(share)], axis=1)
        theta = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(a @ theta, -30, 30)))
            step = np.linalg.solve((a * (w * p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), a.T @ (w * (y - p)) - 1e-2 * theta)
            theta = theta + np.clip(step, -4, 4)
        self.slope, self.shift = map(float, theta)

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each text is good, and its number of lines."""
        scores, counts, at = [np.empty(0)], [np.empty(0, int)], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size < BATCH):
                size += len(texts[end] or b"")
                end += 1
            forms, lengths = self._forms(texts[at:end])
            share = self._share(forms, self._places(forms, lengths), lengths) if self.edges else np.zeros(len(lengths))
            scores.append(1 / (1 + np.exp(-(self.slope * share + self.shift))))
            counts.append(lengths)
            at = end
        return np.concatenate(scores), np.concatenate(counts)


def fit_quality(docs: DataFrame, labels: DataFrame, train: Column | None = None, examples: int = EXAMPLES, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Model from up to ``examples`` labelled documents of each kind, fitted on the driver.

    With no labels, or labels of one kind, every document gets the smoothed share of good labels.
    """
    sample, worth = labelled_sample(docs, labels, label_col, F.lit(True) if train is None else train, examples, id_col, text_col)
    rows = sample.orderBy("id").collect()
    return QualityModel([r.text.encode("utf-8", "replace") for r in rows], [r.label for r in rows], worth)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document with its quality ``score`` (0 to 1) and ``n_lines``.

    Null and empty texts count as one empty line. Input columns named like a result column give way to it.
    """
    shared = Shared(docs.sparkSession, model)
    return annotate(docs, text_col, [StructField("score", DoubleType()), StructField("n_lines", LongType())],
                    lambda: lambda texts: shared.value.score(texts), keep)


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never sees the labels of fold 0 of 5."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), fold("doc_id", 5) != 0)
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_lines")
