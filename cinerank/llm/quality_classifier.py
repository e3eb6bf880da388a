"""A factorisation machine that scores texts for quality.

A text becomes hashed words, statistics of its structure and metadata.  The
machine adds to a linear model an interaction of every pair of features through
low-rank factors.  The sum over all pairs is half the difference between the
square of the factor sum and the sum of squares, so a score takes time linear in
the features present.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.samples import labelled_sample
from cinerank.llm.text import plain_words

WORD_BUCKETS = 1 << 15
STATISTICS = 12
RANK = 8
EPOCHS = 8
BATCH = 256
RATE = 0.1
SEED = 7
# The model is fitted on at most so many labelled documents of each class.
SAMPLE_PER_CLASS = 8_000
ACCEPT_FROM = 0.3

_UPPER = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]@^~=_\\/+"


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text and its declared length."""
    data, counts = (text or "").encode(), Counter(plain_words(text))
    n, size = max(1, sum(counts.values())), max(1, len(data))

    def part(chars: bytes) -> float:
        return (len(data) - len(data.translate(None, chars))) / size

    statistics = [
        1.0, part(_UPPER), part(_DIGITS), min(1.0, 5 * part(_SYMBOLS)), min(1.0, 5 * part(b"!")), min(1.0, 5 * part(b".,;:?")),
        len(counts) / n, max(counts.values(), default=0) / n, min(1.0, size / n / 20), math.log1p(n) / 12,
        math.log1p(max(0, n_chars or 0)) / 14, float(n_chars is None),
    ]
    weights = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    weights /= max(1e-6, float(np.sqrt((weights**2).sum())))
    buckets = np.fromiter((crc32(w) % WORD_BUCKETS for w in counts), np.int32, len(counts))
    return (
        np.concatenate([np.arange(WORD_BUCKETS, WORD_BUCKETS + STATISTICS, dtype=np.int32), buckets]),
        np.concatenate([np.array(statistics, np.float32), weights]),
    )


@dataclass
class FactorisationMachine:
    """Linear weights and factors of every feature."""

    linear: np.ndarray
    factors: np.ndarray

    def margins(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds and factor sums of the texts whose features begin at ``starts``."""
        terms = self.factors[index] * value[:, None]
        sums = np.add.reduceat(terms, starts)
        squares = np.add.reduceat((terms**2).sum(axis=1), starts)
        return np.add.reduceat(self.linear[index] * value, starts) + ((sums**2).sum(axis=1) - squares) / 2, sums

    def scores(self, texts: Iterable[tuple[str | None, int | None]]) -> np.ndarray:
        """Probability of good quality for each (text, declared length)."""
        out, texts = [np.zeros(0)], iter(texts)
        while found := [features(*t) for t in islice(texts, BATCH)]:
            index, value, starts = _joined(found)
            out.append(1 / (1 + np.exp(-np.clip(self.margins(index, value, starts)[0], -30, 30))))
        return np.concatenate(out).astype(np.float64)


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(r[0]) for r in rows])
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), np.cumsum(sizes) - sizes


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
    """Minimise the logistic loss with AdaGrad over small batches; both classes weigh the same."""
    random = np.random.default_rng(SEED)
    size = WORD_BUCKETS + STATISTICS
    model = FactorisationMachine(np.zeros(size, np.float32), random.normal(0, 0.05, (size, RANK)).astype(np.float32))
    if len(np.unique(labels)) < 2:  # nothing to tell apart: the smoothed share of good texts
        model.factors[:] = 0
        model.linear[WORD_BUCKETS] = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        return model
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    seen = np.full((size, 1 + RANK), 1e-6, np.float32)
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for i in range(0, len(order), BATCH):
            own = order[i : i + BATCH]
            index, value, starts = _joined([rows[k] for k in own])
            margin, sums = model.margins(index, value, starts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[own]) * weight[own] / len(own)
            of = np.repeat(np.arange(len(own)), np.diff(np.r_[starts, len(index)]))
            slope = (error[of] * value)[:, None]
            steps = np.hstack([slope, slope * (sums[of] - model.factors[index] * value[:, None])])
            by = np.argsort(index, kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(index[by]) != 0])
            at, step = index[by][first], np.add.reduceat(steps[by], first)
            seen[at] += step**2
            step *= RATE / np.sqrt(seen[at])
            model.linear[at] -= step[:, 0]
            model.factors[at] -= step[:, 1:]
    return model


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorisationMachine:
    """Fit the machine on a bounded sample of ``docs`` with ``labels`` (``doc_id``, ``label`` 0 or 1).

    Tasks turn the sample into features; only those reach the driver.  Rows
    without a label are left out.  Without both classes the model gives
    every text the share of good ones.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py(), n.as_py()) for t, n in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.list_(pa.int32())),
                 pa.array([f[1] for f in found], pa.list_(pa.float32()))], names=["doc_id", "label", "index", "value"])

    sample = labelled_sample(docs.select("doc_id", "text", "n_chars"), labels, {0: per_class, 1: per_class})
    found = sample.select("doc_id", F.col("label").cast("int"), "text", "n_chars").mapInArrow(
        run, "doc_id long, label int, index array<int>, value array<float>"
    ).toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    rows = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(found["index"], found["value"])]
    return fit(rows, found["label"].to_numpy().astype(np.float64))


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Reads ``text`` and ``n_chars``; either may be null, and an empty text is
    scored on what is left.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch, shared.value))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text", "n_chars").mapInArrow(run, "doc_id long, score double")


def accepted(docs: DataFrame, model: FactorisationMachine, threshold: float = ACCEPT_FROM) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``threshold``, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch, shared.value) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def _scores(batch: pa.RecordBatch, model: FactorisationMachine) -> np.ndarray:
    return model.scores((t.as_py(), n.as_py()) for t, n in zip(batch.column("text"), batch.column("n_chars")))
