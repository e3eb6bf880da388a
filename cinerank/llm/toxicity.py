"""Tagging toxic spans with a linear-chain conditional random field.

Every word of a text is in state 0 (clean) or 1 (toxic).  Words and their
beginnings that speak for toxicity add to the weight of state 1, and transition
weights tie neighbours together.  The forward-backward pass gives each word's
probability.  A text's score weighs those probabilities together, and runs of toxic
words become character spans.

Labels come per document, so word labels are derived first: a word or a word's
beginning counts as toxic if it stands in enough different surroundings, nearly all of them in toxic
texts.  Counting surroundings keeps copies of one toxic text
from making its ordinary words look toxic.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.samples import labelled_sample
from cinerank.llm.text import folded_words

# Lengths, in bytes, of the word beginnings that are features beside the word itself.
PREFIXES = (4, 5, 6)
# The chain is worked out for pieces of this many words at once; messages pass from piece to piece.
SEQUENCE = 64
# The model is fitted on at most so many labelled documents, and on a passage of at most so many characters of each.
SAMPLE_TOXIC, SAMPLE_CLEAN, SAMPLE_CHARS = 1_000, 3_000, 50_000
MIN_EVIDENCE, MIN_SHARE = 15.0, 0.8
STEPS, RATE, PENALTY = 120, 0.2, 1e-3
TOXIC_FROM = 0.3
# Less probable words say nothing about a text.
SUSPECT_FROM = 0.05
# Words whose weights a task remembers.
REMEMBERED = 300_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def word_features(word: bytes) -> Iterator[bytes]:
    """The word itself and its beginnings, marked so that they never mix."""
    yield b"=" + word
    for n in PREFIXES:
        if len(word) >= n:
            yield word[:n]


@dataclass
class ToxicChain:
    """Weights of a two-state chain; state 0 weighs nothing."""

    weights: dict[bytes, float]
    bias: float
    transitions: np.ndarray
    # Log-odds of a toxic text: weights of 1 and of ``summary``'s values.
    document: np.ndarray

    def weight(self, word: bytes) -> float:
        """How much a word speaks for state 1."""
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))


class _Remembered(dict):
    """Word weights, worked out at first sight."""

    def __init__(self, model: ToxicChain):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        weight = self.model.weight(word)
        if len(self) < REMEMBERED:
            self[word] = weight
        return weight


def forward_backward(
    seen: np.ndarray, live: np.ndarray, move: np.ndarray, before: np.ndarray | None = None, after: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Messages from the words before and after each place, for many sequences at once.

    ``seen`` (factor of state 1) and ``live`` have a row per place and a column
    per sequence; places after a sequence's end are not live.  ``move`` holds
    the factors of the transitions.  ``before`` and ``after`` (a row per state) are the messages
    that reach a sequence's first and last word from outside.  Each message is scaled to sum to 1.
    """
    size, many = seen.shape
    after = np.full((2, many), 0.5) if after is None else after
    ahead, back = np.empty((size, 2, many)), np.tile(after, (size, 1, 1))
    state = np.ones((2, many)) if before is None else before.copy()
    for t in range(size):
        state = move.T @ state if t else state
        state[1] *= seen[t]
        ahead[t] = state = state / state.sum(axis=0)
    for t in range(size - 2, -1, -1):
        state = move @ np.stack([back[t + 1, 0], back[t + 1, 1] * seen[t + 1]])
        back[t] = np.where(live[t + 1], state / state.sum(axis=0), after)
    return ahead, back


def outside_messages(seen: np.ndarray, live: np.ndarray, move: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages that reach each piece of a text from the pieces before and after it.

    ``pieces`` says how many columns of ``seen`` each text takes.  A piece acts on
    messages as a 2 x 2 matrix, so a text's pieces are passed in one step each.
    """
    many = seen.shape[1]
    whole = np.zeros((many, 2, 2))
    whole[:, 0, 0], whole[:, 1, 1] = 1.0, seen[0]
    for t in range(1, len(seen)):
        step = whole @ move
        step[:, :, 1] *= seen[t][:, None]
        whole = np.where(live[t][:, None, None], step / step.sum(axis=(1, 2), keepdims=True), whole)
    before, after = np.ones((many, 2)), np.full((many, 2), 0.5)
    first = np.cumsum(pieces) - pieces
    for k in range(1, pieces.max(initial=0)):
        # The k-th piece from the front of every text that has one, and the k-th from its end.
        at, end = (first + k)[pieces > k], (first + pieces - 1 - k)[pieces > k]
        state = np.einsum("ni,nij->nj", before[at - 1], whole[at - 1]) @ move
        before[at] = state / state.sum(axis=1, keepdims=True)
        state = np.einsum("nij,nj->ni", whole[end + 1], after[end + 1]) @ move.T
        after[end] = state / state.sum(axis=1, keepdims=True)
    return before.T, after.T


def marginals(ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Probability of state 1 at each place."""
    both = ahead * back
    return both[:, 1] / both.sum(axis=1)


def toxic_features(texts: list[list[bytes]], labels: np.ndarray) -> set[bytes]:
    """Features found in many surroundings, nearly all of them in toxic texts."""
    def surroundings(own: Iterable[list[bytes]], wanted: dict | None) -> dict[bytes, set[int]]:
        found = defaultdict(set)
        for text in own:
            for before, word, after in zip([b"", *text], text, [*text[1:], b""]):
                for f in word_features(word):
                    if wanted is None or f in wanted:
                        found[f].add(hash((before, word, after)))
        return found

    toxic = surroundings((t for t, y in zip(texts, labels) if y), None)
    toxic = {f: len(s) for f, s in toxic.items() if len(s) > 4}
    clean = surroundings((t for t, y in zip(texts, labels) if not y), toxic)
    prior = sum(len(t) for t, y in zip(texts, labels) if y) / max(1, sum(map(len, texts)))
    chosen = set()
    for f, n in toxic.items():
        total = n + len(clean.get(f, ()))
        share = n / total
        evidence = n * np.log(share / prior) + (total - n) * np.log(max(1e-9, 1 - share) / max(1e-9, 1 - prior))
        if share >= MIN_SHARE and evidence >= MIN_EVIDENCE:
            chosen.add(f)
    return chosen


def fit(texts: list[list[bytes]], labels: np.ndarray) -> ToxicChain:
    """Maximise the chain's likelihood of the derived word labels by gradient steps (Adam).

    Pieces with a toxic feature take part, and as many without, drawn from all texts.
    """
    numbers = {f: i for i, f in enumerate(sorted(toxic_features(texts, labels)))}
    if not numbers:  # no toxic word is known: every text is clean
        return ToxicChain({}, -12.0, np.zeros((2, 2)), np.array([-12.0, 0, 0, 0]))
    marked, plain = [], []
    for text, toxic in zip(texts, labels):
        own = [[numbers[f] for f in word_features(w) if f in numbers] for w in text]
        for i in range(0, len(own), SEQUENCE):
            piece = own[i : i + SEQUENCE]
            (marked if any(piece) else plain).append((piece, toxic))
    used = marked + Random(0).sample(plain, min(len(marked), len(plain)))
    live, truth = np.zeros((SEQUENCE, len(used)), bool), np.zeros((SEQUENCE, len(used)))
    places, features = [], []
    for s, (piece, toxic) in enumerate(used):
        live[: len(piece), s] = True
        for t, own in enumerate(piece):
            truth[t, s] = bool(own) and toxic
            places += [t * len(used) + s] * len(own)
            features += own
    observed = np.array([[((truth[:-1] == i) & (truth[1:] == j) & live[1:]).sum() for j in (0, 1)] for i in (0, 1)])
    places, features = np.array(places), np.array(features)
    values = np.r_[-4.0, np.zeros(4 + len(numbers))]  # bias, transitions, features
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        move = np.exp(values[1:5].reshape(2, 2))
        weights = values[0] + np.bincount(places, values[5:][features], live.size).reshape(live.shape)
        seen = np.exp(np.clip(weights, -30, 30))
        ahead, back = forward_backward(seen, live, move)
        error = np.where(live, truth - marginals(ahead, back), 0.0)
        after = np.stack([back[1:, 0], back[1:, 1] * seen[1:]], axis=1)
        pairs = {(i, j): ahead[:-1, i] * move[i, j] * after[:, j] for i in (0, 1) for j in (0, 1)}
        total = sum(pairs.values())
        expected = np.array([[(pairs[i, j] / total)[live[1:]].sum() for j in (0, 1)] for i in (0, 1)])
        slope = np.r_[error.sum(), (observed - expected).ravel(), np.bincount(features, error.ravel()[places], len(numbers))]
        slope = slope / len(used) - PENALTY * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    model = ToxicChain(dict(zip(numbers, values[5:].tolist())), float(values[0]), values[1:5].reshape(2, 2), np.zeros(4))
    model.document = _fit_document(tag_words(texts, model, _Remembered(model)), labels)
    return model


def summary(toxic: np.ndarray) -> np.ndarray:
    """What a text's word probabilities say together: evidence in all, evidence per word, length.

    Evidence is minus the log-probability that every suspect word is clean.
    """
    suspect = toxic[toxic >= SUSPECT_FROM]
    evidence = -np.log1p(-np.minimum(suspect, 0.999)).sum()
    return np.array([np.sqrt(evidence), np.log1p(100 * evidence / (len(toxic) + 20)), np.log1p(len(toxic)) / 10])


def _fit_document(tagged: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the texts' summaries, by Newton's steps."""
    x = np.c_[np.ones(len(tagged)), [summary(p) for p in tagged]]
    values = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ values, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4)
        values += np.linalg.solve(curve, x.T @ (labels - p) - 0.1 * values)
    return values


def train(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, clean: int = SAMPLE_CLEAN) -> ToxicChain:
    """Fit the chain on a bounded sample of ``docs`` with ``labels`` (``doc_id``, ``label`` 0 or 1).

    Of a text beyond ``SAMPLE_CHARS`` characters a passage is learnt from that begins at a place its id decides.
    Rows without a label are left out.  Without labelled toxic and clean texts every text scores as clean.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, {1: toxic, 0: clean})
    room = F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1)
    passage = F.substring("text", F.pmod(F.xxhash64("doc_id"), room).cast("int") + 1, F.lit(SAMPLE_CHARS))
    sample = sample.select("doc_id", "label", passage.alias("text")).toArrow().sort_by("doc_id")
    known: dict[bytes, bytes] = {}  # one object for each distinct word
    texts = [[known.setdefault(w, w) for w in folded_words(t.as_py())] for t in sample["text"]]
    return fit(texts, sample["label"].to_numpy().astype(np.int64))


def tag_words(texts: list[list[bytes]], model: ToxicChain, weight: _Remembered) -> list[np.ndarray]:
    """Probability of every word of every text to be toxic."""
    if not texts:
        return []
    lengths = np.array([len(t) for t in texts], np.int64)
    pieces = -(-lengths // SEQUENCE)
    offset = (np.cumsum(pieces) - pieces) * SEQUENCE - (np.cumsum(lengths) - lengths)
    place = np.arange(lengths.sum()) + np.repeat(offset, lengths)
    weights, live = np.zeros(pieces.sum() * SEQUENCE), np.zeros(pieces.sum() * SEQUENCE, bool)
    weights[place] = np.fromiter((x for t in texts for x in map(weight.__getitem__, t)), np.float64, len(place))
    live[place] = True
    seen = np.ascontiguousarray(np.exp(np.clip(weights, -30, 30)).reshape(-1, SEQUENCE).T)
    live, move = live.reshape(-1, SEQUENCE).T, np.exp(model.transitions)
    found = marginals(*forward_backward(seen, live, move, *outside_messages(seen, live, move, pieces)))
    return np.split(found.T.ravel()[place], np.cumsum(lengths)[:-1])


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Character ranges of the runs of words that are more likely toxic than not."""
    found, last = [], -2
    for i, word in enumerate(_WORD.finditer(text)):
        if toxic[i] >= 0.5:
            if i == last + 1:
                found[-1]["stop"] = word.end()
            else:
                found.append({"start": word.start(), "stop": word.end()})
            last = i
    return found


def score(docs: DataFrame, model: ToxicChain) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and toxic ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty, and a text without words scores near 0.
    Spans are given for texts that score at least 0.3, as
    character offsets from ``start`` up to ``stop``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = _Remembered(shared.value)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                texts = [t.as_py() or "" for t in batch.column(1)]
                tagged = tag_words([folded_words(t) for t in texts], shared.value, weight)
                odds = np.array([np.r_[1.0, summary(p)] for p in tagged]) @ shared.value.document
                scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                spans = [_spans(t, p) if s >= TOXIC_FROM else [] for t, p, s in zip(texts, tagged, scores)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, span)], names=["doc_id", "score", "spans"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double, spans array<struct<start: int, stop: int>>")
