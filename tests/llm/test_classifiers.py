"""Held-out accuracy of the classifiers and their answers to odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import quality_classifier, queries, toxicity


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, label int")


@pytest.mark.parametrize("job, label", [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, data_root, job, label):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held = job(spark, folder).where("held_out").join(labels, "doc_id")
    right = held.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).collect()
    assert len(right) == 2 and all(share > 0.9 for _, share in right)


def test_quality_without_labels(odd_documents, no_documents, no_labels):
    model = quality_classifier.train(odd_documents, no_labels)
    assert {r.score for r in quality_classifier.score(odd_documents, model).collect()} == {0.5}
    assert quality_classifier.accepted(odd_documents, model).columns == odd_documents.columns
    assert quality_classifier.accepted(odd_documents, model).count() == 8
    assert quality_classifier.score(no_documents, model).count() == 0


def test_toxicity_without_labels(odd_documents, no_documents, no_labels):
    model = toxicity.train(odd_documents, no_labels)
    assert all(r.score < 0.01 and r.spans == [] for r in toxicity.score(odd_documents, model).collect())
    assert toxicity.score(no_documents, model).count() == 0


def test_interactions_equal_the_sum_over_pairs():
    random = np.random.default_rng(1)
    model = quality_classifier.FactorisationMachine(random.normal(size=9), random.normal(size=(9, 3)))
    index, value = np.array([0, 4, 7, 2]), np.array([1.0, 0.5, 2.0, -1.0])
    pairs = sum(model.factors[i] @ model.factors[j] * x * y
                for k, (i, x) in enumerate(zip(index, value)) for j, y in zip(index[k + 1 :], value[k + 1 :]))
    assert np.isclose(model.margins(index, value, np.array([0]))[0][0], model.linear[index] @ value + pairs)


def test_marginals_equal_enumeration():
    random = np.random.default_rng(2)
    seen, move = np.exp(random.normal(size=(5, 1))), np.exp(random.normal(size=(2, 2)))
    live = np.array([[True]] * 4 + [[False]])
    total = np.zeros(4)
    weights = []
    for code in range(16):
        states = [code >> t & 1 for t in range(4)]
        weight = np.prod([seen[t, 0] ** s for t, s in enumerate(states)]) * np.prod([move[a, b] for a, b in zip(states, states[1:])])
        weights.append(weight)
        total += weight * np.array(states)
    found = toxicity.marginals(*toxicity.forward_backward(seen, live, move))[:4, 0]
    assert np.allclose(found, total / sum(weights))


def test_probabilities_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    random = np.random.default_rng(3)
    words = [b"calm", b"mild", b"nasty", b"vile"]
    weights = dict(zip((b"=" + w for w in words), (0.0, 0.3, 3.5, 4.5)))
    model = toxicity.ToxicChain(weights, -2.0, np.array([[0.6, -0.8], [-0.7, 1.1]]), np.zeros(4))
    texts = [[words[i] for i in random.integers(0, 4, size)] for size in (0, 1, 63, 64, 65, 129, 700)]
    cut = toxicity.tag_words(texts, model, toxicity._Remembered(model))
    monkeypatch.setattr(toxicity, "SEQUENCE", 1000)
    whole = toxicity.tag_words(texts, model, toxicity._Remembered(model))
    assert [len(p) for p in cut] == list(map(len, texts))
    assert all(np.allclose(a, b) for a, b in zip(cut, whole))
