"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) pairs; two extra columns bear names that operators use themselves."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, None, "web", None if t is None else len(t), "x", None) for i, t in rows], DOCS
        )

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Nulls, empty and blank texts, one word, repeated texts and one very long text."""
    words = " ".join(f"word{i % 977}" for i in range(60_000))
    same = "One line here. Another line there. A third line follows. And the last one ends."
    return documents([(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, same), (6, same), (7, words), (8, "Zażółć  gęślą\n\njaźń 😀")])


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])
