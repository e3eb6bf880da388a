"""Rearranged texts against a version that walks through the lines."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinerank.llm import fill_in_middle as fim


def plainly(doc_id, text, rate=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**9), st.text(st.sampled_from("a\n\r żż中😀<M>"), max_size=60), st.integers(0, 30))
def test_cuts_equal_walking_through_the_lines(doc_id, text, times):
    text *= times  # long texts have several chunks
    n, form, prefix, middle, output = fim.rearrange(doc_id, text, fim.Summaries(), 7, 100, 50, fim.MARKS)
    assert (n, form, prefix, middle, output.decode()) == plainly(doc_id, text)


def test_shared_passages_share_chunks():
    random = Random(4)
    shared = "".join(random.choices("abc def\n", k=20_000))
    known = fim.Summaries()
    fim.Lines(("first " * 50 + shared).encode(), known)
    before = len(known)
    data = ("another beginning " * 9 + shared).encode()
    fim.Lines(data, known)
    assert before > 20 and len(known) - before <= 3
    assert fim.chunk_ends(data)[-1] == len(data)


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    data = "".join(Random(5).choices("abcdefgh \n", k=50_000)).encode()
    ends = fim.chunk_ends(data)
    monkeypatch.setattr(fim, "HASH_BYTES", 777)
    assert fim.chunk_ends(data) == ends


def test_texts_are_restored(documents, odd_documents, no_documents):
    more = documents([(20 + i, "".join(f"line {k} ż\n" for k in range(i)) + "end" * (i % 2)) for i in range(40)] + [(99, "a <P> b\n")] * 2)
    docs = odd_documents.unionByName(more)
    rows = fim.fill_in_middle(docs).withColumn("again", fim.restored(F.col("form"), F.col("output"))).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == 50 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert r.again == (texts[r.doc_id] or "") and tuple(r)[1:6] == plainly(r.doc_id, texts[r.doc_id])
    assert fim.fill_in_middle(docs, rate=0).where("form <> 'plain'").count() == 0
    assert fim.fill_in_middle(no_documents).count() == 0
