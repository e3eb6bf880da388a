"""Aligned tokens against a byte-by-byte version."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinerank.llm import alignment

TEXTS = [None, "", " ", "one", "a  b", "tail ", "\n\ttabs\r\n", "naïve Zażółć 中文 😀", "under▁score", "<|endoftext|> and <s> are text", "\x00\x7f",
         "one two three, one two three", "one two", "two one"]


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_pieces_join_to_the_whole_merge(a, b, step):
    a, b = (np.array(sorted(ends | {61})) for ends in (a, b))
    merged = alignment.merge(a, b, step)
    links = list(zip(merged.a[merged.linked], merged.b[merged.linked], merged.group[merged.linked]))
    begins = [np.r_[0, ends[:-1]] for ends in (a, b)]
    common = sorted(set(a) & set(b))
    expected = [(i, j, sum(c < a[i] for c in common)) for i in range(len(a)) for j in range(len(b)) if max(begins[0][i], begins[1][j]) < min(a[i], b[j])]
    assert sorted(links) == expected


def byte_by_byte(texts):
    """Expected rows, from the tokenizers' own encoding and the owners of every byte."""
    words = Tokenizer.from_file(alignment.tokenizer_path())
    words.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=alignment.piece_tokenizer_path())
    rows, linked = [], []
    for text in texts:
        data = (" " + text).encode() if text else b""
        a = words.encode(" " + text, add_special_tokens=False) if text else None
        b_ids = pieces.encode(text) if text else []
        spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [pieces.id_to_piece(i)]]
        if not text or b"".join(spelled) != data:
            rows.append((0, 0, 0, ""))
            linked.append(Counter())
            continue
        a_owner = [i for i, t in enumerate(a.tokens) for _ in t]  # a character of a byte-level token is a byte
        b_owner = [j for j, t in enumerate(spelled) for _ in t]
        assert len(a_owner) == len(b_owner) == len(data)
        pairs = sorted(set(zip(a_owner, b_owner)))
        groups, now = [], ([], [])
        for k in range(len(data)):
            last = k + 1 == len(data)
            ends = last or a_owner[k] != a_owner[k + 1], last or b_owner[k] != b_owner[k + 1]
            for own, ended, ids, owner in zip(now, ends, (a.ids, b_ids), (a_owner, b_owner)):
                own += [str(ids[owner[k]])] * ended
            if all(ends):
                groups.append("|".join(map(",".join, now)))
                now = ([], [])
        rows.append((len(a.ids), len(b_ids), len(groups), ";".join(groups)))
        linked.append(Counter((a.ids[i], b_ids[j]) for i, j in pairs))
    held = Counter(pair for own in linked for pair in own)
    best = {}
    for (a_id, _), n in held.items():
        best[a_id] = max(n, best.get(a_id, 0))
    return [
        (*row[:3], own.total(), sum(k for p, k in own.items() if held[p] == best[p[0]]), sum(k * held[p] for p, k in own.items()), row[3])
        for row, own in zip(rows, linked)
    ]


@pytest.mark.parametrize("chunk", [1, 8 << 20])
def test_alignment_equals_byte_by_byte(spark, documents, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)  # many chunks, or one for all
    monkeypatch.setattr(alignment, "BATCH_BYTES", 40)
    random = Random(6)
    texts = TEXTS + ["".join(random.choices("abcdeżé tion ing, \n", k=300)) for _ in range(20)]
    docs = documents(list(enumerate(texts)))
    rows = alignment.align(docs, alignment.tokenizer_path(), alignment.piece_tokenizer_path()).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == byte_by_byte(texts)


def test_odd_rows(odd_documents, no_documents):
    paths = alignment.tokenizer_path(), alignment.piece_tokenizer_path()
    got = {r.doc_id: r for r in alignment.align(odd_documents.unionByName(odd_documents), *paths).collect()}
    assert len(got) == 8 and got[1].n_links == 0 and got[1].groups == "" and got[7].n_groups > 60_000
    assert (got[4].n_links, got[4].count_sum) == (1, 6)  # "one" stands in three texts, each there twice
    assert alignment.align(no_documents, *paths).count() == 0
