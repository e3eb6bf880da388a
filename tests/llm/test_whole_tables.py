"""Corpus jobs over whole tables, against plain Python on every row, and the pipeline's stages on odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from cinerank.llm import queries, tokens


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    """Token ids of every text, straight from the library."""
    coder = Tokenizer.from_file(tokens.tokenizer_path())
    return {i: coder.encode(text, add_special_tokens=False).ids for i, text in texts.items()}


def checksum(values):
    return crc32(np.array(values, "<u4").tobytes())


def test_quality_counts(spark, folder, texts):
    rows = queries.rule_checked_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_fingerprints(spark, folder, texts):
    for r in queries.near_duplicate_groups(spark, folder).collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{bits:016x}"


def test_shards(spark, folder, texts):
    rows = queries.shuffled_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, crc32(t.encode())) for i, t in texts.items()}
    assert len(rows) == len(texts)


def test_token_files(spark, folder, ids):
    rows = {r.doc_id: r for r in queries.stored_token_ids(spark, folder).collect()}
    start = 0
    for i in sorted(ids):
        own = [*ids[i], 0]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(own), checksum(own))
        start += len(own)
    assert len(rows) == len(ids)


def test_packed_pieces(spark, folder, ids):
    pieces = defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        own = [*ids[r.doc_id], 1]
        assert r.doc_tokens == len(own) and r.ids_crc32 == checksum(own[r.start : r.start + r.length])
        pieces[r.doc_id].append((r.start, r.length))
    for i, own in ids.items():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces[i])])]
        assert [start for start, _ in sorted(pieces[i])] == ends[:-1] and ends[-1] == len(own) + 1


def test_stages_take_odd_documents(spark, folder, odd_documents, no_documents):
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, odd_documents, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == odd_documents.columns, name
        assert 0 < kept.select("doc_id").distinct().count() <= 8, name
        assert stage(spark, no_documents, folder).count() == 0, name
