"""Phrase and proximity search against a word-by-word version."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from cinerank.llm import decontamination
from cinerank.llm.text import folded_words


def brute_force(docs, items, window=13):
    found = {}
    for doc_id, text in docs:
        words, hit, ids = folded_words(text), set(), set()
        for item_id, item in items:
            item = folded_words(item)
            for i in range(max(1, len(item) - window + 1) if item else 0):
                run = item[i : i + window]
                for k in range(len(words) - len(run) + 1):
                    if words[k : k + len(run)] == run:
                        hit |= set(range(k, k + len(run)))
                        ids.add(item_id)
        found[doc_id] = (len(words), len(hit), sorted(ids))
    return found


def test_contamination_equals_brute_force(spark, documents, monkeypatch):
    random.seed(3)
    text = lambda n: " ".join(random.choice("abcde") for _ in range(n))  # noisy texts with many partial matches
    items = [(k, text(n)) for k, n in enumerate((14, 20, 5, 3, 13))] + [(9, ""), (10, None), (11, "??")]
    docs = [(i, text(60) + " " + random.choice(items[:5])[1].upper() + "! " + text(30)) for i in range(30)] + [(90, None), (91, "")]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)  # several blocks of items
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(documents(docs), table).collect()}
    assert got == brute_force(docs, items)


def test_proximity_allows_displaced_words(spark, documents):
    index = decontamination.build_index(documents([(1, "a red and quick fox runs"), (2, "red fox"), (3, "red one two three four fox")]))
    items = spark.createDataFrame([(5, "red quick fox")], "item_id long, text string")
    ids = {r.row: r.doc_id for r in decontamination.indexed_documents(index).collect()}
    assert decontamination.search(index, items).count() == 0
    assert {ids[r.row] for r in decontamination.search(index, items, slop=1).collect()} == {1}


def test_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "one"), (1, "one"), (None, "word3 word4")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(odd_documents, items).collect()}
    assert len(got) == 8 and got[1].n_words == 0 and not got[2].contaminated
    assert got[4].contaminated and got[4].item_ids == [1] and got[7].n_hit > 0 and got[7].item_ids == []
    assert decontamination.contamination(no_documents, items).count() == 0


def test_segments_of_empty_texts_stay_numbered(monkeypatch):
    monkeypatch.setattr(decontamination.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    n = (1 << 20) + 5
    texts = pa.RecordBatch.from_arrays([pa.array(range(n), pa.int64()), pa.nulls(n, pa.string())], names=["doc_id", "text"])
    sizes = [len(segment.column(1)[0]) for segment in decontamination._build([texts])]
    assert sum(sizes) == n and max(sizes) <= 1 << 20


def test_index_is_stored_in_small_groups(documents):
    docs = documents([(i, "word " * decontamination.SEGMENT_WORDS) for i in range(6)]).coalesce(1)
    files = [pq.ParquetFile(f.removeprefix("file:")) for f in decontamination.build_index(docs).inputFiles()]
    groups = [f.metadata.row_group(i).num_rows for f in files for i in range(f.metadata.num_row_groups)]
    assert sum(groups) == 6 and max(groups) <= decontamination.SEGMENTS_PER_GROUP
