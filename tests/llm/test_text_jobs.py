"""Line dedup, quality rules, shards, token files, packing and licences on small rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache
from random import Random
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinerank.llm import licenses, line_dedup, packing, quality_rules, sharding, tokens

PASSAGE = "The first sentence stands here. A second one follows it.\nThen comes a third. "


def test_repeated_passages_go_but_first_stays(documents):
    docs = documents([(1, "Start of one. " + PASSAGE + "End of one."), (2, "Start of two. " + PASSAGE + "End of two."),
                      (3, "Short. Text."), (4, None), (5, "")])
    out = line_dedup.remove_repeats(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in out.collect()}
    assert got[1][0] == "Start of one. " + PASSAGE + "End of one."
    assert got[2] == ("Start of two. End of two.", 25)
    assert got[3][0] == "Short. Text." and got[4] == (None, None) and got[5][0] == ""


def test_overlapping_repeats_are_merged(documents):
    lines = [f"Line number {i} of the text.\n" for i in range(8)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeats(documents([(1, "".join(lines)), (2, "New.\n" + "".join(lines[1:7]) + "Old.")])).collect()}
    assert got[2] == "New.\nOld."


def test_indented_and_widely_spaced_lines_are_split(documents):
    code = "    if a:\n        b = 1\n\n    else:\n\tb = 2\n"
    spaced = "One is here.  Two is there.   Three is gone.  "
    docs = documents([(1, "def f():\n" + code + "x\n"), (2, "def g():\n" + code + "y\n"), (3, "Old. " + spaced + "End."), (4, "New. " + spaced + "Stop.")])
    got = {r.doc_id: r.text.split() for r in line_dedup.remove_repeats(docs).collect()}
    assert got[1] == ["def", "f():", *code.split(), "x"] and got[2] == ["def", "g():", "y"]
    assert got[3] == ["Old.", *spaced.split(), "End."] and got[4] == ["New.", "Stop."]


def test_passages_inside_one_line_are_found(documents):
    stems = "a river of stone runs under the old garden market while winter letters and quiet harbour music wait".split()
    for words in (Random(1).choices(stems, k=50), [f"w{i}" for i in range(50)], [f"longword{i}" for i in range(50)]):
        passage = " ".join(words)
        short = " ".join(words[:12])
        docs = documents([(1, f"so it began {passage} and so on"), (2, f"now another one {passage} comes to its end"), (3, f"just {short} here")])
        got = {r.doc_id: r.text for r in line_dedup.remove_repeats(docs).collect()}
        assert got[1] == f"so it began {passage} and so on" and got[3] == f"just {short} here"
        assert got[2].startswith("now another one ") and got[2].endswith("comes to its end") and len(got[2].split()) <= 37


def test_rules_reject_repetition_and_noise(documents, odd_documents, no_documents):
    prose = " ".join(f"{w}{i % 13}" for i, w in enumerate("many different words make up this plain piece of prose".split() * 9))
    noise = " ".join(f"{crc32(bytes([i, j])):08x}{crc32(bytes([j, i, 7])):08x}" for i in range(20) for j in range(5))
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents([(1, prose), (2, "again " * 500), (3, noise)])).collect()}
    assert got[2].base_failed and not got[2].kept
    assert not got[1].base_failed and got[2].n_repeat_words == 500
    assert got[3].ratio < got[1].ratio
    # Prose of the noise's length, made up for the test, shows what is ordinary.
    stems, ends = "river stone garden market winter letter music harbour window doctor".split(), ["", "s", "ed", "ing", "er"]
    words = [stem + end for stem in stems for end in ends]
    usual = [(10 + d, " ".join(Random(d).choices(words, k=400))[: len(noise)]) for d in range(60)]
    kept = {r.doc_id for r in quality_rules.judge_quality(documents([(3, noise), *usual])).where("kept").collect()}
    assert 3 not in kept and len(kept) >= 55
    assert quality_rules.judge_quality(odd_documents).where("base_failed").count() >= 5
    assert quality_rules.judge_quality(no_documents).count() == 0


def test_shards_hold_every_row_once(documents, odd_documents, no_documents):
    docs = documents([(i, f"text {i}") for i in range(101)])
    rows = sharding.write_shuffled(docs, shards=4, bucket_bytes=1000).collect()  # many buckets
    by_shard = defaultdict(list)
    for r in rows:
        assert r.text == f"text {r.doc_id}"
        by_shard[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(101))
    assert sorted(map(len, by_shard.values())) == [25, 25, 25, 26]
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    again = sharding.write_shuffled(docs.repartition(3), shards=4, bucket_bytes=1000).collect()
    assert sorted(again) == sorted(rows)
    assert sharding.write_shuffled(odd_documents).count() == 8 and sharding.write_shuffled(no_documents).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abZé .,\n\t'!9%#-_<|") + [" ", "中", "\xa0"]), max_size=40))
def test_word_encoder_equals_tokenizer(text):
    path = tokens.tokenizer_path()
    expected = _tokenizer(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokens.word_encoder(path).encode(text), "<u4").tolist() == expected


def test_words_of_any_letters_need_no_splitting():
    path = tokens.tokenizer_path()
    encoder = tokens.word_encoder(path)
    for letter in filter(str.isalpha, map(chr, range(0x30000))):
        expected = _tokenizer(path).encode(f" a{letter}b", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(f"a a{letter}b"), "<u4").tolist()[1:] == expected, letter


@lru_cache
def _tokenizer(path):
    return Tokenizer.from_file(path)


def test_token_files_round_trip(spark, odd_documents, no_documents):
    path = tokens.tokenizer_path()
    at = 0
    for r in tokens.read_tokens(spark, tokens.write_tokens(odd_documents, path)).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, r.tokens[-1]) == (at, len(r.tokens), tokens.END_ID)
        at += r.n_tokens
    assert tokens.read_tokens(spark, tokens.write_tokens(no_documents, path)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8))
def test_plans_use_every_piece_and_fit(counts):
    used = Counter()
    for times, plan in packing.plan_sequences(counts, 30):
        assert sum(n * k for n, k in plan.items()) <= 30
        for n, k in plan.items():
            used[n] += times * k
    assert used == Counter(counts)


@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), max_size=5), st.integers(0, 30))
def test_fill_is_the_closest(counts, room):
    sums = {0}
    for n, c in counts.items():
        sums = {s + n * k for s in sums for k in range(c + 1)}
    fill = packing.closest_fill(counts, room)
    assert sum(n * k for n, k in fill.items()) == max(s for s in sums if s <= room)
    assert all(k <= counts[n] for n, k in fill.items())


def test_packed_pieces_rebuild_the_documents(spark, odd_documents, no_documents):
    pieces = packing.pack(odd_documents, tokens.tokenizer_path()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.tokens) == p.length and crc32(np.array(p.tokens, "<u4").tobytes()) == p.ids_crc32
        by_doc[p.doc_id].append((p.start, p.length, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for parts in by_doc.values():
        assert sum(n for _, n, _ in parts) == parts[0][2]
    for parts in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert len(by_doc) == 8 and packing.pack(no_documents, tokens.tokenizer_path()).count() == 0


def test_licence_notices_are_found(documents, no_documents):
    plain = [(i, f"Plain words about topic {i} stand in this line.\nThe weather of day {i} was fine and dry.") for i in range(40)]
    notices = {100: ("Text.\nReleased under the MIT License.", "mit"), 101: ("This is licensed under the Apache License, Version 2.0", "apache")}
    docs = documents(plain + [(i, t) for i, (t, _) in notices.items()] + [(200, None), (201, ""), (202, "mit")])
    model, limit = licenses.train(docs)
    assert {r.doc_id: r.family for r in licenses.find_notices(docs, model, limit).collect()} == {i: f for i, (_, f) in notices.items()}
    assert licenses.find_notices(no_documents, *licenses.train(no_documents)).count() == 0


def test_licences_are_learnt_from_every_window(documents):
    lines = ["Plain words (about topics) stand in this line", "", "--", " ".join(f"w{i}" for i in range(31)), "Released under the MIT License.", "x, of the y"]
    docs = documents([(i, "\n".join(lines)) for i in range(9_000)] + [(9_000, None), (9_001, "")])
    got = {tuple(sorted(r.terms)): r["count"] for r in licenses.ordinary_windows(docs).collect()}
    # The long line has windows at its words 0, 6, 12, 18 and 24; the last holds seven words.  A notice is not ordinary.
    assert got[("*",) * 12] == 4 * 9_000 and got[("*",) * 7] == 9_000
    assert got[("*", "*", "of", "of the", "the")] == 9_000 and sum(got.values()) == 7 * 9_000


def test_licence_notices_inside_a_line_are_found(documents):
    plain = [(i, f"Plain words about topic {i} stand in this line.\nThe weather of day {i} was fine and dry.") for i in range(40)]
    notices = {
        "mit": "Released under the MIT License.", "apache": "Licensed under the Apache License, Version 2.0.", "isc": "Released under the ISC License.",
        "cc0": "Licensed under CC0 1.0 Universal.", "eclipse": "Licensed under the Eclipse Public License 2.0.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }
    inside = [(100 + i, f"Our page has ten more words before the notice comes. {n} Then the page goes on with other words.") for i, n in enumerate(notices.values())]
    docs = documents(plain + inside)
    found = {(r.doc_id, r.family) for r in licenses.find_notices(docs, *licenses.train(docs)).collect()}
    assert found == {(100 + i, family) for i, family in enumerate(notices)}


def test_licences_with_other_duties_are_told_apart(documents):
    plain = [(i, f"Plain words about topic {i} stand in this line.\nThe weather of day {i} was fine and dry.") for i in range(40)]
    notices = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"cc-by-sa"},
        "Licensed under CC BY-SA 4.0.": {"cc-by-sa"},
        "Licensed under CC BY-ND 4.0.": {"cc-by-nd"},
        "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa"},
        "Licensed under CC BY 4.0.": {"cc-by"},
        "This work is licensed under the GNU General Public License, version 3.": {"gpl"},
        "This library is licensed under the GNU Lesser General Public License, version 3.": {"lgpl"},
        "Licensed under the GNU Affero General Public License, version 3.": {"agpl"},
        "Licensed under the GNU General Public License or the GNU Lesser General Public License.": {"gpl", "lgpl"},
        "Distributed under the Boost Software License, Version 1.0.": {"boost"},
        "Licensed under the Artistic License 2.0.": {"artistic"},
        "Licensed under the EUPL, Version 1.2.": {"eupl"},
        "Released under the zlib License.": {"zlib"},
        # Licences that have no family here.
        "Licensed under the Open Software License 3.0.": set(),
        "Released under the Microsoft Public License.": set(),
        "SPDX-License-Identifier: OSL-3.0": set(),
        "Licensed under the Python Software Foundation License, Version 2.": set(),
    }
    alone = [(100 + i, n) for i, n in enumerate(notices)]
    inside = [(200 + i, f"Our page has ten more words before the notice comes. {n} Then the page goes on with other words.") for i, n in enumerate(notices)]
    docs = documents(plain + alone + inside)
    found = defaultdict(set)
    for r in licenses.find_notices(docs, *licenses.train(docs)).collect():
        found[r.doc_id].add(r.family)
    wanted = {start + i: families for start in (100, 200) for i, families in enumerate(notices.values()) if families}
    assert found == wanted


def test_quality_bands_do_not_depend_on_the_number_of_texts(documents):
    noise = " ".join(f"{crc32(bytes([i, j])):08x}{crc32(bytes([j, i, 7])):08x}" for i in range(20) for j in range(5))
    stems, ends = "river stone garden market winter letter music harbour window doctor".split(), ["", "s", "ed", "ing", "er"]
    words = [stem + end for stem in stems for end in ends]
    usual = [(10 + d, " ".join(Random(d).choices(words, k=400))[: len(noise)]) for d in range(60)]
    for many in (12, 60):
        kept = {r.doc_id for r in quality_rules.judge_quality(documents([(3, noise), *usual[:many]])).where("kept").collect()}
        assert 3 not in kept and len(kept) >= 0.9 * many
    wide = [(0.0, 100.0)] * quality_rules.CLASSES
    assert quality_rules.judge_quality(documents([(3, noise)]), wide).where("kept").count() == 1
