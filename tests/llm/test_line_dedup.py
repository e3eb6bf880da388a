"""Line dedup against a version that compares every window, and on odd texts."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from cinerank.llm import line_dedup


def lines_of(docs):
    rows = docs.where("text IS NOT NULL").select("doc_id", line_dedup._lines(F.col("text")).alias("lines"), "text").collect()
    assert all("".join(r.lines) == r.text for r in rows)
    return {r.doc_id: r.lines for r in rows}


def every_window(lines):
    """Ranges of lines that repeat, by walking through the documents in order."""
    first, found = {}, {}
    for doc_id in sorted(lines):
        own = [line.strip(" \t\r\n") for line in lines[doc_id]]
        covered = set()
        for i in range(len(own) - 2):
            seen = first.setdefault(tuple(own[i : i + 3]), (doc_id, i))
            if seen[0] != doc_id or i >= seen[1] + 3:
                covered |= {i, i + 1, i + 2}
        starts = sorted(i for i in covered if i - 1 not in covered)
        if starts:
            found[doc_id] = [(i, next(k for k in range(i, len(own) + 1) if k not in covered)) for i in starts]
    return found


def test_ranges_equal_comparing_every_window(documents):
    random = Random(8)
    words = "a river of stone runs under the old garden market while".split()
    pool = [" ".join(random.choices(words, k=random.randint(1, 30))) + random.choice([". ", "\n", "! ", "\n\n", " "]) for _ in range(25)]
    docs = documents([(i, "".join(random.choices(pool, k=random.randint(0, 25)))) for i in range(60)] + [(99, None)])
    got = {r.doc_id: [tuple(x) for x in r.ranges] for r in line_dedup.repeated_ranges(docs).collect()}
    assert got == every_window(lines_of(docs)) and len(got) > 20


def test_fifty_shared_words_hold_a_window(documents):
    random = Random(9)
    syllables = "ka mo ri te lu san ber ing tion der".split()
    word = lambda: "".join(random.choices(syllables, k=random.randint(1, 4)))
    for ends in (0.0, 0.1):
        around = lambda: " ".join(word() for _ in range(random.randint(5, 40)))
        shared = [" ".join(word() + ("." if random.random() < ends else "") for _ in range(50)) for _ in range(40)]
        docs = documents([(2 * i + k, f"{around()} {text} {around()}") for i, text in enumerate(shared) for k in (0, 1)])
        found = {r.doc_id for r in line_dedup.repeated_ranges(docs).collect()}
        assert found >= {2 * i + 1 for i in range(40)}


def test_first_occurrence_stays_whole(documents):
    line = "The old man and the tall tree at home.\n"
    for times, left in ((4, 4), (6, 3), (9, 3)):
        assert line_dedup.remove_repeats(documents([(1, line * times)])).first().text == line * left


def test_scripts_without_spaces(documents):
    random = Random(10)
    text = lambda n: "".join(chr(0x4E00 + random.randrange(3000)) for _ in range(n))
    shared = text(60)
    docs = documents([(1, text(30) + shared + text(9) + "。" + text(20)), (2, text(44) + shared + text(30))])
    got = {r.doc_id: r.text for r in line_dedup.remove_repeats(docs).collect()}
    assert shared in got[1] and len(got[2]) < 44 + 30 + 26


def test_clashing_columns(odd_documents, no_documents):
    names = ["own", "id", "lines", "ranges", "passages", "doc_id_", "Text_"]
    docs = odd_documents.select("*", *[F.lit(name).alias(name) for name in names])
    out = line_dedup.remove_repeats(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == 8 and all(r[name] == name for r in got.values() for name in names)
    assert got[6].text == "" and got[5].text and got[1].text is None
    assert line_dedup.remove_repeats(no_documents).count() == 0
