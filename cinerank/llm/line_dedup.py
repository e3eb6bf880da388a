"""Removing passages that repeat within or across documents.

A line ends at a line break or after a sentence, so a passage is found however
it is wrapped.  Lines are cut further at words that the text itself decides: at words with
certain first letters, and where more than ``LONG_BYTES`` still stand together, before the one with the smallest
hash of every ``CUT_WORDS`` in a row.  So equal passages are cut alike wherever they stand, and a passage of 50 words
of ordinary length holds three whole lines.

Three consecutive lines form a window.  A window found before, in an earlier
document or earlier in the same one, is a repeat; the lines that repeats cover are
merged, and what is then three lines of the text or ``PASSAGE_WORDS`` words long goes.
Everything runs as DataFrame operations.  Windows are counted before they are
shuffled, and only those that repeat are looked at again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.stored import stored

WINDOW_LINES = 3
PASSAGE_WORDS = 20
LONG_BYTES = 64
CUT_WORDS = 12
# A new line begins after a line break or a sentence and before words with these first letters.
LINE_START = r"(?<=[ \n])(?:(?=[bcis])|(?<=\n|[.!?] )(?!\n))"
# In lines that are still long, so do words with these.
MORE_STARTS = r"(?<= )(?=[dhln])"
# What a line of the text, rather than a part of one, ends with.
LINE_ENDS = ("\n", ". ", "! ", "? ", "。", "！", "？")
# A word ends with a space or a line break; in scripts without spaces every character is one.
WORD_END = r"(?<=[ \n\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF])"
# Bits that hold a word's place beside its hash.
PLACE_BITS = 31


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once and stays an object, so that slices of a long array cost no copy of it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _cut(line: Column) -> Column:
    """A line cut before the word with the smallest hash of every ``CUT_WORDS`` in a row."""
    place = (1 << PLACE_BITS) - 1

    def rank(word: Column, i: Column) -> Column:
        value = F.xxhash64(F.rtrim(word)).bitwiseAND(F.lit(~place))
        return F.when(i == 0, F.lit(-(1 << 63))).otherwise(value).bitwiseOR(i.cast("long"))

    def pieces(words: Column) -> Column:
        smallest = lambda ranks: F.transform(
            F.slice(ranks, 1, F.greatest(F.size(ranks) - (CUT_WORDS - 1), F.lit(1))),
            lambda r, i: F.array_min(F.slice(ranks, i + 1, CUT_WORDS)).bitwiseAND(F.lit(place)).cast("int"),
        )
        starts = F.array_distinct(_let(F.transform(words, rank), smallest))
        return _let(starts, lambda s: F.transform(s, lambda start, i: F.array_join(
            F.slice(words, start + 1, F.coalesce(F.get(s, i + 1), F.size(words)) - start), ""
        )))

    return _let(F.split(line, WORD_END), pieces)


def _lines(text: Column) -> Column:
    """The text cut into lines; white space between them stays, so that joined they are the text."""

    def split(part: Column, pattern: str, smaller: Callable[[Column], Column]) -> Column:
        cut = lambda line: F.when(F.octet_length(line) > LONG_BYTES, smaller(line)).otherwise(F.array(line))
        return F.flatten(F.transform(F.split(part, pattern), cut))

    return split(text, LINE_START, lambda line: split(line, MORE_STARTS, _cut))


def _windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``keys``, the hashes of all windows of its text in order."""
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", _lines(F.col("text").cast("string")).alias("lines"))
    hashed = rows.select("doc_id", F.transform("lines", lambda line: F.xxhash64(F.btrim(line, F.lit(" \t\r\n")))).alias("hashes"))
    keys = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW_LINES - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, WINDOW_LINES))),
    )
    return hashed.select("doc_id", keys.alias("keys"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Repeated lines: ``doc_id`` and ascending, disjoint ``ranges`` of line numbers (``start`` up to ``stop``).

    The first occurrence of a window, by ``doc_id`` and position, stays, and one that overlaps it is no repeat.
    """
    windows = stored(_windows(docs), "line_windows")
    repeated = windows.select("doc_id", F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
    # A join of two stored tables can split a window that many documents share.
    repeated = stored(repeated.where("n > 1").drop("n"), "repeated_windows")
    found = stored(windows.select("doc_id", F.posexplode("keys").alias("pos", "key")).join(repeated, "key"), "repeated_places")
    own = found.where("doc_id = first_doc")
    first = own.groupBy("key").agg(F.min("pos").alias("first"))
    again = own.join(first, "key").where(F.col("pos") >= F.col("first") + WINDOW_LINES)
    later = found.where("doc_id <> first_doc").select("doc_id", "pos").unionByName(again.select("doc_id", "pos"))
    places = later.groupBy("doc_id").agg(F.array_sort(F.collect_set("pos")).alias("places"))  # no more than the text has lines
    begins = F.filter("places", lambda p, i: (i == 0) | (p > F.get("places", i - 1) + WINDOW_LINES))
    ends = F.filter("places", lambda p, i: (i == F.size("places") - 1) | (F.get("places", i + 1) > p + WINDOW_LINES))
    return places.select("doc_id", F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("start"), (e + WINDOW_LINES).alias("stop"))).alias("ranges"))


def _ends_line(line: Column) -> Column:
    return reduce(or_, (F.endswith(line, F.lit(end)) for end in LINE_ENDS))


def _count_words(text: Column) -> Column:
    """About how many words a text holds: its spaces, or its characters in scripts without them, which take three bytes each."""
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(F.octet_length(text) > 2 * F.length(text), F.length(text)).otherwise(spaces)


def _is_passage(lines: Column, found: Column) -> Column:
    """Whether a range of lines holds enough words or whole lines of the text."""
    text = F.array_join(F.slice(lines, found["start"] + 1, found["stop"] - found["start"]), "")
    ends = F.filter(
        F.sequence(found["start"], found["stop"]), lambda i: (i == 0) | (i == F.size(lines)) | _ends_line(F.get(lines, i - 1))
    )
    return (_count_words(text) >= PASSAGE_WORDS) | (F.size(ends) > WINDOW_LINES)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without later occurrences of repeated passages, in its own columns.

    Only ``text`` changes, and ``n_chars``, if there is one, follows it.  Texts of fewer than
    three lines, null texts and rows without a ``doc_id`` stay as they are.
    ``doc_id`` is taken as the table's key.  A document that repeats others from end to end keeps an empty text.
    """
    found = stored(repeated_ranges(docs), "repeated_ranges")
    own = F.struct(*docs.columns).alias("own")
    joined = docs.select(own, F.col("doc_id").alias("id")).join(found.withColumnRenamed("doc_id", "id"), "id", "left")
    # The lines are a column of their own, so that a text is cut once and not for each range.
    joined = joined.select("own", "ranges", F.when(F.col("ranges").isNotNull(), _lines(F.col("own.text").cast("string"))).alias("lines"))
    passages = _let(F.col("lines"), lambda lines: F.filter("ranges", lambda r: _is_passage(lines, r)))
    joined = joined.select("own", "lines", passages.alias("passages"))
    stops = F.concat(F.array(F.lit(0)), F.transform("passages", lambda r: r["stop"]))
    starts = F.concat(F.transform("passages", lambda r: r["start"]), F.array(F.size("lines")))
    kept = _let(F.col("lines"), lambda lines: F.zip_with(stops, starts, lambda stop, start: F.array_join(F.slice(lines, stop + 1, start - stop), "")))
    changed = joined.select("own", F.when(F.size("passages") > 0, F.array_join(kept, "")).alias("text"))
    columns = {name: F.col("own").getField(name) for name in docs.columns}
    new = {"text": F.coalesce("text", columns["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), columns["n_chars"])
    return changed.select(*[(new.get(name, column)).alias(name) for name, column in columns.items()])
