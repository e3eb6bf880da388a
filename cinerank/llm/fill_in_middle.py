"""Rearranging texts so that a model learns to fill in their middle.

A text is cut after two whole lines into prefix, middle and suffix, and the
middle moves to the end.  To find the cuts without walking through every text line
by line, texts are split into chunks where a rolling hash of their own bytes says so.  Texts that
share a passage then share its chunks, whose line and character
counts are worked out once and remembered.  Adding up the counts leads to the chunk that holds a
cut, and only that chunk is searched.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 7
# Percentages of texts that are rearranged, and of those, that show the suffix first.
RATE, SUFFIX_FIRST = 100, 50
# What opens prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
# The hash covers 16 bytes; one place in 512 ends a chunk, and no chunk but a text's last is shorter than 64 bytes.
WINDOW_STEPS, CHUNK_BITS, MIN_CHUNK = (1, 2, 4, 8), 9, 64
FACTOR, SPREAD = 0x01000193, np.uint32(0x9E3779B1)
# Bytes hashed at once, and chunks that a task remembers.
HASH_BYTES = 1 << 20
REMEMBERED = 200_000
# Bytes that continue a UTF-8 character.
_CONTINUED = bytes(range(0x80, 0xC0))


class Summary(NamedTuple):
    """What the search for a cut needs to know about a chunk."""

    breaks: int
    chars: int


class Summaries(dict):
    """Summaries by chunk; equal content, not just an equal hash, finds one again."""

    def __missing__(self, chunk: bytes) -> Summary:
        found = Summary(chunk.count(b"\n"), count_chars(chunk))
        if len(self) < REMEMBERED:
            self[chunk] = found
        return found


def count_chars(part: bytes) -> int:
    """Characters that begin in a piece of UTF-8, which may be cut anywhere."""
    return len(part.translate(None, _CONTINUED))


def chunk_ends(data: bytes) -> list[int]:
    """Ends of a text's chunks in ascending order; the last is the text's end."""
    ends, last, seen = [], 0, sum(WINDOW_STEPS)
    plain = np.frombuffer(data, np.uint8)
    for start in range(seen, len(data), HASH_BYTES):
        rolled = plain[start - seen : start + HASH_BYTES].astype(np.uint32)
        for step in WINDOW_STEPS:
            wider = rolled.copy()
            wider[step:] += rolled[:-step] * np.uint32(pow(FACTOR, step, 1 << 32))
            rolled = wider
        for at in np.flatnonzero(rolled[seen:] * SPREAD >> np.uint32(32 - CHUNK_BITS) == 0).tolist():
            if start + at + 1 - last >= MIN_CHUNK:
                last = start + at + 1
                ends.append(last)
    if last < len(data):
        ends.append(len(data))
    return ends


class Lines:
    """The line and character counts of one text, chunk by chunk."""

    def __init__(self, data: bytes, known: Summaries):
        self.data, self.ends = data, chunk_ends(data)
        found = [known[data[start:end]] for start, end in zip([0, *self.ends], self.ends)]
        self.breaks = list(accumulate((s.breaks for s in found), initial=0))
        self.chars = list(accumulate((s.chars for s in found), initial=0))
        self.count = self.breaks[-1] + (data[-1:] not in (b"", b"\n"))

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and characters before the end of so many lines."""
        if lines > self.breaks[-1]:  # the last line has no break
            return len(self.data), self.chars[-1]
        if not lines:
            return 0, 0
        chunk = bisect_left(self.breaks, lines) - 1
        at = start = self.ends[chunk - 1] if chunk else 0
        for _ in range(lines - self.breaks[chunk]):
            at = self.data.index(b"\n", at) + 1
        return at, self.chars[chunk] + count_chars(self.data[start:at])


def rearrange(doc_id: int | None, text: str | None, known: Summaries, seed: int, rate: int, suffix_first: int, marks: tuple[str, str, str]) -> tuple:
    """Lines, form, characters of prefix and middle, and output of one text; the document's id and the seed decide."""
    data = (text or "").encode()
    lines = Lines(data, known)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, chosen, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    prefix, suffix, middle = (m.encode() for m in marks)
    if not data or chosen % 100 >= rate or any(m in data for m in (prefix, suffix, middle)):
        return lines.count, "plain", None, None, data
    (a, a_chars), (b, b_chars) = (lines.cut(n) for n in sorted((first % (lines.count + 1), second % (lines.count + 1))))
    parts = [prefix, data[:a], suffix, data[b:]]
    suffix_leads = order % 100 < suffix_first
    if suffix_leads:
        parts = parts[2:] + parts[:2]
    return lines.count, "spm" if suffix_leads else "psm", a_chars, b_chars - a_chars, b"".join([*parts, middle, data[a:b]])


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Rearrange every text of ``docs`` (``doc_id``, ``text``).

    Returns a row per row of ``docs``: ``doc_id``, ``n`` (lines), ``form`` (``psm``, ``spm`` or ``plain``),
    ``prefix_chars``, ``middle_chars`` and ``output``.  Null texts count as empty.  Empty texts,
    texts that contain a mark and the share outside ``rate`` stay plain, without character counts.
    Rows that repeat a ``doc_id`` and a text get the same output.
    """
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Summaries()
        for whole in batches:
            for i in range(0, len(whole), 500):
                batch = whole.slice(i, 500)
                rows = [rearrange(d.as_py(), t.as_py(), known, seed, rate, suffix_first, marks) for d, t in zip(*batch.columns)]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *names])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, rebuilt from a form and an output."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks))
    whole = F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
    return whole.when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))).otherwise(output)
