"""Rules that reject broken, repetitive or incompressible texts.

Texts of one length compress within a narrow band that rises with the length.
Text above the band repeats itself or has few different words; text below it is
noise such as keys or encoded bytes.  The band of each length is taken from the
corpus itself and applied to the whole text and to fixed chunks of it, so that
a long good text cannot hide a bad part and the other way round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.stored import stored
from cinerank.llm.text import plain_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LEVEL = 3
CHUNK_BYTES = 2048
# A text is rejected when more than this part of its chunks leaves the band.
MAX_BAD_CHUNKS = 0.25
# Length classes: so many for each doubling of the bytes, up to the longest string.
CLASS_STEPS = 4
CLASSES = 31 * CLASS_STEPS + 1
# A band reaches beyond the quartiles by so many times their distance, and by at least this part
# of the ratio: many near copies of one text would otherwise narrow it to themselves.
FENCE = 2.0
MIN_FENCE = 0.04
# Neighbouring classes take part in a class's band; their weight falls with the distance on this scale.
REACH = 1.5

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "size", "ratio", "chunks")
TYPES = "doc_id long, " + ", ".join(f"{n} long" for n in FIELDS[:6]) + ", ratio double, chunks array<double>"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``FIELDS`` for one text."""
    text = text or ""
    data, words = text.encode(), plain_words(text)

    def ratio(part: bytes) -> float:
        return len(part) / len(compressor.compress(part))

    whole = ratio(data)
    chunks = [ratio(data[i : i + CHUNK_BYTES]) for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else [whole]
    return (
        len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, "#*$%&|<>")),
        repeated_lines(data), repeated_words(words), len(data), whole, chunks,
    )


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    types = [pa.int64()] * 6 + [pa.float64(), pa.list_(pa.float64())]
    for batch in batches:
        rows = [measure(text.as_py(), compressor) for text in batch.column(1)]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *FIELDS])


def _length_class(size):
    return F.round(CLASS_STEPS * F.log2(F.greatest(size, F.lit(1)))).cast("int")


def _parts():
    """Length class and ratio of each chunk."""
    return F.transform(
        "chunks", lambda ratio, i: F.struct(_length_class(F.least(F.lit(CHUNK_BYTES), F.col("size") - CHUNK_BYTES * i)).alias("class"), ratio.alias("ratio"))
    )


def ratio_bands(measured: DataFrame) -> list[tuple[float, float]]:
    """The lowest and highest ordinary ratio of each length class.

    The quartiles of the texts and chunks of each class are smoothed by a straight line
    through its neighbourhood, where every class weighs as much as it holds.  So a
    length with few texts is judged by what is usual around it.
    """
    whole = F.array(F.struct(_length_class(F.col("size")).alias("class"), F.col("ratio")))
    parts = measured.select(F.inline(F.when(F.size("chunks") > 1, F.concat(whole, _parts())).otherwise(whole)))
    # Rounded ratios have few different values, so exact quartiles stay small.
    quartiles = F.percentile(F.round("ratio", 3), F.array(F.lit(0.25), F.lit(0.75)))
    found = parts.groupBy("class").agg(F.count("*").alias("n"), quartiles.alias("q")).orderBy("class").collect()  # one row per class
    if not found:
        return [(0.0, float("inf"))] * CLASSES
    classes, sizes, values = (np.array([row[i] for row in found], float) for i in range(3))
    bands = []
    for i in range(CLASSES):
        away = classes - i
        # The nearest class always counts, however far away it is.
        weight = sizes * np.exp((np.min(away**2) - away**2) / (2 * REACH**2))
        x = np.c_[np.ones(len(away)), away]
        low, high = np.linalg.solve((x.T * weight) @ x + np.diag([0, 0.1 * weight.sum()]), (x.T * weight) @ values)[0]
        fence = max(FENCE * (high - low), MIN_FENCE * high)
        bands.append((float(low - fence), float(high + fence)))
    return bands


def judge_quality(docs: DataFrame, bands: list[tuple[float, float]] | None = None) -> DataFrame:
    """Measure every document (``doc_id``, ``text``) and say whether to keep it.

    Returns one row per row of ``docs``: the counts behind the rules,
    ``ratio`` and ``bad_chunks`` (compression of the whole text, part of its
    chunks out of band), ``base_failed`` (fewer than 50 words, or over half of them
    in repeated windows) and ``kept``.  A null text counts as empty and fails.
    ``bands``, as ``ratio_bands`` found them in another corpus, may stand in for those of ``docs``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_measure, TYPES)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(rows.withColumn("base_failed", failed), "text_measurements")
    lows, highs = (F.lit(list(limits)) for limits in zip(*(bands or ratio_bands(measured.where("NOT base_failed")))))

    def in_band(length_class, ratio):
        return ratio.between(F.get(lows, length_class), F.get(highs, length_class))

    bad = F.size(F.filter(_parts(), lambda p: ~in_band(p["class"], p["ratio"]))) / F.size("chunks")
    judged = measured.withColumn("bad_chunks", bad)
    kept = ~F.col("base_failed") & in_band(_length_class(F.col("size")), F.col("ratio")) & (F.col("bad_chunks") <= MAX_BAD_CHUNKS)
    return judged.withColumn("kept", kept).drop("size", "chunks")
