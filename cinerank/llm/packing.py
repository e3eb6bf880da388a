"""Packing documents of any length into training sequences of one size.

Documents are cut at multiples of the sequence size, so only their last pieces
leave room.  Sequences are then planned from the number of pieces of each length alone:
the longest piece left opens a sequence, and a subset-sum over the other
lengths, kept as the bits of one integer, finds the pieces that
come closest to filling it.  A plan is repeated as often as its pieces last.
The plans' number depends on the sequence size, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.stored import stored
from cinerank.llm.tokens import word_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1

PIECE = ("task int, rank long, doc_id long, start long, length int, ids_crc32 long, doc_tokens long, tokens array<int>")


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, without exceeding it."""
    reach, before = 1, []
    within = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        before.append((length, reach))
        left, step = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... pieces at a time reach every number up to the count
            step = min(step, left)
            reach |= reach << step * length & within
            left, step = left - step, 2 * step
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, earlier in reversed(before):
        n = 0
        while not earlier >> total & 1:
            total, n = total - length, n + 1
        if n:
            used[length] = n
    return used


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """Plans as (number of sequences, pieces of each length in one), using up ``counts``."""
    left, plans = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        plan = Counter({longest: 1}) + Counter(closest_fill(others, size - longest))
        times = min(left[n] // used for n, used in plan.items())
        plans.append((times, dict(plan)))
        for n, used in plan.items():
            left[n] -= times * used
            if not left[n]:
                del left[n]
    return plans


def _places(plans: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and stretch of ranks: its first sequence, pieces per sequence and first offset."""
    rows, ranks, sequence = [], Counter(), 0
    for times, plan in plans:
        offset = 0
        for length, each in sorted(plan.items(), reverse=True):
            rows.append((length, ranks[length], ranks[length] + times * each, sequence, each, offset))
            ranks[length] += times * each
            offset += length * each
        sequence += times
    return rows


def _cut(tokenizer: str, size: int, end_id: int):
    """Task that encodes documents, cuts them into pieces and numbers the pieces of each length."""
    names = [f.split()[0] for f in PIECE.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, ranks = word_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for i in range(0, len(whole), 1000):
                rows, tokens = [], []
                batch = whole.slice(i, 1000)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.encode(text.as_py()) + end
                    for start in range(0, len(ids), 4 * size):
                        piece = ids[start : start + 4 * size]
                        length = len(piece) // 4
                        rows.append((task, ranks[length], doc_id, start // 4, length, crc32(piece), len(ids) // 4))
                        ranks[length] += 1
                    tokens.append(np.frombuffer(ids, np.int32))
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                ends = np.r_[0, np.cumsum([r[4] for r in rows])]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens)))
                yield pa.RecordBatch.from_arrays([*columns, lists], names=names)

    return run


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Give every piece of every document its place in a sequence of at most ``size`` tokens.

    Documents (``doc_id``, ``text``) are encoded with the tokenizer's file and end with
    ``end_id``; a null text is encoded as empty.  Returns one row per piece: ``doc_id``,
    ``start`` and ``length`` in its document, ``ids_crc32`` (checksum of its ids as little-endian
    32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``tokens``.
    The stored ids are read only where ``tokens`` is selected.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(rows.mapInArrow(_cut(tokenizer, size, end_id), PIECE), "pieces")
    of_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(of_task.select("length", "task", before.alias("before")), ["length", "task"])
    counts = {r["length"]: r["n"] for r in of_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(plan_sequences(counts, size)), "length int, first long, last long, sequence long, each long, base long"
    )
    nth, rank = F.col("rank") + F.col("before") - F.col("first"), F.col("rank") + F.col("before")
    placed = numbered.join(F.broadcast(places), "length").where((rank >= F.col("first")) & (rank < F.col("last")))
    return placed.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("base") + nth % F.col("each") * F.col("length")).alias("offset"), "tokens",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence: ``sequence_id``, ``tokens``; padding is left to the reader."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["tokens"])).alias("tokens"))
