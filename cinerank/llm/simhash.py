"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``d`` bits agree on at least
``BLOCKS - d`` of ``BLOCKS`` blocks.  Distinct fingerprints are therefore keyed by every choice of
``BLOCKS - d`` blocks, and only those that share a key are compared.  Large
key groups are cut into chunks and compared chunk against chunk, and a comparison
hands back the links that connect its fingerprints, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.stored import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Six blocks of 10 or 11 bits: with 4 differing bits two blocks (21 bits) agree, in one of 15 choices.
BLOCKS = 6
# Fingerprints of a key group that are compared in one piece.
CHUNK = 20_000
# Groups up to this size are compared pair by pair, many groups at once.
SMALL_GROUP = 8


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), HASH_SEED)
              for i in range(max(1, len(words) - shingle + 1))]
    ones = np.zeros(64, np.uint64)
    for i in range(0, len(hashes), 4096):
        block = np.array(hashes[i : i + 4096], "<u8")
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _tree(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (as places in ``bits``) that connect whatever chains of close pairs connect.

    Walks outwards from one fingerprint at a time and compares it only with
    those not reached yet, so a dense group of m costs about m comparisons, not m squared.
    """
    left = np.arange(len(bits))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count(bits[left] ^ bits[at]) <= max_bits
            if close.any():
                reached = left[close]
                yield np.full(len(reached), at), reached
                queue.extend(reached)
                left = left[~close]


def _compare(keys: np.ndarray, bits: np.ndarray, nodes: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between close fingerprints of equal keys; keys are sorted."""
    bits = bits.view(np.uint64)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for step in range(1, min(SMALL_GROUP, sizes.max())):
        same = (keys[step:] == keys[:-step]) & small[step:]
        at = np.flatnonzero(same & (np.bitwise_count(bits[step:] ^ bits[:-step]) <= max_bits))
        pairs.append((at, at + step))
    for start, size in zip(first[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        pairs += [(a + start, b + start) for a, b in _tree(bits[start : start + size], max_bits)]
    return np.unique(nodes[np.concatenate(pairs, axis=1)], axis=1)


def _close_pairs(max_bits: int):
    """Task that compares each run of equal keys; its rows arrive sorted by key."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            held = rows if held is None else np.concatenate([held, rows], axis=1)
            whole = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            if whole:  # the last key may go on in the next batch
                yield pa.RecordBatch.from_arrays(list(map(pa.array, _compare(*held[:, :whole], max_bits))), schema=schema)
                held = held[:, whole:]
        if held is not None and held.shape[1]:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _compare(*held, max_bits))), schema=schema)

    return run


def links(prints: DataFrame, max_bits: int = MAX_BITS, chunk: int = CHUNK) -> DataFrame:
    """Links ``a``, ``b`` that connect the nodes of close fingerprints.

    ``prints`` holds distinct ``fingerprint`` values with a ``node`` each.  Any
    two that differ in at most ``max_bits`` bits (below ``BLOCKS``) end up connected.
    """
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    keys = []
    for choice in combinations(range(BLOCKS), BLOCKS - max_bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in choice)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(len(keys)), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))))
    keyed = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "node")
    large = stored(keyed.groupBy("key").count().where(F.col("count") > chunk), "simhash_large_keys")
    if not large.isEmpty():
        # Cut a large group into n chunks; every pair of chunks becomes a group of its own.
        n = F.coalesce(F.ceil(F.col("count") / chunk), F.lit(1))
        own = F.pmod(F.xxhash64("fingerprint"), n)
        keyed = (
            keyed.join(large, "key", "left")
            .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), n - 1)).alias("other"))
            .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "fingerprint", "node")
        )
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_close_pairs(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group the documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` that it can reach,
    its own included.  Null and empty texts share fingerprint 0 and so form one group.  Rows
    without a ``doc_id`` are grouped too but never name a component.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash_nodes")
    found = connected_components(links(nodes.where("node IS NOT NULL"), max_bits))
    labels = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
