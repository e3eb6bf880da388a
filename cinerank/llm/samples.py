"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id, folds: int):
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def thinned(rows: DataFrame, key: str, wanted: int) -> DataFrame:
    """About twice as many rows as ``wanted``, those with the smallest hashes of ``key``; all rows of a small table."""
    share = (2 * wanted + 100) / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.xxhash64(key) < int(2**63 * (2 * share - 1)))


def labelled_sample(docs: DataFrame, labels: DataFrame, limits: dict[int, int]) -> DataFrame:
    """Documents with a ``label``, at most ``limits[label]`` for each label.

    ``labels`` holds ``doc_id`` and ``label``.  The ids are chosen by a hash,
    so the same tables give the same sample on any cluster.  Only the chosen
    ids, whose number the limits bound, are broadcast.
    """
    chosen = None
    for label, limit in limits.items():
        ids = labels.where(F.col("label") == label).select("doc_id", "label")
        ids = thinned(ids, "doc_id", limit).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        chosen = ids if chosen is None else chosen.unionByName(ids)
    return docs.drop("label").join(F.broadcast(chosen), "doc_id")
