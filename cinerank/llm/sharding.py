"""A uniform shuffle of a corpus larger than any machine's memory, written as shards.

The first pass scatters the records into buckets by a seeded hash, which is one
Spark shuffle; each bucket fits into a task's memory.  The second
pass orders each bucket at random (Fisher-Yates) and writes it.  The buckets
one after the other are the shuffled corpus, and the shards are equal stretches of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.settings import new_run_dir

SHARDS = 16
BUCKET_BYTES = 64 << 20
SEED = 7856


def write_shuffled(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the rows of ``docs`` in random order to ``shards`` folders and return the table written.

    It holds ``doc_id``, ``text``, ``shard`` and ``slot``, the place in the shard, without gaps
    from 0.  Shards differ by at most one row.  The same rows and seed
    give the same order on any cluster.  ``doc_id`` is taken as the table's key: rows that
    repeat it share a bucket, and rows without one are scattered by their text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text"))), F.lit(buckets)).cast("int")
    counts = np.zeros(buckets, np.int64)
    for r in rows.groupBy(bucket.alias("bucket")).count().collect():
        counts[r["bucket"]] = r["count"]
    before, total = np.cumsum(counts) - counts, int(counts.sum())
    begins = np.array([-(-s * total // shards) for s in range(shards + 1)])
    names = ["doc_id", "text", "shard", "slot"]

    def shuffle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        own = TaskContext.get().partitionId()
        records = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        order = np.random.default_rng([seed, own]).permutation(len(records))
        for i in range(0, len(order), 1000):
            place = before[own] + np.arange(i, min(i + 1000, len(order)))
            shard = np.searchsorted(begins, place, side="right") - 1
            part = records.take(order[i : i + 1000]).combine_chunks()
            columns = [c.combine_chunks() for c in part.columns]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(shard.astype(np.int32)), pa.array(place - begins[shard])], names=names
            )

    path = new_run_dir(docs.sparkSession, "shuffled_corpus")
    scattered = rows.repartitionById(int(buckets), bucket)
    schema = "doc_id long, text string, shard int, slot long"
    scattered.mapInArrow(shuffle, schema).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
