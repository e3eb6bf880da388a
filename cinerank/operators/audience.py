"""The users most likely to enjoy each item, out of all users.

Users are the side that grows, so they stay where they are and the
catalogue travels.  Some users with long vectors are compared first: the score that
enough of them reach is a limit that spares most other users a closer look.  Each task keeps the
best users of every item that it has seen so far; only those leave the task and are merged by item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.scoring import DEFAULT_MAX_BROADCAST_BYTES, catalogue_blocks, spread, top_n_by_dot, vector_length, vectors_of
from cinerank.settings import new_run_dir

# Items and users scored at once; the scores then stay in a core's cache.
ITEMS, USERS = 1024, 512
# So many users set the first limits.  Any choice gives the same lists; long vectors give high limits.
FIRST_USERS = 1 << 16
# Rounding may change a score by this part of the product of the two lengths.
SLACK = 1e-9


class BestUsers:
    """The n best users of every item so far, best first; equal scores go to the lower id.

    ``limits`` holds for each item a score that its n-th best user is known to reach, or -inf.
    """

    def __init__(self, vectors: np.ndarray, n: int, limits: np.ndarray):
        self.n, self.vectors = n, vectors
        self.scores = np.repeat(limits[:, None], n, axis=1)
        self.users = np.full(self.scores.shape, np.iinfo(np.int64).max)
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.directions = (vectors / np.maximum(self.lengths, np.finfo(float).tiny)[:, None]).astype(np.float32)

    def add(self, users: np.ndarray, vectors: np.ndarray, seen_items: np.ndarray, seen_users: np.ndarray) -> None:
        """Take in some users; ``seen_items`` and ``seen_users`` are the positions of pairs to leave out."""
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        longest = lengths[order[0]]
        out = np.sort(seen_items * len(users) + seen_users)
        # Vectors without a usable length are compared by their scores alone.
        plain = not (np.isfinite(longest) and np.isfinite(self.lengths).all())
        directions = None if plain else (vectors[order] / max(longest, np.finfo(float).tiny)).astype(np.float32)
        error = (vectors.shape[1] + 8) * 2.0**-23
        for first in range(0, len(self.vectors), ITEMS):
            rows = slice(first, first + ITEMS)
            for start in range(0, len(users), USERS):
                some = order[start : start + USERS]
                limits = self.scores[rows, -1]
                if plain:
                    item, user = np.nonzero(self.vectors[rows] @ vectors[some].T > -np.inf)
                else:
                    # No user scores more than the product of the two lengths, and later users are shorter.
                    near = np.flatnonzero(self.lengths[rows] * lengths[some[0]] * (1 + SLACK) >= limits)
                    if not len(near):
                        break
                    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
                        least = np.nan_to_num(limits[near] / (self.lengths[rows][near] * longest), nan=-np.inf, neginf=-np.inf)
                    scores = self.directions[rows][near] @ directions[start : start + USERS].T
                    item, user = np.divmod(np.flatnonzero(scores >= (least - error).astype(np.float32)[:, None]), len(some))
                    item = near[item]
                if len(item):
                    self._merge(first + item, some[user], users, vectors, out)

    def _merge(self, item: np.ndarray, user: np.ndarray, users: np.ndarray, vectors: np.ndarray, out: np.ndarray) -> None:
        """Put pairs of an item and a user, by their positions, into the lists."""
        if len(out):
            pair = item * len(users) + user
            new = out[np.minimum(np.searchsorted(out, pair), len(out) - 1)] != pair
            item, user = item[new], user[new]
        score = np.einsum("ij,ij->i", self.vectors[item], vectors[user])
        better = (score >= self.scores[item, -1]) & (score > -np.inf)
        touched, item = np.unique(item[better], return_inverse=True)
        if not len(touched):
            return
        item = np.r_[np.repeat(np.arange(len(touched)), self.n), item]
        score = np.r_[self.scores[touched].ravel(), score[better]]
        ids = np.r_[self.users[touched].ravel(), users[user[better]]]
        order = np.lexsort((ids, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], np.arange(len(touched)))[item[order]]
        best = order[place < self.n].reshape(len(touched), self.n)
        self.scores[touched], self.users[touched] = score[best], ids[best]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Rows that are read more than once, from a fresh folder."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _with_limits(items: DataFrame, users: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """Items with a score that n users who have not rated them reach, or -inf, as one more value of ``features``.

    Among the n + r best of some users, r of whom have rated the item, n have not.
    """
    spark = users.sparkSession
    sized = users.select("id", "features", vector_length("features").alias("length")).where(F.col("length") < float("inf"))
    count = sized.count()
    share = max(0.0, 1 - FIRST_USERS / max(1, count))
    least, most = sized.agg(F.percentile_approx("length", share), F.max("length")).first()
    first = _stored(sized.where(F.col("length") >= (least or 0.0)).limit(FIRST_USERS), "first_users")
    rated = pairs.join(F.broadcast(first.select(F.col("id").alias("user_id"))), "user_id", "left_semi")
    rated = rated.groupBy(F.col("item_id").alias("id")).agg(F.count("*").alias("rated"))
    wanted = (n + F.coalesce("rated", F.lit(0))).cast("int").alias("wanted")
    # Each item is compared with all these users, so even a small catalogue is dealt out to every core.
    queries = items.join(rated, "id", "left").select("id", "features", wanted).repartition(spark.sparkContext.defaultParallelism)
    lists = top_n_by_dot(queries, first, keys=("id", "wanted"), n="wanted", item_col="id", nested="best", dealt_out=True)
    reached = lists.where(F.size("best") == F.col("wanted")).groupBy("id").agg(F.min(F.element_at("best", -1)["score"]).alias("reached"))
    limit = F.coalesce(F.col("reached") - SLACK * (most or 0.0) * vector_length("features"), F.lit(float("-inf")))
    values = F.concat(F.col("features").cast("array<double>"), F.array(limit)).alias("features")
    return _stored(items.join(reached, "id", "left").select("id", values), "items_with_limits")


def find_audience(
    items: DataFrame, users: DataFrame, rated: DataFrame, n: int = 100, max_block_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """The n users of highest dot product for each item, without those who have rated it.

    ``items`` and ``users``: ``id, features``; ``rated``: ``user_id, item_id``, repeats and nulls allowed.  Output:
    ``item_id, user_id, score, rank``; equal scores go to the lower user id.  A catalogue above
    ``max_block_bytes`` (vectors and lists of best users together) is served in blocks, one after the other.
    """
    spark = users.sparkSession
    pairs = rated.where("user_id IS NOT NULL AND item_id IS NOT NULL").select("user_id", "item_id").distinct()
    # A user's list is no longer than the catalogue.
    seen = pairs.join(items.select(F.col("id").alias("item_id")), "item_id", "left_semi").groupBy("user_id").agg(F.collect_list("item_id").alias("seen"))
    queries = users.select(F.col("id").cast("long").alias("user_id"), "features").join(seen, "user_id", "left")
    queries = spread(_stored(queries, "users_with_ratings"))
    found = None
    for block in catalogue_blocks(_with_limits(items, users, pairs, n), "id", "features", max_block_bytes, extra_bytes=16 * n):
        part = queries.mapInArrow(_best_users(block.matrix, n), "item_id long, user_id long, score double")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "item_id long, user_id long, score double, rank int")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "user_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _best_users(matrix, n: int):
    """Task that keeps the best users of its batches; ``matrix`` is a broadcast item matrix with limits in its last column."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = matrix.value
        best = BestUsers(np.ascontiguousarray(items.vectors[:, :-1]), n, items.vectors[:, -1])
        for batch in batches:
            rows, vectors = vectors_of(batch.column(1), best.vectors.shape[1])
            if not len(rows):
                continue
            seen = batch.column(2).take(pa.array(rows))
            user = pc.list_parent_indices(seen).to_numpy()
            item = np.searchsorted(items.ids, ids := pc.list_flatten(seen).to_numpy())
            known = item < len(items.ids)
            known[known] = items.ids[item[known]] == ids[known]
            best.add(batch.column(0).to_numpy()[rows], vectors, item[known], user[known])
        item, place = np.nonzero(best.users < np.iinfo(np.int64).max)
        for i in range(0, len(item), 100_000):
            at = item[i : i + 100_000], place[i : i + 100_000]
            columns = items.ids[at[0]], best.users[at], best.scores[at]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["item_id", "user_id", "score"])

    return run
