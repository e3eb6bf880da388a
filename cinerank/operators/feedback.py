"""Putting ratings to work that came in after a model was trained.

A model's vectors stay useful between trainings: a new user's taste follows
from the item vectors of what they rated, and a user's own vector can be solved
again from their ratings while the items stand still.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.vectors import dot
from cinerank.operators.recommend import visitor_profiles
from cinerank.operators.scoring import DEFAULT_MAX_BROADCAST_BYTES, catalogue_blocks, top_n_by_dot, vectors_of
from cinerank.settings import DEFAULT_N, DEFAULT_REG_PARAM, RATING_SHIFT


def last_arrivals(ratings: DataFrame) -> DataFrame:
    """The last rating of each user and item to arrive: latest ``received_at``, then highest ``rating_id``.

    Copies of a row make no difference.  Ratings are reduced before the shuffle,
    so a user who rates all the time still gives few rows.
    """
    newest = ratings.groupBy("user_id", "item_id").agg(F.max(F.struct("received_at", "rating_id", "rating")).alias("last"))
    return newest.select("user_id", "item_id", "last.*")


def without_vector(ratings: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """Ratings whose ``key`` has no vector in ``vectors`` (``id, features``).

    The missing keys are found first, from the distinct ones, so the ratings themselves are not shuffled
    for the comparison when few keys are new.
    """
    missing = ratings.select(key).distinct().join(vectors.select(F.col("id").alias(key)), key, "left_anti")
    return ratings.join(missing, key, "left_semi")


def recommend_new_users(
    ratings: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame, rank: int, n: int = DEFAULT_N, **scoring
) -> DataFrame:
    """Top n items for users the model does not know, from what they have rated.

    ``ratings``: ``user_id, item_id, rating, received_at, rating_id``; vectors: ``id, features``.  As for
    anonymous visitors, the item vectors of the rated items, weighted by the last rating of each, are summed into a profile that
    scores every item.  Users who rated no item with a vector give no rows.  Output: ``user_id, item_id, score, rank``.
    """
    last = last_arrivals(without_vector(ratings, user_vectors, "user_id"))
    rated = last.join(item_vectors.withColumnRenamed("id", "item_id"), "item_id")
    profiles = visitor_profiles(rated, rank, "user_id")
    return top_n_by_dot(
        profiles, item_vectors, keys=("user_id",), vector="profile", n=n, item_col="id", rank=rank, dealt_out=True, **scoring
    )


def solve_vectors(ratings: DataFrame, key: str, rank: int, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """The vector of each ``key`` that fits its ratings best while the other side stands still.

    ``ratings`` holds ``key``, ``rating`` and the other side's ``features``.  The vector ``x`` minimises the sum of
    ``(rating - x . features)^2`` plus ``reg_param * n * |x|^2`` over the key's n rows, as in training.
    Ratings are first brought together by key, as the terms of the normal equations take far more room than a
    rating: a task then holds them for few keys.  Spark splits the ratings of a very busy key over several tasks, and
    each adds up its part before the last shuffle.  Output: ``id, features``.
    """
    cells = [(i, j) for i in range(rank) for j in range(i, rank)]
    v = [F.col("features")[i].cast("double") for i in range(rank)]
    terms = [F.sum(v[i] * v[j]) for i, j in cells] + [F.sum(F.col("rating") * v[i]) for i in range(rank)]
    sums = ratings.select(key, "rating", "features").hint("rebalance", key).groupBy(key).agg(F.count("*").alias("n"), *[t.alias(f"t{k}") for k, t in enumerate(terms)])
    rows, columns = np.array(cells).T

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n, *found = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns[1:])
            found = np.stack(found, axis=1)
            square = np.zeros((len(batch), rank, rank))
            square[:, rows, columns] = square[:, columns, rows] = found[:, : len(cells)]
            square += (reg_param * n)[:, None, None] * np.eye(rank)
            solved = np.linalg.solve(square, found[:, len(cells) :, None])[:, :, 0].astype(np.float32)
            offsets = np.arange(0, solved.size + 1, rank, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, solved.ravel())], names=["id", "features"])

    return sums.withColumn(key, F.col(key).cast("long")).mapInArrow(solve, "id long, features array<float>")


def update_vectors(
    ratings: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame, rank: int, reg_param: float = DEFAULT_REG_PARAM
) -> tuple[DataFrame, DataFrame]:
    """Both sides of a model after new ratings (``user_id, item_id, rating``): (users, items), each ``id, features``.

    Every user with a rating of a known item gets a new vector, and so does every item that has none but was
    rated by a known user.  All other vectors stay, and the stored ones are the basis of both.
    """
    rated = ratings.select("user_id", "item_id", "rating")
    solved = solve_vectors(rated.join(item_vectors.withColumnRenamed("id", "item_id"), "item_id"), "user_id", rank, reg_param)
    kept = user_vectors.select(F.col("id").cast("long"), F.col("features").alias("stored"))
    users = kept.join(solved, "id", "full").select("id", F.coalesce("features", "stored").alias("features"))
    unknown = without_vector(rated, item_vectors, "item_id").join(user_vectors.withColumnRenamed("id", "user_id"), "user_id")
    items = item_vectors.select(F.col("id").cast("long"), "features").unionByName(solve_vectors(unknown, "item_id", rank, reg_param))
    return users, items


def hide_last_liked(
    ratings: DataFrame, item_vectors: DataFrame, rank: int, liked_above: float = RATING_SHIFT
) -> tuple[DataFrame, DataFrame]:
    """Each user's last liked item (``user_id, item_id, hidden``) and the profile of their other ones (``user_id, profile``).

    ``ratings`` as for :func:`last_arrivals`.  Items without a vector do not count, and only the last rating of an item does.
    """
    rated = last_arrivals(ratings).join(item_vectors.withColumnRenamed("id", "item_id"), "item_id")
    newest = F.max(F.struct("received_at", "rating_id", "item_id", F.col("features").alias("hidden"))).alias("last")
    hidden = rated.where(F.col("rating") > liked_above).groupBy("user_id").agg(newest).select("user_id", "last.item_id", "last.hidden")
    others = rated.join(hidden.select("user_id", F.col("item_id").alias("out")), "user_id").where("item_id <> out")
    return hidden, visitor_profiles(others, rank, "user_id")


def rank_of_hidden(queries: DataFrame, item_vectors: DataFrame, rank: int, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Where one item stands among all items for each user: ``user_id, item_id, score, rank``.

    ``queries``: ``user_id, item_id, hidden`` (the item's vector) and ``profile``.  The rank is 1 and the number of items that
    score higher, or as high with a lower id.  Nothing but a count leaves a task, whatever the catalogue's size.
    """
    scored = queries.select(F.col("user_id").cast("long"), F.col("item_id").cast("long"), dot(F.col("profile"), F.col("hidden"), rank).alias("score"), "profile")
    found = None
    for block in catalogue_blocks(item_vectors, "id", "features", max_broadcast_bytes):
        part = scored.mapInArrow(_count_ahead(block.matrix, rank), "user_id long, item_id long, score double, ahead long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return queries.sparkSession.createDataFrame([], "user_id long, item_id long, score double, rank int")
    return found.groupBy("user_id", "item_id", "score").agg((1 + F.sum("ahead")).cast("int").alias("rank"))


def _count_ahead(matrix, rank: int):
    """Task that counts the items of a broadcast matrix that come before each query's own."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = matrix.value
        step = max(1, (4 << 20) // max(1, len(items.ids)))
        for whole in batches:
            for i in range(0, len(whole), step):
                batch = whole.slice(i, step)
                own, score = (batch.column(k).to_numpy()[:, None] for k in (1, 2))
                scores = vectors_of(batch.column(3), rank)[1] @ items.vectors.T
                ahead = ((scores > score) | (scores == score) & (items.ids < own)) & (items.ids != own)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ahead.sum(axis=1))], names=["user_id", "item_id", "score", "ahead"])

    return run
