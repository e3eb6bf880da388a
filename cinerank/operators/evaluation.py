"""Scoring observed (user, item) pairs and measuring error against ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.vectors import dot
from cinerank.operators import training
from cinerank.operators.joins import skew_split_join
from cinerank.settings import RATING_SHIFT, TrainSettings

AGEING_SCHEMA = (
    "trained_before date, quarter date, train_rows long, scored long, train_rmse double, mse double, rmse double, mean_rmse double"
)


def predict_pairs(
    ratings: DataFrame,
    user_vectors: DataFrame,
    item_vectors: DataFrame,
    rank: int,
    user_key: str = "user_id",
    item_key: str = "item_id",
    split_hot_users: bool = False,
) -> DataFrame:
    """Add ``prediction = x_u . v_i`` (double) to every rating row with both vectors.

    Rows whose user or item has no vector are dropped (cold start), never
    scored as zero; repeated rows stay repeated.  ``user_vectors`` and
    ``item_vectors`` have ``id, features``.  The item side is the model's
    catalogue and is broadcast when small; the user side joins by key, with
    adaptive execution splitting a hot user's partition.  Adaptive execution
    does not do so when the result is grouped by user; ``split_hot_users`` then does.
    """
    users = user_vectors.select(F.col("id").alias(user_key), F.col("features").alias("_uf"))
    items = item_vectors.select(F.col("id").alias("_i"), F.col("features").alias("_if"))
    known = skew_split_join(ratings, users, user_key) if split_hot_users else ratings.join(users, user_key)
    return (
        known.join(items, F.col(item_key) == F.col("_i"))
        .withColumn("prediction", dot(F.col("_uf"), F.col("_if"), rank))
        .select(*ratings.columns, "prediction")
    )


def join_actuals(actuals: DataFrame, predictions: DataFrame) -> DataFrame:
    """Pair each actual rating row with the prediction for its (user, item).

    ``predictions`` may hold a pair more than once (for example when it was
    produced from repeated test rows); it is reduced to one row per pair
    first, so a pair rated d times yields exactly d rows, never d squared.
    """
    one_per_pair = predictions.groupBy("user_id", "item_id").agg(
        F.first("prediction").alias("prediction")
    )
    return actuals.join(one_per_pair, ["user_id", "item_id"])


def error_metrics(scored: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    """One row: ``scored`` (rows), ``mse`` and ``rmse``; NULL errors when empty.

    A single global aggregate: partial sums are computed in every task and
    only one row per task is shuffled.
    """
    err = F.col(actual) - F.col(predicted)
    return scored.agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(err * err).alias("mse"),
    ).withColumn("rmse", F.sqrt("mse"))


def list_quality(lists: DataFrame, ratings: DataFrame, item_vectors: DataFrame, liked_above: float = RATING_SHIFT) -> DataFrame:
    """How well users' lists match what they like: ``users, hits, precision, recall, hit_rate`` in one row.

    ``lists``: ``user_id, recommendations`` (arrays of structs with an ``item_id``); ``ratings``:
    ``user_id, item_id, rating``.  A user likes an item if any of their ratings of it is above ``liked_above``.  Only users
    with a list and items with a vector count, each liked pair once.  Precision and recall are means over users.
    Without such a pair ``users`` and ``hits`` are 0 and the rest is null.
    """
    known = item_vectors.select(F.col("id").alias("item_id"))
    liked = ratings.where(F.col("rating") > liked_above).join(known, "item_id", "left_semi").select("user_id", "item_id").distinct()
    items = lists.select("user_id", F.col("recommendations.item_id").alias("items"))
    hit = F.array_contains("items", F.col("item_id")).cast("long")
    by_user = liked.join(items, "user_id").groupBy("user_id").agg(
        F.sum(hit).alias("hits"), F.count("*").alias("liked"), F.max(F.size("items")).alias("listed")
    )
    return by_user.agg(
        F.count("*").alias("users"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"), F.avg(F.col("hits") / F.col("listed")).alias("precision"),
        F.avg(F.col("hits") / F.col("liked")).alias("recall"), F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
    )


def ageing(before: DataFrame, after: DataFrame, settings: TrainSettings) -> DataFrame:
    """Error of a model trained on ``before`` over each ``quarter`` of ``after``; both ``user_id, item_id, rating``.

    Ratings whose user or item the model does not know are left out.  ``mean_rmse`` is the error of always
    predicting the mean training rating.
    """
    model = training.fit(before, settings)
    score = lambda rows: predict_pairs(rows, model.userFactors, model.itemFactors, settings.rank)
    learned = error_metrics(score(before)).first()
    mean = before.agg(F.avg("rating")).first()[0]
    error = F.col("rating") - F.col("prediction")
    by_quarter = score(after).groupBy("quarter").agg(
        F.count("*").alias("scored"), F.avg(error * error).alias("mse"), F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("mean_rmse")
    )
    return by_quarter.select(
        "quarter", F.lit(learned["scored"]).alias("train_rows"), "scored", F.lit(learned["rmse"]).alias("train_rmse"),
        "mse", F.sqrt("mse").alias("rmse"), "mean_rmse",
    )
