"""Reproducible train/test split and the implicit-mode rating shift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.settings import DEFAULT_SEED, DEFAULT_TRAIN_FRACTION, RATING_SHIFT

# Constants of the keyed split hash: a prime modulus and a multiplier.
SPLIT_MODULUS = 1_000_003
SPLIT_MULTIPLIER = 92_821
# Resolution of the train fraction (1/10,000).
SPLIT_BUCKETS = 10_000


def split_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """A pseudo-random bucket in [0, 10000) derived from a BIGINT key and a seed.

    ``h = (key mod p) * a + seed mod p``, then ``h * h mod p mod 10000``.
    It is plain 64-bit integer arithmetic (no value exceeds 2**41), so the
    split is the same on any cluster, any partitioning and any engine that
    evaluates the same formula.
    """
    h = F.pmod(F.pmod(key, F.lit(SPLIT_MODULUS)) * SPLIT_MULTIPLIER + seed, F.lit(SPLIT_MODULUS))
    return F.pmod(h * h, F.lit(SPLIT_MODULUS)) % SPLIT_BUCKETS


def row_key(*columns: str) -> Column:
    """A BIGINT key for rows that have no id column of their own."""
    return F.xxhash64(*columns)


def split_ratings(
    ratings: DataFrame,
    key: Column | str = "rating_id",
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tag every row with ``is_train``, a keyed, reproducible 80/20 split.

    Unlike ``randomSplit``, membership depends only on the row's key and the
    seed, never on partitioning or task order, so a re-run after an executor
    loss or on another cluster gives the same split.  The key should identify
    a rating event (the feed's ``rating_id``); exact copies of an event share
    their key and side.  It is a narrow projection: no shuffle.
    """
    k = F.col(key) if isinstance(key, str) else key
    threshold = int(round(train_fraction * SPLIT_BUCKETS))
    return ratings.withColumn("is_train", split_bucket(k, seed) < threshold)


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_train")).drop("is_train")


def held_out_rows(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_train")).drop("is_train")


def shift_ratings(ratings: DataFrame, implicit: bool, shift: bool) -> DataFrame:
    """Centre ratings as ``rating - 2.5`` when implicit mode and the shift are on.

    With either flag off the ratings pass through unchanged.  Centring makes
    ratings below 2.5 negative, which implicit training reads as dislike.
    """
    if implicit and shift:
        return ratings.withColumn("rating", F.col("rating") - F.lit(RATING_SHIFT))
    return ratings
