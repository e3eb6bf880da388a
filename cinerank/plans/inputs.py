"""The tables that jobs read, and where they keep what later runs find again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.settings import new_run_dir, table_path
from cinerank.sources import ratings


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings feed as it arrived."""
    return ratings.read_feed(spark, table_path(tables_dir, "movie_ratings"))


def usable_ratings(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ratings the trainer can use (ids within 32 bits)."""
    return ratings.read_ratings_table(spark, table_path(tables_dir, "movie_ratings"), keep).rows


def rated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with user, movie and rating present; ids kept as BIGINT."""
    return feed(spark, tables_dir).where("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL")


def stored_model(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored factor model as (users, items), each ``id, features``."""
    users = table(spark, tables_dir, "user_vectors").select(F.col("user_id").alias("id"), "features")
    items = table(spark, tables_dir, "item_vectors").select(F.col("movie_id").alias("id"), "features")
    return users, items


def location(spark: SparkSession, state_dir: str | None, name: str) -> str:
    """Where a job keeps what later runs find again: below ``state_dir``, or in a fresh folder without one."""
    return f"{state_dir.rstrip('/')}/{name}" if state_dir else new_run_dir(spark, name)
