"""JSON exports of recommendation lists.

Lists arrive nested (one row per query, items best first) straight from the
scorer, so turning them into JSON is a narrow projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keep JSON nulls (a missing visitor id is written as null, not dropped).
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def response_json(items: Column, user: Column) -> Column:
    """A JSON array of ``{userId, productId, score}`` objects, in array order."""
    objects = F.transform(
        items,
        lambda e: F.struct(user.alias("userId"), e["item_id"].alias("productId"), e["score"].alias("score")),
    )
    return F.to_json(objects, _JSON_OPTIONS)


def request_responses(nested: DataFrame, key: str, user: str, column: str, worst_first: bool = False) -> DataFrame:
    """``key, json`` per request; lists are best first unless ``worst_first``."""
    items = F.reverse(F.col(column)) if worst_first else F.col(column)
    return nested.select(key, response_json(items, F.col(user)).alias("json"))


def nest_ranked(flat: DataFrame, keys: list[str], rank: str = "rank") -> DataFrame:
    """Flat ranked rows as one row per key with ``recommendations`` best first.

    Used when lists come from elsewhere than the scorer; it shuffles by key.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank), F.col("item_id"), F.col("score"))))
    return flat.groupBy(*keys).agg(
        F.transform(entries, lambda e: F.struct(e["item_id"].alias("item_id"), e["score"].alias("score"))).alias(
            "recommendations"
        )
    )


def write_user_lists_json(nested: DataFrame, folder: str) -> None:
    """Write one JSON record ``{user_id, recommendations: [...]}`` per user."""
    nested.select("user_id", "recommendations").write.mode("errorifexists").json(folder)


def read_json_records(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """The exported records as ``key, json`` rows, exactly as written."""
    text = spark.read.text(folder)
    return text.select(F.get_json_object("value", f"$.{key}").cast("bigint").alias(key), F.col("value").alias("json"))
