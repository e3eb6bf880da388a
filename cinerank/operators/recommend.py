"""Recommendation operators over factor tables.

Known users, all users, similar items and anonymous visitors all reduce to
:func:`cinerank.operators.scoring.top_n_by_dot`; this module prepares the
query vectors (validating requests, resolving preferences, building taste
profiles) and shapes the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.preferences import request_entries, resolve_entries, visitor_requests_to_answer
from cinerank.operators.joins import skew_split_join
from cinerank.operators.scoring import all_pair_scores, profiles_from_entries, spread, top_n_by_dot, top_n_for_entries
from cinerank.settings import DEFAULT_N
from cinerank.sources.ratings import INT32_MAX, INT32_MIN


def known_user_requests(requests: DataFrame, default_n: int = DEFAULT_N) -> tuple[DataFrame, DataFrame]:
    """Split a known-user request log into requests to answer and rejects.

    NULL n means the default; n below 1 is rejected with reason ``bad_n``.
    Users that are NULL or outside the 32-bit id range are answered with no
    rows (they are unknown to any model), not rejected.
    """
    n = F.coalesce(F.col("n"), F.lit(default_n))
    valid = requests.select("request_id", "user_id", n.alias("n"))
    answer = valid.where(
        (F.col("n") >= 1) & F.col("user_id").isNotNull() & F.col("user_id").between(INT32_MIN, INT32_MAX)
    )
    rejects = valid.where(F.col("n") < 1).select("request_id", "user_id", F.lit("bad_n").alias("reason"))
    return answer, rejects


def recommend_for_requests(
    requests: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame, **scoring
) -> DataFrame:
    """Top n items per known-user request, best first.

    ``requests``: ``request_id, user_id, n`` (already validated).
    ``user_vectors``/``item_vectors``: ``id, features``.  Requests whose user
    has no vector give no rows.  Output: ``request_id, user_id, item_id,
    score, rank``.  The request log joins the user table by key (adaptive
    execution splits a hot user); the scoring itself needs no shuffle.
    """
    users = user_vectors.select(F.col("id").alias("user_id"), "features")
    queries = spread(requests).join(users, "user_id")
    return top_n_by_dot(
        queries, item_vectors, keys=("request_id", "user_id"), n="n", item_col="id", dealt_out=True, **scoring
    )


def recommend_all_users(
    user_vectors: DataFrame, item_vectors: DataFrame, n: int = DEFAULT_N, nested: str | None = "recommendations",
    **scoring,
) -> DataFrame:
    """Every user's top n, one row per user with an array best first (or flat)."""
    users = user_vectors.select(F.col("id").alias("user_id"), "features")
    return top_n_by_dot(users, item_vectors, keys=("user_id",), n=n, item_col="id", nested=nested, **scoring)


def flatten_recommendations(nested: DataFrame, column: str = "recommendations") -> DataFrame:
    """Nested per-user lists as flat ``user_id, item_id, score, rank`` rows."""
    return nested.select("user_id", F.posexplode(column).alias("pos", "r")).select(
        "user_id",
        F.col("r.item_id").alias("item_id"),
        F.col("r.score").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def lookup_recommendations(requests: DataFrame, stored: DataFrame, **skew) -> DataFrame:
    """Answer requests from stored per-user lists: the first min(n, list) entries.

    ``stored`` holds flat ``user_id, item_id, score, rank`` rows, ideally
    bucketed by user.  Users that dominate the request log are served from a
    broadcast of their own lists, so a hot user never lands in one task.
    """
    return skew_split_join(requests, stored, "user_id", **skew).where(F.col("rank") <= F.col("n")).select(
        "request_id", "user_id", "item_id", "score", "rank"
    )


def item_affinity(item_vectors: DataFrame, left: DataFrame | None = None, **scoring) -> DataFrame:
    """Dot product of every ordered pair of items, self-pairs included.

    ``left`` optionally restricts the first item to a subset, which is how the
    quadratic table should be used at scale.
    """
    src = (left if left is not None else item_vectors).select(F.col("id").alias("item_id"), "features")
    return all_pair_scores(src, item_vectors, keys=("item_id",), item_col="id", out_item="other_item_id", **scoring)


def similar_items(item_vectors: DataFrame, n: int = DEFAULT_N, **scoring) -> DataFrame:
    """For every item, the n other items of highest dot product."""
    src = item_vectors.select(F.col("id").alias("item_id"), "features")
    return top_n_by_dot(
        src, item_vectors, keys=("item_id",), n=n, item_col="id", exclude="item_id", out_item="other_item_id",
        **scoring,
    )


def visitor_profiles(aligned: DataFrame, rank: int, key: str = "request_id") -> DataFrame:
    """Rating-weighted sum of the resolved item vectors, one row per request (or other ``key``).

    A grouped sum of ``rank`` components: partial sums are combined map-side,
    so a request listing thousands of movies costs one row per task.
    """
    sums = [F.sum(F.col("rating") * F.col("features")[i].cast("double")).alias(f"_p{i}") for i in range(rank)]
    return aligned.groupBy(key).agg(*sums).select(
        key, F.array(*[F.col(f"_p{i}") for i in range(rank)]).alias("profile")
    )


def readable_profiles(requests: DataFrame, item_vectors: DataFrame, rank: int, **scoring) -> DataFrame:
    """Taste profiles of every readable request (``request_id, profile``).

    With a broadcastable catalogue each task builds its requests' profiles
    from the broadcast item vectors (no shuffle); otherwise preferences are
    resolved and summed with grouped aggregates.
    """
    readable = request_entries(requests).where(F.col("reason").isNull() | (F.col("reason") == "bad_n"))
    narrow = profiles_from_entries(readable, item_vectors, keys=("request_id",), item_col="id", **scoring)
    if narrow is not None:
        return narrow
    return visitor_profiles(resolve_entries(readable, item_vectors, item_col="id"), rank)


def visitor_item_scores(profiles: DataFrame, item_vectors: DataFrame, **scoring) -> DataFrame:
    """Every item's score for every profiled request: ``profile . v_j``."""
    return all_pair_scores(
        profiles, item_vectors, keys=("request_id",), vector="profile", item_col="id", out_item="item_id", **scoring
    )


def recommend_visitors(
    requests: DataFrame,
    item_vectors: DataFrame,
    rank: int,
    default_n: int = DEFAULT_N,
    with_ties: bool = False,
    **scoring,
) -> DataFrame:
    """Top n items for anonymous requests from the movies they rated.

    Requests are validated (malformed ones give nothing), preferences resolved
    (last rating wins, unknown movies ignored), a taste profile built, and
    every item scored as ``sum_i r_i (v_i . v_j) = profile . v_j`` - the
    re-associated form that never builds the item-item matrix.  With a
    broadcastable catalogue all of it happens inside the scoring tasks (no
    shuffle); otherwise profiles come from a grouped aggregate.  Output:
    ``request_id, visitor_id, item_id, score, rank, kept`` where ``kept`` is
    the number of rows kept for the request.
    """
    answer = visitor_requests_to_answer(requests, default_n)
    narrow = top_n_for_entries(
        answer, item_vectors, keys=("request_id", "visitor_id"), n="n", item_col="id",
        kept_col="kept", with_ties=with_ties, **scoring,
    )
    if narrow is not None:
        return narrow
    scoring.pop("prepared", None)
    profiles = visitor_profiles(resolve_entries(answer, item_vectors, item_col="id"), rank)
    queries = answer.drop("entries").join(profiles, "request_id")
    return top_n_by_dot(
        queries, item_vectors, keys=("request_id", "visitor_id"), vector="profile", n="n", item_col="id",
        kept_col="kept", with_ties=with_ties, rank=rank, dealt_out=True, **scoring,
    )
