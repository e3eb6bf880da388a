"""Hand-checked cases on a rank-2 model whose ids have gaps and ties."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators import evaluation, recommend
from cinerank.operators.split import shift_ratings

ITEMS = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0]), (5, [2.0, 0.5]),
         (8, [-1.0, 0.5]), (13, [0.5, 2.0]), (21, [1.0, 1.0])]
PLANS = {
    "broadcast": {},
    "blocked": {"max_broadcast_bytes": 0, "items_per_block": 2},
}
VISITOR_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("prefs", T.StringType()),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
    T.StructField("item_ratings", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.IntegerType()),
])
VECTORS = "id bigint, features array<float>"


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, VECTORS)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(1, [2.0, 1.0])], VECTORS)


def visitors(spark, rows):
    return spark.createDataFrame(
        [(i, 1000000, text, None, None, n) for i, (text, n) in enumerate(rows)], VISITOR_SCHEMA
    )


@pytest.mark.parametrize("plan", PLANS)
def test_known_user_top3_breaks_ties_to_lower_id(spark, items, users, plan):
    req = spark.createDataFrame([(1, 1, 3)], "request_id bigint, user_id bigint, n int")
    rows = recommend.recommend_for_requests(req, users, items, **PLANS[plan]).orderBy("rank").collect()
    assert [(r.item_id, r.score, r.rank) for r in rows] == [(5, 4.5, 1), (3, 3.0, 2), (13, 3.0, 3)]


@pytest.mark.parametrize("plan", PLANS)
def test_visitor_top3_and_worst_first_position(spark, items, plan):
    recs = recommend.recommend_visitors(visitors(spark, [("1:5.0,2:2.0,3:4.0", 3)]), items, 2, **PLANS[plan])
    rows = recs.orderBy("rank").collect()
    assert [(r.item_id, r.score) for r in rows] == [(5, 21.0), (13, 16.5), (3, 15.0)]
    worst_first = [r.item_id for r in sorted(rows, key=lambda r: r.kept - r.rank + 1)]
    assert worst_first == [3, 13, 5]


@pytest.mark.parametrize("plan", PLANS)
def test_visitor_ties_keep_every_item_at_the_cut(spark, items, plan):
    recs = recommend.recommend_visitors(
        visitors(spark, [("1:5.0,2:2.0,3:4.0", 3)]), items, 2, with_ties=True, **PLANS[plan]
    )
    assert sorted((r.item_id, r.rank) for r in recs.collect()) == [(3, 3), (5, 1), (13, 2), (21, 3)]


@pytest.mark.parametrize("plan", PLANS)
def test_n_above_catalogue_returns_every_item(spark, items, plan):
    recs = recommend.recommend_visitors(visitors(spark, [("1:5.0,2:2.0,3:4.0", 100)]), items, 2, **PLANS[plan])
    assert recs.count() == 7


@pytest.mark.parametrize("plan", PLANS)
def test_similar_items_exclude_self(spark, items, plan):
    rows = recommend.similar_items(items, 3, **PLANS[plan]).where("item_id = 5").orderBy("rank").collect()
    assert [r.other_item_id for r in rows] == [3, 21, 1]


@pytest.mark.parametrize(
    "text",
    ["1:1.0,2:2.0,3:4.0,1:5.0", "1:5.0,2:2.0,3:4.0,99:5.0", "1:5.0:x,2:2.0,3:4.0,", " 1 : 5.0 ,2:2.0,3:4.0"],
)
def test_equivalent_requests_score_alike(spark, items, text):
    base = recommend.recommend_visitors(visitors(spark, [("1:5.0,2:2.0,3:4.0", 7)]), items, 2)
    other = recommend.recommend_visitors(visitors(spark, [(text, 7)]), items, 2)
    assert sorted((r.item_id, r.score) for r in base.collect()) == sorted((r.item_id, r.score) for r in other.collect())


def test_request_of_unknown_movies_gives_no_rows(spark, items):
    assert recommend.recommend_visitors(visitors(spark, [("99:5.0", 3)]), items, 2).count() == 0


def test_error_metrics_drop_unseen_pairs(spark, items, users):
    ratings = spark.createDataFrame(
        [(1, 1, 3.0), (1, 5, 4.5), (1, 2, 3.0), (1, 99, 1.0), (7, 1, 2.0)], "user_id bigint, item_id bigint, rating double"
    )
    m = evaluation.error_metrics(evaluation.predict_pairs(ratings, users, items, 2)).first()
    assert m.scored == 3
    assert m.mse == pytest.approx(1.666667, abs=1e-6)
    assert m.rmse == pytest.approx(1.290994, abs=1e-6)


def test_error_metrics_empty_gives_nulls(spark):
    empty = spark.createDataFrame([], "rating double, prediction double")
    m = evaluation.error_metrics(empty).first()
    assert (m.scored, m.mse, m.rmse) == (0, None, None)


def test_join_actuals_counts_each_rating_row_once(spark):
    actuals = spark.createDataFrame([(1, 1, 3.0), (1, 1, 4.0), (1, 1, 4.0)], "user_id int, item_id int, rating double")
    predictions = spark.createDataFrame([(1, 1, 2.0), (1, 1, 2.0)], "user_id int, item_id int, prediction double")
    assert evaluation.join_actuals(actuals, predictions).count() == 3


def test_shift_only_with_both_flags(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (1, 2, 2.5), (1, 3, 5.0)], "user_id int, item_id int, rating double")
    assert [r.rating for r in shift_ratings(df, True, True).orderBy("item_id").collect()] == [-2.0, 0.0, 2.5]
    for flags in [(True, False), (False, True), (False, False)]:
        assert [r.rating for r in shift_ratings(df, *flags).orderBy("item_id").collect()] == [0.5, 2.5, 5.0]


def test_known_user_requests_reject_n_below_one(spark):
    req = spark.createDataFrame(
        [(1, 1, 0), (2, 1, None), (3, None, 3), (4, 2**40, 3), (5, 1, -2)], "request_id bigint, user_id bigint, n int"
    )
    answer, rejects = recommend.known_user_requests(req)
    assert sorted((r.request_id, r.n) for r in answer.collect()) == [(2, 6)]
    assert sorted(r.request_id for r in rejects.collect()) == [1, 5]


def test_flatten_and_lookup(spark, items, users):
    nested = recommend.recommend_all_users(users, items, 3)
    flat = recommend.flatten_recommendations(nested)
    assert [(r.item_id, r.rank) for r in flat.orderBy("rank").collect()] == [(5, 1), (3, 2), (13, 3)]
    req = spark.createDataFrame([(9, 1, 2), (10, 1, 6), (11, 4, 2)], "request_id bigint, user_id bigint, n int")
    got = recommend.lookup_recommendations(req, flat).collect()
    assert sorted((r.request_id, r.rank) for r in got) == [(9, 1), (9, 2), (10, 1), (10, 2), (10, 3)]


def test_affinity_is_symmetric_dot_product(spark, items):
    aff = {(r.item_id, r.other_item_id): r.score for r in recommend.item_affinity(items).collect()}
    assert len(aff) == 49
    assert aff[(5, 5)] == 4.25 and aff[(5, 2)] == 0.5 and aff[(8, 5)] == -1.75
    assert all(aff[(a, b)] == aff[(b, a)] for a, b in aff)


def test_skew_split_join_matches_plain_join(spark):
    from cinerank.operators.joins import hot_keys, skew_split_join

    big = spark.range(0, 30_000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 = 0 THEN NULL ELSE id % 100 END AS k")
    small = spark.range(0, 50).selectExpr("id % 25 AS k", "id AS v")
    assert hot_keys(big, "k", max_hot_keys=10, min_rows=100) == [7]
    split = skew_split_join(big, small, "k", max_hot_keys=10, min_rows=100)
    plain = big.join(small, "k")
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


@pytest.mark.parametrize("plan", PLANS)
def test_null_visitor_ids_are_answered(spark, items, plan):
    # Made-up anonymous requests: one without a visitor id, one with the -1 placeholder.
    df = spark.createDataFrame(
        [(1, None, "1:5.0,2:2.0,3:4.0", None, None, 2), (2, -1, None, [13, 8], [1.0, 2.0], None)], VISITOR_SCHEMA
    )
    recs = recommend.recommend_visitors(df, items, 2, **PLANS[plan]).collect()
    assert sorted((r.request_id, r.visitor_id, r.rank) for r in recs) == [
        (1, None, 1), (1, None, 2)] + [(2, -1, k) for k in range(1, 7)]


def test_ties_per_group_keep_null_groups(spark):
    from cinerank.operators.ranking import top_n_with_ties_per_group

    df = spark.createDataFrame(
        [(None, 1, 5.0), (None, 2, 5.0), (None, 3, 4.0), (1, 4, 3.0), (1, 5, 3.0), (1, 6, 1.0)],
        "g int, item int, s double",
    )
    got = sorted((r.g or 0, r.item, r.rank) for r in top_n_with_ties_per_group(df, ["g"], "s", 1).collect())
    assert got == [(0, 1, 1), (0, 2, 1), (1, 4, 1), (1, 5, 1)]


def test_hot_groups_are_ranked_from_counts(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cinerank.operators.ranking import top_n_with_ties_per_group

    df = spark.range(0, 20_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 ELSE id % 97 END AS g", "id AS item", "CAST(id % 7 AS DOUBLE) AS s"
    )
    split = top_n_with_ties_per_group(df, ["g"], "s", 3, max_hot_keys=10, min_rows=1000)
    plain = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.desc("s")))).where("rank <= 3")
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


@pytest.mark.parametrize("plan", PLANS)
def test_readable_profiles_both_plans(spark, items, plan):
    df = spark.createDataFrame(
        [(1, None, "1:5.0,2:2.0,3:4.0,1:5.0", None, None, 0),
         (2, None, None, [99], [1.0], 6),
         (3, None, "bad", None, None, 6)],
        VISITOR_SCHEMA,
    )
    kwargs = {"max_broadcast_bytes": 0} if plan == "blocked" else {}
    got = {r.request_id: r.profile for r in recommend.readable_profiles(df, items, 2, **kwargs).collect()}
    assert got == {1: [9.0, 6.0]}
