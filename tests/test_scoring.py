"""The scorer's two physical plans agree, and its edge cases hold."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.operators import scoring
from cinerank.operators.scoring import all_pair_scores, prepare_items, top_n_by_dot
from cinerank.plans.batch import ordinal_positions

BLOCKED = {"max_broadcast_bytes": 0, "items_per_block": 37}


@pytest.fixture(scope="module")
def items(spark, sf001):
    return spark.read.parquet(f"{sf001}/item_vectors.parquet").select(F.col("movie_id").alias("item_id"), "features")


@pytest.fixture(scope="module")
def users(spark, sf001):
    return spark.read.parquet(f"{sf001}/user_vectors.parquet").where("user_id % 7 = 0")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_all_pairs_blocked_equals_broadcast(items):
    left = items.where("item_id % 11 = 0")
    a = all_pair_scores(left, items, keys=["item_id"])
    b = all_pair_scores(left, items, keys=["item_id"], **BLOCKED)
    assert rows(a) == rows(b)
    assert a.count() == left.count() * items.count()


def test_nested_blocked_equals_broadcast(users, items):
    a = top_n_by_dot(users, items, keys=["user_id"], n=4, nested="recs")
    b = top_n_by_dot(users, items, keys=["user_id"], n=4, nested="recs", **BLOCKED)
    assert rows(a) == rows(b)


def test_kept_counts_and_variable_n(spark, users, items):
    q = users.withColumn("n", (F.col("user_id") % 4).cast("int") * 300)
    a = top_n_by_dot(q, items, keys=["user_id"], n="n", kept_col="kept")
    b = top_n_by_dot(q, items, keys=["user_id"], n="n", kept_col="kept", **BLOCKED)
    assert rows(a) == rows(b)
    p = items.count()
    per_user = {r.user_id: (r.c, r.k) for r in a.groupBy("user_id").agg(F.count("*").alias("c"), F.max("kept").alias("k")).collect()}
    for r in q.collect():
        want = min(r.n, p)
        assert per_user.get(r.user_id, (0, 0)) == ((want, want) if want else (0, 0))


def test_constant_n_below_one_gives_nothing(users, items):
    assert top_n_by_dot(users, items, keys=["user_id"], n=0).count() == 0


def test_prepared_catalogue_is_reused_and_bounded(users, items):
    prepared = prepare_items(items)
    assert prepared is not None and prepared.n_items == items.count()
    assert rows(top_n_by_dot(users, items, keys=["user_id"], n=3, prepared=prepared)) == rows(
        top_n_by_dot(users, items, keys=["user_id"], n=3)
    )
    assert prepare_items(items, max_broadcast_bytes=8) is None


def test_ordinal_positions_follow_id_order(spark):
    ids = [3, 10**12, -5, 7, 8, 2**40, 0, 99]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    got = {r.k: r.pos for r in ordinal_positions(df, "k", ranges=3).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(ids))}


def test_blocked_plan_without_partition_coalescing(spark, users, items):
    # With coalescing off, every group lands in its own shuffle partition, so
    # the two sides of the blocked plan must agree on their group keys exactly.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        a = top_n_by_dot(users, items, keys=["user_id"], n=5)
        b = top_n_by_dot(users, items, keys=["user_id"], n=5, **BLOCKED)
        assert rows(a) == rows(b)
        assert b.select("user_id").distinct().count() == users.count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_key_names_must_not_collide_with_outputs(users, items):
    with pytest.raises(ValueError):
        top_n_by_dot(items, items, keys=["item_id"], n=3)


def test_hot_group_ranking_on_feed_rows(spark, sf001):
    from pyspark.sql import Window

    from cinerank.operators.joins import hot_keys
    from cinerank.operators.ranking import top_n_with_ties_per_group
    from cinerank.plans import inputs

    rows = inputs.rated_rows(spark, sf001).select("user_id", F.col("movie_id").alias("item_id"), "rating")
    assert len(hot_keys(rows, "user_id", max_hot_keys=1000, min_rows=150)) > 0
    split = top_n_with_ties_per_group(rows, ["user_id"], "rating", 6, max_hot_keys=1000, min_rows=150)
    plain = rows.withColumn("rank", F.rank().over(Window.partitionBy("user_id").orderBy(F.desc("rating")))).where(
        "rank <= 6"
    )
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_blocks_out_of_reach_are_not_scored(spark, monkeypatch):
    scored = []
    blocks = scoring.catalogue_blocks
    monkeypatch.setattr(scoring, "catalogue_blocks", lambda *a, **k: (scored.append(b) or b for b in blocks(*a, **k)))
    # Vectors shrink with the id; the 200 longest but one point away from the query.
    items = spark.createDataFrame([(i, [(-1.0) ** (i > 0) * 1000.0 / (i + 1), 1.0 / (i + 1)]) for i in range(2_000)], "item_id long, features array<float>")
    queries = spark.createDataFrame([(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 0.0]), (4, None)], "q long, features array<float>")
    for ties in (False, True):
        expected = rows(top_n_by_dot(queries.where("q = 2"), items, keys=["q"], n=3, with_ties=ties))
        scored.clear()
        found = top_n_by_dot(queries.where("q = 2"), items, keys=["q"], n=3, with_ties=ties, max_broadcast_bytes=0, items_per_block=100)
        assert rows(found) == expected and 1 <= len(scored) <= 3
        whole = top_n_by_dot(queries, items, keys=["q"], n=3, with_ties=ties, max_broadcast_bytes=0, items_per_block=300)
        assert rows(whole) == rows(top_n_by_dot(queries, items, keys=["q"], n=3, with_ties=ties))


def test_results_leave_a_task_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(scoring, "_OUTPUT_CELLS", 100)
    batch = pa.RecordBatch.from_pydict({"n": pa.array([10] * 25 + [None, 10**6, 3], pa.int32())})
    parts = list(scoring._slices(batch, "n", 500))
    assert sum(map(len, parts)) == len(batch) and max(len(part) for part in parts) <= 11
    assert [len(part) for part in scoring._slices(batch, 50, 500)] == [1] + [2] * 13 + [1]


def test_large_catalogues_are_scored_in_little_memory():
    random = np.random.default_rng(3)
    items, queries = random.integers(-8, 9, (100_000, 10)) / 4, random.integers(-8, 9, (60, 10)) / 4
    queries[0] = 0
    tracemalloc.start()
    row, item, score, rank, _ = scoring._top_for_rows(queries, np.full(60, 6), scoring.ItemMatrix(np.arange(100_000), items), None)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    best = np.argsort(-(queries @ items.T), axis=1, kind="stable")[:, :6]
    assert np.array_equal(item.reshape(60, 6), best) and np.array_equal(rank.reshape(60, 6)[0], np.arange(1, 7))
    assert np.array_equal(score, (queries @ items.T)[row, item])
    assert most < 60e6
