"""Jobs on ratings that came in after training: solved vectors, chosen models, ageing, large catalogues."""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.operators import audience, evaluation, feedback
from cinerank.sources import tables

VECTORS = "id long, features array<float>"
RATINGS = "user_id long, item_id long, rating double"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_ratings_are_brought_together_before_they_are_summed(spark, capsys):
    ratings = spark.createDataFrame([(u % 50, float(u % 5), [1.0, u % 3.0]) for u in range(500)], "user_id long, rating double, features array<double>")
    solved = feedback.solve_vectors(ratings.repartition(10), "user_id", 2)
    assert solved.count() == 50
    solved.explain()
    below_first_sums = capsys.readouterr().out.rpartition("HashAggregate")[2]
    assert "REBALANCE_PARTITIONS_BY_COL" in below_first_sums and "hashpartitioning(user_id" in below_first_sums


def test_audience_equals_brute_force_and_first_limits_hold(spark, monkeypatch):
    random = np.random.default_rng(5)  # whole numbers, so that many users tie
    items, users = ({k: random.integers(-3, 4, 4).tolist() for k in range(n)} for n in (40, 400))
    rated = {(int(u), int(i)) for u, i in zip(random.integers(0, 400, 900), random.integers(0, 40, 900))} | {(u, 1) for u in range(390)}
    expected, least = [], {}
    for i, v in items.items():
        best = sorted((-float(np.dot(v, x)), u) for u, x in users.items() if (u, i) not in rated)[:5]
        expected += [(i, u, -score, place + 1) for place, (score, u) in enumerate(best)]
        least[i] = -best[-1][0]
    monkeypatch.setattr(audience, "FIRST_USERS", 50)
    tables = [spark.createDataFrame([(k, list(map(float, v))) for k, v in side.items()], VECTORS) for side in (items, users)]
    pairs = spark.createDataFrame(sorted(rated), "user_id long, item_id long")
    assert rows(audience.find_audience(*tables, pairs.unionByName(pairs), 5)) == sorted(expected)
    limits = {r.id: r.features[-1] for r in audience._with_limits(*tables, pairs, 5).collect()}
    assert all(limits[i] <= least[i] for i in items) and sum(np.isfinite(limits[i]) for i in items) >= 35


def test_lists_without_liked_items(spark):
    lists = spark.createDataFrame([(1, [(5, 1.0)])], "user_id long, recommendations array<struct<item_id: long, score: double>>")
    items = spark.createDataFrame([(5, [1.0])], VECTORS)
    none = spark.createDataFrame([(1, 5, 2.5), (2, 5, 4.0), (1, 6, 4.0)], RATINGS)
    assert tuple(evaluation.list_quality(lists, none, items).first()) == (0, 0, None, None, None)
