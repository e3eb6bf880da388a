"""JSON exports parse back to exactly the rows they were made from."""

from __future__ import annotations

import json

from cinerank.plans import batch


def _lists(rows, key, order):
    out = {}
    for r in sorted(rows, key=lambda r: (r[key], r[order])):
        out.setdefault(r[key], []).append(r)
    return out


def test_user_json_parses_back_best_first(spark, odd):
    recs = _lists(batch.recommend_known_users(spark, odd).collect(), "request_id", "rank")
    exported = {r.request_id: json.loads(r.json) for r in batch.export_user_recommendations_json(spark, odd).collect()}
    assert set(exported) == set(recs)
    for request_id, items in exported.items():
        expected = [(r.user_id, r.item_id, r.score) for r in recs[request_id]]
        assert [(o["userId"], o["productId"], o["score"]) for o in items] == expected


def test_visitor_json_parses_back_worst_first(spark, odd):
    recs = _lists(batch.recommend_visitors(spark, odd).collect(), "request_id", "position")
    exported = {r.request_id: json.loads(r.json) for r in batch.export_visitor_recommendations_json(spark, odd).collect()}
    assert set(exported) == set(recs)
    for request_id, items in exported.items():
        expected = [(r.visitor_id, r.item_id, r.score) for r in recs[request_id]]
        assert [(o["userId"], o["productId"], o["score"]) for o in items] == expected
        assert all("userId" in o for o in items)


def test_all_users_json_records(spark, odd):
    nested = {r.user_id: [(e.item_id, e.score) for e in r.recommendations]
              for r in batch.recommend_all_users(spark, odd).collect()}
    exported = batch.export_all_recommendations_json(spark, odd).collect()
    assert len(exported) == len(nested)
    for r in exported:
        record = json.loads(r.json)
        assert record["user_id"] == r.user_id
        assert [(e["item_id"], e["score"]) for e in record["recommendations"]] == nested[r.user_id]


def test_refresh_and_recommend_writes_every_users_top6(spark, data_root):
    tables = f"{data_root}/sf0.001"
    recs = batch.refresh_and_recommend(spark, tables)
    per_user = {r.user_id: r.c for r in recs.groupBy("user_id").count().withColumnRenamed("count", "c").collect()}
    users = batch.read_ratings_table(spark, tables).select("user_id").distinct().count()
    assert 0 < len(per_user) <= users
    assert set(per_user.values()) == {6}


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from cinerank.__main__ import jobs, main

    assert {"recommend_known_users", "stream_recommend_visitors", "train_model"} <= set(jobs())
    out = str(tmp_path / "out")
    assert main(["similar_items", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == batch.similar_items(spark, f"{data_root}/sf0.001").count()
