"""Streaming jobs resume from their checkpoint without loss or duplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinerank.operators import evaluation, recommend
from cinerank.plans import batch, inputs
from cinerank.settings import table_path
from cinerank.streaming import jobs
from oracle import reference_sql, same_rows


def _land(df, source, name):
    """Write ``df`` as new Parquet files arriving directly in ``source``."""
    staging = source.parent / f"staging-{name}"
    df.write.parquet(str(staging))
    source.mkdir(exist_ok=True)
    for f in staging.glob("*.parquet"):
        f.rename(source / f"{name}-{f.name}")


def test_ingest_resumes_after_restart(spark, odd, tmp_path):
    feed = spark.read.parquet(table_path(odd, "movie_ratings"))
    source = tmp_path / "feed"
    _land(feed.where("rating_id % 2 = 0"), source, "early")
    out, bad, ck = str(tmp_path / "out"), str(tmp_path / "bad"), str(tmp_path / "ck")
    jobs.ingest_ratings(spark, str(source), out, bad, ck)
    first = jobs.read_batches(spark, out, jobs.INGESTED_SCHEMA).count()
    _land(feed.where("rating_id % 2 = 1"), source, "late")
    jobs.ingest_ratings(spark, str(source), out, bad, ck, max_files=1)
    jobs.ingest_ratings(spark, str(source), out, bad, ck)
    cols = ["rating_id", "user_id", "item_id", "rating"]
    got = jobs.read_batches(spark, out, jobs.INGESTED_SCHEMA).select(cols)
    expected = inputs.usable_ratings(spark, odd, keep=("rating_id",)).select(cols)
    assert 0 < first < got.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    quarantined = jobs.read_batches(spark, bad, batch.quarantined_ratings(spark, odd).schema)
    assert quarantined.count() == batch.quarantined_ratings(spark, odd).count()


def test_replayed_batch_replaces_its_output(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    jobs.write_batch(df, table, 0)
    jobs.write_batch(df.where("x = 2"), table, 0)
    jobs.write_batch(df.limit(1), table, 1)
    # An attempt whose commit record is missing (a crash mid-write) is ignored.
    df.write.parquet(f"{table}/batch_id=1/attempt=99999999T000000000000Z-deadbeef")
    assert sorted(r.x for r in jobs.read_batches(spark, table, df.schema).collect()) == [1, 2]


def test_running_error_totals_survive_restart(spark, odd, tmp_path):
    feed = spark.read.parquet(table_path(odd, "movie_ratings"))
    source = tmp_path / "feed"
    _land(feed.where("rating_id % 3 = 0"), source, "a")
    users = spark.read.parquet(table_path(odd, "user_vectors")).select(F.col("user_id").alias("id"), "features")
    items = spark.read.parquet(table_path(odd, "item_vectors")).select(F.col("movie_id").alias("id"), "features")
    totals, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    jobs.evaluate_stream(spark, str(source), users, items, 10, totals, ck)
    _land(feed.where("rating_id % 3 <> 0"), source, "b")
    jobs.evaluate_stream(spark, str(source), users, items, 10, totals, ck, max_files=1)
    got = jobs.latest_totals(spark, totals).first()
    expected = evaluation.error_metrics(batch.predict_pairs(spark, odd)).first()
    assert got.scored == expected.scored
    assert abs(got.sse / got.scored - expected.mse) < 1e-9


def test_rating_files_each_processed_once(spark, odd, tmp_path):
    lines = spark.read.parquet(table_path(odd, "rating_lines"))
    source = tmp_path / "files"
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    half = names[: len(names) // 2]
    _land(lines.where(F.col("file_name").isin(half)), source, "a")
    out, rej, ck = str(tmp_path / "out"), str(tmp_path / "rej"), str(tmp_path / "ck")
    jobs.ingest_rating_file_stream(spark, str(source), out, rej, ck, max_files=1)
    _land(lines.where(~F.col("file_name").isin(half)), source, "b")
    jobs.ingest_rating_file_stream(spark, str(source), out, rej, ck, max_files=1)
    expected = batch.ingest_rating_files(spark, odd)
    got = jobs.read_batches(spark, out, expected.schema)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rejected = batch.rejected_rating_files(spark, odd)
    assert jobs.read_batches(spark, rej, rejected.schema).count() == rejected.count()


def test_current_ratings_do_not_depend_on_how_the_feed_is_cut(spark, odd, tmp_path):
    feed = spark.read.parquet(table_path(odd, "movie_ratings"))
    for k in range(5):
        _land(feed.where(f"rating_id % 5 = {4 - k}").coalesce(1), tmp_path / "feed", f"part{k}")
    where = [str(tmp_path / name) for name in ("current", "quarantine", "checkpoint")]
    jobs.track_current_ratings(spark, str(tmp_path / "feed"), *where, max_files=1, compact_every=2)
    compacted = jobs.read_batches(spark, f"{where[0]}_compacted", jobs.CURRENT_SCHEMA)
    assert compacted.count() > 0
    ok, detail = same_rows(jobs.current_ratings(spark, where[0]).drop("received_at"), reference_sql("stream_current_ratings"), odd)
    assert ok, detail


def test_micro_batches_do_not_shuffle_the_user_table(spark, odd):
    users, items = inputs.stored_model(spark, odd)
    requests = spark.read.parquet(table_path(odd, "user_requests"))
    answer, _ = recommend.known_user_requests(requests)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = [
            recommend.recommend_for_requests(answer, table, items)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
            for table in (users, jobs.users_by_key(spark, users))
        ]
        assert shuffles == [2, 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
