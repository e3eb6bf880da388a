"""The keyed split is reproducible, independent of partitioning, and 80/20."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinerank.operators.split import split_ratings


def test_split_is_independent_of_partitioning(spark):
    df = spark.range(0, 200_000).withColumnRenamed("id", "rating_id")
    a = split_ratings(df).where("is_train").select("rating_id")
    b = split_ratings(df.repartition(37)).where("is_train").select("rating_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = split_ratings(df).agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.01


def test_split_share_per_large_group(spark, sf001):
    from cinerank.plans.batch import split_ratings as job

    df = job(spark, sf001)
    per_item = df.groupBy("item_id").agg(F.count("*").alias("c"), F.avg(F.col("is_train").cast("double")).alias("s"))
    big = per_item.where("c >= 2000").collect()
    assert big and all(abs(r.s - 0.8) < 0.05 for r in big)
    assert abs(df.agg(F.avg(F.col("is_train").cast("double"))).first()[0] - 0.8) < 0.02


def test_seed_changes_membership(spark):
    df = spark.range(0, 10_000).withColumnRenamed("id", "rating_id")
    a = split_ratings(df, seed=7856).where("is_train")
    b = split_ratings(df, seed=1).where("is_train")
    assert a.exceptAll(b).count() > 500


def test_holdout_error_tracks_whole_feed_error(spark, data_root):
    from cinerank.plans import batch

    tables = f"{data_root}/sf0.1"
    whole = batch.evaluate_stored_model(spark, tables).first()
    held = batch.evaluate_holdout(spark, tables).first()
    assert 0.18 <= held.scored / whole.scored <= 0.22
    assert abs(held.mse - whole.mse) <= 0.1 * whole.mse
    assert abs(held.rmse**2 - held.mse) < 1e-12
