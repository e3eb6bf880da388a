"""Model versions: bit-identical round trips, checks, and safe replacement."""

from __future__ import annotations

import math

import pytest

from cinerank.sources import tables

VECTORS = "id bigint, features array<float>"


def test_table_overwrite_and_append(spark, tmp_path):
    table = str(tmp_path / "recs")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    tables.write_table(spark, a, table, "overwrite")
    tables.write_table(spark, b, table, "append")
    assert sorted(r.x for r in tables.read_table(spark, table).collect()) == [1, 2]
    tables.write_table(spark, b, table, "overwrite")
    assert [r.x for r in tables.read_table(spark, table).collect()] == [2]


def test_failed_write_leaves_table_contents(spark, tmp_path):
    table = str(tmp_path / "recs")
    tables.write_table(spark, spark.createDataFrame([(1,)], "x int"), table)
    failing = spark.range(3).selectExpr("CAST(raise_error('boom') AS INT) AS x")
    with pytest.raises(Exception):
        tables.write_table(spark, failing, table)
    assert [r.x for r in tables.read_table(spark, table).collect()] == [1]


def test_load_or_train_falls_back_to_training(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from cinerank.plans import batch

    src = f"{data_root}/sf0.001"
    tables_dir = tmp_path / "tables"
    tables_dir.mkdir()
    for name in ("movie_ratings", "item_vectors"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(tables_dir / f"{name}.parquet"))
    # A user table with one vector of the wrong length makes the stored model unreadable.
    users = spark.read.parquet(f"{src}/user_vectors.parquet")
    broken = users.withColumn("features", F.when(F.col("user_id") == users.first().user_id, F.array(F.lit(1.0).cast("float"))).otherwise(F.col("features")))
    broken.write.parquet(str(tables_dir / "user_vectors.parquet"))
    factors = batch.load_or_train_model(spark, str(tables_dir))
    trained_users = factors.where("side = 'user'").count()
    assert 0 < trained_users <= batch.read_ratings_table(spark, src).select("user_id").distinct().count()
    assert factors.where(F.size("features") != 10).count() == 0
    assert factors.schema["id"].dataType.simpleString() == "bigint"
    stored = batch.load_or_train_model(spark, src)
    assert stored.count() == users.count() + spark.read.parquet(f"{src}/item_vectors.parquet").count()
    forced = batch.load_or_train_model(spark, src, force=True)
    assert forced.where(F.size("features") != 10).count() == 0
