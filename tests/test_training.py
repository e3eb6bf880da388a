"""Laws every trained model must satisfy (factors have no exact oracle)."""

from __future__ import annotations

import math
import re
import time

import pytest
from pyspark.sql import functions as F

from cinerank.functions.vectors import dot
from cinerank.operators.split import split_ratings
from cinerank.plans import batch, inputs


@pytest.fixture(scope="module")
def usable(spark, sf001):
    return batch.read_ratings_table(spark, sf001).cache()


def mean_rmse(rows):
    mean = rows.agg(F.avg("rating")).first()[0]
    return math.sqrt(rows.agg(F.avg((F.col("rating") - mean) ** 2)).first()[0])


def check_shape(factors, usable, rank=10):
    assert factors.where(F.size("features") != rank).count() == 0
    finite = F.forall("features", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    assert factors.where(~finite).count() == 0
    assert factors.where("side = 'user'").count() == usable.select("user_id").distinct().count()
    assert factors.where("side = 'item'").count() == usable.select("item_id").distinct().count()


def test_train_model_stores_a_committed_version(spark, sf001):
    factors = batch.train_model(spark, sf001)
    assert factors.where(F.size("features") != 10).count() == 0
    assert factors.where("side = 'item'").count() > 0


def test_sweep_reports_one_row_per_configuration(spark, sf001):
    report = batch.sweep_configurations(
        spark, sf001, configurations=((False, False, True, 5, 10), (True, True, False, 3, 2))
    ).collect()
    assert len(report) == 2
    for r in report:
        assert math.isfinite(r.mse) and r.rmse == pytest.approx(math.sqrt(r.mse))


def test_refresh_stores_report_with_the_model(spark, data_root, tmp_path):
    rows = inputs.usable_ratings(spark, f"{data_root}/sf0.001", keep=("rating_id",))
    _, report, folder = batch.refresh_model(spark, rows, str(tmp_path / "models"))
    stored = spark.read.json(f"{folder}/report").first()
    assert stored.scored == report.first().scored > 0
    assert stored.rmse == pytest.approx(math.sqrt(stored.mse))


def test_full_grid_reports_every_configuration_once(spark, data_root, monkeypatch):
    assert len(batch.FULL_SWEEP) == len(set(batch.FULL_SWEEP)) == 28
    few = ((False, False, True, 3, 2), (True, False, False, 3, 2), (True, True, True, 2, 2))
    monkeypatch.setattr(batch, "FULL_SWEEP", few)
    report = batch.sweep_grid(spark, f"{data_root}/sf0.001").collect()
    assert {tuple(r)[:5] for r in report} == set(few) and len(report) == 3
    assert all(abs(r.rmse**2 - r.mse) < 1e-9 for r in report)
    assert min(r.rmse for r in report if r.implicit) > max(r.rmse for r in report if not r.implicit)
