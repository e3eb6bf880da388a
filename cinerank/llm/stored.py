"""Cutting a job's lineage with tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinerank.settings import new_run_dir


def stored(rows: DataFrame, name: str, **options) -> DataFrame:
    """Write ``rows`` to a fresh folder below ``spark.checkpoint.dir`` and return the table read from it.

    Later steps then start from files that outlive any executor, and the plan
    so far runs once however often the table is read.  ``options`` are the Parquet writer's.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
