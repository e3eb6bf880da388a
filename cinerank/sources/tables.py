"""Result tables: the recommendations table, written safely.

A path-based table is a folder of immutable write batches, each committed by
a small record written after its data::

    <table>/batch=<utc timestamp>-<random>/             Parquet rows
    <table>/_commits/batch=<utc timestamp>-<random>/    JSON: mode

The table's contents are the newest ``overwrite`` batch plus every later
``append`` batch.  A write that fails before its commit record exists is
invisible, so a failed overwrite leaves the previous contents in place.
Reading is a DataFrame plan: one aggregate finds the newest overwrite and
the commit records select the live batches with a semi join.  Only that
one value reaches the driver, and nothing is deleted.

A relational database is also supported through JDBC; there Spark's own
overwrite and append semantics apply.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(spark: SparkSession, rows: DataFrame, table: str, mode: str = "overwrite") -> str:
    """Write ``rows`` as a new batch of the table at ``table``; returns the batch folder."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    batch = f"batch={stamp}-{uuid.uuid4().hex[:8]}"
    root = table.rstrip("/")
    rows.write.mode("errorifexists").parquet(f"{root}/{batch}")
    marker = spark.createDataFrame([(mode,)], "mode string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{batch}")
    return f"{root}/{batch}"


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Current contents of a table written by :func:`write_table`."""
    root = table.rstrip("/")
    try:
        commits = spark.read.json(f"{root}/_commits")
        data = spark.read.parquet(root)
    except AnalysisException:
        if schema is None:
            raise FileNotFoundError(f"no committed data in table {table}")
        return spark.createDataFrame([], schema)
    start = commits.where(F.col("mode") == "overwrite").agg(F.max("batch")).first()[0]
    live = commits if start is None else commits.where(F.col("batch") >= start)
    rows = data.join(live.select("batch"), "batch", "left_semi").drop("batch")
    if schema is not None:
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return rows


def write_jdbc(rows: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    """Save rows to a relational table (Spark's JDBC writer, in parallel)."""
    rows.write.jdbc(url, table, mode=mode, properties=properties or {})


def write_bucketed(
    spark: SparkSession, rows: DataFrame, location: str, name: str, key: str, buckets: int | None = None
) -> str:
    """Write rows bucketed and sorted by ``key`` as the catalog table ``name``.

    The table is external (its data lives at ``location``).  Later joins on
    ``key`` read the buckets in place and shuffle only the other side.  The
    bucket count defaults to the session's shuffle partitions.  Returns the
    table name.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.repartition(buckets, key)  # one file per bucket
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .format("parquet")
        .option("path", location)
        .mode("errorifexists")
        .saveAsTable(name)
    )
    return name
