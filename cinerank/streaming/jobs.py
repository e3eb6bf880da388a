"""Structured Streaming jobs: ingest, evaluate and answer requests as data arrives.

Every job reads a folder where new Parquet files land, keeps its progress in
a checkpoint folder and writes its results as tables.  Results are written
per micro-batch as a committed attempt of that batch id; readers keep the
newest committed attempt of each batch, so a batch replayed after a failure
supersedes its earlier output and each input row is counted exactly once
across stops and restarts, without anything being deleted.  No
watermark is used: late rows are never dropped.

The ``stream_*`` functions at the end run a job over a folder of tables
until it has caught up (``availableNow``) and return the resulting table.  With a
``state_dir`` a later run goes on where the last one stopped and reads only new files.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinerank.operators import evaluation, recommend
from cinerank.operators.preferences import reject_visitor_requests
from cinerank.operators.scoring import prepare_items
from cinerank.plans.inputs import location, stored_model
from cinerank.settings import DEFAULT_RANK, TrainSettings, new_run_dir, table_path
from cinerank.sources.ratings import FEED_SCHEMA, LINES_SCHEMA, ingest_rating_files, project_feed
from cinerank.sources.tables import write_bucketed

USER_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("user_id", T.LongType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)
VISITOR_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("visitor_id", T.LongType()),
        T.StructField("prefs", T.StringType()),
        T.StructField("item_ids", T.ArrayType(T.LongType())),
        T.StructField("item_ratings", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)
INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("rating_id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
# The order in which a user's ratings of a movie were made; the last one is current.
MADE_IN_ORDER = ("made_at", "received_at", "rating_id")
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
# Micro-batches after which the current ratings are written out as one table again.
COMPACT_EVERY = 16
RETRAIN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("new_ratings", T.LongType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("scored", T.LongType()),
        T.StructField("sse", T.DoubleType()),
    ]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived", T.LongType()),
        T.StructField("pending", T.LongType()),
    ]
)


# ---------------------------------------------------------------- plumbing


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving at ``source``.

    ``source`` is a folder, or a single file (then its folder is watched for
    that file name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table`` as a new committed attempt.

    Data goes to ``batch_id=<id>/attempt=<time>-<random>/`` and, once
    complete, a commit record to ``_commits/`` under the same partition
    names.  Nothing is overwritten or deleted: a replayed batch writes a new
    attempt, and readers keep only the newest committed attempt per batch.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    attempt = f"batch_id={batch_id}/attempt={stamp}-{uuid.uuid4().hex[:8]}"
    root = table.rstrip("/")
    df.write.mode("errorifexists").parquet(f"{root}/{attempt}")
    marker = df.sparkSession.createDataFrame([(batch_id,)], "committed_batch bigint")
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{attempt}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of the newest committed attempt of every batch in ``table``."""
    root = table.rstrip("/")
    try:
        commits = spark.read.json(f"{root}/_commits")
        data = spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    kept = data.join(newest, ["batch_id", "attempt"], "left_semi")
    return kept.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_to_end(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"
) -> StreamingQuery:
    """Process everything available now through ``handler``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def users_by_key(spark: SparkSession, users: DataFrame) -> DataFrame:
    """The user vectors as a table bucketed by ``id``, written once for a run.

    Micro-batches join it bucket by bucket, so they shuffle their own rows and never the user table.
    """
    folder = new_run_dir(spark, "user_vectors_by_key")
    return spark.table(write_bucketed(spark, users, folder, "user_vectors_" + folder.rsplit("/", 1)[-1], "id"))


# ---------------------------------------------------------------- jobs


def ingest_ratings(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Append usable feed rows to ``table`` and unusable ones to ``quarantine``.

    ``max_files`` caps the files taken per micro-batch (rate limiting).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = project_feed(batch, keep=("rating_id", "created_at"))
        write_batch(usable.rows.select(*INGESTED_SCHEMA.fieldNames()), table, batch_id)
        write_batch(usable.rejects, quarantine, batch_id)

    return run_to_end(read_stream(spark, source, FEED_SCHEMA, max_files), handle, checkpoint)


def ingest_rating_file_stream(
    spark: SparkSession, source: str, table: str, rejected: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Load each arriving file of rating lines strictly; list rejected files.

    Every line of a file arrives in the same micro-batch, so the whole-file
    verdict is taken within the batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = ingest_rating_files(batch)
        write_batch(result.rows, table, batch_id)
        write_batch(result.rejects, rejected, batch_id)

    return run_to_end(read_stream(spark, source, LINES_SCHEMA, max_files), handle, checkpoint)


def evaluate_stream(
    spark: SparkSession, source: str, users: DataFrame, items: DataFrame, rank: int, totals: str, checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Running count and squared-error sum of the model over arriving ratings.

    A global streaming aggregate whose state lives in the checkpoint, so a
    restart resumes the totals instead of recounting.
    """
    feed = read_stream(spark, source, FEED_SCHEMA, max_files).where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    )
    rows = feed.select("user_id", F.col("movie_id").alias("item_id"), "rating")
    scored = evaluation.predict_pairs(rows, users_by_key(spark, users), items, rank)
    err = F.col("rating") - F.col("prediction")
    running = scored.agg(F.count(F.lit(1)).alias("scored"), F.sum(err * err).alias("sse"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, totals, batch_id)

    return run_to_end(running, handle, checkpoint, output_mode="complete")


def latest_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The running totals as of the newest batch: ``scored, sse``."""
    rows = read_batches(spark, totals, TOTALS_SCHEMA)
    newest = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, "batch_id").select("scored", "sse")


def recommend_user_stream(
    spark: SparkSession, source: str, users: DataFrame, items: DataFrame, table: str, rejected: str, checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Answer arriving known-user requests, each exactly once.

    The catalogue is checked and broadcast once for the whole run, and the user vectors are kept by key.
    """
    prepared, users = prepare_items(items, item_col="id"), users_by_key(spark, users)

    def handle(batch: DataFrame, batch_id: int) -> None:
        answer, rejects = recommend.known_user_requests(batch)
        write_batch(recommend.recommend_for_requests(answer, users, items, prepared=prepared), table, batch_id)
        write_batch(rejects, rejected, batch_id)

    return run_to_end(read_stream(spark, source, USER_REQUESTS_SCHEMA, max_files), handle, checkpoint)


def recommend_visitor_stream(
    spark: SparkSession, source: str, items: DataFrame, rank: int, table: str, rejected: str, checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Answer arriving anonymous requests, each exactly once; list rejects.

    The catalogue is checked and broadcast once for the whole run.
    """
    prepared = prepare_items(items, item_col="id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = recommend.recommend_visitors(batch, items, rank, prepared=prepared).select(
            "request_id", "visitor_id", "item_id", "score", "rank",
            (F.col("kept") - F.col("rank") + 1).cast("int").alias("position"),
        )
        write_batch(recs, table, batch_id)
        write_batch(reject_visitor_requests(batch), rejected, batch_id)

    return run_to_end(read_stream(spark, source, VISITOR_REQUESTS_SCHEMA, max_files), handle, checkpoint)


def retrain_stream(
    spark: SparkSession,
    source: str,
    ratings_table: str,
    model_location: str,
    log_table: str,
    checkpoint: str,
    min_new_ratings: int = 10_000,
    settings: TrainSettings = TrainSettings(),
    max_files: int | None = None,
) -> StreamingQuery:
    """Append arriving ratings and retrain once enough new ones have arrived.

    Each batch appends its usable ratings and writes one progress row: the
    number of ratings not yet seen by a model, carried over from the previous
    batch's row.  At ``min_new_ratings`` or more the model is refreshed on
    the whole ratings table (fit on every rating, stored as a new committed
    version), a log row is written and the count starts again.  Nothing
    scans the ratings table to decide, and a replayed batch rewrites the
    same rows (a batch that already retrained is not trained again).
    """
    from cinerank.plans.batch import refresh_model

    progress_table = f"{log_table.rstrip('/')}_progress"

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable, seen = project_feed(batch, keep=("rating_id", "created_at")).rows, Observation()
        counted = usable.select(*INGESTED_SCHEMA.fieldNames()).observe(seen, F.count("*").alias("rows"))
        write_batch(counted, ratings_table, batch_id)
        arrived = seen.get["rows"]
        progress = read_batches(spark, progress_table, PROGRESS_SCHEMA)
        before = progress.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).first()
        pending = (before["pending"] if before else 0) + arrived
        done = read_batches(spark, log_table, RETRAIN_LOG_SCHEMA).where(F.col("batch_id") == batch_id).first()
        if done is None and pending >= min_new_ratings:
            all_ratings = read_batches(spark, ratings_table, INGESTED_SCHEMA)
            _, _, folder = refresh_model(spark, all_ratings, model_location, settings, hold_out=False)
            entry = [(batch_id, os.path.basename(folder), pending)]
            write_batch(spark.createDataFrame(entry, RETRAIN_LOG_SCHEMA), log_table, batch_id)
            done = entry
        if done is not None:
            pending = 0
        write_batch(spark.createDataFrame([(batch_id, arrived, pending)], PROGRESS_SCHEMA), progress_table, batch_id)

    return run_to_end(read_stream(spark, source, FEED_SCHEMA, max_files), handle, checkpoint)


def latest_made(rows: DataFrame) -> DataFrame:
    """The rating of each user and item that was made last; ``rows`` and result as in ``CURRENT_SCHEMA``.

    A rating without ``created_at`` counts as made when it was received.
    """
    made = rows.withColumn("made_at", F.coalesce("created_at", "received_at"))
    newest = F.max(F.struct(*MADE_IN_ORDER, "rating", "created_at")).alias("last")
    return made.groupBy("user_id", "item_id").agg(newest).select("user_id", "item_id", *[f"last.{c}" for c in CURRENT_SCHEMA.fieldNames()[2:]])


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The table that :func:`track_current_ratings` keeps: its last compacted state and the batches since."""
    numbered = T.StructType([T.StructField("batch_id", T.LongType()), *CURRENT_SCHEMA.fields])
    compacted = read_batches(spark, f"{table}_compacted", numbered)
    last = compacted.agg(F.max("batch_id")).first()[0]
    changes = read_batches(spark, table, numbered)
    if last is not None:
        changes = changes.where(F.col("batch_id") > last).unionByName(compacted.where(F.col("batch_id") == last))
    return latest_made(changes)


def track_current_ratings(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, max_files: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep each user's current rating of each movie as the feed arrives; unusable rows go to ``quarantine``.

    A micro-batch adds only its own latest ratings.  Which one is current is decided by when they were made, so
    late and repeated rows do no harm and the way the feed is cut makes no difference.  Every
    ``compact_every`` batches the table is written out whole, which bounds what a reader has to merge.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = project_feed(batch, keep=("rating_id", "created_at", "received_at"))
        write_batch(latest_made(usable.rows), table, batch_id)
        write_batch(usable.rejects, quarantine, batch_id)
        if (batch_id + 1) % compact_every == 0:
            write_batch(current_ratings(spark, table), f"{table}_compacted", batch_id)

    return run_to_end(read_stream(spark, source, FEED_SCHEMA, max_files), handle, checkpoint)


# ---------------------------------------------------------------- runs over a folder of tables


def stream_ingest_ratings(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The ratings table after streaming the whole feed in."""
    run = location(spark, state_dir, "stream_ingest_ratings")
    ingest_ratings(spark, table_path(tables_dir, "movie_ratings"), f"{run}/ratings", f"{run}/quarantine", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/ratings", INGESTED_SCHEMA)


def stream_ingest_rating_files(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Accepted lines after streaming every uploaded file in."""
    run = location(spark, state_dir, "stream_ingest_rating_files")
    ingest_rating_file_stream(
        spark, table_path(tables_dir, "rating_lines"), f"{run}/ratings", f"{run}/rejected", f"{run}/checkpoint"
    )
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("user_id", T.IntegerType()),
            T.StructField("item_id", T.IntegerType()),
            T.StructField("rating", T.DoubleType()),
        ]
    )
    return read_batches(spark, f"{run}/ratings", schema)


def stream_current_ratings(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each user's current rating of each movie after streaming the feed in."""
    run = location(spark, state_dir, "stream_current_ratings")
    source = table_path(tables_dir, "movie_ratings")
    track_current_ratings(spark, source, f"{run}/current", f"{run}/quarantine", f"{run}/checkpoint")
    return current_ratings(spark, f"{run}/current").drop("received_at")


def stream_evaluate_model(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Model error over the whole feed, accumulated by a streaming aggregate."""
    run = location(spark, state_dir, "stream_evaluate_model")
    users, items = stored_model(spark, tables_dir)
    evaluate_stream(spark, table_path(tables_dir, "movie_ratings"), users, items, DEFAULT_RANK,
                    f"{run}/totals", f"{run}/checkpoint")
    totals = latest_totals(spark, f"{run}/totals")
    mse = F.when(F.col("scored") > 0, F.col("sse") / F.col("scored"))
    return totals.select(F.col("scored").cast("bigint"), mse.alias("mse")).withColumn("rmse", F.sqrt("mse"))


def stream_recommend_users(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Answers to every known-user request of the log, streamed in."""
    run = location(spark, state_dir, "stream_recommend_users")
    users, items = stored_model(spark, tables_dir)
    recommend_user_stream(spark, table_path(tables_dir, "user_requests"), users, items,
                          f"{run}/recommendations", f"{run}/rejected", f"{run}/checkpoint")
    schema = T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rank", T.IntegerType()),
        ]
    )
    return read_batches(spark, f"{run}/recommendations", schema)


def stream_recommend_visitors(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Answers to every anonymous request of the log, streamed in."""
    run = location(spark, state_dir, "stream_recommend_visitors")
    _, items = stored_model(spark, tables_dir)
    recommend_visitor_stream(spark, table_path(tables_dir, "visitor_requests"), items, DEFAULT_RANK,
                             f"{run}/recommendations", f"{run}/rejected", f"{run}/checkpoint")
    schema = T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("visitor_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("position", T.IntegerType()),
        ]
    )
    return read_batches(spark, f"{run}/recommendations", schema)


def stream_retrain_on_new_ratings(
    spark: SparkSession, tables_dir: str, min_new_ratings: int = 10_000, state_dir: str | None = None
) -> DataFrame:
    """The retrain log after streaming the feed: one row per model refresh."""
    run = location(spark, state_dir, "stream_retrain_on_new_ratings")
    retrain_stream(spark, table_path(tables_dir, "movie_ratings"), f"{run}/ratings", f"{run}/models",
                   f"{run}/retrains", f"{run}/checkpoint", min_new_ratings)
    return read_batches(spark, f"{run}/retrains", RETRAIN_LOG_SCHEMA)
