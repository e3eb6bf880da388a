"""End-to-end batch jobs over a folder of tables.

Every job takes a ``SparkSession`` and the folder holding the input tables
(``movie_ratings``, ``rating_lines``, ``movies``, ``item_vectors``,
``user_vectors``, ``user_requests``, ``visitor_requests``, one Parquet table
each) and returns a lazy DataFrame; jobs that store something (a model, a
table, an export) write below the session's shared folder
(``spark.checkpoint.dir``) first and return what they wrote, read back.
"""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators import evaluation, preferences, ranking, recommend, training
from cinerank.operators.scoring import spread
from cinerank.operators.split import split_ratings as keyed_split
from cinerank.operators.split import shift_ratings as shift
from cinerank.operators.split import held_out_rows, training_rows
from cinerank.settings import DEFAULT_N, DEFAULT_RANK, TrainSettings, new_run_dir, table_path
from cinerank.plans import inputs
from cinerank.sources import exports, model_store, ratings, tables

# The configurations the sweep evaluates when none are given:
# (implicit, shift, nonnegative, rank, iterations).
DEFAULT_SWEEP = ((False, False, True, 5, 10),)
# The full grid: every combination of flags at rank 20, then ranks and iterations
# for the two kinds of model worth tuning, explicit non-negative and implicit.
_EXPLICIT, _IMPLICIT = (False, False, True), (True, False, False)
FULL_SWEEP = tuple(dict.fromkeys([
    *((*flags, 20, 10) for flags in product((False, True), repeat=3)),
    *((*kind, rank, iterations) for kind in (_EXPLICIT, _IMPLICIT) for rank in (5, 10, 20, 40) for iterations in (10, 20)),
    *((*_EXPLICIT, rank, 20) for rank in (8, 12, 15)),
    *((*_IMPLICIT, rank, 20) for rank in (15, 25, 30)),
]))

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("implicit", T.BooleanType()),
        T.StructField("shift", T.BooleanType()),
        T.StructField("nonnegative", T.BooleanType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)

RECS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


# ---------------------------------------------------------------- ratings


def ingest_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed lines of every uploaded file that has no malformed line."""
    return ratings.ingest_rating_files(inputs.table(spark, tables_dir, "rating_lines")).rows


def rejected_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files rejected whole, with their first malformed line."""
    return ratings.ingest_rating_files(inputs.table(spark, tables_dir, "rating_lines")).rejects


def read_ratings_csv_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty uploaded line as typed fields, NULL where unparseable."""
    return ratings.read_rating_lines_lenient(inputs.table(spark, tables_dir, "rating_lines"))


def read_ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable feed rows as ``user_id INT, item_id INT, rating DOUBLE``."""
    return inputs.usable_ratings(spark, tables_dir)


def quarantined_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows the model cannot use, with the first failing reason."""
    return ratings.read_ratings_table(spark, table_path(tables_dir, "movie_ratings")).rejects


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings from the configured source; here both are set, so files win."""
    return ratings.load_ratings(
        spark,
        file_source=inputs.table(spark, tables_dir, "rating_lines"),
        table_source=table_path(tables_dir, "movie_ratings"),
    )


def shift_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings centred by 2.5, as implicit training with the shift sees them."""
    return shift(inputs.usable_ratings(spark, tables_dir), implicit=True, shift=True)


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings tagged with a reproducible 80/20 ``is_train`` flag."""
    tagged = keyed_split(inputs.usable_ratings(spark, tables_dir, keep=("rating_id",)))
    return tagged.select("user_id", "item_id", "rating", "is_train")


def top_rated_per_user(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Each user's n highest-rated rows, ties to the lower movie id."""
    rows = inputs.rated_rows(spark, tables_dir).select("user_id", F.col("movie_id").alias("item_id"), "rating")
    return ranking.top_n_per_group(rows, ["user_id"], [F.col("rating").desc(), F.col("item_id")], n)


def top_rated_per_user_with_ties(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Each user's rows rated at least as high as the n-th best row."""
    rows = inputs.rated_rows(spark, tables_dir).select("user_id", F.col("movie_id").alias("item_id"), "rating")
    return ranking.top_n_with_ties_per_group(rows, ["user_id"], "rating", n).select(
        "user_id", "item_id", "rating", "rank"
    )


# ---------------------------------------------------------------- training


def _fit_factors(data: DataFrame, settings: TrainSettings) -> DataFrame:
    return training.factor_table(training.fit(data, settings))


def train_explicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit factor model on all usable ratings, default settings."""
    return _fit_factors(inputs.usable_ratings(spark, tables_dir), TrainSettings())


def train_implicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit-feedback factor model (confidence 1 + 100|r|) on all usable ratings."""
    return _fit_factors(inputs.usable_ratings(spark, tables_dir), TrainSettings(implicit=True))


def train_nonnegative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit factor model with non-negative factors."""
    return _fit_factors(inputs.usable_ratings(spark, tables_dir), TrainSettings(nonnegative=True))


def train_implicit_shifted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit model on ratings centred by 2.5 (low ratings act as dislike)."""
    return _fit_factors(inputs.usable_ratings(spark, tables_dir), TrainSettings(implicit=True, shift=True))


def refresh_model(
    spark: SparkSession,
    ratings_rows: DataFrame,
    location: str,
    settings: TrainSettings = TrainSettings(),
    evaluate: bool = True,
    hold_out: bool = True,
) -> tuple[DataFrame, DataFrame | None, str]:
    """Split, fit on the training part, store, and report held-out error.

    Without ``hold_out`` the model learns from every rating and is not
    evaluated; a model that serves users is trained this way.

    ``ratings_rows`` carries ``rating_id`` for the keyed split.  The model is
    stored as a new committed version only after the fit succeeded; with
    ``evaluate`` the held-out ``scored, mse, rmse`` row is stored with it.
    Returns (factors as stored, report or None, version folder).
    """
    split = keyed_split(ratings_rows, train_fraction=settings.train_fraction, seed=settings.seed).persist()
    try:
        model = training.fit(training_rows(split) if hold_out else split, settings)
        users = model.userFactors.select("id", "features")
        items = model.itemFactors.select("id", "features")
        report = None
        if evaluate and hold_out:
            scored = evaluation.predict_pairs(held_out_rows(split), users, items, settings.rank)
            errors = evaluation.error_metrics(scored)
            report = spark.createDataFrame([errors.first()], errors.schema)
        folder = model_store.save_model(spark, users, items, location, settings.rank, report)
    finally:
        split.unpersist()
    stored = model_store.factors_of(spark.read.parquet(f"{folder}/user"), spark.read.parquet(f"{folder}/item"))
    return stored, report, folder


def train_model(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Full refresh: split 80/20, fit rank 10, store the model with its held-out error.

    Returns the stored factors.  With a ``state_dir`` the new version replaces the model kept there.
    """
    location = inputs.location(spark, state_dir, "models")
    factors, _, _ = refresh_model(spark, inputs.usable_ratings(spark, tables_dir, keep=("rating_id",)), location)
    return factors


def save_model(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Store the given factor tables as a new model version and read it back.

    With a ``state_dir`` the new version replaces the model kept there, once it is complete.
    """
    users, items = inputs.stored_model(spark, tables_dir)
    folder = model_store.save_model(spark, users, items, inputs.location(spark, state_dir, "models"), DEFAULT_RANK)
    return model_store.factors_of(spark.read.parquet(f"{folder}/user"), spark.read.parquet(f"{folder}/item"))


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model after checking it: fails on a malformed model."""
    users, items = model_store.read_model_tables(
        spark, table_path(tables_dir, "user_vectors"), table_path(tables_dir, "item_vectors"), DEFAULT_RANK
    )
    return model_store.factors_of(users, items)


def load_or_train_model(
    spark: SparkSession, tables_dir: str, force: bool = False, state_dir: str | None = None
) -> DataFrame:
    """Reuse the stored model when readable, else train and store a new one.

    The stored model is the newest one in ``state_dir``, or the tables' own without one.
    """
    location = inputs.location(spark, state_dir, "models")
    if not force:
        try:
            if state_dir:
                users, items, _ = model_store.load_model(spark, location)
                return _wide_ids(model_store.factors_of(users, items))
            return load_model(spark, tables_dir)
        except model_store.ModelUnreadable:
            pass
    factors, _, _ = refresh_model(
        spark, inputs.usable_ratings(spark, tables_dir, keep=("rating_id",)), location, evaluate=False
    )
    return _wide_ids(factors)


def _wide_ids(factors: DataFrame) -> DataFrame:
    """Factors with BIGINT ids, whether they were trained (INT) or given as tables."""
    return factors.select("side", F.col("id").cast("bigint").alias("id"), "features")


def _fitted_as(configuration: tuple) -> tuple:
    """The configuration whose model this one shares: the shift acts on implicit training only."""
    implicit, shifted, *others = configuration
    return (implicit, implicit and shifted, *others)


def sweep_configurations(
    spark: SparkSession, tables_dir: str, configurations=DEFAULT_SWEEP
) -> DataFrame:
    """Train and evaluate each configuration on one shared split; one report row each.

    The split is computed once and persisted; every fit reads it.  Configurations
    that lead to the same model share one fit.  Nothing is stored, so the served
    model is untouched.
    """
    split = keyed_split(inputs.usable_ratings(spark, tables_dir, keep=("rating_id",))).persist()
    train, test = training_rows(split), held_out_rows(split)

    def measured(configuration: tuple) -> tuple:
        implicit, shifted, nonnegative, rank, iterations = configuration
        settings = TrainSettings(
            rank=rank, max_iter=iterations, implicit=implicit, shift=shifted, nonnegative=nonnegative
        )
        model = training.fit(train, settings)
        scored = evaluation.predict_pairs(test, model.userFactors, model.itemFactors, rank)
        m = evaluation.error_metrics(scored).first()
        return m["mse"], m["rmse"]

    # The longest first, so that none is left to run alone at the end.
    models = sorted({_fitted_as(c) for c in configurations}, key=lambda m: (-m[3] * m[4], m))

    try:
        with ThreadPool(training.models_at_once(spark, train.count())) as pool:
            errors = dict(zip(models, pool.map(inheritable_thread_target(spark)(measured), models, chunksize=1)))
    finally:
        split.unpersist()
    return spark.createDataFrame([(*c, *errors[_fitted_as(c)]) for c in configurations], REPORT_SCHEMA)


def sweep_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of every configuration worth comparing, on one shared split."""
    return sweep_configurations(spark, tables_dir, FULL_SWEEP)


def serve_after_restart(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Answer known-user requests with the model that an earlier start stored.

    The first start finds no model, so it trains one on all usable ratings and
    stores it.  The next start loads it by its location alone.
    """
    location = inputs.location(spark, state_dir, "models")
    try:
        users, items, _ = model_store.load_model(spark, location)
    except model_store.ModelUnreadable:
        refresh_model(spark, inputs.usable_ratings(spark, tables_dir, keep=("rating_id",)), location, hold_out=False)
        users, items, _ = model_store.load_model(spark, location)
    answer, _ = recommend.known_user_requests(inputs.table(spark, tables_dir, "user_requests"))
    found = recommend.recommend_for_requests(answer, users, items)
    return found.select("request_id", "user_id", F.col("item_id").cast("bigint").alias("item_id"), "score", "rank")


def refresh_and_recommend(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_N, state_dir: str | None = None
) -> DataFrame:
    """Retrain on all current ratings, store the model, write every user's top n.

    Returns the recommendations table read back:
    ``user_id, item_id, score, rank``.
    """
    _, _, folder = refresh_model(
        spark, inputs.usable_ratings(spark, tables_dir, keep=("rating_id",)), inputs.location(spark, state_dir, "models"), hold_out=False
    )
    users, items = spark.read.parquet(f"{folder}/user"), spark.read.parquet(f"{folder}/item")
    flat = recommend.recommend_all_users(users, items, n, nested=None)
    table = inputs.location(spark, state_dir, "recommendations")
    tables.write_table(spark, flat.select(F.col("user_id").cast("bigint"), "item_id", "score", "rank"), table)
    return tables.read_table(spark, table)


# ---------------------------------------------------------------- evaluation


def predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-model prediction for every rated row with both vectors."""
    users, items = inputs.stored_model(spark, tables_dir)
    rows = inputs.rated_rows(spark, tables_dir).select(
        "rating_id", "user_id", F.col("movie_id").alias("item_id"), "rating"
    )
    return evaluation.predict_pairs(rows, users, items, DEFAULT_RANK)


def join_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated row paired with its (user, movie) prediction, once per row.

    A pair's prediction depends only on the pair, so scoring each rating row
    in place gives exactly the rows of predicting distinct pairs and joining
    them back (a pair rated d times gives d rows), without the extra
    aggregation and join shuffles.  :func:`evaluation.join_actuals` does the
    join for predictions that come from elsewhere.
    """
    return predict_pairs(spark, tables_dir).select("user_id", "item_id", "rating", "prediction")


def evaluate_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE and RMSE of the stored model over the whole feed."""
    return evaluation.error_metrics(predict_pairs(spark, tables_dir))


def evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE and RMSE of the stored model on the 20% test part of the keyed split."""
    users, items = inputs.stored_model(spark, tables_dir)
    rows = keyed_split(
        inputs.rated_rows(spark, tables_dir).select("rating_id", "user_id", F.col("movie_id").alias("item_id"), "rating")
    )
    return evaluation.error_metrics(evaluation.predict_pairs(held_out_rows(rows), users, items, DEFAULT_RANK))


def evaluate_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-model error per user over the feed: ``user_id, scored, mse, rmse``.

    Finds the users the model serves badly.  Users with a large share of the
    feed are joined and summed apart, so their rows stay spread over the tasks.
    """
    users, items = inputs.stored_model(spark, tables_dir)
    rows = inputs.rated_rows(spark, tables_dir).select("user_id", F.col("movie_id").alias("item_id"), "rating")
    scored = evaluation.predict_pairs(rows, users, items, DEFAULT_RANK, split_hot_users=True)
    err = F.col("rating") - F.col("prediction")
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("scored"), F.avg(err * err).alias("mse")
    ).withColumn("rmse", F.sqrt("mse"))


# ---------------------------------------------------------------- known users


def _known_user_recs(spark: SparkSession, tables_dir: str, **scoring) -> DataFrame:
    users, items = inputs.stored_model(spark, tables_dir)
    answer, _ = recommend.known_user_requests(inputs.table(spark, tables_dir, "user_requests"))
    return recommend.recommend_for_requests(answer, users, items, **scoring)


def recommend_known_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top n movies per known-user request, best first."""
    return _known_user_recs(spark, tables_dir)


def rejected_user_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-user requests rejected for an n below 1."""
    return recommend.known_user_requests(inputs.table(spark, tables_dir, "user_requests"))[1]


def recommend_known_users_titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-user recommendations with title and release year for display."""
    movies = inputs.table(spark, tables_dir, "movies").select(F.col("movie_id").alias("item_id"), "title", "release_year")
    return _known_user_recs(spark, tables_dir).join(movies, "item_id", "left").select(
        "request_id", "user_id", "item_id", "score", "rank", "title", "release_year"
    )


def recommend_all_users(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Every user's top n, nested one row per user."""
    users, items = inputs.stored_model(spark, tables_dir)
    return recommend.recommend_all_users(users, items, n)


def flatten_recommendations(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Every user's top n as flat rows (user, item, score, rank)."""
    return recommend.flatten_recommendations(recommend_all_users(spark, tables_dir, n))


def lookup_user_recommendations(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Answer known-user requests from stored per-user top-n lists.

    The lists are computed once and written as a table bucketed by user, so
    answering a request log shuffles only the requests; users that dominate
    the log are split off and served from a broadcast of their lists.
    """
    folder = new_run_dir(spark, "user_lists")
    name = "user_lists_" + folder.rsplit("/", 1)[-1]
    lists = tables.write_bucketed(spark, flatten_recommendations(spark, tables_dir, n), folder, name, "user_id")
    answer, _ = recommend.known_user_requests(inputs.table(spark, tables_dir, "user_requests"))
    return recommend.lookup_recommendations(answer, spark.table(lists))


def export_user_recommendations_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answered known-user request as one JSON array, best first."""
    users, items = inputs.stored_model(spark, tables_dir)
    answer, _ = recommend.known_user_requests(inputs.table(spark, tables_dir, "user_requests"))
    nested = recommend.recommend_for_requests(answer, users, items, nested="recs")
    return exports.request_responses(nested, "request_id", "user_id", "recs")


def write_recommendations_table(
    spark: SparkSession, tables_dir: str, mode: str = "overwrite", state_dir: str | None = None
) -> DataFrame:
    """Write known-user recommendations to the recommendations table; read it back.

    With a ``state_dir`` the table is the one kept there, so ``append`` adds to earlier runs' rows.
    """
    table = inputs.location(spark, state_dir, "recommendations")
    tables.write_table(spark, _known_user_recs(spark, tables_dir), table, mode)
    return tables.read_table(spark, table, RECS_SCHEMA)


def publish_all_recommendations(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replace the recommendations table with known users' answers, then append visitors'.

    A visitor's id stands in ``user_id``.  Running the job again gives the same table.
    """
    table = inputs.location(spark, state_dir, "recommendations")
    tables.write_table(spark, _known_user_recs(spark, tables_dir), table, "overwrite")
    visitors = recommend_visitors(spark, tables_dir).withColumnRenamed("visitor_id", "user_id")
    tables.write_table(spark, visitors.select(*RECS_SCHEMA.fieldNames()), table, "append")
    return tables.read_table(spark, table, RECS_SCHEMA)


def export_all_recommendations_json(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Write one JSON record per user to an export folder; return the records."""
    folder = new_run_dir(spark, "exports")
    exports.write_user_lists_json(recommend_all_users(spark, tables_dir, n), folder)
    return exports.read_json_records(spark, folder, "user_id")


# ---------------------------------------------------------------- items


def item_vectors_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item catalogue with vectors and its 1-based position by item id.

    Positions are computed in parallel: items fall into id ranges, each range
    is numbered by a window of its own, and a small table of range sizes
    gives every range its offset.
    """
    items = inputs.table(spark, tables_dir, "item_vectors").select(F.col("movie_id").alias("item_id"), "features")
    return ordinal_positions(items, "item_id").select("pos", "item_id", "features")


def ordinal_positions(df: DataFrame, key: str, ranges: int = 64) -> DataFrame:
    """Add ``pos``: 1 + the number of rows with a smaller ``key`` (keys unique)."""
    # Cut at quantiles, so one outlying key does not put all others into one range.
    parts = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(key, parts)).first()[0]
    if cuts is None:
        return df.withColumn("pos", F.lit(None).cast("int"))
    tagged = df.withColumn("_range", sum((F.col(key) > F.lit(c)).cast("int") for c in sorted(set(cuts))))
    sizes = tagged.groupBy("_range").count()
    offsets = sizes.select(
        "_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn("pos", (F.col("_offset") + local).cast("int"))
        .drop("_range", "_offset")
    )


def item_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot product of every ordered pair of item vectors, self-pairs included."""
    _, items = inputs.stored_model(spark, tables_dir)
    return recommend.item_affinity(items)


def similar_items(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """For each item, the n other items of highest affinity."""
    _, items = inputs.stored_model(spark, tables_dir)
    return recommend.similar_items(items, n)


# ---------------------------------------------------------------- visitors


def parse_visitor_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text preferences as one row per listed movie; malformed requests left out."""
    return preferences.parse_text_preferences(inputs.table(spark, tables_dir, "visitor_requests"))[0]


def zip_visitor_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API array preferences as one row per position; mismatched requests left out."""
    return preferences.zip_array_preferences(inputs.table(spark, tables_dir, "visitor_requests"))[0]


def reject_visitor_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anonymous requests that cannot be answered, each with one reason."""
    return preferences.reject_visitor_requests(inputs.table(spark, tables_dir, "visitor_requests"))


def _aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, items = inputs.stored_model(spark, tables_dir)
    return preferences.resolved_preferences(spread(inputs.table(spark, tables_dir, "visitor_requests")), items, item_col="id")


def align_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable request's preferences resolved against the model's items."""
    return _aligned(spark, tables_dir)


def visitor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable request's rating-weighted sum of item vectors."""
    _, items = inputs.stored_model(spark, tables_dir)
    return recommend.readable_profiles(inputs.table(spark, tables_dir, "visitor_requests"), items, DEFAULT_RANK)


def visitor_item_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's score for every profiled anonymous request."""
    _, items = inputs.stored_model(spark, tables_dir)
    return recommend.visitor_item_scores(visitor_profiles(spark, tables_dir), items)


def _visitor_recs(spark: SparkSession, tables_dir: str, with_ties: bool = False) -> DataFrame:
    _, items = inputs.stored_model(spark, tables_dir)
    return recommend.recommend_visitors(
        inputs.table(spark, tables_dir, "visitor_requests"), items, DEFAULT_RANK, with_ties=with_ties
    )


def recommend_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top n movies per anonymous request, with the worst-first position."""
    recs = _visitor_recs(spark, tables_dir)
    return recs.select(
        "request_id", "visitor_id", "item_id", "score", "rank",
        ranking.worst_first_position(F.col("rank"), F.col("kept")).alias("position"),
    )


def recommend_visitors_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anonymous recommendations keeping every item tied with the n-th best."""
    return _visitor_recs(spark, tables_dir, with_ties=True).select(
        "request_id", "visitor_id", "item_id", "score", "rank"
    )


def export_visitor_recommendations_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answered anonymous request as one JSON array, worst first."""
    _, items = inputs.stored_model(spark, tables_dir)
    nested = recommend.recommend_visitors(inputs.table(spark, tables_dir, "visitor_requests"), items, DEFAULT_RANK, nested="recs")
    return exports.request_responses(nested, "request_id", "visitor_id", "recs", worst_first=True)
