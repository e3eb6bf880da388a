"""Readers that turn raw rating inputs into typed ``(user_id, item_id, rating)``.

Three inputs are supported, all as lazy DataFrames:

* the ratings feed, a Parquet table of rating events (``movie_ratings``);
* uploaded rating files, held as one row per line
  (``file_name, line_no, line``), read strictly or leniently;
* a relational ``ratings`` table over JDBC, read in parallel ranges.

Rows the model cannot use are never silently lost: each reader returns them
in a quarantine or rejects DataFrame with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.parsing import (
    field,
    parse_finite_double,
    parse_int32,
    split_fields,
    strip_trailing_cr,
)

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Typed ratings as the trainer consumes them.
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

# The ratings feed, by column name; only the columns a job needs are read.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("rating_id", T.LongType(), False),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("source", T.StringType()),
    ]
)

# Uploaded files, one row per line.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Quarantine reasons for feed rows, in the order they are tested.
FEED_REJECT_REASONS = ("null_user", "null_item", "null_rating", "id_out_of_range")


def _fits_int32(c: Column) -> Column:
    return c.between(INT32_MIN, INT32_MAX)


def feed_reject_reason(user: Column, item: Column, rating: Column) -> Column:
    """First reason a feed row cannot train a model, or NULL when usable."""
    return (
        F.when(user.isNull(), F.lit("null_user"))
        .when(item.isNull(), F.lit("null_item"))
        .when(rating.isNull(), F.lit("null_rating"))
        .when(~(_fits_int32(user) & _fits_int32(item)), F.lit("id_out_of_range"))
    )


@dataclass(frozen=True)
class Split:
    """A reader's result: usable rows and the rows set aside."""

    rows: DataFrame
    rejects: DataFrame


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Scan the ratings feed with its fixed schema (no inference)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def project_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> Split:
    """Usable feed rows as typed ratings, plus a quarantine of the others.

    A row is usable when user, movie and rating are non-null and both ids fit
    a signed 32-bit integer.  Repeats and out-of-range ratings are kept; the
    job enforces no rating range.  ``keep`` names extra feed columns to carry
    (such as ``rating_id`` for a keyed split).
    """
    reason = feed_reject_reason(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    columns = list(dict.fromkeys([*keep, "rating_id", "user_id", "movie_id", "rating"]))
    tagged = feed.select(*columns)
    tagged = tagged.withColumn("_reason", reason)
    rows = tagged.where(F.col("_reason").isNull()).select(
        *keep,
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("item_id"),
        F.col("rating"),
    )
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        "rating_id", F.col("_reason").alias("reason")
    )
    return Split(rows, rejects)


def read_ratings_table(spark: SparkSession, path: str, keep: tuple[str, ...] = ()) -> Split:
    """Read the ratings feed at ``path`` as typed, usable ratings."""
    return project_feed(read_feed(spark, path), keep)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields plus a well-formedness flag.

    A line is well formed when, after dropping a trailing carriage return, it
    splits on commas into at least three fields, the first two are ASCII
    32-bit integers and the third a finite ASCII decimal (white space around
    fields allowed).  Later fields, such as a timestamp, are ignored.
    """
    fields = split_fields(strip_trailing_cr(F.col("line")))
    return (
        lines.select("file_name", "line_no", fields.alias("_f"))
        .select(
            "file_name",
            "line_no",
            parse_int32(field(F.col("_f"), 1)).alias("user_id"),
            parse_int32(field(F.col("_f"), 2)).alias("item_id"),
            parse_finite_double(field(F.col("_f"), 3)).alias("rating"),
        )
        .withColumn(
            "well_formed",
            F.col("user_id").isNotNull()
            & F.col("item_id").isNotNull()
            & F.col("rating").isNotNull(),
        )
    )


# Names of rejected files that may be sent to every executor.
MAX_BROADCAST_FILES = 10_000


def ingest_rating_files(lines: DataFrame) -> Split:
    """Strict load of uploaded files: a file with any bad line is rejected whole.

    ``rows`` holds ``file_name, line_no, user_id, item_id, rating`` for every
    line of every accepted file.  ``rejects`` lists each rejected file with
    its first malformed line number.

    The per-file verdict is a ``min`` aggregate, so it is computed map-side
    and a single huge file never has to fit in one task.  The names of rejected files are
    found first: up to ``MAX_BROADCAST_FILES`` are broadcast, and the lines are not
    shuffled.  More of them take an ordinary anti join.
    """
    parsed = parse_rating_lines(lines)
    rejects = (
        parsed.where(~F.col("well_formed"))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("first_bad_line"))
    )
    first = rejects.limit(MAX_BROADCAST_FILES + 1).collect()
    names = rejects.select("file_name")
    if len(first) <= MAX_BROADCAST_FILES:
        rejects = lines.sparkSession.createDataFrame(first, rejects.schema)
        names = F.broadcast(rejects.select("file_name"))
    rows = parsed.join(names, "file_name", "left_anti").select(
        "file_name", "line_no", "user_id", "item_id", "rating"
    )
    return Split(rows, rejects)


def read_rating_lines_lenient(lines: DataFrame) -> DataFrame:
    """Headerless CSV read with a fixed positional schema; bad values become NULL.

    Lines that are empty once a trailing carriage return is removed give no
    row; every other line gives one row, so a header becomes a row of NULLs.
    Nothing is deduplicated, range-checked or rejected.
    """
    text = strip_trailing_cr(F.col("line"))
    fields = split_fields(text)
    return lines.where(text != "").select(
        "file_name",
        "line_no",
        parse_int32(field(fields, 1)).alias("user_id"),
        parse_int32(field(fields, 2)).alias("item_id"),
        parse_finite_double(field(fields, 3)).alias("rating"),
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV files at ``path`` with the fixed ratings schema.

    Spark's permissive CSV reader turns unparseable values into NULL.  Rows
    with a NULL must be dropped or rejected before training.
    """
    return spark.read.schema(RATINGS_SCHEMA).csv(
        path,
        header=False,
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """Strict scan of headerless ``user,item,rating`` text files.

    Any line that is not a rating (header, blank, short, non-numeric) fails
    the job with an error naming the line, as a strict batch import should.
    """
    fields = split_fields(strip_trailing_cr(F.col("value")))
    user, item, rating = parse_int32(field(fields, 1)), parse_int32(field(fields, 2)), parse_finite_double(field(fields, 3))
    error = F.raise_error(F.concat(F.lit("malformed rating line: "), F.col("value"))).cast("boolean")
    # A filter sees every line, whichever columns are read later.
    checked = F.when(user.isNotNull() & item.isNotNull() & rating.isNotNull(), F.lit(True)).otherwise(error)
    return spark.read.text(path).where(checked).select(user.alias("user_id"), item.alias("item_id"), rating.alias("rating"))


def read_ratings_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "ratings",
    properties: dict | None = None,
    partition_column: str = "user_id",
    lower_bound: int = 1,
    upper_bound: int = 1_000_001,
    num_partitions: int = 256,
) -> Split:
    """Parallel JDBC scan of a ratings table, projected by position.

    The table's first three columns are user, item and rating; ids may be
    DECIMAL and are truncated toward zero.  The bounds only set the stride of
    the ``num_partitions`` range queries, they do not filter rows.
    """
    raw = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return to_ratings(raw)


def to_ratings(df: DataFrame, columns: tuple[str, str, str] | None = None) -> Split:
    """Project any table to typed ratings, by position or by the given names.

    Decimal ids are truncated toward zero.  Rows with a NULL field or an id
    outside the 32-bit range go to ``rejects`` with a reason.
    """
    names = list(columns) if columns else df.columns[:3]

    def whole(name: str) -> Column:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, T.DecimalType):
            return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
        return c

    user, item = whole(names[0]), whole(names[1])
    tagged = df.select(
        user.alias("user_id"), item.alias("item_id"), F.col(names[2]).cast("double").alias("rating")
    ).withColumn("reason", feed_reject_reason(F.col("user_id"), F.col("item_id"), F.col("rating")))
    rows = tagged.where(F.col("reason").isNull()).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        "rating",
    )
    return Split(rows, tagged.where(F.col("reason").isNotNull()))


def load_ratings(
    spark: SparkSession,
    file_source: DataFrame | str | None = None,
    table_source: str | None = None,
) -> DataFrame:
    """Load one ratings table from the configured source.

    A file source (a DataFrame of uploaded lines, or a path of rating text
    files) wins and the table is not read.  Otherwise the ratings feed at
    ``table_source`` is read.  With neither, the job fails before reading.
    Output: ``user_id INT, item_id INT, rating DOUBLE``, repeats kept.
    """
    if file_source is not None:
        if isinstance(file_source, DataFrame):
            return ingest_rating_files(file_source).rows.select("user_id", "item_id", "rating")
        return read_ratings_text(spark, file_source)
    if table_source is not None:
        return read_ratings_table(spark, table_source).rows
    raise ValueError("no ratings source configured: set a file source or a table source")
