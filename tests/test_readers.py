"""Rating readers: strict file loads, lenient reads, feed projection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinerank.functions.parsing import parse_finite_double, parse_int32, parse_int64
from cinerank.sources import ratings

LINES = "file_name string, line_no int, line string"


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), (" 12 ", 12), ("+7", 7), ("-3", -3), ("007", 7), ("2147483647", 2147483647),
     ("2147483648", None), ("-2147483649", None), ("1.0", None), ("１２", None), ("١٢", None),
     ("", None), ("1e3", None), ("12\t", 12), (None, None)],
)
def test_parse_int32(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_int32(F.col("s"))).first()[0] == expected


def test_parse_int64_range(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",)], "s string")
    assert [r[0] for r in df.select(parse_int64(F.col("s"))).collect()] == [9223372036854775807, None]


@pytest.mark.parametrize(
    "text, expected",
    [("4", 4.0), ("4.5", 4.5), (" 3.0 ", 3.0), ("-1", -1.0), ("+2.5", 2.5), (".5", 0.5), ("5.", 5.0),
     ("1e2", 100.0), ("1E-1", 0.1), ("NaN", None), ("Infinity", None), ("1e999", None), ("3.5x", None),
     ("four", None), ("٣.5", None), ("0x10", None), ("1d", None), ("", None)],
)
def test_parse_finite_double(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_finite_double(F.col("s"))).first()[0] == expected


def test_strict_ingest_rejects_whole_files(spark):
    # Made-up upload files: a clean one, one with a header, one with CR line ends and a timestamp.
    rows = [
        ("a.csv", 1, "1,10,4.0"), ("a.csv", 2, "2, 11 ,3"),
        ("b.csv", 1, "user,movie,rating"), ("b.csv", 2, "1,10,4.0"),
        ("c.csv", 1, "3,12,2.5,1700000000\r"), ("c.csv", 2, "3,13,5\r"),
        ("d.csv", 1, "4,14,1.0"), ("d.csv", 2, ""),
        ("e.csv", 1, "5;15;1.0"),
        ("f.csv", 1, "4294967296,1,1.0"),
    ]
    lines = spark.createDataFrame(rows, LINES)
    result = ratings.ingest_rating_files(lines)
    got = sorted((r.file_name, r.line_no, r.user_id, r.item_id, r.rating) for r in result.rows.collect())
    assert got == [("a.csv", 1, 1, 10, 4.0), ("a.csv", 2, 2, 11, 3.0), ("c.csv", 1, 3, 12, 2.5), ("c.csv", 2, 3, 13, 5.0)]
    rejected = {r.file_name: r.first_bad_line for r in result.rejects.collect()}
    assert rejected == {"b.csv": 1, "d.csv": 2, "e.csv": 1, "f.csv": 1}


def test_lenient_read_keeps_rows_with_nulls(spark):
    rows = [("a.csv", 1, "user,movie,rating"), ("a.csv", 2, "1,2,x"), ("a.csv", 3, "\r"), ("a.csv", 4, "7,8"),
            ("a.csv", 5, " 9 , 10 , 2.5 ,junk")]
    got = sorted(tuple(r) for r in ratings.read_rating_lines_lenient(spark.createDataFrame(rows, LINES)).collect())
    assert got == [("a.csv", 1, None, None, None), ("a.csv", 2, 1, 2, None), ("a.csv", 4, 7, 8, None),
                   ("a.csv", 5, 9, 10, 2.5)]


def test_feed_projection_quarantines_with_first_reason(spark):
    feed = spark.createDataFrame(
        [(1, 1, 1, 4.0), (2, None, None, None), (3, 1, None, 2.0), (4, 1, 2, None), (5, 2**31, 1, 1.0),
         (6, 1, 7, 10.0), (6, 1, 7, 10.0)],
        "rating_id bigint, user_id bigint, movie_id bigint, rating double",
    )
    split = ratings.project_feed(feed)
    assert sorted(tuple(r) for r in split.rows.collect()) == [(1, 1, 4.0), (1, 7, 10.0), (1, 7, 10.0)]
    assert {r.rating_id: r.reason for r in split.rejects.collect()} == {
        2: "null_user", 3: "null_item", 4: "null_rating", 5: "id_out_of_range"
    }


def test_load_ratings_prefers_files_and_needs_a_source(spark, tmp_path):
    lines = spark.createDataFrame([("a.csv", 1, "1,2,3.0")], LINES)
    assert [tuple(r) for r in ratings.load_ratings(spark, file_source=lines, table_source="/nonexistent").collect()] == [(1, 2, 3.0)]
    with pytest.raises(ValueError):
        ratings.load_ratings(spark)


def test_text_and_csv_file_readers(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "part.csv").write_text("1,2,3.5\n4, 5 ,1,1700000000\n")
    assert sorted(tuple(r) for r in ratings.read_ratings_text(spark, str(good)).collect()) == [(1, 2, 3.5), (4, 5, 1.0)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part.csv").write_text("user,item,rating\n1,2,3.5\n")
    with pytest.raises(Exception):
        ratings.read_ratings_text(spark, str(bad)).collect()
    got = sorted(ratings.read_ratings_csv(spark, str(bad)).collect(), key=lambda r: r.rating is not None)
    assert tuple(got[1]) == (1, 2, 3.5) and got[0].user_id is None


def test_jdbc_projection_truncates_decimal_ids(spark):
    raw = spark.createDataFrame([(1.9, 2.2, 4.0), (-1.7, 3.0, 1.0), (None, 1.0, 1.0)], "a double, b double, c double")
    raw = raw.select(F.col("a").cast("decimal(10,2)").alias("a"), F.col("b").cast("decimal(10,2)").alias("b"), "c")
    split = ratings.to_ratings(raw)
    assert sorted(tuple(r) for r in split.rows.collect()) == [(-1, 3, 1.0), (1, 2, 4.0)]
    assert split.rejects.count() == 1
