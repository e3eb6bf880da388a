"""Corpus jobs: each applies one operator to a whole folder of tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs below the
folder and returns one DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (
    alignment, decontamination, fill_in_middle, licenses, line_dedup, packing, quality_classifier, quality_rules, sharding, simhash, tokens, toxicity,
)
from cinerank.llm.samples import fold
from cinerank.settings import table_path

# Labels of one fold are held out, to measure the classifiers on texts they have not seen.
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 4, 2


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _labels(spark: SparkSession, tables_dir: str, name: str, folds: int, held_out: int) -> DataFrame:
    """Labels to learn from: those outside the held-out fold."""
    labels = _read(spark, tables_dir, "labels").where(fold(F.col("doc_id"), folds) != held_out)
    return labels.select("doc_id", F.col(name).alias("label")).where("label IS NOT NULL")


def _judged(scores: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    return scores.withColumn("held_out", fold(F.col("doc_id"), folds) == held_out).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which items."""
    found = decontamination.contamination(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' measurements and verdict for each document."""
    found = quality_rules.judge_quality(_read(spark, tables_dir, "documents"))
    first = ["doc_id", *quality_rules.FIELDS[:5], "base_failed", "kept"]
    return found.select(*first, "ratio", "bad_chunks")


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality_classifier.FactorisationMachine:
    """The quality classifier, fitted on labelled rows of ``docs`` outside the held-out fold."""
    return quality_classifier.train(docs, _labels(spark, tables_dir, "quality", QUALITY_FOLDS, QUALITY_HELD_OUT))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality classifier's score of each document."""
    docs = _read(spark, tables_dir, "documents")
    scores = quality_classifier.score(docs, quality_model(spark, tables_dir, docs))
    return _judged(scores, QUALITY_FOLDS, QUALITY_HELD_OUT, quality_classifier.ACCEPT_FROM)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text after repeated passages are removed."""
    return line_dedup.remove_repeats(_read(spark, tables_dir, "documents").select("doc_id", "text", "n_chars"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the shuffled shards, read back from them."""
    rows = sharding.write_shuffled(_read(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, ends = batch.column(3).flatten().to_numpy().astype("<i4", copy=False), np.cumsum(batch.column(2).to_numpy())
        sums = [crc32(ids[start:end]) for start, end in zip([0, *ends], ends)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(np.array(sums, np.int64))], names=["doc_id", "start", "n_tokens", "ids_crc32"]
        )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from the token files."""
    path = tokens.write_tokens(_read(spark, tables_dir, "documents"), tokens.tokenizer_path())
    return tokens.read_tokens(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices found in the documents."""
    docs = _read(spark, tables_dir, "documents")
    return licenses.find_notices(docs, *licenses.train(docs))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed training sequences."""
    return packing.pack(_read(spark, tables_dir, "documents"), tokens.tokenizer_path()).drop("tokens")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of each document."""
    docs = _read(spark, tables_dir, "documents")
    model = toxicity.train(docs, _labels(spark, tables_dir, "toxic", TOXICITY_FOLDS, TOXICITY_HELD_OUT))
    found = _judged(toxicity.score(docs, model), TOXICITY_FOLDS, TOXICITY_HELD_OUT, toxicity.TOXIC_FROM)
    return found.select("doc_id", "held_out", "score", "predicted", "spans")


def middle_last_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with checksums of the output and of the text rebuilt from it."""
    rows = fill_in_middle.fill_in_middle(_read(spark, tables_dir, "documents"))
    checksum = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("output")).alias("output_sha256"),
        checksum(fill_in_middle.restored(F.col("form"), F.col("output"))).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, with a checksum of the groups."""
    checksum = lambda groups: sha256(groups).hexdigest() if groups else ""
    docs = _read(spark, tables_dir, "documents")
    found = alignment.align(docs, tokens.tokenizer_path(), alignment.piece_tokenizer_path(), describe=checksum)
    return found.withColumnRenamed("groups", "groups_sha256")
