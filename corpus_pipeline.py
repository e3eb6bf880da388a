"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of ``documents``.  No stage fails on
null or empty texts: the classifier judges them as empty, line dedup leaves them alone,
they count as near duplicates of each other, so one of them stays, and it is packed as its end mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import decontamination, line_dedup, packing, quality_classifier, queries, simhash, tokens
from cinerank.llm.stored import stored
from cinerank.settings import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_classifier.accepted(docs, queries.quality_model(spark, tables_dir, docs))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; no document is dropped."""
    return line_dedup.remove_repeats(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontamination.contamination(docs, items).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and place them in training sequences."""
    return packing.pack(docs, tokens.tokenizer_path()).drop("tokens")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage reads what the one before it wrote."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
