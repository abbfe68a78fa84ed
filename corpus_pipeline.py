"""From raw documents to token ids: the stages of a training-data run, each over all that the one before kept."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import language_id, mixing, near_duplicates, passages, pieces
from staywise.llm.tables import read_table, staged
from staywise.sources.store import shared_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike any known language."""
    models = language_id.learn_languages(read_table(spark, sf_dir, "documents"))
    return language_id.identify_languages(docs, models).filter("not rejected").select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate class: the smallest id, and one without an id only if none has one.

    Rows are told apart by a number of their own, so ids may be missing or repeat.
    """
    rows = staged(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered_rows")
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("row_id").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_id")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_id")
    kept = rows.select("row_id", "doc_id").join(classes, "row_id").groupBy("class_id").agg(F.min(order).alias("kept"))
    return rows.join(kept.select("kept.row_id"), "row_id", "left_semi").select(*docs.columns)


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return passages.without_repeats(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice as often as those of the largest."""
    return mixing.mix_sources(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ids and digests per document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return pieces.encode_documents(docs, model, with_ids=True)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each_class),
    ("repeated_passages", unrepeated_text),
    ("source_mixing", mixed_sources),
    ("piece_encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    folder = os.path.join(shared_root(spark), "staywise", "pipeline", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
    return docs
