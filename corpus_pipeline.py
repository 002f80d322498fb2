"""From raw documents to packed training sequences.

Each stage is a function (spark, docs, source_dir) that takes what the stage before kept. All but the
last return the columns of `documents`. `run` writes every stage's result as Parquet below the
cluster's shared checkpoint folder and reads it back for the next, so a lost executor never sends
the job back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm import language_id, line_dedup, packing, similar_sets, surrogates
from streakline.llm.tables import documents
from streakline.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language_id.keep_identified(docs, language_id.learn(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete runs of lines that stand earlier in the corpus, and documents of which nothing is left."""
    found = line_dedup.remove_repeated_lines(docs)
    return (found.where((F.col("_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(F.col("_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
                        .cast("long")).drop("_removed"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    first = similar_sets.similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return (surrogates.replace_entities(docs, key="corpus")
            .withColumn("n_chars", F.when(F.col("_replaced") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
                        .cast("long")).drop("_replaced"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
