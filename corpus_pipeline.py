"""From raw documents to packed training sequences, one saved table per stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the one before it kept. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.llm import decontamination, near_texts, packing, quality, repeats
from pipecheck.llm.stage import save

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Documents whose quality is less likely than this are rejected.
QUALITY = 0.5
#: Words of a repeated passage that is cut.
PASSAGE = 51


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.score_documents(docs, labels).where(F.col("score") >= QUALITY).select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_texts.one_of_each(docs).select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once; documents left without text go."""
    rest = repeats.remove_repeated_words(docs, PASSAGE).where(~F.col("cut") | (F.trim("text") != ""))
    return rest.withColumn("n_chars", F.when(F.col("cut"), F.length("text")).otherwise(F.col("n_chars"))).select(COLUMNS)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    pieces = packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return packing.sequences(pieces)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", keep_clean),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
