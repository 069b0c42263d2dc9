"""Jobs: each applies one operator to the tables of a data folder, over all of their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.llm import decontamination, language_model, near_texts, near_vectors, nearest, packing, quality, repeats, sharding, urls

#: Hosts and paths decided by hand; the longest that fits wins.
URL_RULES = [
    urls.Rule("net", "/", "block"),
    urls.Rule("example.net", "/en/", "allow"),
    urls.Rule("example.com", "/de/", "block"),
    urls.Rule("org", "/fr/", "allow"),
]
SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the documents never lend their labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, data_dir, "labels").where(~held_out)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_documents(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, up to a few edits."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose word 5-grams overlap by four fifths or more."""
    return near_texts.near_duplicates(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every byte covered by a 400-byte string that occurs more than once in all documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.remove_repeats(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        repeats.as_text("kept").alias("text"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of equal label whose cosine is 0.93 or more."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
