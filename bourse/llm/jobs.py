"""The text operators with production parameters over a folder of tables.

Each job takes the Spark session and a data folder with ``documents.parquet`` and,
where named, ``embeddings.parquet``, ``benchmark.parquet`` or ``labels.parquet``.
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR
unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.byte_bpe import round_trip_digests
from bourse.llm.decontamination import benchmark_passages
from bourse.llm.kneser_ney import judge_quality
from bourse.llm.licenses import scan_licenses
from bourse.llm.line_dedup import drop_repeated_lines
from bourse.llm.near_duplicates import Likeness, near_duplicates
from bourse.llm.shards import assign_shards
from bourse.llm.suffix_tree import score_documents
from bourse.llm.top_k import integer_vectors, top_k
from bourse.llm.word_bpe import count_tokens

HELD_OUT_REMAINDER = 2
CONTEXT_TOKENS = 2048
SHARDS = 8


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_documents(table(spark, data_dir, "documents"), part != HELD_OUT_REMAINDER)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again, as digests."""
    return round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth one."""
    vectors = integer_vectors(table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("id % 50 = 0"), vectors, 5)


def word_bpe_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document and whether it exceeds a context of 2048 tokens."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), CONTEXT_TOKENS)


def good_documents(labels: DataFrame) -> DataFrame:
    """Documents that people judged to be of good quality."""
    return labels.where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and quality verdict of every document."""
    return judge_quality(table(spark, data_dir, "documents"), good_documents(table(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, data_dir, "documents"), Likeness(words=2))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of every document after removal of lines that ten or more documents hold."""
    kept = drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal size; documents with the same text share one."""
    text = F.coalesce("text", F.lit(""))
    size, checksum = F.octet_length(text).cast("bigint") + 1, F.crc32(text)
    docs = table(spark, data_dir, "documents").select("doc_id", size.alias("size"), checksum.alias("text_crc32"), F.md5(text).alias("text_md5"))
    placed = assign_shards(docs, SHARDS, "size", "text_md5")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
