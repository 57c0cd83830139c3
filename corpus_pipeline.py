"""Prepares a training corpus from the documents table in five steps.

Each stage takes the Spark session, the documents that the stage before kept, and
the data folder, and returns a DataFrame. All but the last return the columns of
``documents``. ``run`` writes every stage's result before the next one reads it,
so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.byte_bpe import encode_documents
from bourse.llm.decontamination import benchmark_passages
from bourse.llm.jobs import good_documents, table, tokenizer_file
from bourse.llm.kneser_ney import judge_quality
from bourse.llm.line_dedup import drop_repeated_lines
from bourse.llm.near_duplicates import near_duplicates
from bourse.llm.stored import stored
from bourse.operators.joins import bounded_broadcast

# Characters from which a line is a passage of its own, about 40 words.
LONG_LINE = 200


def _only(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Documents whose id is among ``keys`` (left_semi) or not (left_anti)."""
    keys = stored(keys.select("doc_id").distinct(), "document-ids")
    return docs.join(bounded_broadcast(keys, keys.count(), 2_000_000), "doc_id", how).select(docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the model of trusted text finds too unlike it or too repetitive."""
    verdict = judge_quality(docs, good_documents(table(spark, sf_dir, "labels")))
    return _only(docs, verdict.where("not accepted"), "left_anti")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves a line that ten or more documents hold, or a long one that two hold, only in the first of them.

    Documents left without text go.
    """
    kept = drop_repeated_lines(docs, keep_first=True, long_chars=LONG_LINE)
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) == "")
    kept = kept.where(~F.coalesce(emptied, F.lit(False)))
    changed = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return _only(docs, near_duplicates(docs).where("not kept"), "left_anti")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return _only(docs, benchmark_passages(docs, table(spark, sf_dir, "benchmark")), "left_anti")


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds byte-level BPE token ids, the form in which the corpus goes to training."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("MinHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE encoding", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
