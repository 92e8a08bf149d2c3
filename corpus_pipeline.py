"""Prepare a document corpus for language-model training.

``run(spark, tables_dir)`` takes ``<tables_dir>/documents.parquet`` through
the stages below.  Each stage works on all that the one before kept, is
written as Parquet to the shared checkpoint folder and read again, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from textlattice.llm.decontamination import drop_contaminated
from textlattice.llm.line_duplicates import drop_repeated_lines
from textlattice.llm.near_duplicates import drop_near_duplicates
from textlattice.llm.pieces import encode_pieces
from textlattice.llm.quality import drop_low_quality
from textlattice.session import work_path
from textlattice.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that earlier documents have, and documents left without text."""
    cleaned = drop_repeated_lines(docs).where((F.col("removed_words") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("removed_words") == 0, F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that share no passage with a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's rows."""
    docs, out = spark.read.parquet(table_path(sf_dir, "documents")), work_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
