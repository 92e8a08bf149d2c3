"""The operators applied to whole table folders, with production settings.

Each job takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<name>.parquet``.
Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names, unless the job is given one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import work_path
from ..sources.tables import table_path
from .decontamination import contaminated_passages
from .hard_negatives import hard_negatives
from .html import extract_main_text
from .importance import resample
from .licences import licence_notices
from .line_duplicates import drop_repeated_lines
from .near_duplicates import near_duplicate_groups
from .pieces import encode_pieces
from .quality import quality_verdicts
from .token_counts import section_token_counts
from .token_files import read_token_files, write_token_files
from .toxicity import fit_toxicity, score_toxicity
from .web_archive import read_archive, write_archive

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _joined_ids(ids: str) -> F.Column:
    return F.sha2(F.array_join(ids, ","), 256)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much."""
    found = contaminated_passages(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _joined_ids("item_ids").alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "item_ids")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_read(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, _read(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_section_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level tokens of every line of every document."""
    return section_token_counts(_read(spark, tables_dir, "documents"), _tokenizer(BYTE_RANKS, tokenizer_dir))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones have."""
    return drop_repeated_lines(_read(spark, tables_dir, "documents").select("doc_id", "text"))


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again, as digests."""
    model = _tokenizer(PIECE_MODEL, tokenizer_dir)
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model, decoded_col="decoded").select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        _joined_ids(F.col("piece_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                     out: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as compressed token files; list what they hold."""
    out = out or work_path(spark, "token-files")
    write_token_files(_read(spark, tables_dir, "documents"), out, _tokenizer(WORD_TOKENIZER, tokenizer_dir), end_id)
    return read_token_files(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality_verdicts(_read(spark, tables_dir, "documents")).drop("text_hash")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents on two-word shingles."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"), k=2).drop("text_hash")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_notices(_read(spark, tables_dir, "documents"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to read like the benchmark's texts."""
    return resample(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def archived_pages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write all web pages as WARC records, equal ones once; list the records."""
    out = out or work_path(spark, "web-archive")
    write_archive(_read(spark, tables_dir, "pages"), out)
    return read_archive(spark, out).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.

    Every seventh label is moved on by one first, so that near neighbours with
    another label exist in cleanly clustered embeddings too.
    """
    vectors = _read(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
