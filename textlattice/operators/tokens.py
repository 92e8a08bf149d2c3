"""Row generators over article records: words, terms, trigrams and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "contents") -> DataFrame:
    """One row ``(doc_id, word)`` per word occurrence, case and repeats kept."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.explode(T.words(text_col)).alias("word"))


def words_only(docs: DataFrame, text_col: str = "contents") -> DataFrame:
    """One row ``word`` per word occurrence (the id is not carried along)."""
    return docs.select(F.explode(T.words(text_col)).alias("word"))


def document_terms(docs: DataFrame, id_col: str = "doc_id",
                   text_col: str = "contents") -> DataFrame:
    """One row ``(doc_id, term)`` per distinct lower-cased term of each record.

    Repeats are removed within a record, before any shuffle, so two records
    sharing an id each give their own rows.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.explode(T.terms(text_col)).alias("term"))


def _word_arrays(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    # A separate projection: the word array is computed once per record and
    # then sliced, rather than re-tokenized inside each slice.
    return docs.select(F.col(id_col).alias("doc_id"), T.words(text_col).alias("_w"))


def trigrams(docs: DataFrame, id_col: str = "doc_id", text_col: str = "contents") -> DataFrame:
    """One row ``(doc_id, pos, trigram)`` per three consecutive words.

    ``pos`` is the 0-based index of the first word; a record of k words
    gives max(k - 2, 0) rows.  Trigrams cross sentences but never records.
    """
    parts = _word_arrays(docs, id_col, text_col).select(
        "doc_id", F.posexplode(T.trigram_parts("_w")).alias("pos", "_t"))
    return parts.select("doc_id", F.col("pos").cast("int").alias("pos"),
                        T.join_trigram("_t").alias("trigram"))


def trigrams_only(docs: DataFrame, text_col: str = "contents") -> DataFrame:
    """One row ``trigram`` per trigram occurrence."""
    parts = docs.select(T.words(text_col).alias("_w")).select(
        F.explode(T.trigram_parts("_w")).alias("_t"))
    return parts.select(T.join_trigram("_t").alias("trigram"))


def split_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "contents") -> DataFrame:
    """One row ``(doc_id, line_no, line)`` per text line of each record."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.posexplode(T.lines(text_col)).alias("line_no", "line")
                       ).select("doc_id", F.col("line_no").cast("int"), "line")


def token_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "contents") -> DataFrame:
    """Per record: ``words``, ``trigrams`` = max(words - 2, 0) and ``chars``."""
    # size() of NULL is -1 when ANSI mode is off, so NULL text is tested first.
    n = F.when(F.col(text_col).isNull(), F.lit(0)).otherwise(F.size(T.words(text_col))).cast("bigint")
    return docs.select(F.col(id_col).alias("doc_id"), n.alias("words"),
                       T.code_points(text_col).alias("chars")
                       ).select("doc_id", "words",
                                F.greatest(F.col("words") - 2, F.lit(0)).cast("bigint").alias("trigrams"),
                                "chars")
