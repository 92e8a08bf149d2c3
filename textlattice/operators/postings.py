"""The inverted index: term to the records that contain it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import document_terms


def postings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "contents") -> DataFrame:
    """One row ``(term, doc_id)`` per record containing the term.

    The flat form of the index: it scales with no per-term limit and can be
    joined or re-grouped freely.
    """
    return document_terms(docs, id_col, text_col)


def group_postings(flat: DataFrame, term: str = "term", doc_id: str = "doc_id") -> DataFrame:
    """``(term, doc_ids)`` with ids ascending, one entry per record.

    ``collect_list`` is combined map-side in every task before the shuffle,
    so a common term arrives at its reducer as a few partial lists.
    """
    return (flat.groupBy(term)
            .agg(F.sort_array(F.collect_list(doc_id)).alias("doc_ids")))


def inverted_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "contents") -> DataFrame:
    """``(term, doc_ids)`` for every term of the corpus."""
    return group_postings(postings(docs, id_col, text_col))


# Ids that differ only in this many low bits share a row of the blocked index.
RANGE_BITS = 16


def posting_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "contents") -> DataFrame:
    """``(term, id_range, doc_ids)``: the index with a common term's ids in several rows.

    A row holds the ids of one range, so no row or task holds all records of
    a term.
    """
    flat = postings(docs, id_col, text_col)
    return flat.groupBy("term", F.shiftright(id_col, RANGE_BITS).alias("id_range")).agg(
        F.sort_array(F.collect_list(id_col)).alias("doc_ids"))


def merge_blocks(blocks: DataFrame) -> DataFrame:
    """One row per term and id range from the blocks of several batches."""
    return blocks.groupBy("term", "id_range").agg(F.sort_array(F.flatten(F.collect_list("doc_ids"))).alias("doc_ids"))


def whole_postings(blocks: DataFrame) -> DataFrame:
    """``(term, doc_ids)`` from blocks, for readers that need one row per term."""
    return blocks.groupBy("term").agg(F.sort_array(F.flatten(F.collect_list("doc_ids"))).alias("doc_ids"))


def postings_text(index: DataFrame) -> DataFrame:
    """``(term, ids)`` with the ids as comma-separated text."""
    return index.select("term", F.array_join(F.col("doc_ids").cast("array<string>"), ",").alias("ids"))
