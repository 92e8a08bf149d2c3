"""Frequency aggregations.

All of them are ``groupBy().count()`` shapes, which Spark runs as a partial
aggregation in each task before the shuffle, so a hot key (a word like
"the", a hub page cited from everywhere) is combined map-side and never
floods one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import document_terms, trigrams_only, words_only


def word_count(docs: DataFrame, text_col: str = "contents") -> DataFrame:
    """``(word, cnt)``: corpus frequency of every word."""
    return words_only(docs, text_col).groupBy("word").agg(F.count("*").alias("cnt"))


def corpus_stats(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """One row ``(total_words, distinct_words)`` from a word-count table."""
    return counts.agg(
        F.coalesce(F.sum(cnt), F.lit(0)).cast("bigint").alias("total_words"),
        F.count("*").alias("distinct_words"),
    )


def trigram_count(docs: DataFrame, text_col: str = "contents") -> DataFrame:
    """``(trigram, cnt)``: corpus frequency of every trigram."""
    return trigrams_only(docs, text_col).groupBy("trigram").agg(F.count("*").alias("cnt"))


def citation_count(links: DataFrame, cited: str = "cited", keep_null: bool = True) -> DataFrame:
    """``(cited, cnt)``: in-degree of every cited id.

    Repeated links and self-links count every time.  Links without a target
    form one NULL group unless ``keep_null`` is false.
    """
    src = links if keep_null else links.where(F.col(cited).isNotNull())
    return src.groupBy(F.col(cited).alias("cited")).agg(F.count("*").alias("cnt"))


def term_document_frequency(docs: DataFrame, id_col: str = "doc_id",
                            text_col: str = "contents") -> DataFrame:
    """``(term, records)``: number of records containing each term."""
    return (document_terms(docs, id_col, text_col)
            .groupBy("term").agg(F.count("*").alias("records")))


def in_degree_histogram(links: DataFrame, cited: str = "cited") -> DataFrame:
    """``(in_degree, pages)``: how many cited ids have each in-degree."""
    degrees = citation_count(links, cited, keep_null=False)
    return (degrees.groupBy(F.col("cnt").alias("in_degree"))
            .agg(F.count("*").alias("pages")))
