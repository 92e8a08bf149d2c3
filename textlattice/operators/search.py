"""Literal-string search over lines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import all_terms, check_needle, lines, occurrences, terms
from ..session import work_path
from .joins import cited_counts, join_titles, label, unique_by_key
from .ranking import check_n, top_ranked


def grep_lines(docs: DataFrame, needle: str, text_col: str = "contents") -> DataFrame:
    """``(line, cnt = 1)`` for every text line containing ``needle``.

    Bodies are split at LF, CR and CRLF first.  Equal lines are not merged:
    each occurrence is its own row.
    """
    check_needle(needle)
    split = docs.select(F.explode(lines(text_col)).alias("line"))
    return (split.where(F.col("line").contains(needle))
            .select("line", F.lit(1).cast("bigint").alias("cnt")))


def grep_line_rows(lines_df: DataFrame, needle: str, line: str = "line") -> DataFrame:
    """``(line, cnt = 1)`` for the rows of a line table containing ``needle``."""
    check_needle(needle)
    return (lines_df.where(F.col(line).contains(needle))
            .select(F.col(line).alias("line"), F.lit(1).cast("bigint").alias("cnt")))


def occurrence_count(docs: DataFrame, needle: str, id_col: str = "doc_id",
                     text_col: str = "contents") -> DataFrame:
    """``(doc_id, hits)``: non-overlapping matches of ``needle`` per record."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       occurrences(text_col, needle).alias("hits"))


def titled_hits(titles: DataFrame, docs: DataFrame, needle: str) -> DataFrame:
    """``(doc_id, label, hits)`` for ids with one title and one record.

    Documents are reduced to their hit count before the join, so body text
    never enters a shuffle.  Zero-hit documents stay.
    """
    return join_titles(titles, occurrence_count(docs, needle), "hits")


def search_docs(titles: DataFrame, docs: DataFrame, needle: str, n: int = 10) -> DataFrame:
    """``(rank, doc_id, label, hits)``: the best ``n`` titled documents.

    Ranked by hits descending, then doc_id ascending; zero-hit documents
    fill spare places.
    """
    check_n(n)
    hits = titled_hits(titles, docs, needle)
    return top_ranked(hits, n, [F.col("hits").desc(), F.col("doc_id").asc()],
                      ["doc_id", "label", "hits"])


def title_search(titles: DataFrame, links: DataFrame, needle: str, n: int = 10) -> DataFrame:
    """``(rank, doc_id, label, cnt)``: titled pages whose title contains ``needle``.

    Pages with exactly one title row take part, cited or not (``cnt`` 0);
    the most cited come first, ties by doc_id.  Uniqueness needs every title
    row, so titles are grouped by id first and the needle then tested on the
    one title; citations are counted before they meet the titles.
    """
    check_needle(needle)
    check_n(n)
    unique = unique_by_key(titles.select("doc_id", "title"), "doc_id", "title")
    hits = unique.where(F.col("title").contains(needle))
    counted = hits.join(cited_counts(links), "doc_id", "left").select(
        "doc_id", label("title", "doc_id").alias("label"),
        F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))
    return top_ranked(counted, n, [F.col("cnt").desc(), F.col("doc_id").asc()],
                      ["doc_id", "label", "cnt"])


def ranked_search(titles: DataFrame, docs: DataFrame, query: str, n: int = 10,
                  k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``(rank, doc_id, label, score)``: the titled records most relevant to ``query``.

    Scores are BM25 over the index terms of all records, rounded to 6 decimals;
    rare terms weigh more and long records less.  Only ids with exactly one
    record and one title are ranked, ties by id.  The texts are read once: each
    record is reduced to its length and its counts of the query's terms.
    """
    check_n(n)
    spark = docs.sparkSession
    wanted = sorted(spark.range(1).select(terms(F.lit(query or "")).alias("t")).first().t)
    if not wanted:
        raise ValueError("the query has no terms")
    found = docs.select("doc_id", F.coalesce(all_terms("contents"), F.array().cast("array<string>")).alias("t"))
    count = F.transform(F.array(*map(F.lit, wanted)), lambda q: F.size(F.filter("t", lambda t: t == q)))
    path = work_path(spark, "query-terms")
    found.select("doc_id", F.size("t").alias("len"), count.alias("tf")).write.parquet(path)
    found = spark.read.parquet(path)
    stats = found.agg(F.count("*").alias("n"), F.avg("len").alias("avg"), *[
        F.count_if(F.col("tf")[i] > 0).alias(f"df{i}") for i in range(len(wanted))]).first()
    score = F.lit(0.0)
    for i in range(len(wanted)):
        tf, df = F.col("hit.tf")[i], stats[f"df{i}"]
        weight = F.log(F.lit(1 + (stats["n"] - df + 0.5) / (df + 0.5)))
        score += weight * tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("hit.len") / F.lit(stats["avg"] or 1.0)))
    hits = unique_by_key(found.withColumn("hit", F.struct("len", "tf")), "doc_id", "hit").where(
        F.exists("hit.tf", lambda c: c > 0)).select("doc_id", F.round(score, 6).alias("score"))
    labelled = hits.join(unique_by_key(titles, "doc_id", "title"), "doc_id").select(
        "doc_id", label("title", "doc_id").alias("label"), "score")
    return top_ranked(labelled, n, [F.col("score").desc(), F.col("doc_id").asc()], ["doc_id", "label", "score"])
