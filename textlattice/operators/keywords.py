"""The terms that characterise an article."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import all_terms
from ..session import work_path
from .ranking import check_n
from .skew import lookup


def article_keywords(docs: DataFrame, n: int = 10) -> DataFrame:
    """``(doc_id, rank, term, weight)``: the ``n`` terms of largest TF-IDF weight per article.

    An article is an id with all its distinct records.  A term's weight is its
    number of occurrences there times ln(articles / articles with the term),
    rounded to 6 decimals; ties go by term.  Every task keeps the best terms of
    its articles, so the corpus's terms are never sorted together.
    """
    check_n(n)
    spark = docs.sparkSession
    path = work_path(spark, "article-terms")
    records = docs.groupBy("doc_id", F.sha2("contents", 256)).agg(F.first("contents").alias("contents"))
    records.select("doc_id", F.explode(all_terms("contents")).alias("term")).groupBy("doc_id", "term").agg(
        F.count("*").alias("tf")).write.parquet(path)
    counts = spark.read.parquet(path)
    articles = docs.select("doc_id").distinct().count()
    spread = counts.groupBy("term").agg(F.count("*").alias("uses"), F.count("*").alias("df"))
    weighted = lookup(counts, spread, "term", "uses", counts.count()).select(
        "doc_id", "term", F.round(F.col("tf") * F.log(F.lit(float(articles)) / F.col("df")), 6).alias("weight"))
    best = Window.partitionBy("doc_id").orderBy(F.desc("weight"), "term")
    return (weighted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("doc_id", "rank", "term", "weight"))
