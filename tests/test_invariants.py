"""Laws that hold between jobs, and independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from textlattice.operators import counts as C
from textlattice.operators import postings as P
from textlattice.operators import tokens as T
from textlattice.sources.tables import read_table

from frames import rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _sum(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_word_counts_sum_to_total_words(spark, tables):
    arts = read_table(spark, tables, "articles")
    counts = C.word_count(arts)
    stats = C.corpus_stats(counts).first()
    assert _sum(counts, "cnt") == stats.total_words == T.tokenize(arts).count()
    assert counts.count() == stats.distinct_words
    assert _sum(T.token_stats(arts), "words") == stats.total_words


def test_trigram_counts_sum_to_per_record_trigrams(spark, tables):
    arts = read_table(spark, tables, "articles")
    total = _sum(C.trigram_count(arts), "cnt")
    assert total == _sum(T.token_stats(arts), "trigrams") == T.trigrams(arts).count()


def test_citation_counts_sum_to_links(spark, tables):
    links = read_table(spark, tables, "cite_links")
    assert _sum(C.citation_count(links), "cnt") == links.count()
    hist = C.in_degree_histogram(links)
    assert _sum(hist.select((F.col("in_degree") * F.col("pages")).alias("x")), "x") == \
        links.where(F.col("cited").isNotNull()).count()


def test_postings_lengths_equal_document_frequency(spark, tables):
    arts = read_table(spark, tables, "articles")
    index = P.inverted_index(arts).select("term", F.size("doc_ids").alias("records"))
    assert rows(index) == rows(C.term_document_frequency(arts))


def test_results_do_not_depend_on_partitioning(spark, tables):
    arts = read_table(spark, tables, "articles", spread=False)
    one, many = arts.repartition(1), arts.repartition(13)
    assert rows(C.word_count(one)) == rows(C.word_count(many))
    assert rows(P.inverted_index(one)) == rows(P.inverted_index(many))
    assert rows(C.trigram_count(one)) == rows(C.trigram_count(many))
