"""Counting, indexing, joining and ranking on a small made-up corpus."""

import pytest
from pyspark.sql import functions as F

from textlattice.operators import counts as C
from textlattice.operators import joins as J
from textlattice.operators import postings as P
from textlattice.operators import search as S
from textlattice.operators.ranking import top_counts, top_ranked

from frames import rows

DOCS = [(1, "The cat sat. The cat sat down"), (2, "the other cat, the end."),
        (10, "Cat nap"), (3, "")]
TITLES = [("Alpha", 1), ("Beta", 2), ("Gamma", 10), ("Delta", 4)]
LINKS = [(1, 2), (1, 2), (10, 2), (2, 1), (1, 1), (2, 10), (3, 99)]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, contents string")


@pytest.fixture
def titles(spark):
    return spark.createDataFrame(TITLES, "title string, doc_id bigint")


@pytest.fixture
def links(spark):
    return spark.createDataFrame(LINKS, "citing bigint, cited bigint")


def test_word_count(docs):
    got = dict(rows(C.word_count(docs)))
    assert got == {"cat": 3, "The": 2, "sat": 2, "the": 2, "Cat": 1, "down": 1,
                   "end": 1, "nap": 1, "other": 1}


def test_corpus_stats_are_true_totals(docs, spark):
    assert rows(C.corpus_stats(C.word_count(docs))) == [(14, 9)]
    empty = spark.createDataFrame([], "doc_id bigint, contents string")
    assert rows(C.corpus_stats(C.word_count(empty))) == [(0, 0)]


def test_trigram_count(docs):
    got = dict(rows(C.trigram_count(docs)))
    assert got == {"The cat sat": 2, "cat sat The": 1, "sat The cat": 1, "cat sat down": 1,
                   "the other cat": 1, "other cat the": 1, "cat the end": 1}


def test_inverted_index_lists_records_in_id_order(docs):
    got = {t: ids for t, ids in rows(P.inverted_index(docs))}
    assert got == {"cat": [1, 2, 10], "down": [1], "end.": [2], "nap": [10], "other": [2],
                   "sat": [1], "sat.": [1], "the": [1, 2]}


def test_repeated_id_is_listed_once_per_record(spark):
    df = spark.createDataFrame([(1, "x x"), (1, "X")], "doc_id bigint, contents string")
    assert rows(P.inverted_index(df)) == [("x", [1, 1])]
    assert rows(C.term_document_frequency(df)) == [("x", 2)]


def test_postings_text(docs):
    got = dict(rows(P.postings_text(P.inverted_index(docs))))
    assert got["cat"] == "1,2,10"


def test_citation_count_keeps_repeats_self_links_and_null_group(links, spark):
    assert rows(C.citation_count(links)) == sorted([(2, 3), (1, 2), (10, 1), (99, 1)], key=repr)
    with_null = links.unionByName(spark.createDataFrame([(5, None), (6, None)], links.schema))
    got = dict(rows(C.citation_count(with_null)))
    assert got[None] == 2
    assert None not in dict(rows(C.citation_count(with_null, keep_null=False)))


def test_in_degree_histogram(links):
    assert rows(C.in_degree_histogram(links)) == [(1, 2), (2, 1), (3, 1)]


def test_occurrence_count_and_search(docs, titles):
    hits = dict(rows(S.occurrence_count(docs, "the")))
    assert hits == {1: 0, 2: 3, 10: 0, 3: 0}
    ranked = [tuple(r) for r in S.search_docs(titles, docs, "the").collect()]
    assert ranked == [(1, 2, "Beta[2]", 3), (2, 1, "Alpha[1]", 0), (3, 10, "Gamma[10]", 0)]
    assert [tuple(r) for r in S.search_docs(titles, docs, "the", n=1).collect()] == [(1, 2, "Beta[2]", 3)]


def test_search_rejects_bad_arguments(docs, titles):
    with pytest.raises(ValueError):
        S.search_docs(titles, docs, "")
    with pytest.raises(ValueError):
        S.search_docs(titles, docs, "the", n=0)


def test_join_titles_strict(titles, links):
    got = rows(J.join_titles(titles, J.cited_counts(links), "cnt"))
    assert got == sorted([(1, "Alpha[1]", 2), (2, "Beta[2]", 3), (10, "Gamma[10]", 1)], key=repr)


def test_join_cardinality_keeps_only_one_to_one_ids(spark):
    titles = spark.createDataFrame([(f"t{i}", i) for i in [1, 2, 4, 4, 5, 6, 6]] + [("n", None)],
                                   "title string, doc_id bigint")
    values = spark.createDataFrame([(i, 10 * i) for i in [1, 3, 4, 5, 5, 7, 7]] + [(None, 0)],
                                   "doc_id bigint, cnt bigint")
    assert rows(J.join_titles(titles, values, "cnt")) == [(1, "t1[1]", 10)]
    plain = rows(J.join_titles(titles, values, "cnt", strict=False))
    assert plain == sorted([(1, "t1[1]", 10), (4, "t4[4]", 40), (4, "t4[4]", 40),
                            (5, "t5[5]", 50), (5, "t5[5]", 50)], key=repr)


def test_title_conflicts_and_untitled_ids(spark, links):
    titles = spark.createDataFrame([("b", 1), ("a", 1), ("a", 1), ("x", 2), ("y", None), ("z", None)],
                                   "title string, doc_id bigint")
    assert rows(J.title_id_conflicts(titles)) == [(1, 3, ["a", "a", "b"])]
    assert rows(J.untitled_cited_ids(titles, links)) == [(10, 1), (99, 1)]


def test_union_sources_tags_each_input(titles, links):
    src = J.union_sources({"title": titles.select("doc_id", F.col("title").alias("value")),
                           "count": J.cited_counts(links).select("doc_id", F.col("cnt").alias("value"))})
    got = rows(src)
    assert len(got) == len(TITLES) + 4
    assert (2, "3", "count") in got and (4, "Delta", "title") in got


def test_rekey_by_value(spark):
    pairs = spark.createDataFrame([("Alpha", "1")], "key string, value string")
    assert rows(J.rekey_by_value(pairs)) == [("1", "Alpha")]


def test_top_counts_breaks_ties_by_key_and_puts_null_last(spark):
    df = spark.createDataFrame([(None, 5), (3, 5), (1, 5), (2, 9)], "cited bigint, cnt bigint")
    got = [tuple(r) for r in top_counts(df, 3, "cited").collect()]
    assert got == [(1, 2, 9), (2, 1, 5), (3, 3, 5)]
    got = [tuple(r) for r in top_counts(df, 10, "cited").collect()]
    assert got[-1] == (4, None, 5)


def test_top_ranked_ties_and_ascending(spark):
    df = spark.createDataFrame([("c", 200), ("a", 200), ("b", 200)], "item string, cnt bigint")
    order = [F.col("cnt").desc(), F.col("item")]
    assert [tuple(r) for r in top_ranked(df, 2, order, ["item", "cnt"]).collect()] == [
        (1, "a", 200), (2, "b", 200)]
    assert [r.item for r in top_ranked(df, 2, order, ["item", "cnt"], ascending=True).collect()] == ["b", "a"]
    with pytest.raises(ValueError):
        top_ranked(df, 0, order, ["item"])


def test_top_k_is_planned_as_take_ordered(docs):
    plan = top_counts(C.word_count(docs), 10, "word")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_grep_lines_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, "a cat\na cat\nCat"), (2, None)], "doc_id bigint, contents string")
    assert rows(S.grep_lines(df, "cat")) == [("a cat", 1), ("a cat", 1)]


def test_mutual_citations_count_each_direction(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 1), (1, 3), (3, 3), (4, None), (5, 4), (4, 5)],
                                  "citing bigint, cited bigint")
    assert rows(J.mutual_citations(links)) == [(1, 2, 1, 2), (4, 5, 1, 1)]


def test_uncited_records(spark, links):
    docs = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c"), (50, None)], "doc_id bigint, contents string")
    assert rows(J.uncited_records(docs, links)) == [(3, 2), (50, 1)]


def test_title_search_ranks_uniquely_titled_matches(spark, links):
    titles = spark.createDataFrame([("the cat", 1), ("other", 2), ("the dog", 10), ("the x", 99),
                                    ("the y", 99), ("lathe", 7)], "title string, doc_id bigint")
    got = [tuple(r) for r in S.title_search(titles, links, "the").collect()]
    # "other" and "lathe" contain the needle inside a word; id 99 has two titles.
    assert got == [(1, 2, "other[2]", 3), (2, 1, "the cat[1]", 2), (3, 10, "the dog[10]", 1),
                   (4, 7, "lathe[7]", 0)]
    with pytest.raises(ValueError):
        S.title_search(titles, links, "")
