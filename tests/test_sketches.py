"""Bounded-memory estimates against exact answers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from textlattice.operators import counts as C
from textlattice.operators import sketches as K
from textlattice.operators import tokens as T
from textlattice.sources.tables import read_table


@pytest.fixture(scope="module")
def articles(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01", "articles")


def test_approx_distinct_words_within_two_percent(articles):
    exact = C.word_count(articles).count()
    est = K.approx_distinct(T.words_only(articles), "word").first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_distinct_trigrams_within_two_percent(articles):
    exact = C.trigram_count(articles).count()
    est = K.approx_distinct(T.trigrams_only(articles), "trigram").first()[0]
    assert abs(est - exact) <= 0.02 * exact


def _check_heavy_hitters(got, true, n_total, n=10):
    tenth = sorted(true.values(), reverse=True)[n - 1]
    returned = {item for _, item, _ in got}
    assert [r for r, _, _ in got] == list(range(1, n + 1))
    for _, item, est in got:
        assert abs(est - true.get(item, 0)) <= 0.001 * n_total
        assert true.get(item, 0) >= tenth - 0.002 * n_total
    for item, c in true.items():
        if c > tenth + 0.002 * n_total:
            assert item in returned


def test_approx_top_words_error_bounds(articles):
    words = [r.word for r in T.words_only(articles).collect()]
    got = [tuple(r) for r in K.approx_top(T.words_only(articles), "word", 10).collect()]
    _check_heavy_hitters(got, Counter(words), len(words))


def test_heavy_hitters_with_few_counters_are_still_bounded(spark):
    # Skewed made-up stream: one hot item and a long tail, spread over tasks.
    items = [0] * 3000 + [i % 700 + 1 for i in range(7000)]
    df = spark.createDataFrame([(x,) for x in [*items, None]], "v bigint").repartition(5)
    tracked = 50
    est = dict((r.item, r.est_cnt) for r in K.heavy_hitter_counts(df, "v", tracked).collect())
    true = Counter(items)
    assert 0 in est and None not in est
    for item, c in true.items():
        assert abs(c - est.get(item, 0)) <= 3.5 * len(items) / tracked


def test_heavy_hitters_of_few_distinct_values_are_exact(spark):
    df = spark.createDataFrame([(x,) for x in "aaabbc"] + [(None,)], "v string")
    assert [tuple(r) for r in K.approx_top(df, "v", 5).collect()] == [(1, "a", 3), (2, "b", 2), (3, "c", 1)]
    assert K.approx_top(df.limit(0), "v", 5).collect() == []


def test_heavy_hitters_stay_in_the_jvm(articles, capsys):
    K.approx_top(T.words_only(articles), "word").explain()
    assert "InPandas" not in capsys.readouterr().out


def test_approx_top_cited(spark, data_dir):
    links = read_table(spark, f"{data_dir}/sf0.01", "cite_links")
    cited = [r.cited for r in links.where(F.col("cited").isNotNull()).collect()]
    got = [tuple(r) for r in K.approx_top(links, "cited", 10).collect()]
    _check_heavy_hitters(got, Counter(cited), len(cited))


def test_quantiles_rank_error(spark, data_dir):
    links = read_table(spark, f"{data_dir}/sf0.01", "cite_links")
    degrees = sorted(r.cnt for r in C.citation_count(links, keep_null=False).collect())
    m = len(degrees)
    got = K.approx_quantiles(C.citation_count(links, keep_null=False), "cnt",
                             [0.5, 0.9, 0.99, 0.999], alias="in_degree").collect()
    for r in got:
        at_most = sum(1 for d in degrees if d <= r.in_degree)
        exact = degrees[min(m - 1, max(0, int(-(-r.q * m // 1)) - 1))]
        assert (r.q - 0.001) * m <= at_most <= (r.q + 0.001) * m or r.in_degree == exact
