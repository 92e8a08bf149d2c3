"""Shapes of the physical plans that matter at scale."""

import pytest

from textlattice.operators import counts as C
from textlattice.operators.joins import cited_counts, join_titles
from textlattice.plans import jobs
from textlattice.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_citation_count_reads_only_the_cited_column(spark, sf):
    p = plan(C.citation_count(read_table(spark, sf, "cite_links")))
    assert "ReadSchema: struct<cited:bigint>" in p
    assert "partial_count" in p


def test_null_filter_is_pushed_to_the_scan(spark, sf):
    p = plan(cited_counts(read_table(spark, sf, "cite_links")))
    assert "PushedFilters: [IsNotNull(cited)]" in p


@pytest.mark.parametrize("job", [jobs.titled_hits, jobs.occurrence_counts])
def test_document_text_never_enters_a_shuffle(spark, sf, job):
    for line in plan(job(spark, sf)).splitlines():
        if "Exchange" in line:
            assert "contents" not in line and "RoundRobin" not in line


def test_strict_join_reuses_the_aggregation_partitioning(spark, sf):
    joined = join_titles(read_table(spark, sf, "page_titles"),
                         cited_counts(read_table(spark, sf, "cite_links")), "cnt")
    p = joined._jdf.queryExecution().sparkPlan().toString()
    assert p.count("HashAggregate") >= 4


@pytest.mark.parametrize("job", [jobs.top_words, jobs.top_trigrams, jobs.top_cited_titles])
def test_top_n_is_a_bounded_take(spark, sf, job):
    p = plan(job(spark, sf))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize("job", [jobs.tokenize_articles, jobs.article_trigrams, jobs.article_terms,
                                 jobs.trigram_count, jobs.occurrence_counts, jobs.index_final_status])
def test_hot_paths_stay_in_the_jvm(spark, sf, job):
    p = plan(job(spark, sf))
    assert "Python" not in p and "ArrowEval" not in p


def test_spreading_only_when_there_are_fewer_tasks_than_cores(spark):
    from textlattice.sources.tables import spread_partitions
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    assert spread_partitions(few).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread_partitions(many) is many
