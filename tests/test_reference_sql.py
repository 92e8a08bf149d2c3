"""Jobs over the sf0.01 tables compared with their reference SQL.

The SQL runs in DuckDB over the same Parquet files; results are compared
as multisets.  Term jobs, whose lower-casing DuckDB cannot state exactly,
are compared with a pure-Python version instead.
"""

import math
import re
from collections import Counter

import duckdb
import pytest

from textlattice.plans import jobs, streams
from textlattice.plans.sql import load

TABLES = ["articles", "page_titles", "cite_links", "index_responses", "count_lines"]

CASES = {
    "article_words": jobs.tokenize_articles,
    "article_trigrams": jobs.article_trigrams,
    "article_lines": jobs.article_lines,
    "article_token_stats": jobs.article_token_stats,
    "trigram_count": jobs.trigram_count,
    "word_count": jobs.word_count_job,
    "corpus_stats": jobs.corpus_stats_job,
    "citation_count": jobs.citation_count_job,
    "top_cited": jobs.citation_top_job,
    "top_trigrams": jobs.trigram_top_job,
    "top_words": jobs.top_words,
    "in_degree_histogram": jobs.in_degree_histogram,
    "occurrence_counts": jobs.occurrence_counts,
    "titled_hits": jobs.titled_hits,
    "search_docs": jobs.search_docs_job,
    "matching_lines": jobs.search_text_job,
    "title_search": jobs.title_search,
    "titles_by_id": jobs.rekey_titles,
    "tagged_sources": jobs.union_sources,
    "titled_citation_counts": jobs.join_id_title_job,
    "all_titled_citation_counts": jobs.join_titles_plain,
    "top_cited_titles": jobs.top_cited_titles,
    "title_id_conflicts": jobs.title_id_conflicts,
    "mutual_citations": jobs.mutual_citations,
    "uncited_articles": jobs.uncited_articles,
    "untitled_cited_ids": jobs.untitled_cited_ids,
    "sorted_titles": jobs.sort_titles_by_key,
    "count_pairs": jobs.read_count_pairs,
    "sorted_count_pairs": jobs.string_sort_job,
    "top_valid_items": jobs.top_n_validated,
    "valid_count_pairs": jobs.ingest_count_lines,
    "count_line_problems": jobs.count_lines_quarantine,
    "index_requests": jobs.index_requests,
    "index_outcomes": jobs.index_stats,
    "index_final_status": jobs.index_final_status,
    "index_status_by_host": jobs.index_status_by_host,
    "index_retry_summary": jobs.index_retry_summary,
    "pending_records": jobs.resume_indexing,
    "corpus_quality_report": jobs.corpus_quality_report,
    "related_pages": jobs.related_pages,
    "click_distances": jobs.click_distances,
    "response_windows": streams.streaming_index_stats,
}


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    return v


def _bag(records):
    return Counter(tuple(_norm(x) for x in r) for r in records)


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


TERM = re.compile(r"""[^\r\n\t,/|()<>{} '"]+""")
WORD = re.compile(r"""[^\r\n\t,./|()<>{} '"]+""")


@pytest.fixture(scope="module")
def records(duck):
    return duck.sql("SELECT doc_id, contents FROM articles").fetchall()


def _terms(text):
    return set(t.lower() for t in TERM.findall(text or ""))


def test_article_terms_match_python(spark, sf, records):
    want = Counter((d, t) for d, c in records for t in _terms(c))
    assert Counter(map(tuple, jobs.article_terms(spark, sf).collect())) == want


def test_inverted_index_matches_python(spark, sf, records):
    index = {}
    for d, c in records:
        for t in _terms(c):
            index.setdefault(t, []).append(d)
    got = {r.term: r.doc_ids for r in jobs.inverted_index_job(spark, sf).collect()}
    assert got == {t: sorted(ids) for t, ids in index.items()}
    freq = {r.term: r.records for r in jobs.term_document_frequency(spark, sf).collect()}
    assert freq == {t: len(ids) for t, ids in index.items()}
    top = [tuple(r) for r in jobs.top_terms_by_records(spark, sf).collect()]
    ranked = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert top == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]


def test_sharded_word_counts_match_python(spark, sf, records):
    want = Counter(w for _, c in records for w in WORD.findall(c or ""))
    got = jobs.sharded_word_counts(spark, sf).collect()
    assert {r.word: r.cnt for r in got} == dict(want)
    shard_of = {}
    for r in got:
        assert shard_of.setdefault(r.word, r.shard) == r.shard
    assert {r.shard for r in got} <= {0, 1}


def test_seqfile_word_counts_match_python(spark, sf, records, scratch):
    import glob
    import os
    from textlattice.sources.sequence_file import read_sequence_file
    want = Counter(w for _, c in records for w in WORD.findall(c or ""))
    got = jobs.word_count_seqfile_job(spark, sf, out=f"{scratch}/wc").collect()
    assert {r.word: r.cnt for r in got} == dict(want)
    files = sorted(f for f in glob.glob(f"{scratch}/wc/data/part-*") if not f.endswith(".crc"))
    assert len(files) == 2
    seen = {}
    for f in files:
        part = [tuple(r) for r in read_sequence_file(spark, f, "word", "cnt").collect()]
        assert [w.encode() for w, _ in part] == sorted(w.encode() for w, _ in part)
        for w, c in part:
            assert seen.setdefault(w, c) == c
    assert seen == dict(want)
    stats = spark.read.parquet(f"{scratch}/wc/_stats").first()
    assert (stats.total_words, stats.distinct_words) == (sum(want.values()), len(want))
    assert os.path.isdir(f"{scratch}/wc/_counts")


def test_approximate_jobs_are_close(spark, sf, records):
    words = Counter(w for _, c in records for w in WORD.findall(c or ""))
    est = jobs.approx_distinct_words(spark, sf).first()[0]
    assert math.isclose(est, len(words), rel_tol=0.02)
