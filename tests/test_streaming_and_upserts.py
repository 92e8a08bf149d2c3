"""Streaming jobs over several files and batches, restarts, and upserts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from textlattice.operators import counts as C
from textlattice.operators import merge as M
from textlattice.operators import postings as P
from textlattice.operators.ranking import top_counts
from textlattice.plans import streams
from textlattice.sources.tables import SCHEMAS, read_table, stream_table
from textlattice.sources.versioned import VersionedTable
from textlattice.streaming import jobs as S

from frames import rows


def _write_parts(spark, df, folder, parts, name):
    """Write ``df`` as ``parts`` separate Parquet files of one table folder."""
    table = os.path.join(folder, f"{name}.parquet")
    chunks = df.withColumn("_c", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    for i in range(parts):
        chunks.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(table)
    return table


@pytest.fixture(scope="module")
def odd_articles(spark, data_dir):
    return read_table(spark, f"{data_dir}/odd", "articles", spread=False)


def test_streaming_word_count_equals_batch_and_survives_restart(spark, odd_articles, scratch):
    tables = os.path.join(scratch, "tables")
    table = _write_parts(spark, odd_articles, tables, 2, "articles")
    work = os.path.join(scratch, "work")
    first = streams.streaming_word_count(spark, tables, work=work, max_files_per_trigger=1)
    assert first.count() > 0
    # New files arrive; a restart from the same checkpoint counts only them.
    odd_articles.limit(40).coalesce(1).write.mode("append").parquet(table)
    final = streams.streaming_word_count(spark, tables, work=work, max_files_per_trigger=1)
    everything = spark.read.schema(SCHEMAS["articles"]).parquet(table)
    assert rows(final) == rows(C.word_count(everything))


@pytest.mark.parametrize("job, batch", [
    (streams.streaming_trigram_count, C.trigram_count),
    (streams.streaming_inverted_index, P.inverted_index),
])
def test_streaming_counts_do_not_depend_on_batches(spark, odd_articles, scratch, job, batch):
    tables = os.path.join(scratch, "tables")
    _write_parts(spark, odd_articles, tables, 3, "articles")
    got = job(spark, tables, work=os.path.join(scratch, "w"), max_files_per_trigger=1)
    assert rows(got) == rows(batch(odd_articles))


def test_streaming_citations_and_top(spark, data_dir, scratch):
    links = read_table(spark, f"{data_dir}/odd", "cite_links")
    tables = os.path.join(scratch, "tables")
    _write_parts(spark, links, tables, 3, "cite_links")
    counts = streams.streaming_citation_count(spark, tables, work=os.path.join(scratch, "c"),
                                              max_files_per_trigger=1)
    assert rows(counts) == rows(C.citation_count(links))
    top = streams.streaming_top_cited(spark, tables, work=os.path.join(scratch, "t"),
                                      max_files_per_trigger=1)
    assert rows(top) == rows(top_counts(C.citation_count(links), 10, "cited"))


def test_streaming_search_text(spark, odd_articles, scratch):
    from textlattice.operators.search import grep_lines
    tables = os.path.join(scratch, "tables")
    _write_parts(spark, odd_articles, tables, 2, "articles")
    got = streams.streaming_search_text(spark, tables, work=os.path.join(scratch, "s"),
                                        max_files_per_trigger=1)
    assert rows(got) == rows(grep_lines(odd_articles, "the"))


def test_streaming_index_windows_count_late_rows_once(spark, scratch):
    t0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    ok = '{"_shards":{"successful":1,"failed":0}}'
    schema = SCHEMAS["index_responses"]

    def batch(rows_):
        return spark.createDataFrame([(d, 1, "a", s, ok if s else None, t0 + dt.timedelta(minutes=m))
                                      for d, s, m in rows_], schema)

    tables = os.path.join(scratch, "tables")
    table = os.path.join(tables, "index_responses.parquet")
    # Made-up log: the second file holds a row 2.5 hours late and an exact
    # repeat of a row from the first file.
    batch([(1, 201, 0), (2, None, 3), (3, 201, 12)]).coalesce(1).write.mode("append").parquet(table)
    batch([(4, 201, 60), (5, 400, -150), (1, 201, 0)]).coalesce(1).write.mode("append").parquet(table)
    got = streams.streaming_index_stats(spark, tables, work=os.path.join(scratch, "w"),
                                        max_files_per_trigger=1)
    windows = {r.window_start.replace(tzinfo=dt.timezone.utc) if r.window_start.tzinfo is None
               else r.window_start: (r.accepted, r.rejected) for r in got.collect()}
    m = lambda x: t0 + dt.timedelta(minutes=x)
    assert windows == {m(0): (1, 1), m(10): (1, 0), m(60): (1, 0), m(-150): (0, 1)}


def test_versioned_table_replay_and_failed_write(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    assert table.read() is None
    first = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt bigint")
    merge = lambda old, new: M.merge_counts(old, new, "word")
    M.upsert(table, first, merge, version=0)
    M.upsert(table, batch, merge, version=1)
    M.upsert(table, batch, merge, version=1)
    assert rows(table.read()) == [("a", 3), ("b", 1)]
    broken = batch.select("word", F.raise_error(F.lit("made-up failure")).cast("bigint").alias("cnt"))
    with pytest.raises(Exception):
        M.upsert(table, broken, merge)
    assert rows(table.read()) == [("a", 3), ("b", 1)]


def test_merging_halves_in_either_order(spark, odd_articles, scratch):
    even = odd_articles.where(F.pmod("doc_id", F.lit(2)) == 0)
    odd = odd_articles.where(F.pmod("doc_id", F.lit(2)) == 1)
    whole = rows(C.word_count(odd_articles))
    for i, (a, b) in enumerate([(even, odd), (odd, even)]):
        path = os.path.join(scratch, f"wc{i}")
        streams.store_table(spark, path, C.word_count(a), key="word")
        assert rows(streams.merge_word_counts(spark, path, b)) == whole
    path = os.path.join(scratch, "idx")
    streams.store_table(spark, path, P.inverted_index(odd), key="term")
    assert rows(streams.upsert_postings(spark, path, even)) == rows(P.inverted_index(odd_articles))


def test_stream_restarts_after_a_failed_batch_without_double_counting(spark, odd_articles, scratch):
    tables = os.path.join(scratch, "tables")
    _write_parts(spark, odd_articles, tables, 3, "articles")
    store, checkpoint = S.word_counts_store(spark, os.path.join(scratch, "table")), os.path.join(scratch, "checkpoint")
    calls = []

    def failing(batch):
        # A made-up crash while the second micro-batch is being written.
        calls.append(1)
        bad = F.raise_error(F.lit("made-up failure")).cast("bigint")
        return C.word_count(batch).withColumn("cnt", F.when(F.length("word") > 2, bad).otherwise(F.col("cnt"))) if len(
            calls) == 2 else C.word_count(batch)

    stream = stream_table(spark, tables, "articles", max_files_per_trigger=1)
    query = S.running_aggregate(stream, store, checkpoint, failing)
    with pytest.raises(Exception):
        query.awaitTermination()
    assert store.batches() == [0]
    stream = stream_table(spark, tables, "articles", max_files_per_trigger=1)
    S.running_aggregate(stream, store, checkpoint, C.word_count).awaitTermination()
    assert store.batches() == [0, 1, 2]
    assert rows(store.read()) == rows(C.word_count(odd_articles))


def test_a_batch_writes_only_its_own_keys_and_no_catalog_entries(spark, scratch):
    store = S.word_counts_store(spark, os.path.join(scratch, "t"))
    store.merge_every = 3
    assert rows(store.read()) == []
    before = len(spark.catalog.listTables())
    batches = [[("a", 1), ("b", 2)], [("a", 5)], [("c", 1)], [("b", 1), (None, 4)], [(None, 1)]]
    for i, batch in enumerate(batches):
        for _ in range(2):  # the second time changes nothing
            store.add(spark.createDataFrame(batch, "word string, cnt bigint"), i)
        written = spark.read.parquet(os.path.join(scratch, "t", f"batch-{i}-*"))
        assert rows(written) == sorted(batch, key=repr)
    assert len(spark.catalog.listTables()) == before
    assert rows(store.read()) == sorted([("a", 6), ("b", 3), ("c", 1), (None, 5)], key=repr)
    assert [f.split("-")[1] for f in os.listdir(os.path.join(scratch, "t")) if f.startswith("upto")] == ["2"]
    assert rows(store.read(1)) == [("a", 6), ("b", 2)]


def test_a_common_term_has_several_rows(spark):
    docs = spark.createDataFrame([(i * 20_000, "the end" if i % 2 else "the") for i in range(-5, 20)] + [(0, "the")],
                                 "doc_id bigint, contents string")
    blocks = P.posting_blocks(docs)
    assert blocks.where("term = 'the'").count() > 5
    assert rows(P.whole_postings(blocks)) == rows(P.inverted_index(docs))
    halves = P.posting_blocks(docs.where("doc_id % 3 = 0")).unionByName(P.posting_blocks(docs.where("doc_id % 3 <> 0")))
    assert rows(P.merge_blocks(halves)) == rows(blocks)


def test_a_single_batch_is_read_without_combining_it_again(spark, scratch):
    from textlattice.streaming.jobs import trigram_counts_store
    store = trigram_counts_store(spark, f"{scratch}/counts")
    counts = spark.createDataFrame([("a b c", 2), ("b c d", 1)], "trigram string, cnt bigint")
    store.add(counts, 0)
    assert "Aggregate" not in store.read()._jdf.queryExecution().optimizedPlan().toString()
    assert rows(store.read()) == [("a b c", 2), ("b c d", 1)]
    store.add(counts.where("cnt = 2"), 1)
    assert rows(store.read()) == [("a b c", 4), ("b c d", 1)]
