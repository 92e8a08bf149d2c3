"""Streaming and upsert jobs over a folder of corpus tables.

Each streaming job reads a table as a stream of its Parquet files, runs to
the end of the available input (``availableNow``) and returns the final
stored result.  Pass ``work`` to keep the checkpoint and stored table in a
known folder: running again with the same ``work`` folder resumes from the
checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.counts import word_count
from ..operators.merge import merge_counts, merge_postings, upsert
from ..operators.postings import inverted_index, whole_postings
from ..operators.ranking import top_counts
from ..session import work_path
from ..sources.tables import stream_table
from ..sources.versioned import VersionedTable
from ..streaming import jobs as S
from .jobs import DEFAULT_NEEDLE


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return (work or work_path(spark, name)).rstrip("/")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_word_count(spark: SparkSession, tables_dir: str, work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts of the articles stream: (word, cnt)."""
    root = _work(spark, work, "streaming_word_count")
    stream = stream_table(spark, tables_dir, "articles", max_files_per_trigger)
    _run(S.running_word_count(stream, f"{root}/table", f"{root}/checkpoint"))
    return S.word_counts_store(spark, f"{root}/table").read()


def streaming_trigram_count(spark: SparkSession, tables_dir: str, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trigram counts of the articles stream: (trigram, cnt)."""
    root = _work(spark, work, "streaming_trigram_count")
    stream = stream_table(spark, tables_dir, "articles", max_files_per_trigger)
    _run(S.running_trigram_count(stream, f"{root}/table", f"{root}/checkpoint"))
    return S.trigram_counts_store(spark, f"{root}/table").read()


def streaming_citation_count(spark: SparkSession, tables_dir: str, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running in-degree of every cited value: (cited, cnt)."""
    root = _work(spark, work, "streaming_citation_count")
    stream = stream_table(spark, tables_dir, "cite_links", max_files_per_trigger)
    _run(S.running_citation_count(stream, f"{root}/table", f"{root}/checkpoint"))
    return S.citation_counts_store(spark, f"{root}/table").read()


def streaming_top_cited(spark: SparkSession, tables_dir: str, n: int = 10, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``n`` most cited values, kept current as links stream in."""
    root = _work(spark, work, "streaming_top_cited")
    stream = stream_table(spark, tables_dir, "cite_links", max_files_per_trigger)
    _run(S.running_citation_count(stream, f"{root}/table", f"{root}/checkpoint"))
    return top_counts(S.citation_counts_store(spark, f"{root}/table").read(), n, "cited")


def streaming_inverted_index(spark: SparkSession, tables_dir: str, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The term-to-records index, kept current as records stream in."""
    root = _work(spark, work, "streaming_inverted_index")
    stream = stream_table(spark, tables_dir, "articles", max_files_per_trigger)
    _run(S.running_inverted_index(stream, f"{root}/table", f"{root}/checkpoint"))
    return whole_postings(S.postings_store(spark, f"{root}/table").read())


def streaming_search_text(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE,
                          work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Matching text lines appended as records stream in: (line, cnt)."""
    root = _work(spark, work, "streaming_search_text")
    stream = stream_table(spark, tables_dir, "articles", max_files_per_trigger)
    _run(S.matching_lines_stream(stream, needle, f"{root}/lines", f"{root}/checkpoint"))
    return spark.read.schema("line string, cnt bigint").parquet(f"{root}/lines")


def streaming_index_stats(spark: SparkSession, tables_dir: str, lateness: str = "4 hours",
                          work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted and rejected responses per 10-minute window of response time."""
    root = _work(spark, work, "streaming_index_stats")
    stream = stream_table(spark, tables_dir, "index_responses", max_files_per_trigger)
    _run(S.response_windows_stream(stream, f"{root}/table", f"{root}/checkpoint", lateness))
    return S.windows_store(spark, f"{root}/table").read().drop("batch")


def merge_word_counts(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Upsert the word counts of the ``batch`` records into a stored count table.

    Returns the new current table.  If the merge fails the stored table
    keeps its previous version.
    """
    table = VersionedTable(spark, table_path, key="word")
    upsert(table, word_count(batch), lambda old, new: merge_counts(old, new, "word"))
    return table.read()


def upsert_postings(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge the postings of the ``batch`` records into a stored inverted index."""
    table = VersionedTable(spark, table_path, key="term")
    upsert(table, inverted_index(batch), merge_postings)
    return table.read()


def store_table(spark: SparkSession, table_path: str, df: DataFrame,
                key: str | None = None) -> DataFrame:
    """Commit ``df`` as the next version of the stored table at ``table_path``.

    With ``key`` the table is bucketed by it, ready for keyed merges.
    """
    table = VersionedTable(spark, table_path, key=key)
    table.commit(df)
    return table.read()
