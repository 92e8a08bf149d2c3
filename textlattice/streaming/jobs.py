"""Structured Streaming versions of the counting, search and index jobs.

Every micro-batch is aggregated on its own (combined map-side) and stored
under its id in a :class:`BatchStore`; reading the store combines the batches.
A batch's work depends on its own rows, not on what was stored before, and a
batch that is run again after a restart is stored once.  Line search is
stateless and appends to a file sink, whose commit log gives exactly-once
output.  The response-window job keeps Spark's own streaming state
(de-duplication and windowed counts) under an event-time watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.responses import accepted
from ..operators.counts import citation_count, trigram_count, word_count
from ..operators.postings import merge_blocks, posting_blocks
from ..operators.responses import LOG_COLUMNS
from ..operators.search import grep_lines
from ..sources.batches import BatchStore


def _start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _added_up(key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda counts: counts.groupBy(key).agg(F.sum("cnt").alias("cnt"))


def word_counts_store(spark: SparkSession, path: str) -> BatchStore:
    """``(word, cnt)`` for all records seen so far."""
    return BatchStore(spark, path, "word string, cnt bigint", _added_up("word"))


def trigram_counts_store(spark: SparkSession, path: str) -> BatchStore:
    """``(trigram, cnt)`` for all records seen so far."""
    return BatchStore(spark, path, "trigram string, cnt bigint", _added_up("trigram"))


def citation_counts_store(spark: SparkSession, path: str) -> BatchStore:
    """``(cited, cnt)`` for all links seen so far."""
    return BatchStore(spark, path, "cited bigint, cnt bigint", _added_up("cited"))


def postings_store(spark: SparkSession, path: str) -> BatchStore:
    """The inverted index of all records seen so far, in blocks."""
    return BatchStore(spark, path, "term string, id_range bigint, doc_ids array<bigint>", merge_blocks)


def windows_store(spark: SparkSession, path: str) -> BatchStore:
    """``(window_start, batch, accepted, rejected)``: the latest counts of each window."""
    latest = F.max(F.struct("batch", "accepted", "rejected")).alias("latest")
    return BatchStore(spark, path, "window_start timestamp, batch bigint, accepted bigint, rejected bigint",
                      lambda rows: rows.groupBy("window_start").agg(latest).select("window_start", "latest.*"))


def running_aggregate(stream: DataFrame, store: BatchStore, checkpoint: str,
                      aggregate: Callable[[DataFrame], DataFrame], available_now: bool = True) -> StreamingQuery:
    """Store ``aggregate`` of every micro-batch."""
    return _start(stream, checkpoint, lambda rows, batch: store.add(aggregate(rows), batch), available_now)


def running_word_count(articles: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the counts that ``word_counts_store`` reads."""
    store = word_counts_store(articles.sparkSession, table_path)
    return running_aggregate(articles, store, checkpoint, word_count, available_now)


def running_trigram_count(articles: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the counts that ``trigram_counts_store`` reads."""
    store = trigram_counts_store(articles.sparkSession, table_path)
    return running_aggregate(articles, store, checkpoint, trigram_count, available_now)


def running_citation_count(links: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the counts that ``citation_counts_store`` reads."""
    store = citation_counts_store(links.sparkSession, table_path)
    return running_aggregate(links, store, checkpoint, citation_count, available_now)


def running_inverted_index(articles: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the index that ``postings_store`` reads."""
    store = postings_store(articles.sparkSession, table_path)
    return running_aggregate(articles, store, checkpoint, posting_blocks, available_now)


def matching_lines_stream(articles: DataFrame, needle: str, out_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append every matching text line, as ``(line, cnt = 1)``, to Parquet files."""
    writer = (grep_lines(articles, needle).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def response_windows_stream(log: DataFrame, table_path: str, checkpoint: str,
                            lateness: str = "4 hours", window: str = "10 minutes",
                            available_now: bool = True) -> StreamingQuery:
    """Keep accepted and rejected responses per tumbling event-time window.

    Exact repeats are dropped with streaming de-duplication; the watermark
    (``lateness`` behind the newest event time seen) bounds the state kept
    for both de-duplication and windows, and rows up to that late still
    count.  Each batch stores the windows it updated, for ``windows_store``.
    """
    store = windows_store(log.sparkSession, table_path)
    # The outcome is decided per row first; de-duplication then keys on a
    # digest of the body, so the state holds 64 characters per body.
    dedup_keys = [c if c != "body" else "_body" for c in LOG_COLUMNS]
    rows = (log.withWatermark("responded_at", lateness)
            .withColumn("accepted", accepted("status_code", "body"))
            .withColumn("_body", F.sha2("body", 256))
            .dropDuplicates(dedup_keys))
    windows = (rows.groupBy(F.window("responded_at", window).alias("w"))
               .agg(F.count_if("accepted").alias("accepted"),
                    F.count_if(~F.col("accepted")).alias("rejected"))
               .select(F.col("w.start").alias("window_start"), "accepted", "rejected"))

    def handle(rows: DataFrame, batch: int) -> None:
        store.add(rows.select("window_start", F.lit(batch).cast("bigint").alias("batch"), "accepted", "rejected"), batch)

    return _start(windows, checkpoint, handle, available_now, output_mode="update")
