"""Analytics over the index loader's response log.

The log may hold exact repeats of a row; they count once.  Repeats are
removed by grouping on the whole row (combined map-side, so a row repeated
many times is collapsed before it moves); per-document and per-host figures
are then aggregated with partial aggregation too, so a document or host
holding a large share of the log never loads one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.responses import accepted

LOG_COLUMNS = ["doc_id", "attempt", "host", "status_code", "body", "responded_at"]


def with_outcome(log: DataFrame) -> DataFrame:
    """The log with a boolean ``accepted`` column."""
    return log.withColumn("accepted", accepted("status_code", "body"))


def accepted_ids(log: DataFrame) -> DataFrame:
    """``doc_id`` of every document with at least one accepted response."""
    return (with_outcome(log).where("accepted").select("doc_id").distinct())


def document_outcomes(log: DataFrame) -> DataFrame:
    """``(doc_id, accepted)``: whether any response for the document was accepted."""
    return (with_outcome(log).groupBy("doc_id")
            .agg(F.bool_or("accepted").alias("accepted")))


def index_stats(log: DataFrame) -> DataFrame:
    """One row ``(success, fail)``: documents accepted, and those never accepted."""
    outcomes = document_outcomes(log)
    return outcomes.agg(F.count_if("accepted").alias("success"),
                        F.count_if(~F.col("accepted")).alias("fail"))


def final_status(log: DataFrame) -> DataFrame:
    """``(doc_id, accepted, responses, last_status)`` per document.

    ``responses`` counts distinct rows; ``last_status`` is the status of
    the response with the latest event time (ties to the higher attempt),
    NULL when that was a timeout.
    """
    distinct = log.select(*LOG_COLUMNS).dropDuplicates()
    latest = F.struct("responded_at", "attempt", F.col("status_code").isNotNull(),
                      "status_code", "host")
    return (with_outcome(distinct).groupBy("doc_id")
            .agg(F.bool_or("accepted").alias("accepted"),
                 F.count("*").alias("responses"),
                 F.max_by("status_code", latest).alias("last_status")))


def status_by_host(log: DataFrame) -> DataFrame:
    """``(host, responses, accepted, rejected, timeouts)`` over distinct rows."""
    rows = with_outcome(log.select(*LOG_COLUMNS).dropDuplicates())
    timeout = F.col("status_code").isNull()
    return (rows.groupBy("host")
            .agg(F.count("*").alias("responses"),
                 F.count_if("accepted").alias("accepted"),
                 F.count_if(~F.col("accepted") & ~timeout).alias("rejected"),
                 F.count_if(timeout).alias("timeouts")))


def latency_by_host(log: DataFrame) -> DataFrame:
    """Time from the first response to the outcome, per document and host.

    ``outcome_at`` is the earliest accepted response, or the latest response
    if none was accepted; ``latency_us`` counts from ``first_at``, the
    earliest response, in microseconds.  Only earliest and latest times are
    used, so repeated rows change nothing.
    """
    when_accepted = F.min(F.when(F.col("accepted"), F.col("responded_at")))
    return (with_outcome(log).groupBy("doc_id", "host")
            .agg(F.bool_or("accepted").alias("accepted"),
                 F.min("responded_at").alias("first_at"),
                 F.coalesce(when_accepted, F.max("responded_at")).alias("outcome_at"))
            .withColumn("latency_us", F.unix_micros("outcome_at") - F.unix_micros("first_at")))


def retry_summary(log: DataFrame) -> DataFrame:
    """``(attempt, status_code, responses)`` over distinct rows."""
    rows = log.select(*LOG_COLUMNS).dropDuplicates()
    return (rows.groupBy("attempt", "status_code")
            .agg(F.count("*").alias("responses")))


def pending_records(docs: DataFrame, log: DataFrame) -> DataFrame:
    """``(doc_id, contents)`` of the records still to be (re)sent.

    Every distinct record whose id has no accepted response: never-sent
    records and those whose every attempt failed.
    """
    # Ids are matched first, so the text of accepted records isn't grouped.
    # Exact copies are then collapsed by (id, digest of the text) before they
    # move.  NULL text gets a digest of its own ("null" is never a hex digest).
    pending = docs.select("doc_id").distinct().join(accepted_ids(log), "doc_id", "left_anti")
    digest = F.coalesce(F.sha2("contents", 256), F.lit("null"))
    return (docs.select("doc_id", "contents").join(pending, "doc_id")
            .groupBy("doc_id", digest.alias("_digest")).agg(F.first("contents").alias("contents"))
            .select("doc_id", "contents"))
