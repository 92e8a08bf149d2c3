"""Loading a corpus into a search server over HTTP.

Requests are built with Spark expressions (URL and JSON body).  Sending is
the one step that must run Python: each partition opens one keep-alive
connection and PUTs its records one by one, retrying throttled (429),
unavailable (5xx) and timed-out calls a bounded number of times with
exponential backoff.  A PUT is
keyed by document id, so a task that Spark retries re-sends the same
documents without creating duplicates.  Whether the server accepted a
document is decided afterwards from the returned status and body, in Spark.
"""

from __future__ import annotations

import http.client
import time
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.responses import accepted

# Where documents are loaded by default: the search server's HTTP port, the
# index name and the document type in the request path.
DEFAULT_PORT = 9200
DEFAULT_INDEX = "wikipedia"
DEFAULT_TYPE = "doc"

SEND_SCHEMA = ("doc_id long, url string, attempts int, status_code int, "
               "response string, error string")


def index_requests(docs: DataFrame, host: str, port: int = DEFAULT_PORT,
                   index: str = DEFAULT_INDEX, doc_type: str = DEFAULT_TYPE,
                   id_col: str = "doc_id", text_col: str = "contents") -> DataFrame:
    """The PUT request that loads each record: ``(doc_id, url, body)``.

    The URL is ``http://<host>:<port>/<index>/<type>/<id>`` with the id
    percent-encoded (a decimal id is unchanged); the body is the JSON
    object ``{"body": <text>}``, NULL text being the empty string.
    """
    doc_id = F.replace(F.url_encode(F.col(id_col).cast("string")), F.lit("+"), F.lit("%20"))
    url = F.concat(F.lit(f"http://{host}:{port}/{index}/{doc_type}/"), doc_id)
    body = F.to_json(F.struct(F.coalesce(F.col(text_col), F.lit("")).alias("body")))
    return docs.select(F.col(id_col).alias("doc_id"), url.alias("url"), body.alias("body"))


class HttpTransport:
    """PUTs JSON documents, reusing one connection per host and port."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout
        self._connections: dict[tuple[str, int], http.client.HTTPConnection] = {}

    def __getstate__(self):
        return {"timeout": self.timeout}

    def __setstate__(self, state):
        self.__init__(**state)

    def put(self, url: str, body: str) -> tuple[int | None, str | None]:
        """Send one PUT; returns (status, response text), or (None, None) on timeout.

        A kept-alive connection that the server has closed meanwhile is
        reopened once; other connection errors are raised.
        """
        parts = urlsplit(url)
        key = (parts.hostname, parts.port or 80)
        payload = body.encode("utf-8")
        reopened = False
        while True:
            reused = key in self._connections
            conn = self._connections.get(key)
            if conn is None:
                conn = http.client.HTTPConnection(key[0], key[1], timeout=self.timeout)
                self._connections[key] = conn
            try:
                conn.request("PUT", parts.path or "/", body=payload,
                             headers={"Content-Type": "application/json; charset=utf-8"})
                response = conn.getresponse()
                return response.status, response.read().decode("utf-8", "replace")
            except TimeoutError:
                self._drop(key)
                return None, None
            except (ConnectionResetError, BrokenPipeError, http.client.RemoteDisconnected):
                self._drop(key)
                if not reused or reopened:
                    raise
                reopened = True
            except (OSError, http.client.HTTPException):
                self._drop(key)
                raise

    def _drop(self, key: tuple[str, int]) -> None:
        conn = self._connections.pop(key, None)
        if conn is not None:
            conn.close()

    def close(self) -> None:
        for conn in self._connections.values():
            conn.close()
        self._connections.clear()


def _retryable(status: int | None, error: str | None) -> bool:
    # Throttled, unavailable and timed-out calls are retried; a host that
    # cannot be reached at all is reported at once.
    if status is None:
        return error == "timeout"
    return status == 429 or 500 <= status <= 599


def _send_partition(transport, max_attempts: int, backoff: float):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            for batch in batches:
                out = []
                for doc_id, url, body in zip(batch["doc_id"], batch["url"], batch["body"]):
                    status = text = error = None
                    attempts = 0
                    while attempts < max_attempts:
                        attempts += 1
                        try:
                            status, text = transport.put(url, body)
                            error = None if status is not None else "timeout"
                        except Exception as exc:
                            status, text, error = None, None, f"{type(exc).__name__}: {exc}"
                        if not _retryable(status, error) or attempts == max_attempts:
                            break
                        time.sleep(backoff * 2 ** (attempts - 1))
                    out.append((doc_id, url, attempts, status, text, error))
                yield pd.DataFrame(out, columns=["doc_id", "url", "attempts", "status_code",
                                                 "response", "error"]).astype(
                    {"attempts": "int32", "status_code": "Int32"})
        finally:
            close = getattr(transport, "close", None)
            if close:
                close()
    return send


def send_requests(requests: DataFrame, transport=None, partitions: int | None = None,
                  max_attempts: int = 3, backoff: float = 0.5) -> DataFrame:
    """PUT every request and return one outcome row per request.

    Columns: doc_id, url, attempts, status_code (NULL when the last attempt
    timed out or failed to connect), response, error and ``ok``.  The plan
    sends on every action, so write its result once and read that back.
    """
    return _send(requests.repartition(partitions or _send_tasks(requests)), transport, max_attempts, backoff)


def _send_tasks(df: DataFrame) -> int:
    # Small partitions: a lost task resends little.  How many are sent at once
    # depends on the cores, not on their number.
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _send(requests: DataFrame, transport=None, max_attempts: int = 3, backoff: float = 0.5) -> DataFrame:
    """Send each partition's requests from its own task."""
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    sent = requests.mapInPandas(_send_partition(transport or HttpTransport(), max_attempts, backoff), SEND_SCHEMA)
    return sent.withColumn("ok", accepted("status_code", "response"))


def index_stats(outcomes: DataFrame, ok: str = "ok") -> DataFrame:
    """One row: documents accepted (``success``) and rejected (``fail``)."""
    return outcomes.agg(
        F.count_if(F.col(ok)).alias("success"),
        F.count_if(~F.col(ok)).alias("fail"),
    )


def index_documents(docs: DataFrame, host: str, transport=None, port: int = DEFAULT_PORT,
                    index: str = DEFAULT_INDEX, doc_type: str = DEFAULT_TYPE,
                    partitions: int | None = None, **send_options) -> DataFrame:
    """Send one PUT per id: one outcome row per record.

    Of several records with one id, the one whose text has the smallest
    SHA-256 digest is sent (NULL text first), so every run stores the same
    text; all of them get its outcome.  A lazy plan: every action sends
    again, so write the result once.
    """
    # The text moves once: grouping and sending use the same partitions.
    by_id = docs.select("doc_id", "contents").repartition(partitions or _send_tasks(docs), "doc_id")
    chosen = by_id.groupBy("doc_id").agg(F.min_by(
        F.struct("contents"), F.coalesce(F.sha2("contents", 256), F.lit(""))).alias("_first"))
    requests = index_requests(chosen.select("doc_id", "_first.contents"), host, port, index, doc_type)
    outcomes = _send(requests, transport, **send_options)
    return docs.select("doc_id").join(outcomes, "doc_id")
