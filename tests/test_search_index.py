"""Building index requests and sending them through a fake transport."""

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest

from textlattice.sources.search_index import index_documents, index_requests, index_stats, send_requests


def test_requests_url_and_json_body(spark):
    docs = spark.createDataFrame([(7, 'a"b\\c\td\x01é'), (8, None)], "doc_id bigint, contents string")
    got = {r.doc_id: r for r in index_requests(docs, "idx.example").collect()}
    assert got[7].url == "http://idx.example:9200/wikipedia/doc/7"
    assert json.loads(got[7].body) == {"body": 'a"b\\c\td\x01é'}
    assert json.loads(got[8].body) == {"body": ""}


def test_string_ids_are_percent_encoded(spark):
    docs = spark.createDataFrame([("a b/c+d", "x")], "doc_id string, contents string")
    assert index_requests(docs, "h").first().url == "http://h:9200/wikipedia/doc/a%20b%2Fc%2Bd"


class FakeTransport:
    """Answers like a search server, by document id (made up for the test).

    Ids ending in 0 are rejected, ids ending in 1 are throttled once, ids
    ending in 2 always time out, ids ending in 3 report two shard copies.
    """

    def __init__(self):
        self.calls = {}

    def put(self, url, body):
        doc = int(url.rsplit("/", 1)[1])
        n = self.calls[doc] = self.calls.get(doc, 0) + 1
        if doc % 10 == 0:
            return 400, '{"error":"mapper_parsing_exception"}'
        if doc % 10 == 1 and n == 1:
            return 429, '{"error":"too many requests"}'
        if doc % 10 == 2:
            return None, None
        successful = 2 if doc % 10 == 3 else 1
        return 201, json.dumps({"_shards": {"total": 2, "successful": successful, "failed": 0}})


def test_send_retries_throttled_and_timed_out_calls(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(1, 41)], "doc_id bigint, contents string")
    out = send_requests(index_requests(docs, "h"), FakeTransport(), partitions=3, backoff=0.0).collect()
    by_id = {r.doc_id: r for r in out}
    assert len(by_id) == 40
    assert by_id[10].ok is False and by_id[10].attempts == 1
    assert by_id[11].ok is True and by_id[11].attempts == 2
    assert by_id[12].ok is False and by_id[12].attempts == 3 and by_id[12].status_code is None
    assert by_id[13].ok is True
    stats = index_stats(spark.createDataFrame(out)).first()
    assert (stats.success, stats.fail) == (32, 8)


def test_unreachable_host_is_reported_without_retries(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id bigint, contents string")
    r = send_requests(index_requests(docs, "idx-a.search.invalid"), backoff=0.0).first()
    assert r.ok is False and r.attempts == 1 and r.error


def test_attempts_must_be_positive(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id bigint, contents string")
    with pytest.raises(ValueError):
        send_requests(index_requests(docs, "h"), FakeTransport(), max_attempts=0)


class _Response:
    status = 201

    def read(self):
        return b'{"_shards":{"successful":1,"failed":0}}'


class _FlakyConnection:
    """Stands in for an HTTP connection the server closes after one request (made up)."""

    opened = 0

    def __init__(self, host, port, timeout):
        type(self).opened += 1
        self.requests = 0

    def request(self, method, path, body, headers):
        self.requests += 1
        if self.requests > 1:
            import http.client
            raise http.client.RemoteDisconnected("closed by the server")

    def getresponse(self):
        return _Response()

    def close(self):
        pass


def test_transport_reopens_a_closed_keep_alive_connection(monkeypatch):
    import http.client
    from textlattice.sources.search_index import HttpTransport
    monkeypatch.setattr(http.client, "HTTPConnection", _FlakyConnection)
    transport = HttpTransport()
    assert transport.put("http://h:9200/i/d/1", "{}")[0] == 201
    assert transport.put("http://h:9200/i/d/2", "{}")[0] == 201
    assert _FlakyConnection.opened == 2


def test_index_documents_builds_and_sends(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(1, 6)], "doc_id bigint, contents string")
    out = {r.doc_id: r for r in index_documents(docs, "h", FakeTransport(), partitions=2,
                                                 backoff=0.0).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    assert out[1].url == "http://h:9200/wikipedia/doc/1" and out[1].ok and out[1].attempts == 2
    assert out[2].ok is False and out[3].ok is True


class RecordingTransport:
    """Accepts everything and notes it in a shared folder (made up for the test)."""

    def __init__(self, folder):
        self.folder = folder

    def put(self, url, body):
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as out:
            json.dump([int(url.rsplit("/", 1)[1]), json.loads(body)["body"]], out)
        return 201, '{"_shards":{"successful":1,"failed":0}}'


def _sent(folder):
    return sorted(json.load(open(f"{folder}/{name}")) for name in os.listdir(folder))


def test_one_put_per_id_with_the_same_text_on_every_run(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "c")]
    runs = []
    for order in (rows, rows[::-1]):
        docs, folder = spark.createDataFrame(order, "doc_id bigint, contents string"), tempfile.mkdtemp(dir="/tmp")
        out = index_documents(docs, "h", RecordingTransport(folder), partitions=2).collect()
        assert sorted(r.doc_id for r in out) == [1, 1, 1, 2] and all(r.ok for r in out)
        runs.append(_sent(folder))
    assert runs[0] == runs[1] and [i for i, _ in runs[0]] == [1, 2]


def test_resuming_sends_only_pending_records(spark):
    from textlattice.plans.jobs import resume_indexing
    folder, sent = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c")], "doc_id bigint, contents string") \
        .write.parquet(f"{folder}/articles.parquet")
    at = dt.datetime(2026, 3, 2)
    spark.createDataFrame([(1, 1, "h", 201, '{"_shards":{"successful":1,"failed":0}}', at), (2, 1, "h", 400, "no", at)],
                          "doc_id bigint, attempt int, host string, status_code int, body string, "
                          "responded_at timestamp").write.parquet(f"{folder}/index_responses.parquet")
    got = resume_indexing(spark, folder, "h", RecordingTransport(sent))
    assert got.columns == ["doc_id", "contents"]
    assert sorted(map(tuple, got.collect())) == [(2, "b"), (3, "c")]
    assert _sent(sent) == [[2, "b"], [3, "c"]]
