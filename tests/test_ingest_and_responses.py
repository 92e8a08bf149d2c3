"""Count-line validation and the index response log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textlattice.functions.responses import accepted
from textlattice.operators import responses as R

from frames import rows


OK = '{"_index":"w","_shards":{"total":2,"successful":1,"failed":0}}'


@pytest.mark.parametrize("status, body, ok", [
    (201, OK, True),
    (200, '{"_shards":{"successful":2,"failed":0}}', True),
    (201, '{"_shards":{"successful":0,"failed":1}}', False),
    (201, '{"_shards":{"successful":1,"failed":1}}', False),
    (400, OK, False),
    (503, "<html><body>503 Service Unavailable</body></html>", False),
    (None, None, False),
    (201, "not json", False),
    (201, "[1, 2]", False),
    (201, '{"result":"created"}', False),
])
def test_accepted_rule(spark, status, body, ok):
    df = spark.createDataFrame([(status, body)], "status_code int, body string")
    assert df.select(accepted()).first()[0] is ok


def _log(spark, rows_):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(d, a, h, s, b, t + dt.timedelta(minutes=m)) for d, a, h, s, b, m in rows_]
    return spark.createDataFrame(
        data, "doc_id bigint, attempt int, host string, status_code int, body string, responded_at timestamp")


@pytest.fixture
def log(spark):
    # Made-up loader responses: doc 1 times out then succeeds; doc 2 is
    # throttled twice then rejected; doc 3 succeeds and its row repeats;
    # doc 4's latest response (by event time) is a timeout.
    return _log(spark, [
        (1, 1, "a", None, None, 0), (1, 2, "a", 201, OK, 5),
        (2, 1, "b", 429, "{}", 1), (2, 2, "b", 429, "{}", 2), (2, 3, "b", 400, "{}", 3),
        (3, 1, "a", 200, OK, 4), (3, 1, "a", 200, OK, 4),
        (4, 1, "b", 201, OK, 1), (4, 2, "b", None, None, 9),
    ])


def test_index_stats(log):
    assert rows(R.index_stats(log)) == [(3, 1)]


def test_final_status(log):
    got = {r.doc_id: (r.accepted, r.responses, r.last_status) for r in R.final_status(log).collect()}
    assert got == {1: (True, 2, 201), 2: (False, 3, 400), 3: (True, 1, 200), 4: (True, 2, None)}


def test_status_by_host_and_retries(log):
    assert rows(R.status_by_host(log)) == [("a", 3, 2, 0, 1), ("b", 5, 1, 3, 1)]
    got = {(r.attempt, r.status_code): r.responses for r in R.retry_summary(log).collect()}
    assert got == {(1, None): 1, (2, 201): 1, (1, 429): 1, (2, 429): 1, (3, 400): 1,
                   (1, 200): 1, (1, 201): 1, (2, None): 1}


def test_pending_records(spark, log):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (2, None), (5, "e")],
                                 "doc_id bigint, contents string")
    assert rows(R.pending_records(docs, log)) == sorted([(2, "b"), (2, None), (5, "e")], key=repr)


@pytest.mark.parametrize("body", [
    '{"_shards":{"successful":1,"failed":0}} trailing',
    '{"_shards":{"successful":1,"failed":0}}, {}',
    '{"_shards":{"successful":1,"failed":0}}]',
    '{"_shards":{"successful":1,"failed":0}}] junk',
    '{"_shards":{"successful":1,"failed":0}},{"end":1}]',
    '{"_shards":{"successful":1,"failed":0}},{"end":1}] junk',
    "{'_shards':{'successful':1,'failed':0}}",
    '{"_shards":{"successful":NaN,"failed":0}}',
])
def test_only_one_strict_json_object_is_accepted(spark, body):
    df = spark.createDataFrame([(201, body), (201, '{"_shards":{"successful":1,"failed":0}}')],
                               "status_code int, body string")
    assert [r.ok for r in df.select(accepted().alias("ok")).collect()] == [False, True]


def test_latency_by_host(spark):
    at = lambda s: dt.datetime(2026, 3, 2, 10, 0, s)
    ok = '{"_shards":{"successful":1,"failed":0}}'
    log = [(1, 1, "a", 503, None, at(1)), (1, 2, "a", None, None, at(4)), (1, 3, "a", 201, ok, at(9)),
           (1, 3, "a", 201, ok, at(9)), (1, 1, "a", 200, ok, at(30)),  # sent again later
           (1, 1, "A", 400, "no", at(2)), (2, 2, "a", 429, None, at(8)), (2, 1, "a", 429, None, at(5))]
    df = spark.createDataFrame(log, "doc_id long, attempt int, host string, status_code int, body string, "
                                    "responded_at timestamp")
    got = {(r.doc_id, r.host): (r.accepted, r.latency_us) for r in R.latency_by_host(df).collect()}
    assert got == {(1, "a"): (True, 8_000_000), (1, "A"): (False, 0), (2, "a"): (False, 3_000_000)}
