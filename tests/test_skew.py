"""Results stay whole and right when one key holds a third of all rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from textlattice.operators import counts as C
from textlattice.operators import joins as J
from textlattice.operators import responses as R

from frames import rows

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _links(spark):
    # Made-up link table: page 7 receives a third of all links.
    data = [(i, 7) for i in range(3000)] + [(i, (i * 31) % 997 + 10) for i in range(6000)]
    return spark.createDataFrame(data, "citing bigint, cited bigint").repartition(16), data


def test_counts_and_joins_with_a_hot_key(skewed):
    links, data = _links(skewed)
    want = Counter(t for _, t in data)
    assert dict(rows(C.citation_count(links))) == dict(want)
    titles = skewed.createDataFrame([(f"t{i}", i) for i in [7, 10, 11, 12]] + [("again", 7)] * 2000,
                                    "title string, doc_id bigint").repartition(16)
    plain = rows(J.join_titles(titles, J.cited_counts(links), "cnt", strict=False))
    assert len(plain) == 2001 + 3
    assert sum(1 for r in plain if r[0] == 7) == 2001
    strict = rows(J.join_titles(titles, J.cited_counts(links), "cnt"))
    assert [r[0] for r in strict] == [10, 11, 12]
    untitled = dict(rows(J.untitled_cited_ids(titles, links)))
    assert untitled == {k: v for k, v in want.items() if k not in (7, 10, 11, 12)}


def test_response_log_with_a_hot_document(skewed):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    ok = '{"_shards":{"successful":1,"failed":0}}'
    # Made-up log: document 1 holds a third of the rows, many exact repeats.
    data = [(1, 1, "a", 503, "<html/>", t0)] * 1500 + [(1, 2, "a", 201, ok, t0 + dt.timedelta(seconds=1))] \
        + [(d, 1, "b", 201 if d % 3 else 400, ok, t0) for d in range(2, 3002)]
    log = skewed.createDataFrame(
        data, "doc_id bigint, attempt int, host string, status_code int, body string, "
              "responded_at timestamp").repartition(16)
    status = {r.doc_id: (r.accepted, r.responses, r.last_status) for r in R.final_status(log).collect()}
    assert status[1] == (True, 2, 201)
    assert status[3] == (False, 1, 400) and status[4] == (True, 1, 201)
    docs = skewed.createDataFrame([(1, "x")] * 1000 + [(3, "y"), (3, "z"), (3, None), (3, "y")],
                                  "doc_id bigint, contents string").repartition(8)
    assert rows(R.pending_records(docs, log)) == sorted([(3, "y"), (3, "z"), (3, None)], key=repr)


def test_quality_report_with_repeated_copies(skewed):
    from textlattice.operators.quality import profile
    links, data = _links(skewed)
    # Every link to the hot page appears twice.
    copies = links.unionByName(links.where(F.col("cited") == 7))
    r = profile(copies, "cite_links", "cited").first()
    distinct_rows = len(set(data))
    assert r.rows == len(data) + 3000
    assert r.repeated_rows == len(data) + 3000 - distinct_rows
    assert r.distinct_keys == len({t for _, t in data})
