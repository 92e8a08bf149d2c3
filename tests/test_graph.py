"""PageRank and connected components against brute-force solutions."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from textlattice.operators import graph
from textlattice.operators.graph import connected_components, pagerank, spanning_links, with_label_jumps
from textlattice.sources.tables import read_table


def brute_pagerank(links, d=0.85):
    nodes = sorted({s for s, _ in links} | {t for _, t in links if t is not None})
    index = {v: i for i, v in enumerate(nodes)}
    edges = {(s, t) for s, t in links if t is not None and s != t}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    m = np.zeros((n, n))
    for s, t in edges:
        m[index[t], index[s]] += 1.0 / out[index[s]]
    dangling = (out == 0).astype(float)
    # pr = (1-d)/N + d (M pr + (dangling . pr) / N), solved directly.
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    pr = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(nodes, pr))


def brute_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in links:
        find(s)
        if t is not None:
            find(t)
            if s != t:
                a, b = find(s), find(t)
                parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


SMALL = [(1, 2), (2, 3), (3, 1), (4, 1), (4, 4), (5, None), (6, 7), (7, 6), (6, 7), (8, 9)]


def test_pagerank_small_graph(spark):
    df = spark.createDataFrame(SMALL, "citing bigint, cited bigint")
    got = {r.doc_id: r.pr for r in pagerank(df).collect()}
    want = brute_pagerank(SMALL)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_pagerank_on_sample_links(spark, data_dir):
    links = read_table(spark, f"{data_dir}/sf0.001", "cite_links")
    data = [(r.citing, r.cited) for r in links.collect()]
    got = {r.doc_id: r.pr for r in pagerank(links).collect()}
    want = brute_pagerank(data)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
    assert min(got.values()) > 0


def test_pagerank_rounds_shuffle_ranks_but_no_sums(spark, monkeypatch):
    plans = []

    class Stepper(graph._Stepper):
        def save(self, df, label, *args, **kwargs):
            if label == "ranks":
                plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().save(df, label, *args, **kwargs)

    monkeypatch.setattr(graph, "_Stepper", Stepper)
    # 70,000 copies of a small graph: more citing pages than are sent as one row.
    small = [(0, 1), (0, 2), (1, 2)]
    links = spark.range(70_000).select(F.explode(F.array(*[
        F.struct((F.col("id") * 3 + s).alias("citing"), (F.col("id") * 3 + t).alias("cited")) for s, t in small])))
    got = pagerank(links.select("col.*"), edges_per_bucket=100_000)
    ranks = got.groupBy(F.col("doc_id") % 3).agg(F.count("*"), F.min("pr"), F.max("pr")).collect()
    want = brute_pagerank(small)
    for page, pages, least, most in ranks:
        assert pages == 70_000
        assert [least * pages, most * pages] == pytest.approx([want[page]] * 2, abs=1e-8)
    assert len(ranks) == 3 and len(plans) > 2
    assert all(plan.count("Exchange") == 1 for plan in plans)


def test_components_small_graph(spark):
    df = spark.createDataFrame(SMALL, "citing bigint, cited bigint")
    got = {r.doc_id: r.component for r in connected_components(df).collect()}
    assert got == brute_components(SMALL)


def test_components_on_odd_links(spark, data_dir):
    links = read_table(spark, f"{data_dir}/odd", "cite_links")
    data = [(r.citing, r.cited) for r in links.collect()]
    got = {r.doc_id: r.component for r in connected_components(links).collect()}
    assert got == brute_components(data)


def test_components_long_chain(spark):
    chain = [(i + 1, i) for i in range(1, 40)]
    df = spark.createDataFrame(chain, "citing bigint, cited bigint")
    got = {r.doc_id: r.component for r in connected_components(df).collect()}
    assert set(got.values()) == {1}


def test_hot_source_is_split_over_salts(spark):
    from textlattice.operators.graph import _node_table, _Stepper, graph_edges
    # Made-up star: page 0 cites 400 pages, which each cite one other page.
    # Page 999 is cited but cites nothing, so it has no out-links.
    links = [(0, i) for i in range(1, 401)] + [(i, i % 37 + 1) for i in range(1, 401)] + [(5, 999)]
    df = spark.createDataFrame(links, "citing bigint, cited bigint")
    steps = _Stepper(spark, "salts")
    steps.size_for(801, edges_per_bucket=1)
    assert steps.buckets == 8
    edges = graph_edges(df)
    total = edges.count()
    assert total == len({(s, t) for s, t in links if s != t})
    nodes, n, max_salts = _node_table(steps, df, edges, total, "citing", "cited")
    assert max_salts == 4
    got = {r.id: r.salts for r in nodes.collect()}
    assert n == 402 and got[999] == 1
    assert got[0] == 4 and max(v for k, v in got.items() if k != 0) == 1
    # One bucket per edge forces the hot source over several salts.
    pr = {r.doc_id: r.pr for r in pagerank(df, edges_per_bucket=1).collect()}
    want = brute_pagerank(links)
    assert max(abs(pr[k] - want[k]) for k in want) < 1e-9
    cc = {r.doc_id: r.component for r in connected_components(df, edges_per_bucket=1).collect()}
    assert cc == brute_components(links)


def test_iteration_limits_raise_instead_of_returning_unfinished_results(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)], "citing long, cited long")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_iter=2)
    with pytest.raises(RuntimeError):
        pagerank(chain, max_iter=2)


def test_nodes_of_a_giant_component_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Five in six nodes have label 1, whose own label is 0.
        label = F.when(F.col("id") == 1, 0).when(F.col("id") % 6 > 0, 1).otherwise(F.col("id"))
        nodes = spark.range(30000).withColumn("label", label)
        got = with_label_jumps(nodes, 30000, 8)
        wrong = got.where(~F.col("_jump").eqNullSafe(F.when(F.col("label") == 1, 0).otherwise(F.col("label"))))
        assert got.count() == 30000 and wrong.isEmpty()
        tasks = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert len(tasks) == 8 and max(tasks) < 30000 / 3
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_links_are_joined_within_tasks_before_a_shuffle(spark):
    # Two groups of 100 pages with 4,000 links each, and a page that cites only itself or nothing.
    links = [(g * 1000 + i % 100, g * 1000 + (i * i + i // 100) % 100) for g in (1, 2) for i in range(4000)]
    links += [(7, 7), (8, None), (-5, 1000)]
    df = spark.createDataFrame(links, "citing bigint, cited bigint").coalesce(2)
    assert spanning_links(df).count() <= 2 * 203
    got = {r.doc_id: r.component for r in connected_components(df).collect()}
    assert got == brute_components(links)


def test_large_graphs_get_more_shuffle_partitions(spark, monkeypatch):
    seen = []

    class Stepper(graph._Stepper):
        def size_for(self, *args):
            super().size_for(*args)
            seen.append(self.buckets)

    monkeypatch.setattr(graph, "_Stepper", Stepper)
    monkeypatch.setattr(graph, "TASK_LINKS", 20)
    links = spark.createDataFrame([(i, i // 2) for i in range(1, 401)], "citing bigint, cited bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = {r.doc_id: r.clicks for r in graph.click_distances(links, 400, edges_per_bucket=1).collect()}
    assert got == {400 >> k: k for k in range(10)}
    assert seen == [20] and spark.conf.get("spark.sql.shuffle.partitions") == before
