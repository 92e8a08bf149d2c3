"""Iterative jobs over the citation graph: PageRank, components and distances.

Layout.  The edges are written once as a bucketed table and the per-node
state is rewritten every iteration bucketed the same way, so joining the
state to the edges needs no shuffle: only the per-node results of the
message step move.  A source with more than its fair share of edges (more
than E / buckets) gets several salts: its edges are spread over them by a
hash of the target, and its state row is repeated once per salt, with both
tables bucketed by ``(node, salt)``.  A page that cites, or through reversed
links is linked with, a large share of the graph is therefore split over
several tasks instead of loading one.  Without such a page both tables are
bucketed by the node id alone.

Messages along edges are summed or minimized with ``groupBy``, which
combines map-side, so a hub cited by a large share of all links receives a
few partial values per task rather than one row per link.

Each iteration is one Spark job that writes the new state as a bucketed
table under a fresh folder in the shared checkpoint location.  That cuts
the lineage every step, and an executor lost mid-iteration only costs a
recompute from the last written table.  Convergence figures (L1 change,
labels changed) are collected with ``observe`` during the same write.
The catalog entries of these work tables are dropped when the job ends;
their files stay in the checkpoint folder.

PageRank needs every link in each of its many rounds, so it keeps links and
ranks as arrays.  The pages are dealt into a few groups, and all links to a
group stay in one bucket.  A round sends the ranks of the citing pages once to
each group, where the new ranks are summed up: no sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import work_path

# Links that a task sorts at once, at most about; a large graph gets more shuffle partitions.
TASK_LINKS = 3_000_000
# Links that a task joins to components, or packs for PageRank, at once.
CHUNK_LINKS = 2_000_000
# Groups of pages that keep a cluster busy with PageRank, and links from one group to another
# that a task numbers at once, at most about; a large graph gets more groups.
PAGE_GROUPS = 8
BLOCK_LINKS = 15_000_000
# Pages whose ranks are sent as one row.
RANGE_PAGES = 1 << 16


def graph_edges(links: DataFrame, src: str = "citing", dst: str = "cited") -> DataFrame:
    """Distinct ``(src, dst)`` links with a target and no self-links."""
    return (links.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .distinct())


def graph_nodes(links: DataFrame, src: str = "citing", dst: str = "cited") -> DataFrame:
    """Every id that cites, or is cited by, some link: column ``id``."""
    cited = links.select(F.col(dst).alias("id")).where(F.col("id").isNotNull())
    return links.select(F.col(src).alias("id")).unionByName(cited).distinct()


@contextmanager
def enough_partitions(links: DataFrame):
    """Raises the session's shuffle partitions, for a while, to one per ``TASK_LINKS`` links."""
    conf, key = links.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(key)
    conf.set(key, str(max(int(before), math.ceil(links.count() / TASK_LINKS))))
    try:
        yield
    finally:
        conf.set(key, before)


def _smallest_members(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id of some links, with the smallest id that these links connect it with."""
    ids, place = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = place[:len(src)], place[len(src):]
    label = np.arange(len(ids))
    while len(a):
        low, high = np.minimum(a, b), np.maximum(a, b)
        np.minimum.at(label, high, low)
        while not np.array_equal(label, above := label[label]):
            label = above
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    return ids, ids[label]


def _join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0

    def joined():
        ids, smallest = _smallest_members(*map(np.concatenate, zip(*parts)))
        return pa.RecordBatch.from_pydict({"src": ids, "dst": smallest})

    for batch in batches:
        parts.append([c.to_numpy() for c in batch.columns])
        size += len(batch)
        if size >= CHUNK_LINKS:
            yield joined()
            parts, size = [], 0
    if size:
        yield joined()


def spanning_links(links: DataFrame, src: str = "citing", dst: str = "cited") -> DataFrame:
    """``(src, dst)``: fewer links that connect the same pages.

    Each task links the pages that its own links connect to the smallest of
    them, so there are no more rows than pages in a task's chunk of links.  A
    page without links to others is linked to itself.
    """
    both = links.select(F.col(src).cast("long").alias("src"), F.coalesce(dst, src).cast("long").alias("dst"))
    return both.mapInArrow(_join_chunks, "src long, dst long")


class _Stepper:
    """Writes the work tables of one iterative job."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, name)
        self.prefix = "textlattice_" + self.root.rsplit("/", 1)[-1].replace("-", "_")
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = self.partitions
        self.step = 0
        self.tables: list[str] = []

    def size_for(self, edges: int, edges_per_bucket: int) -> None:
        """Bucket count for a graph of ``edges`` edges, at most the shuffle partitions."""
        needed = max(1, math.ceil(edges / max(1, edges_per_bucket)))
        self.buckets = min(self.partitions, needed)

    def save(self, df: DataFrame, label: str, bucket_by: list[str] | None = None,
             metrics: tuple = (), shuffle: bool = True) -> tuple[DataFrame, dict | None]:
        """Write ``df`` (optionally bucketed) and read it back, with observed metrics.

        Without ``shuffle`` each task writes its own file for every bucket that it has rows of.
        """
        path = f"{self.root}/{label}-{self.step:05d}"
        obs = None
        if metrics:
            obs = Observation(f"{self.prefix}_{label}_{self.step}")
            df = df.observe(obs, *metrics)
        if bucket_by:
            name = f"{self.prefix}_{label}_{self.step:05d}"
            ((df.repartition(self.buckets, *bucket_by) if shuffle else df).write
             .bucketBy(self.buckets, *bucket_by).option("path", path).saveAsTable(name))
            self.tables.append(name)
            out = self.spark.table(name)
        else:
            df.write.parquet(path)
            out = self.spark.read.parquet(path)
        self.step += 1
        return out, (obs.get if obs is not None else None)

    def release(self) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.tables.clear()


def _node_table(steps: _Stepper, links: DataFrame, edges: DataFrame, total: int,
                src: str, dst: str) -> tuple[DataFrame, int]:
    """``(id, out, salts)`` for every node, written once; also the node count.

    ``out`` is the node's number of distinct edges as a source and ``salts``
    how many buckets those edges are spread over: one per E / buckets of them.
    """
    share = max(1, math.ceil(total / steps.buckets))
    degrees = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out"))
    # Salts are computed where the degree is known: least() skips NULLs, so
    # a node without out-links must get its single salt from the coalesce.
    degrees = degrees.withColumn(
        "salts", F.least(F.lit(steps.buckets), F.ceil(F.col("out") / F.lit(share))).cast("int"))
    nodes = (graph_nodes(links, src, dst).join(degrees, "id", "left")
             .select("id", F.coalesce("out", F.lit(0)).alias("out"),
                     F.coalesce("salts", F.lit(1)).alias("salts")))
    table, stats = steps.save(nodes, "nodes", metrics=(F.count("*").alias("nodes"),
                                                       F.max("salts").alias("max_salts")))
    return table, stats["nodes"], stats["max_salts"] or 1


class _Layout:
    """Bucket columns and join keys of the edge and state tables.

    With a hot source the tables are bucketed by ``(src, salt)`` and
    ``(id, salt)``.  Without one every node has a single salt, so both are
    bucketed by the node id alone: the state is then already partitioned
    for its per-node join and needs no exchange there.
    """

    def __init__(self, max_salts: int):
        self.salted = max_salts > 1
        self.edge_keys = ["src", "salt"] if self.salted else ["src"]
        self.state_keys = ["id", "salt"] if self.salted else ["id"]

    def state_for_edges(self, state: DataFrame, *cols: str) -> DataFrame:
        keys = [F.col("id").alias("src")] + (["salt"] if self.salted else [])
        return state.select(*keys, *cols)

    def node_rows(self, state: DataFrame) -> DataFrame:
        return state.where(F.col("salt") == 0) if self.salted else state


def _salted(df: DataFrame) -> DataFrame:
    """One copy of each node row per salt of the node: adds ``salt``."""
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))


def _edge_table(steps: _Stepper, edges: DataFrame, nodes: DataFrame, layout: _Layout) -> DataFrame:
    """Edges bucketed like the state, the salt chosen by a hash of the target."""
    salted = edges.join(nodes.select(F.col("id").alias("src"), "salts"), "src")
    salt = F.pmod(F.hash("dst"), F.col("salts")).cast("int")
    table, _ = steps.save(salted.select("src", salt.alias("salt"), "dst"), "edges",
                          bucket_by=layout.edge_keys)
    return table


def _bucket_keys(spark: SparkSession, buckets: int) -> list[int]:
    """One number for each bucket, which a table bucketed by such numbers puts there."""
    ids = spark.range(100 * buckets)
    found = ids.groupBy(F.pmod(F.hash("id"), F.lit(buckets)).alias("bucket")).agg(F.min("id").alias("key"))
    return sorted(row.key for row in found.collect())


def _range_pages(pages: pa.Table) -> pa.Table:
    """The pages of one group in ranges: first those that cite others, each kind in order of id."""
    pages = pages.sort_by([("cites", "descending"), ("id", "ascending")])
    group, citing = pages["part"][0].as_py(), int(np.count_nonzero(pages["cites"]))
    starts = [*range(0, citing, RANGE_PAGES), *range(citing, len(pages), RANGE_PAGES)]
    ids = pages["id"].combine_chunks()
    return pa.table({
        "part": pa.array([group] * len(starts), pa.int64()),
        "first": pa.array([(group << 32) + start for start in starts], pa.int64()),
        "cites": pa.array([start < citing for start in starts]),
        "ids": pa.ListArray.from_arrays(pa.array([*starts, len(ids)], pa.int32()), ids)})


def _pack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct links of each chunk, in one row for every two groups."""
    parts, size = [], 0

    def packed():
        columns = np.stack([np.concatenate(column) for column in zip(*parts)])
        columns = columns[:, np.lexsort(columns[::-1])]
        changed = np.diff(columns, axis=1, prepend=columns[:, :1] - 1) != 0
        columns, changed = columns[:, changed.any(axis=0)], changed[:, changed.any(axis=0)]
        heads = np.flatnonzero(changed[:2].any(axis=0))
        offsets = pa.array(np.append(heads, columns.shape[1]), pa.int32())
        return pa.RecordBatch.from_pydict({
            "source": columns[0][heads], "part": columns[1][heads],
            "src": pa.ListArray.from_arrays(offsets, pa.array(columns[2])),
            "dst": pa.ListArray.from_arrays(offsets, pa.array(columns[3]))})

    for batch in batches:
        parts.append([c.to_numpy() for c in batch.columns])
        size += len(batch)
        if size >= CHUNK_LINKS:
            yield packed()
            parts, size = [], 0
    if size:
        yield packed()


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    """The numbers in some lists, without NULL."""
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().drop_null().to_numpy() for c in lists.chunks)])


def _number_links(key: tuple, links: pa.Table, pages: pa.Table) -> pa.Table:
    """The distinct links from one group to another, by the places of their pages in the groups.

    There is a row for each range of citing pages: how many links every page
    has, and where they lead.  For a group's links to itself, there is also a
    row without links for every range of its pages.
    """
    source, part = (k.as_py() for k in key)
    pages = pages.sort_by("first")

    def places(cited: bool, links: pa.ChunkedArray) -> tuple[np.ndarray, int]:
        ids = _flat(pages.filter(pa.array(np.asarray(pages["cited"]) == cited))["ids"])
        order = np.argsort(ids)
        return order[np.searchsorted(ids, _flat(links), sorter=order)], len(ids)

    (src, citing), (dst, size) = places(False, links["src"]), places(True, links["dst"])
    codes = np.unique(src * size + dst)
    src, dst = np.divmod(codes, max(1, size))
    rows = []
    for start in range(0, citing, RANGE_PAGES):
        a, b = np.searchsorted(src, [start, start + RANGE_PAGES])
        if a < b:
            many = np.bincount(src[a:b] - start, minlength=min(RANGE_PAGES, citing - start))
            rows.append(((source << 32) + start, many.astype(np.int32), dst[a:b].astype(np.int32)))
    if source == part:
        own = pages.filter(pages["cited"])
        rows += [(first.as_py(), np.zeros(len(ids), np.int32), None) for first, ids in zip(own["first"], own["ids"])]
    first, many, to = zip(*rows) if rows else ((), (), ())
    return pa.table({"part": pa.array([part] * len(rows), pa.int64()), "first": pa.array(first, pa.int64()),
                     "many": pa.array(many, pa.list_(pa.int32())), "to": pa.array(to, pa.list_(pa.int32()))})


_RANKS = "part long, first long, share array<double>, out array<int>, change double, dangling double"


def _rank_rows(rows: list[tuple]) -> pa.Table:
    """Rows of ``_RANKS`` from ``(first, ranks, out, change)``; a page's share is its rank for each link."""
    first, ranks, out, change = zip(*rows)
    return pa.table({
        "part": pa.array([f >> 32 for f in first], pa.int64()), "first": pa.array(first, pa.int64()),
        "share": pa.array([r / np.maximum(o, 1) for r, o in zip(ranks, out)], pa.list_(pa.float64())),
        "out": pa.array(out, pa.list_(pa.int32())), "change": pa.array(change, pa.float64()),
        "dangling": pa.array([r[o == 0].sum() for r, o in zip(ranks, out)], pa.float64())})


def _first_ranks(rank: float):
    """The same rank for each page of a range, with the number of its links to all groups."""
    def run(links: pa.Table) -> pa.Table:
        out = np.sum([many.values.to_numpy() for many in links["many"]], axis=0, dtype=np.int32)
        return _rank_rows([(links["first"][0].as_py(), np.full(len(out), rank), out, 0.0)])

    return run


def _next_ranks(base: float, damping: float):
    """New ranks of a group's pages, from all links to them and the shares of the citing pages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, own = {}, []
        for batch in batches:
            for part, first, many, to, share, out in zip(*batch.columns):
                share = share.values.to_numpy()
                if not to.is_valid:
                    own.append((first.as_py(), share.copy(), out.values.to_numpy().copy()))
                    continue
                to = to.values.to_numpy()
                found, size = sums.get(part.as_py(), np.zeros(0)), int(to.max()) + 1
                if len(found) < size:
                    found = np.append(found, np.zeros(max(size, 2 * len(found)) - len(found)))
                np.add.at(found, to, np.repeat(share, many.values.to_numpy()))
                sums[part.as_py()] = found
        for first, share, out in own:
            start, ranks = first & 0xFFFFFFFF, np.full(len(out), base)
            cited = sums.get(first >> 32, np.zeros(0))[start:start + len(out)]
            ranks[:len(cited)] += damping * cited
            change = np.abs(ranks - share * np.maximum(out, 1)).sum()
            yield from _rank_rows([(first, ranks, out, change)]).to_batches()

    return run


def _link_blocks(steps: _Stepper, links: DataFrame, src: str, dst: str) -> tuple[DataFrame, DataFrame, int]:
    """The pages in ranges, the links to each group in one bucket, and the number of pages."""
    keys = _bucket_keys(links.sparkSession, steps.buckets)
    all_keys = F.array(*[F.lit(key).cast("long") for key in keys])

    def group(page: str):
        return F.element_at(all_keys, F.pmod(F.hash(page), F.lit(len(keys))) + 1)

    links = links.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"))
    is_link = F.coalesce(F.col("src") != F.col("dst"), F.lit(False))
    ends = links.select(F.col("src").alias("id"), is_link.alias("cites")).unionByName(
        links.where("dst IS NOT NULL").select(F.col("dst").alias("id"), F.lit(False).alias("cites")))
    pages = ends.groupBy("id").agg(F.max("cites").alias("cites")).withColumn("part", group("id"))
    pages, stats = steps.save(
        pages.groupBy("part").applyInArrow(_range_pages, "part long, first long, cites boolean, ids array<long>"),
        "pages", metrics=(F.sum(F.size("ids")).alias("pages"),))

    packed = (links.where(is_link).select(group("src").alias("source"), group("dst").alias("part"), "src", "dst")
              .mapInArrow(_pack_links, "source long, part long, src array<long>, dst array<long>"))
    other = F.explode(all_keys)
    known = (pages.where("cites").select(F.col("part").alias("source"), other.alias("part"), "first", "ids",
                                         F.lit(False).alias("cited"))
             .unionByName(pages.select(other.alias("source"), "part", "first", "ids", F.lit(True).alias("cited"))))
    blocks = packed.groupBy("source", "part").cogroup(known.groupBy("source", "part")).applyInArrow(
        _number_links, "part long, first long, many array<int>, to array<int>")
    blocks, _ = steps.save(blocks, "blocks", ["part"], shuffle=False)
    return pages, blocks, stats["pages"] or 0


def pagerank(links: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_iter: int = 1000, src: str = "citing", dst: str = "cited",
             edges_per_bucket: int = 100_000) -> DataFrame:
    """``(doc_id, pr)``: damped PageRank with dangling mass spread evenly.

    Nodes are all ids in ``links``; edges are distinct non-self links.
    Iterates pr(v) = (1-d)/N + d * (sum of pr(u)/out(u) over u -> v + D/N),
    D being the rank held by nodes without out-links, from the uniform
    vector until the L1 change drops below ``tol``.  There is one group of
    pages per ``edges_per_bucket`` links, up to ``PAGE_GROUPS`` unless a task
    would have to number more than about ``BLOCK_LINKS`` links at once.
    Raises RuntimeError if ``max_iter`` iterations don't reach ``tol``.
    """
    spark = links.sparkSession
    steps = _Stepper(spark, "pagerank")
    try:
        total = links.count()
        steps.buckets = max(1, min(PAGE_GROUPS, total // max(1, edges_per_bucket)),
                            math.ceil(math.sqrt(total / BLOCK_LINKS)))
        pages, blocks, n = _link_blocks(steps, links, src, dst)
        if n == 0:
            return spark.createDataFrame([], "doc_id bigint, pr double")
        metrics = F.sum("change").alias("l1"), F.sum("dangling").alias("dangling")
        ranks, stats = steps.save(blocks.select("first", "many").groupBy("first").applyInArrow(
            _first_ranks(1.0 / n), _RANKS), "ranks", metrics=metrics)
        groups = F.array(*[F.lit(key).cast("long") for key in _bucket_keys(spark, steps.buckets)])
        for _ in range(max_iter):
            # Pages that cite none are sent to their own group only, and so are the numbers of links.
            cites = F.col("out")[0] > 0
            sent = (ranks.withColumn("to_part", F.explode(F.when(cites, groups).otherwise(F.array("part"))))
                    .select(F.col("to_part").alias("part"), F.col("first").alias("of"), "share",
                            F.when(F.col("to_part") == F.col("part"), F.col("out")).alias("out")))
            # Not written as an equality: Spark would then shuffle the links by both columns.
            same = (blocks["part"] == sent["part"]) & (F.col("first") >= F.col("of")) & (F.col("first") <= F.col("of"))
            step = (blocks.join(sent.hint("shuffle_hash"), same)
                    .select(blocks["part"], "first", "many", "to", "share", "out")
                    .mapInArrow(_next_ranks((1.0 - damping + damping * stats["dangling"]) / n, damping), _RANKS))
            ranks, stats = steps.save(step, "ranks", metrics=metrics)
            if stats["l1"] < tol:
                break
        else:
            raise RuntimeError(f"PageRank did not converge to {tol} in {max_iter} iterations")
        found = pages.select("first", "ids").join(ranks.select("first", "share", "out"), "first")
        result, _ = steps.save(
            found.select(F.inline(F.arrays_zip("ids", "share", "out")))
            .select(F.col("ids").alias("doc_id"), (F.col("share") * F.greatest("out", F.lit(1))).alias("pr")), "result")
        return result
    finally:
        steps.release()


def with_label_jumps(nodes: DataFrame, total: int, partitions: int) -> DataFrame:
    """Add ``_jump``, the label of each node's label, to ``(id, label, ...)``.

    The label of each distinct label is looked up once and joined back by
    label.  A giant component's label would send most of the ``total`` nodes
    to one task there.  Fewer than ``partitions`` labels can each have more
    than ``total / partitions`` nodes: those few are broadcast, and their nodes
    are spread over all tasks of the join that serves the others.
    """
    sizes = nodes.groupBy(F.col("label").alias("_via")).agg(F.count("*").alias("_size"))
    jumps = sizes.join(nodes.select(F.col("id").alias("_via"), F.col("label").alias("_to")), "_via")
    large = F.col("_size") > total / partitions
    few = jumps.where(large).select(F.col("_via").alias("_large"), F.col("_to").alias("_large_to"))
    # Always 0, but not a literal: Spark would leave that out of the join's keys.
    others = jumps.where(~large).select("_via", "_to", large.cast("int").alias("_part"))
    spread = F.when(F.col("_large").isNull(), 0).otherwise(1 + F.pmod(F.hash("id"), F.lit(1 << 30)))
    found = (nodes.join(F.broadcast(few), F.col("label") == F.col("_large"), "left")
             .withColumn("_spread", spread)
             .join(others, (F.col("label") == F.col("_via")) & (F.col("_spread") == F.col("_part")), "left"))
    return found.select(*nodes.columns, F.coalesce("_large_to", "_to").alias("_jump"))


def connected_components(links: DataFrame, max_iter: int = 10000,
                         src: str = "citing", dst: str = "cited",
                         edges_per_bucket: int = 100_000) -> DataFrame:
    """``(doc_id, component)``: smallest id of each weakly connected component.

    Links are first joined within each task, before any is shuffled.  Then
    min-label propagation over undirected distinct non-self links, with
    pointer jumping, until no label changes; a node with no such link is its
    own component.  Labels only decrease and always name a node of the same
    component, so the fixed point is the component's smallest id.  Raises
    RuntimeError if labels still change after ``max_iter`` rounds.
    """
    spark = links.sparkSession
    steps = _Stepper(spark, "components")
    try:
        links, _ = steps.save(spanning_links(links, src, dst), "joined")
        src, dst = "src", "dst"
        directed = graph_edges(links, src, dst)
        both = (directed.unionByName(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                .distinct())
        both, stats = steps.save(both, "links", metrics=(F.count("*").alias("edges"),))
        steps.size_for(stats["edges"], edges_per_bucket)
        nodes, total, max_salts = _node_table(steps, links, both, stats["edges"], src, dst)
        layout = _Layout(max_salts)
        edges = _edge_table(steps, both, nodes, layout)
        nodes = nodes.select("id", "salts", F.col("id").alias("label"))
        salt0 = F.col("salt") == 0
        labels, _ = steps.save(_salted(nodes), "labels", layout.state_keys)
        for _ in range(max_iter):
            offers = (edges.join(layout.state_for_edges(labels, "label"), layout.edge_keys)
                      .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer")))
            base = layout.node_rows(labels).select("id", "salts", "label")
            # Pointer jumping: a node may also take its label's label.  Labels
            # then cover twice the distance per round once they travel, so a
            # long chain needs about log2(length) rounds instead of one per link.
            best = F.least("label", F.coalesce("offer", "label"), F.coalesce("_jump", "label"))
            step = (with_label_jumps(base, total, steps.partitions)
                    .join(offers, "id", "left")
                    .select("id", "salts", best.alias("label"), F.col("label").alias("_old")))
            labels, stats = steps.save(
                _salted(step), "labels", layout.state_keys,
                (F.count_if(salt0 & (F.col("label") != F.col("_old"))).alias("changed"),))
            if not stats["changed"]:
                break
        else:
            raise RuntimeError(f"labels still change after {max_iter} rounds")
        result, _ = steps.save(layout.node_rows(labels).select(F.col("id").alias("doc_id"),
                                                               F.col("label").alias("component")),
                               "result")
        return result
    finally:
        steps.release()


def click_distances(links: DataFrame, start: int, src: str = "citing", dst: str = "cited",
                    edges_per_bucket: int = 100_000) -> DataFrame:
    """``(doc_id, clicks)``: the fewest links from ``start`` to each page it leads to.

    Every round follows only the links of the pages reached in the round
    before, and ends when no new page is found.
    """
    with enough_partitions(links):
        return _click_distances(links, start, src, dst, edges_per_bucket)


def _click_distances(links: DataFrame, start: int, src: str, dst: str, edges_per_bucket: int) -> DataFrame:
    spark = links.sparkSession
    steps = _Stepper(spark, "clicks")
    try:
        edges, stats = steps.save(graph_edges(links, src, dst), "links", metrics=(F.count("*").alias("edges"),))
        steps.size_for(stats["edges"], edges_per_bucket)
        nodes, _, max_salts = _node_table(steps, links, edges, stats["edges"], src, dst)
        layout = _Layout(max_salts)
        edges = _edge_table(steps, edges, nodes, layout)
        first = spark.range(1).select(F.lit(start).cast("bigint").alias("id"))
        reached, clicks = first.join(nodes, "id", "left").select("id", F.coalesce("salts", F.lit(1)).alias("salts")), 0
        while True:
            new, stats = steps.save(_salted(reached).withColumn("clicks", F.lit(clicks)), "reached", layout.state_keys,
                                    (F.count("*").alias("rows"),))
            # Tables of all rounds, read as plain files.
            known = spark.read.parquet(f"{steps.root}/reached-*").where("salt = 0").select("id", "clicks")
            if not stats["rows"]:
                return known.withColumnRenamed("id", "doc_id")
            found = edges.join(layout.state_for_edges(new), layout.edge_keys).select(F.col("dst").alias("id")).distinct()
            reached, clicks = found.join(known, "id", "left_anti").join(nodes.select("id", "salts"), "id"), clicks + 1
    finally:
        steps.release()
