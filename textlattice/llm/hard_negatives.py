"""Hard negatives for contrastive training, found with packed R-trees.

A hard negative scores close to an anchor's positive but has another label.
Scores are integer inner products, so results are exact and equal on every
machine.

Rows are sorted into tiles by their first coordinate, and in each tile packed
into leaves by the next coordinates (sort-tile-recursive packing).  A leaf's
bounding box gives, for every anchor, an interval that holds the scores of all
its rows: each coordinate adds its smallest and largest product.  A search
takes the boxes with the highest bounds first and leaves out those whose
interval misses an anchor's score window or lies below the last row it would
keep.  Anchors are searched in groups, so one matrix product scores a leaf
for many anchors.

Tiles and anchor groups have a fixed size.  Every tile meets every group in
its own task; a task returns at most k rows for each window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..operators.ranking import number_rows
from ..session import work_path

SCALE = 256
TILE_ROWS = 16_384
GROUP_ANCHORS = 8_192
LEAF_ROWS = 512
FANOUT = 8
BATCH = 256

_ANY = 1 << 62


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of integers; vectors shorter than ``width`` end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), width), dtype=np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return matrix


def packed_order(vectors: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Sort-tile-recursive order: rows of a leaf follow each other."""
    def split(rows: np.ndarray, coordinate: int) -> Iterator[np.ndarray]:
        leaves = -(-len(rows) // leaf_rows)
        left = vectors.shape[1] - coordinate
        rows = rows[np.argsort(vectors[rows, coordinate], kind="stable")]
        if leaves <= 1 or left == 1:
            yield rows
            return
        slabs = max(2, round(leaves ** (1 / left)))
        size = -(-leaves // slabs) * leaf_rows
        for start in range(0, len(rows), size):
            yield from split(rows[start:start + size], coordinate + 1)

    return np.concatenate([*split(np.arange(len(vectors)), 0), np.zeros(0, np.int64)]).astype(np.int64)


def _number_type(*matrices: np.ndarray):
    """The fastest type in which all inner products are exact."""
    largest = [int(np.abs(m).max(initial=0)) for m in matrices]
    most = largest[0] * largest[1] * matrices[0].shape[1]
    if most >= 1 << 62:
        raise ValueError("the vectors' components are too large for exact 64-bit scores")
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


class PackedTree:
    """An R-tree over the rows of one tile: boxes of leaves, and boxes of those."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = packed_order(vectors, leaf_rows)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(order), leaf_rows)
        self.leaves = [slice(s, s + leaf_rows) for s in starts]
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        self.children = [range(s, min(s + FANOUT, len(starts))) for s in range(0, len(starts), FANOUT)]
        heads = np.arange(0, len(starts), FANOUT)
        self.low = np.concatenate([low, np.minimum.reduceat(low, heads)])
        self.high = np.concatenate([high, np.maximum.reduceat(high, heads)])

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of every anchor with every box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        low, high = self.low.T.astype(anchors.dtype), self.high.T.astype(anchors.dtype)
        return up @ low + down @ high, up @ high + down @ low


def _keep_best(best: list[np.ndarray], window: np.ndarray, score: np.ndarray, row_id: np.ndarray, k: int) -> list:
    """Of all candidates, the ``k`` best of each window."""
    window, score, row_id = (np.concatenate(pair) for pair in zip(best, (window, score, row_id)))
    order = np.lexsort((row_id, -score, window))
    window, score, row_id = window[order], score[order], row_id[order]
    first = np.searchsorted(window, window)
    kept = np.arange(len(window)) - first < k
    return [window[kept], score[kept], row_id[kept]]


def search(tree: PackedTree, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, owner: np.ndarray,
           lowest: np.ndarray, highest: np.ndarray, same_label: bool, k: int) -> list[np.ndarray]:
    """The ``k`` best rows of every window: ``(window, score, row id)`` arrays.

    Window ``w`` belongs to anchor ``owner[w]`` and takes scores from
    ``lowest[w]`` to ``highest[w]``, of rows with the anchor's label (but not
    its id) or with any other label.
    """
    kind = _number_type(anchors, tree.vectors)
    anchors, vectors = anchors.astype(kind), tree.vectors.astype(kind)
    low, high = tree.intervals(anchors)
    low, high = low[owner], high[owner]
    n_leaves, floor = len(tree.leaves), lowest.copy()
    best = [np.zeros(0, np.int64) for _ in range(3)]
    queue = [(-high[:, node].max(), node) for node in range(n_leaves, high.shape[1])]
    heapq.heapify(queue)
    while queue:
        _, node = heapq.heappop(queue)
        # A box can tie with the last row kept, so only lower ones are left out.
        open_windows = np.flatnonzero((high[:, node] >= floor) & (low[:, node] <= highest))
        if not len(open_windows):
            continue
        if node >= n_leaves:
            for child in tree.children[node - n_leaves]:
                heapq.heappush(queue, (-high[open_windows, child].max(), child))
            continue
        rows = tree.leaves[node]
        asking, place = np.unique(owner[open_windows], return_inverse=True)
        scores = anchors[asking] @ vectors[rows].T
        least = np.full(len(asking), np.iinfo(np.int64).max)
        np.minimum.at(least, place, floor[open_windows])
        a, r = np.nonzero(scores >= least[:, None])
        same = labels[asking[a]] == tree.labels[rows][r]
        fits = same & (ids[asking[a]] != tree.ids[rows][r]) if same_label else ~same
        a, r = a[fits], r[fits]
        if not len(a):
            continue
        # Every score with every open window of its anchor.
        order = np.argsort(place, kind="stable")
        first = np.searchsorted(place[order], np.arange(len(asking) + 1))
        many = np.diff(first)[a]
        at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first[a], many)
        window = open_windows[order[at]]
        score, row_id = np.repeat(scores[a, r].astype(np.int64), many), np.repeat(tree.ids[rows][r], many)
        inside = (score >= floor[window]) & (score <= highest[window])
        best = _keep_best(best, window[inside], score[inside], row_id[inside], k)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(owner)) == k)
        floor[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
    return best


def _usable_rows(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` in integers; one row for each id."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & finite)
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
            .select("id", "row.label", "row.vector"))


def _search_all(tiles: DataFrame, anchors: DataFrame, n_tiles: int, n_anchors: int, same_label: bool,
                k: int) -> DataFrame:
    """``anchor_id, window_id, score, found_id``: the ``k`` best rows for every window.

    ``anchors`` has ``id, label, vector`` and ``windows``, an array of
    ``(id, lowest, highest)``.
    """
    n_groups = max(1, -(-n_anchors // GROUP_ANCHORS))
    groups = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_groups)).alias("group")).agg(
        F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors"))
    # A task for every tile and group, however little they weigh in bytes.
    meeting = F.col("tile") * n_groups + F.col("group")
    pairs = (tiles.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
             .select(meeting.alias("pair"), "rows").repartition(2 * n_tiles * n_groups, "pair")
             .join(groups.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
                   .select(meeting.alias("pair"), "anchors").repartition(2 * n_tiles * n_groups, "pair"), "pair"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, asking in zip(*batch.columns):
                row_ids, row_labels, row_vectors = rows.values.flatten()
                ids, labels, vectors, windows = asking.values.flatten()
                width = max(1, *(pc.max(v.value_lengths()).as_py() for v in (row_vectors, vectors)))
                tree = PackedTree(row_ids.to_numpy(), row_labels.to_numpy(), _matrix(row_vectors, width))
                ids, labels, vectors = ids.to_numpy(), labels.to_numpy(), _matrix(vectors, width)
                owner = np.repeat(np.arange(len(ids)), windows.value_lengths().to_numpy())
                window_ids, lowest, highest = (c.to_numpy() for c in windows.flatten().flatten())
                for start in range(0, len(ids), BATCH):
                    own = slice(*np.searchsorted(owner, [start, start + BATCH]))
                    part = slice(start, start + BATCH)
                    window, score, found = search(tree, ids[part], labels[part], vectors[part], owner[own] - start,
                                                  lowest[own], highest[own], same_label, k)
                    yield pa.RecordBatch.from_pydict({
                        "anchor_id": ids[owner[own][window]], "window_id": window_ids[own][window],
                        "score": score, "found_id": found})

    found = pairs.select("rows", "anchors").mapInArrow(
        run, "anchor_id long, window_id long, score long, found_id long")
    best = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``anchors`` says which rows are anchors.  An anchor's positives are the
    best-scoring other rows of its label; a positive's negatives are the best
    rows of other labels whose score is ``least_percent`` to ``most_percent`` of
    the positive's.  Ties go to the smaller id.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a NULL id, label, vector or component, or one that isn't finite,
    take no part.  Of rows that share an id, the one with the smallest label,
    then vector, counts.  Missing components of shorter vectors count as 0.
    """
    spark = rows.sparkSession
    path = work_path(spark, "hard-negatives")
    _usable_rows(rows, id_col, vector_col, label_col).write.parquet(f"{path}/rows")
    usable = spark.read.parquet(f"{path}/rows")
    asked = usable.withColumnRenamed("id", id_col).where(anchors).withColumnRenamed(id_col, "id")
    n_rows, n_anchors = usable.count(), asked.count()
    tile_rows = min(TILE_ROWS, max(LEAF_ROWS, n_rows // (3 * spark.sparkContext.defaultParallelism)))
    n_tiles = max(1, -(-n_rows // tile_rows))
    # The first step of the packing: slices of equal size along the first coordinate.
    placed = number_rows(usable, [F.get("vector", F.lit(0)), F.col("id")])
    placed.groupBy(F.floor((F.col("pos") - 1) / tile_rows).alias("tile")).agg(
        F.collect_list(F.struct("id", "label", "vector")).alias("rows")).write.parquet(f"{path}/tiles")
    tiles = spark.read.parquet(f"{path}/tiles")

    def window(name: Column, lowest: Column, highest: Column) -> Column:
        return F.struct(name.alias("id"), lowest.cast("long").alias("lowest"), highest.cast("long").alias("highest"))

    everything = F.array(window(F.col("id"), F.lit(-_ANY), F.lit(_ANY)))
    _search_all(tiles, asked.withColumn("windows", everything), n_tiles, n_anchors, True, positives).select(
        F.col("anchor_id").alias("id"), F.col("found_id").alias("positive_id"), "score").write.parquet(f"{path}/positives")
    found = spark.read.parquet(f"{path}/positives")
    score = F.col("score")
    windows = found.groupBy("id").agg(F.collect_list(window(
        F.col("positive_id"), F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100))).alias("windows"))
    negative = _search_all(tiles, asked.join(windows, "id"), n_tiles, n_anchors, False, negatives)
    return negative.join(found.select(F.col("id").alias("anchor_id"), F.col("positive_id").alias("window_id"),
                                      score.alias("positive_score")), ["anchor_id", "window_id"]).select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
