import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlattice.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int"


def mined_by_hand(rows, every, positives=5, negatives=3):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    found = set()
    for anchor in (i for i in vectors if i % every == 0):
        scores = {i: sum(a * b for a, b in zip(vectors[anchor], v)) for i, v in vectors.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[anchor] and i != anchor][:positives]:
            fits = [i for i in order if labels[i] != labels[anchor] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(anchor, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1)}
    return found


def random_rows(n, dims, seed, step=None):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(n, dims))
    values = np.round(values / step) * step if step else values / np.linalg.norm(values, axis=1, keepdims=True)
    return [(i, v, int(label)) for i, v, label in zip(range(n), values.astype(np.float32).tolist(), rng.integers(0, 4, n))]


@pytest.mark.parametrize("rows", [
    random_rows(900, 16, 1), random_rows(700, 3, 2), random_rows(600, 2, 3, step=0.5),  # the last has many ties
], ids=["many dimensions", "few dimensions", "ties"])
def test_equals_a_plain_search(spark, monkeypatch, rows):
    # Small tiles, leaves and groups, so that all of them are many.
    for name, size in {"TILE_ROWS": 200, "LEAF_ROWS": 16, "GROUP_ANCHORS": 20, "BATCH": 7}.items():
        monkeypatch.setattr(H, name, size)
    monkeypatch.setattr(H, "PackedTree", partial(H.PackedTree, leaf_rows=16))
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0)
    assert {tuple(r) for r in got.collect()} == mined_by_hand(rows, 9)


def test_boxes_below_the_window_are_not_scored():
    rng = np.random.default_rng(5)
    centres = rng.integers(-200, 200, (40, 4))
    vectors = np.repeat(centres, 25, axis=0) + rng.integers(-3, 4, (1000, 4))
    tree = H.PackedTree(np.arange(1000), np.zeros(1000, int), vectors, leaf_rows=25)
    low, high = tree.intervals(vectors[:1])
    scores = vectors @ vectors[0]
    for leaf, rows in enumerate(tree.leaves):
        inside = tree.vectors[rows] @ vectors[0]
        assert low[0, leaf] <= inside.min() and inside.max() <= high[0, leaf]
    assert (high[0, :len(tree.leaves)] < np.sort(scores)[-5]).mean() > 0.8


def test_odd_rows(spark):
    rows = random_rows(60, 4, 7)
    nan, inf = float("nan"), float("inf")
    odd = [(None, [1.0] * 4, 1), (100, None, 1), (150, [1.0] * 4, None), (200, [nan, 0.0, 0.0, 0.0], 1), (250, [inf, 0.0, 0.0, 0.0], 1),
           (300, [None, 1.0, 0.0, 0.0], 1), (10, rows[10][1], rows[10][2])]  # the last row repeats one
    frame = spark.createDataFrame(rows + odd, SCHEMA).withColumn("id", F.lit(1)).withColumn("score", F.lit("x"))
    got = H.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == mined_by_hand(rows, 10)
    short = [(0, [1.0], 1), (1, [1.0, 5.0], 1), (2, [0.75, 1.0], 2), (3, [], 2)]
    got = H.hard_negatives(spark.createDataFrame(short, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
