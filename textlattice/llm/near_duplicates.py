"""Groups of near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Every permutation of the hash
space gives two signature values, the smallest and the largest shingle; both
agree between two documents with a probability equal to their Jaccard
similarity, so half as many permutations are needed.  Documents that agree in
a whole band of values are candidates, and every candidate link is confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import checkpoint_dir
from .components import component_roots
from .words import WHITESPACE_WORDS_LOWER, constants, gram_hashes, mix, split_words, text_slices

# 42 bands of 6 values: two documents at similarity 0.8 share no band with
# probability 3e-6, at 0.1 they share one with probability 4e-5.
BANDS, BAND_VALUES = 42, 6
_PERMUTATIONS = constants(BANDS * BAND_VALUES // 2, seed=23)
_BAND_CODES = constants(BANDS, seed=31)
_VALUE_CODES = constants(BAND_VALUES, seed=37)
# A set's parity sketch flips one of these bits for every shingle.  Two sketches
# differ in at most as many bits as the sets differ in shingles.
_PARITY_BITS = 2048


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``k``-word shingles of each text: all hashes, and set sizes.

    A text of fewer words is one shingle; one without words has none.
    """
    words = split_words(data, offsets, WHITESPACE_WORDS_LOWER)
    grams, sets = gram_hashes(words.hashes, k), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= k:
            sets.append(np.unique(grams[a:b - k + 1]))
        else:
            sets.append(gram_hashes(words.hashes[a:b], b - a)[:1] if b > a else grams[:0])
    return np.concatenate(sets), np.array([len(s) for s in sets])


def _band_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Band keys (rows x BANDS) of nonempty sets."""
    starts = np.cumsum(sizes) - sizes
    half = BANDS // 2
    values = np.empty((len(sizes), 2, half * BAND_VALUES), dtype=np.uint64)
    for j, code in enumerate(_PERMUTATIONS):
        permuted = shingles * code
        values[:, 0, j] = np.minimum.reduceat(permuted, starts)
        values[:, 1, j] = np.maximum.reduceat(permuted, starts)
    values = mix(values).reshape(len(sizes), BANDS, BAND_VALUES)
    return mix((values * _VALUE_CODES).sum(axis=2, dtype=np.uint64) + _BAND_CODES).view(np.int64)


def _parity(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Parity sketches (rows x 32 longs) of the sets."""
    bit = (shingles >> np.uint64(53)).astype(np.int64) + np.repeat(np.arange(len(sizes)) * _PARITY_BITS, sizes)
    odd = np.bincount(bit, minlength=len(sizes) * _PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, _PARITY_BITS), axis=1).view(np.int64)


def _long_lists(values: np.ndarray, filled: np.ndarray) -> pa.Array:
    """A list of longs for each filled row, an empty one for the others."""
    ends = np.concatenate([[0], np.cumsum(filled * values.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel()))


def signatures(docs: DataFrame, k: int) -> DataFrame:
    """``id, text_hash, n_shingles, node, bands`` of ``id, text`` rows.

    ``node`` is a hash of the whole shingle set (NULL for an empty one), so
    documents with equal sets are one node from here on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                shingles, sizes = shingle_sets(data, offsets, k)
                n, filled = len(sizes), sizes > 0
                node = np.zeros(n, dtype=np.int64)
                bands = np.zeros((0, BANDS), np.int64)
                if len(shingles):
                    some = sizes[filled]
                    bands = _band_keys(shingles, some)
                    node[filled] = mix(np.add.reduceat(mix(shingles), np.cumsum(some) - some)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), batch.column(2).slice(row, n), pa.array(sizes),
                     pa.array(node, mask=~filled), _long_lists(bands, filled)],
                    names=["id", "text_hash", "n_shingles", "node", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"id {kind}, text_hash long, n_shingles long, node long, bands array<long>")


def _sets_of(docs: DataFrame, k: int) -> DataFrame:
    """``node, shingles, parity`` of ``node, text`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                shingles, sizes = shingle_sets(data, offsets, k)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)),
                     pa.ListArray.from_arrays(ends, pa.array(shingles.view(np.int64))),
                     _long_lists(_parity(shingles, sizes), np.ones(len(sizes), dtype=bool))],
                    names=["node", "shingles", "parity"])
    return docs.select("node", "text").mapInArrow(run, "node long, shingles array<long>, parity array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(right, "b").join(left, "a")
            .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          k: int = 5, percent: int = 80) -> DataFrame:
    """Give every document the group of near duplicates it belongs to.

    Documents are linked if their sets of ``k``-word shingles (words are runs
    of anything but ASCII white space, A-Z lower-cased) have a Jaccard
    similarity of ``percent`` / 100 or more; a group is everything reachable.
    Returns ``id_col, text_hash, n_shingles, component_id`` (the smallest id
    of the group) and ``kept`` (true for one document of each group, the one
    with the smallest id; of equal ids, the one with the smallest text hash).

    A NULL text or one without words has no shingles and is a group of its
    own.  A NULL id comes after all others.  Rows that agree in id and text
    are kept or dropped together.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = signatures(docs, k).checkpoint()

    # One row for each distinct set; then the bands that several sets share.
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min_by(F.struct("id", "text_hash", "bands"), F.struct("id", "text_hash")).alias("first")
    ).select("node", "first.*").checkpoint()
    in_bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = in_bands.join(shared, "band").checkpoint()

    # Link the sets of a band through its centre instead of all with all.  The
    # centre is the set with the most company over all bands: of an original
    # and its edited copies, that is the original.
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    centres = shared.join(company, "node").groupBy("band").agg(
        F.max_by("node", F.struct("company", "node")).alias("centre"))
    pairs = shared.join(centres, "band").where("node <> centre").select(
        F.col("node").alias("b"), F.col("centre").alias("a")).distinct()
    wanted = nodes.join(company, "node", "left_semi").select(
        "node", F.col("id").alias("first_id"), F.col("text_hash").alias("first_hash"))
    sets = _sets_of(docs.join(wanted, F.col("id").eqNullSafe(F.col("first_id"))
                              & (F.xxhash64("text") == F.col("first_hash"))), k)
    sets = sets.dropDuplicates(["node"]).checkpoint()
    links = _confirmed(pairs, sets, percent).checkpoint()
    roots = component_roots(links)

    # What is left are pairs that share a band but no group yet.  Each is taken
    # in the first band it shares, if its parity sketches allow a link: sets
    # that differ in d of n shingles together have a similarity of (n-d)/(n+d).
    placed = shared.select("node", "band").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    traits = nodes.select("node", "bands").join(
        sets.select("node", "parity", F.size("shingles").alias("size")), "node")
    placed = placed.join(mixed.select("band"), "band").join(traits, "node")
    one, other = (placed.select("band", *[F.col(c).alias(f"{c}_{side}")
                                          for c in ("node", "root", "bands", "parity", "size")]) for side in "ab")
    first_shared = F.element_at(F.filter(F.zip_with("bands_a", "bands_b", lambda x, y: F.when(x == y, x)),
                                         lambda x: x.isNotNull()), 1)
    different = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i]))
                    for i in range(_PARITY_BITS // 64))
    rest = one.join(other, "band").where(
        (F.col("root_a") < F.col("root_b"))
        & (different * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))
        & (first_shared == F.col("band"))).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    more = _confirmed(rest, sets, percent)
    roots = component_roots(links.union(more))

    grouped = signed.join(roots, "node", "left").select(
        "id", "text_hash", "n_shingles",
        F.coalesce("root", "node", F.xxhash64("id", "text_hash")).alias("root"))
    rank = F.struct(F.col("id").isNull().alias("last"), "id", "text_hash")
    best = grouped.groupBy("root").agg(F.min(rank).alias("best"))
    return grouped.join(best, "root").select(
        F.col("id").alias(id_col), "text_hash", "n_shingles", F.col("best.id").alias("component_id"),
        (rank == F.col("best")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    gone = near_duplicate_groups(docs, id_col, text_col, **options).where("not kept").select(
        F.col(id_col).alias("__id"), F.col("text_hash").alias("__text"))
    return docs.join(gone, docs[id_col].eqNullSafe(gone["__id"])
                     & (F.xxhash64(docs[text_col]) == gone["__text"]), "left_anti")
