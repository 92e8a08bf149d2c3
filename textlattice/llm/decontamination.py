"""Find benchmark passages in documents by winnowing.

Of every ``window`` consecutive words, the k-word sequence with the smallest
hash is kept as a fingerprint.  Two texts that share a window share its
fingerprint, so joining the fingerprints of documents and benchmark items
finds every shared window; each match is then extended both ways word by word
to see how long the shared passage is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .words import ALPHANUMERIC_WORDS_LOWER, Words, gram_hashes, split_words, text_slices

WINDOW = 10
GRAM = 5
# Bits of the filter that drops document fingerprints no item has: 8 MB,
# whatever the number of items.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 1 << 15


def _winnow(words: Words, window: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the smallest k-gram of every full window."""
    grams, room = gram_hashes(words.hashes, k), words.room()
    span = window - k + 1
    full = np.flatnonzero(room >= window)
    if not len(full):
        return full, grams[:0]
    least = grams[full]
    for j in range(1, span):
        np.minimum(least, grams[full + j], out=least)
    kept = np.zeros(len(grams), dtype=bool)
    for j in range(span):
        kept[full[grams[full + j] == least] + j] = True
    at = np.flatnonzero(kept)
    return at, grams[at]


def _context(words: Words, rows: np.ndarray, at: np.ndarray, size: int, outside: int) -> np.ndarray:
    """Word hashes ``at`` the given positions; ``outside`` beyond the text."""
    inside = (at >= words.first[rows][:, None]) & (at < words.first[rows + 1][:, None])
    return np.where(inside, words.hashes[np.clip(at, 0, len(words.hashes) - 1)], np.uint64(outside))


def _matches(words: Words, at: np.ndarray, hashes: np.ndarray, length: int, reach: int, outside: int) -> dict:
    rows = np.searchsorted(words.first, at, side="right") - 1
    steps = np.arange(reach)
    return {
        "row": rows, "fp": hashes.view(np.int64), "pos": at - words.first[rows],
        "length": np.full(len(at), length),
        "left": _context(words, rows, at[:, None] - 1 - steps, reach, outside).view(np.int64),
        "right": _context(words, rows, at[:, None] + length + steps, reach, outside).view(np.int64),
    }


_FINGERPRINT = pa.struct([
    ("fp", pa.int64()), ("pos", pa.int64()), ("length", pa.int64()),
    ("left", pa.list_(pa.int64())), ("right", pa.list_(pa.int64()))])
_FINGERPRINTS = "array<struct<fp:long,pos:long,length:long,left:array<long>,right:array<long>>>"


def _nested(parts: list[dict], n_rows: int, reach: int) -> pa.Array:
    """One list of fingerprint structs for each row."""
    row = np.concatenate([p["row"] for p in parts]) if parts else np.zeros(0, np.int64)
    order = np.argsort(row, kind="stable")
    flat = {k: np.concatenate([p[k] for p in parts])[order] for k in ("fp", "pos", "length", "left", "right")} \
        if parts else {k: np.zeros((0, reach) if k in ("left", "right") else 0, np.int64)
                       for k in ("fp", "pos", "length", "left", "right")}
    ends = np.arange(len(row) + 1, dtype=np.int32) * reach
    sides = [pa.ListArray.from_arrays(ends, flat[k].ravel()) for k in ("left", "right")]
    structs = pa.StructArray.from_arrays(
        [pa.array(flat[k]) for k in ("fp", "pos", "length")] + sides, fields=list(_FINGERPRINT))
    offsets = np.searchsorted(row[order], np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, structs)


def fingerprints(df: DataFrame, window: int = WINDOW, k: int = GRAM,
                 short_lengths: Iterable[int] | None = None, allowed=None, outside: int = 0) -> DataFrame:
    """Word count and winnowed fingerprints of ``text`` for every row.

    ``df`` has columns ``id`` and ``text``.  Each fingerprint carries the
    word hashes beside it, as far as a window around it can reach.  A text
    shorter than a window is one fingerprint, its whole word sequence; with
    ``short_lengths``, sequences of those lengths are taken at every position
    instead.  ``allowed`` is a broadcast bitmap of hashes worth keeping.
    """
    reach = window - k
    lengths = None if short_lengths is None else sorted(short_lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if allowed is None else allowed.value
        for batch in batches:
            text = batch.column(1)
            for row, data, offsets in text_slices(text):
                words = split_words(data, offsets, ALPHANUMERIC_WORDS_LOWER)
                found = [(k, *_winnow(words, window, k))]
                if lengths is None:
                    for m in np.unique(words.counts[(words.counts > 0) & (words.counts < window)]):
                        at = words.first[:-1][words.counts == m]
                        found.append((int(m), at, ~gram_hashes(words.hashes, int(m))[at]))
                else:
                    room = words.room()
                    for m in lengths:
                        at = np.flatnonzero(room >= m)
                        found.append((m, at, ~gram_hashes(words.hashes, m)[at]))
                parts = []
                for length, at, hashes in found:
                    if bits is not None and len(at):
                        slot = hashes & np.uint64(FILTER_BITS - 1)
                        known = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 != 0
                        at, hashes = at[known], hashes[known]
                    if len(at):
                        parts.append(_matches(words, at, hashes, length, reach, outside))
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), batch.column(2).slice(row, n), pa.array(words.counts),
                     _nested(parts, n, reach)], names=["id", "text_hash", "n_words", "found"])

    id_type = df.schema["id"].dataType.simpleString()
    return df.select("id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"id {id_type}, text_hash long, n_words long, found {_FINGERPRINTS}")


def _bitmap(spark, hashes: DataFrame):
    """Broadcast the set of ``fp`` values as a bitmap of FILTER_BITS bits."""
    slot = F.col("fp").bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = (hashes.groupBy(F.shiftright(slot, 15).alias("part"))
             .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(_BITMAP_BITS - 1))).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, chunk in parts:
        bits[part * _BITMAP_BITS // 8:(part + 1) * _BITMAP_BITS // 8] = np.frombuffer(chunk, np.uint8)
    return spark.sparkContext.broadcast(bits)


def _equal_run(mine: str, theirs: str) -> F.Column:
    """How many leading entries of two arrays agree."""
    unequal = F.array_position(F.zip_with(mine, theirs, lambda a, b: a == b), F.lit(False))
    return F.when(unequal == 0, F.size(mine)).otherwise(unequal - 1)


def contaminated_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          item_id_col: str = "item_id", item_text_col: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """Document words inside passages shared with benchmark items.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter item.  Words are lower-cased runs of letters, digits and
    non-ASCII characters.  Returns ``doc_id, n_words, n_hit`` (words inside
    any passage) and ``item_ids`` (sorted strings).

    Rows that agree in id and text are one document and give one row.  A NULL
    or empty text has no words and no hits; a NULL item id counts its hits but
    is not listed.  Other columns of both inputs are ignored.
    """
    spark, reach = docs.sparkSession, window - GRAM
    known = fingerprints(items.select(F.col(item_id_col).cast("string").alias("id"),
                                      F.col(item_text_col).alias("text")), window, outside=1)
    known = known.select(F.col("id").alias("item_id"), F.inline("found"))
    allowed = _bitmap(spark, known.select("fp"))
    # An item shorter than a window is one fingerprint with nothing beside it.
    alone = F.forall("left", lambda x: x == 1) & F.forall("right", lambda x: x == 1)
    known = known.withColumn("alone", alone)
    short = [m for m, in known.where("alone").select("length").distinct().collect()]
    found = fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                         window, short_lengths=short, allowed=allowed)
    # A document without candidates keeps one row, under a hash of its own so
    # that such rows don't meet in one task.
    rows = found.select("id", "text_hash", "n_words", F.explode_outer("found").alias("f")).select(
        "id", "text_hash", "n_words", F.coalesce("f.fp", F.xxhash64("id", "text_hash")).alias("fp"), "f.pos",
        F.col("f.length").alias("length"), F.col("f.left").alias("left"), F.col("f.right").alias("right"))
    known = known.select("item_id", "fp", "alone", F.col("length").alias("item_length"),
                         F.col("left").alias("item_left"), F.col("right").alias("item_right"))
    joined = rows.join(known, (rows.fp == known.fp) & (F.col("length") == F.col("item_length")), "left")
    before = F.when(F.col("alone"), 0).otherwise(_equal_run("left", "item_left"))
    after = F.when(F.col("alone"), 0).otherwise(_equal_run("right", "item_right"))
    hits = joined.withColumns({"before": before, "after": after}).withColumn("span", F.when(
        F.col("alone") | (F.col("before") + F.col("length") + F.col("after") >= window),
        F.sequence(F.col("pos") - F.col("before"), F.col("pos") + F.col("length") + F.col("after") - 1)))
    return hits.groupBy("id", "text_hash").agg(
        F.first("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set("span")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("span").isNotNull(), F.col("item_id")))).alias("item_ids"),
    ).select(F.col("id").alias(id_col), "text_hash", "n_words", "n_hit", "item_ids")


def drop_contaminated(docs: DataFrame, items: DataFrame, **columns: str) -> DataFrame:
    """Keep the documents that share no passage with any item."""
    id_col, text_col = columns.get("id_col", "doc_id"), columns.get("text_col", "text")
    bad = contaminated_passages(docs, items, **columns).where("n_hit > 0").select(
        F.col(id_col).alias("__id"), F.col("text_hash").alias("__text"))
    return docs.join(bad, docs[id_col].eqNullSafe(bad["__id"])
                     & (F.xxhash64(docs[text_col]) == bad["__text"]), "left_anti")
