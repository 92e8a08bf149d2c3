"""Delete runs of lines that an earlier document already has, by winnowing.

A text is a sequence of lines.  Passages don't respect line breaks, so a line
also ends behind a sentence, and before a word whose hash is the smallest among
its neighbours: the same words are cut at the same places wherever they stand.
Every stretch of lines with STRETCH_WORDS words has a hash, and the smallest
hash within every stretch of GUARANTEED_WORDS words is a fingerprint.  Two
documents that share a run of GUARANTEED_WORDS words share a fingerprint of it.
The first place of each fingerprint keeps its text; every later place is
extended both ways as far as the lines agree, and that run is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.skew import lookup, split_by_hash
from ..session import checkpoint_dir, work_path
from .words import WHITESPACE_WORDS, Words, mix, power_hashes, row_slices, split_words, stretch_hasher, text_slices

STRETCH_WORDS = 10
GUARANTEED_WORDS = 24
# Shorter runs are never deleted.
NOISE_WORDS = 15
# A word is compared with this many neighbours on each side.
NEIGHBOURS = 1
# Matches are extended together up to this many lines.
SLICE_LINES = 1 << 18


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The lines of each text that hold a word, and how many words each has."""
    words = split_words(data, offsets, WHITESPACE_WORDS)
    n = len(words.hashes)
    if not n:
        return words, np.zeros(0, np.int64)
    begins = np.zeros(n + 1, dtype=bool)
    begins[words.first] = True
    begins[np.searchsorted(words.starts, np.flatnonzero(data == 0x0A))] = True
    begins[1:] |= np.isin(data[words.ends - 1], list(b".!?"))
    # Only words of the same sentence are compared, so that it is cut alike
    # wherever it stands.
    least, sentence = np.ones(n, dtype=bool), np.cumsum(begins[:-1])
    for step in range(1, NEIGHBOURS + 1):
        apart = sentence[step:] != sentence[:-step]
        least[step:] &= apart | (words.hashes[step:] < words.hashes[:-step])
        least[:-step] &= apart | (words.hashes[:-step] < words.hashes[step:])
    begins[:-1] |= least
    start = np.flatnonzero(begins[:-1])
    stop = np.append(start[1:], n)
    return Words(power_hashes(words.hashes, start, stop), words.starts[start], words.ends[stop - 1],
                 np.searchsorted(start, words.first)), stop - start


def _smallest(hashes: np.ndarray, start: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Place of the first smallest hash of each stretch ``start[i]..last[i]``."""
    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(hashes[b] < hashes[a], b, a)

    # Stretches of 1, 2, 4, ... hashes; two of them cover any other one.
    size, level, found = last - start + 1, np.arange(len(hashes)), np.empty_like(start)
    width = 1
    while True:
        fits = (size >= width) & (size < 2 * width)
        found[fits] = better(level[start[fits]], level[last[fits] + 1 - width])
        if not (size >= 2 * width).any():
            return found
        level = np.concatenate([better(level[:-width], level[width:]), level[-width:]])
        width *= 2


def _fingerprints(lines: Words, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and hash of every fingerprint."""
    n, words = len(sizes), np.concatenate([[0], np.cumsum(sizes)])
    at, limit = np.arange(n), np.repeat(lines.first[1:], lines.counts)
    # Last line of the shortest stretch from each line on; `limit` if there is none.
    stretch = np.minimum(np.searchsorted(words, words[:-1] + STRETCH_WORDS) - 1, limit)
    sure = np.minimum(np.searchsorted(words, words[:-1] + GUARANTEED_WORDS) - 1, limit)
    hashes = power_hashes(lines.hashes, at, np.minimum(stretch + 1, limit))
    full = np.flatnonzero(sure < limit)
    if not len(full):
        return full, hashes[:0]
    picked = np.unique(_smallest(hashes, full, np.searchsorted(stretch, sure[full], side="right") - 1))
    return picked, hashes[picked]


def line_table(docs: DataFrame) -> DataFrame:
    """``id, text_hash, lines`` (hashes) and ``found`` (fingerprints) of ``id, text`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                lines, sizes = split_lines(data, offsets)
                at, hashes = _fingerprints(lines, sizes)
                rows = np.searchsorted(lines.first, at, side="right") - 1
                found = pa.StructArray.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array((at - lines.first[rows]).astype(np.int32))],
                    names=["fp", "pos"])
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), batch.column(2).slice(row, n),
                     pa.ListArray.from_arrays(lines.first.astype(np.int32), pa.array(lines.hashes.astype(np.uint32).view(np.int32))),
                     pa.ListArray.from_arrays(np.searchsorted(at, lines.first).astype(np.int32), found)],
                    names=["id", "text_hash", "lines", "found"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", F.hash("text").alias("text_hash")).mapInArrow(
        run, f"id {kind}, text_hash int, lines array<int>, found array<struct<fp:long,pos:int>>")


def _common_lengths(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many of up to ``most[i]`` codes agree from ``a[i]`` and ``b[i]`` on, going by ``step`` (1 or -1)."""
    hashes, low, high = stretch_hasher(codes), np.zeros_like(most), most.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_] + 1) // 2
        back = middle if step < 0 else 0
        p, q = a[open_] - back, b[open_] - back
        same = hashes(p, p + middle) == hashes(q, q + middle)
        low[open_[same]] = middle[same]
        high[open_[~same]] = middle[~same] - 1
    return low


def _runs(batch: pa.RecordBatch) -> pa.Array:
    """The runs ``[start, stop)`` of lines that the matches of each row extend to."""
    mine, theirs, places = (batch.column(c) for c in ("lines", "first_lines", "places"))
    sizes, first_sizes, counts = (c.value_lengths().to_numpy().astype(np.int64) for c in (mine, theirs, places))
    lines = np.concatenate([mine.flatten().to_numpy(), theirs.flatten().to_numpy()])
    codes = mix(lines.view(np.uint32).astype(np.uint64) + np.uint64(1))
    row = np.repeat(np.arange(len(counts)), counts)
    pos, first_pos = (c.to_numpy().astype(np.int64) for c in places.flatten().flatten())
    a = (np.cumsum(sizes) - sizes)[row] + pos
    b = sizes.sum() + (np.cumsum(first_sizes) - first_sizes)[row] + first_pos
    # Within one document a run must not eat the place it repeats.
    same = batch.column("same").to_numpy(zero_copy_only=False).astype(bool)[row]
    before = np.minimum(pos, np.where(same, np.minimum(first_pos, pos - first_pos - 1), first_pos))
    after = np.minimum(sizes[row] - pos, first_sizes[row] - first_pos) - 1
    start = pos - _common_lengths(codes, a, b, before, -1)
    stop = pos + 1 + _common_lengths(codes, a + 1, b + 1, after, 1)
    # Most places of a row extend to the same run.
    runs = np.unique(np.stack([row, start, stop], axis=1), axis=0)
    return pa.ListArray.from_arrays(
        np.searchsorted(runs[:, 0], np.arange(len(counts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(runs[:, c].astype(np.int32)) for c in (1, 2)], names=["start", "stop"]))


def _extended(matches: DataFrame) -> DataFrame:
    """Extend each match as far as the lines of both documents agree.

    A row has the ``lines`` of a document, the ``first_lines`` of an earlier
    one and the ``places`` of their common fingerprints; the result has the
    runs ``[start, stop)`` of lines to delete.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(batch.column(c).value_lengths().to_numpy().astype(np.int64) for c in ("lines", "first_lines"))
            for row, n in row_slices(sizes, SLICE_LINES):
                part = batch.slice(row, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_hash"), _runs(part)], names=["id", "text_hash", "runs"])

    kind = matches.schema["id"].dataType.simpleString()
    return matches.mapInArrow(run, f"id {kind}, text_hash int, runs array<struct<start:int,stop:int>>")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text_hash, runs``: lines of each document that an earlier place has.

    Places are ordered by id (NULL last), text hash and line.
    """
    checkpoint_dir(docs.sparkSession)
    table = line_table(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).checkpoint()
    places = table.select("id", "text_hash", F.inline("found"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "text_hash", "pos")
    path = work_path(docs.sparkSession, "repeated-fingerprints")
    places.groupBy("fp").agg(F.min(place).alias("first"), F.count("*").alias("uses")).where("uses > 1").write.parquet(
        f"{path}/first")
    first = docs.sparkSession.read.parquet(f"{path}/first")
    total = table.agg(F.coalesce(F.sum(F.size("found")), F.lit(0))).first()[0]
    later = lookup(places, first, "fp", "uses", total).where(place > F.col("first")).groupBy(
        "id", "text_hash", F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_hash")).agg(
        F.collect_list(F.struct("pos", F.col("first.pos").alias("first_pos"))).alias("places"))
    later.write.parquet(f"{path}/later")
    later = docs.sparkSession.read.parquet(f"{path}/later")
    involved = later.select("text_hash").union(later.select("first_hash"))
    texts = split_by_hash(table.select("id", "text_hash", "lines"), F.col("text_hash"), involved, "text_hash")[0]
    texts = texts.dropDuplicates(["id", "text_hash"])
    mine, theirs = texts.alias("mine"), texts.alias("theirs")
    matched = later.alias("m").join(mine, F.expr("m.id <=> mine.id and m.text_hash = mine.text_hash")).join(
        theirs, F.expr("m.first_id <=> theirs.id and m.first_hash = theirs.text_hash")).select(
        "m.id", "m.text_hash", F.expr("m.id <=> m.first_id and m.text_hash = m.first_hash").alias("same"),
        "m.places", "mine.lines", F.col("theirs.lines").alias("first_lines"))
    return _extended(matched).groupBy("id", "text_hash").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _without_runs(data: np.ndarray, offsets: np.ndarray, runs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts without their runs of NOISE_WORDS words or more, and the words each lost."""
    lines, sizes = split_lines(data, offsets)
    words, row = np.concatenate([[0], np.cumsum(sizes)]), np.repeat(
        np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
    start, stop = (lines.first[row] + c.to_numpy() for c in runs.flatten().flatten())
    long = words[stop] - words[start] >= NOISE_WORDS

    def covered(starts: np.ndarray, stops: np.ndarray, n: int) -> np.ndarray:
        depth = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
        return np.cumsum(depth)[:n] > 0

    gone = covered(start[long], stop[long], len(sizes))
    # A line goes with the separator behind it.
    ends = np.minimum(np.append(lines.starts[1:], len(data)), offsets[1:][lines.rows()])
    kept = ~covered(lines.starts[gone], ends[gone], len(data))
    places = np.concatenate([[0], np.cumsum(kept)])[offsets]
    texts = pa.LargeStringArray.from_buffers(len(runs), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[kept]))
    removed = np.concatenate([[0], np.cumsum(sizes * gone)])
    return texts, np.diff(removed[lines.first])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete from ``text_col`` every run of lines that occurs earlier.

    Runs of whole lines with GUARANTEED_WORDS words or more are always found,
    those of fewer than NOISE_WORDS never deleted.  A passage that begins or ends
    inside a sentence may leave a few words there.  All rows and columns are kept, and
    ``removed_words`` is added (replacing a column of that name); a text
    without repeated runs is unchanged, one that is all repeated becomes
    empty.  Rows that agree in id and text are one document.
    """
    path = work_path(docs.sparkSession, "repeated-runs")
    repeated_runs(docs, id_col, text_col).write.parquet(path)
    docs = docs.drop("removed_words")
    found = "_".join(["runs", *docs.columns])  # no column has this name
    runs = docs.sparkSession.read.parquet(path).select(
        F.col("id").alias("__id"), F.col("text_hash").alias("__text"), F.col("runs").alias(found))
    # Only texts that have something to delete are shuffled.
    changed, others = split_by_hash(docs, F.hash(text_col), runs, "__text")
    joined = changed.join(runs, changed[id_col].eqNullSafe(runs["__id"]) & (F.hash(changed[text_col]) == runs["__text"]), "left")
    joined = joined.select(*[changed[c] for c in docs.columns], found)
    at, names = docs.columns.index(text_col), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for row, data, offsets in text_slices(batch.column(at)):
                kept, counts = _without_runs(data, offsets, batch.column(len(names)).slice(row, len(offsets) - 1))
                texts.append(kept)
                removed.append(counts)
            columns = batch.columns[:len(names)]
            if texts:
                columns[at] = pc.if_else(columns[at].is_valid(), pa.concat_arrays(texts), None).cast(columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate([np.zeros(0, np.int64), *removed]))],
                                             names=[*names, "removed_words"])

    cleaned = joined.mapInArrow(run, StructType([*docs.schema.fields, StructField("removed_words", LongType())]))
    return cleaned.unionByName(others.withColumn("removed_words", F.lit(0).cast("long")))
