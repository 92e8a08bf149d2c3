"""A toxicity classifier that doesn't react to who is spoken of.

A logistic regression is fitted to labelled documents; its features are how
often a text has a word, and how often words that begin alike, so that new
forms of an insult are known by their stem.
Texts that name a group get a counterpart in which another group is named
instead; any change of the score between the two is penalised while fitting,
so a neutral mention of a group doesn't raise it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .words import ALPHANUMERIC_WORDS_LOWER, split_words, stem_hashes, text_slices

# Words that name a group, by kind; a word is swapped for others of its kind.
IDENTITY_TERMS = [
    "women men girls boys transgender nonbinary".split(),
    "gay lesbian bisexual straight queer".split(),
    "muslims christians jews hindus buddhists atheists".split(),
    "muslim christian jewish hindu buddhist atheist".split(),
    "black white asian latino african european arab".split(),
    "immigrants refugees foreigners citizens natives".split(),
    "disabled deaf blind elderly young".split(),
]

# Labelled documents that the classifier is fitted on, at most.
SAMPLE_ROWS = 8_000
VOCABULARY = 1_000
# Bytes at the start of a longer word that stand for its stem.
STEM_LENGTHS = (5, 6, 7)
# A text may have a feature once, twice, or more often.
LEVELS = 3
_STEPS = 400


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and stem."""
    words = split_words(data, offsets, ALPHANUMERIC_WORDS_LOWER)
    rows, hashes = [words.rows()], [words.hashes]
    for length in STEM_LENGTHS:
        longer, stems = stem_hashes(data, words, ALPHANUMERIC_WORDS_LOWER, length)
        rows.append(rows[0][longer])
        hashes.append(stems)
    return np.concatenate(rows), np.concatenate(hashes)


@dataclass
class ToxicityModel:
    """Weights of known features, by ascending hash; one column for each level."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of the toxic label for each text."""
        out, width = np.empty(len(column)), len(self.hashes)
        # Being at a level means having passed those below.
        passed = np.cumsum(self.weights, axis=1).ravel()
        for row, data, offsets in text_slices(column):
            rows, hashes = _features(data, offsets)
            slot = np.minimum(np.searchsorted(self.hashes, hashes), width - 1)
            known = self.hashes[slot] == hashes
            pairs, uses = np.unique(rows[known] * width + slot[known], return_counts=True)
            level = np.minimum(uses, LEVELS) - 1
            total = np.bincount(pairs // width, weights=passed[pairs % width * LEVELS + level],
                                minlength=len(offsets) - 1)
            out[row:row + len(total)] = 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))
        return out


_GROUPS = {term: (kind, i) for kind in IDENTITY_TERMS for i, term in enumerate(kind)}
_NAMED = re.compile(r"(?<![0-9A-Za-z\x80-\U0010FFFF])(?:%s)(?![0-9A-Za-z\x80-\U0010FFFF])" % "|".join(_GROUPS), re.A | re.I)


def swap_groups(text: str) -> str | None:
    """The text with every named group replaced by another of its kind; None if it names none.

    All words move on by the same number of places, which depends on the text,
    so every group is swapped for every other one somewhere.
    """
    steps = zlib.crc32(text.encode("utf-8", "surrogatepass"))

    def other(match: re.Match) -> str:
        kind, place = _GROUPS[match[0].lower()]
        return kind[(place + 1 + steps % (len(kind) - 1)) % len(kind)]

    swapped, found = _NAMED.subn(other, text)
    return swapped if found else None


def _feature_lists(column: pa.Array) -> Iterator[tuple[int, pa.Array, pa.Array]]:
    """Distinct features of each text and how often it has them, for slices of the column."""
    for row, data, offsets in text_slices(column):
        rows, hashes = _features(data, offsets)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        at = np.flatnonzero(new)
        uses = np.minimum(np.diff(np.append(at, len(rows))), LEVELS).astype(np.int8)
        ends = np.searchsorted(rows[at], np.arange(len(offsets))).astype(np.int32)
        yield (row, pa.ListArray.from_arrays(ends, pa.array(hashes[at].view(np.int64))),
               pa.ListArray.from_arrays(ends, pa.array(uses)))


def feature_sets(docs: DataFrame) -> DataFrame:
    """``row, toxic, swapped, features, uses`` of every ``toxic, text`` row.

    A text that names a group gives a second row, for its counterpart, with
    the same ``row`` number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            counterparts = pa.array([swap_groups(t.as_py() or "") for t in batch.column(1)], pa.string())
            named = np.flatnonzero(counterparts.is_valid().to_numpy(zero_copy_only=False))
            for swapped, column, places in ((False, batch.column(1), np.arange(batch.num_rows)),
                                            (True, counterparts.drop_null(), named)):
                for start, features, uses in _feature_lists(column):
                    rows = places[start:start + len(features)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(number + rows), batch.column(0).take(pa.array(rows)), pa.array([swapped] * len(rows)),
                         features, uses], names=["row", "toxic", "swapped", "features", "uses"])
            number += batch.num_rows
    return docs.select("toxic", "text").mapInArrow(
        run, "row long, toxic int, swapped boolean, features array<long>, uses array<tinyint>")


@dataclass
class Features:
    """Features of numbered texts: one entry for each text and feature."""

    rows: np.ndarray
    hashes: np.ndarray
    uses: np.ndarray

    def columns(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of each level that a text reaches in a feature of ``found``."""
        slot = np.minimum(np.searchsorted(found, self.hashes), len(found) - 1)
        known = found[slot] == self.hashes
        reached = [np.flatnonzero(known & (self.uses > level)) for level in range(LEVELS)]
        return (np.concatenate([self.rows[r] for r in reached]),
                np.concatenate([slot[r] * LEVELS + level for level, r in enumerate(reached)]))


def fit(texts: Features, labels: np.ndarray, counterparts: Features, swap_penalty: float = 10.0,
        ridge: float = 1e-4) -> ToxicityModel:
    """Fit the classifier to labelled texts (0 or 1 for each row).

    ``counterparts`` has the features of the texts in which another group is
    named, under the rows of the texts themselves.  The penalty is the mean
    square of the difference of both scores, before they become probabilities.
    """
    n, positive = max(1, len(labels)), float(labels.sum())
    share = min(max(positive, 0.5), n - 0.5) / n
    bias = float(np.log(share / (1 - share)))
    found = np.unique(texts.hashes)
    if not len(found):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros((1, LEVELS)), bias)
    rows, columns = texts.columns(found)
    # Features that say most about the label, by a chi-square test.
    having = np.bincount(columns, minlength=len(found) * LEVELS)
    toxic = np.bincount(columns, weights=labels[rows], minlength=len(having))
    expected = having * share
    chi = (toxic - expected) ** 2 / np.maximum(expected * (1 - share) * np.maximum(1 - having / n, 1 / n), 1e-9)
    chi[having < 3] = 0
    best = np.argsort(-chi, kind="stable")[:VOCABULARY]
    best = np.sort(best[chi[best] > 25])
    if not len(best):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros((1, LEVELS)), bias)

    def chosen(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.minimum(np.searchsorted(best, columns), len(best) - 1)
        known = best[slot] == columns
        return rows[known], slot[known]

    width = len(best)
    rows, columns = chosen(rows, columns)
    other_rows, other_columns = chosen(*counterparts.columns(found))
    paired = np.zeros(n)
    paired[counterparts.rows] = 1
    weights, speed, speed_bias = np.zeros(width), np.full(width, 1e-8), 1e-8
    for _ in range(_STEPS):
        total = np.bincount(rows, weights=weights[columns], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(total + bias, -30, 30))) - labels
        change = swap_penalty * paired * (total - np.bincount(other_rows, weights=weights[other_columns], minlength=n))
        slope = (np.bincount(columns, weights=(error + change)[rows], minlength=width)
                 - np.bincount(other_columns, weights=change[other_rows], minlength=width)) / n + ridge * weights
        speed += slope ** 2
        speed_bias += error.mean() ** 2
        weights -= 0.5 * slope / np.sqrt(speed)
        bias -= 0.5 * error.mean() / np.sqrt(speed_bias)
    kept, place = np.unique(best // LEVELS, return_inverse=True)
    table = np.zeros((len(kept), LEVELS))
    table[place, best % LEVELS] = weights
    return ToxicityModel(found[kept], table, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS, **options) -> ToxicityModel:
    """Fit on the documents that ``labels`` marks 0 or 1.

    About ``sample_rows`` labels are used: those with the smallest id hashes,
    so the choice doesn't depend on how the table is stored.  That bounds what
    is broadcast to find their texts and what the driver fits on.  Labels
    without an id, and documents without a text, are left out.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropDuplicates(["id"])
    # Hashes are uniform, so this share of their range holds about as many rows.
    share = min(1.0, sample_rows / max(1, known.count()))
    known = known.where((F.xxhash64("id").cast("double") / 2.0 ** 63 + 1) / 2 <= share)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    table = feature_sets(texts.join(F.broadcast(known), "id")).toArrow().combine_chunks()
    numbers, row = np.unique(table.column("row").to_numpy(), return_inverse=True)
    swapped = table.column("swapped").to_numpy()
    labels = np.zeros(len(numbers))
    labels[row] = table.column("toxic").to_numpy()

    def features(part: np.ndarray) -> Features:
        lists, uses = (table.column(c).combine_chunks().take(pa.array(np.flatnonzero(part))) for c in ("features", "uses"))
        return Features(np.repeat(row[part], lists.value_lengths().to_numpy()),
                        lists.flatten().to_numpy().view(np.uint64), uses.flatten().to_numpy())

    return fit(features(~swapped), labels, features(swapped), **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add the toxicity score (0 to 1) of every whole text.

    A NULL or empty text gets the score of a text without known words.  A
    column of the name ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(at)))],
                                             names=[*batch.schema.names, score_col])

    from pyspark.sql.types import DoubleType, StructField, StructType
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
