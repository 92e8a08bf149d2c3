"""Importance resampling: draw the documents that read most like a target corpus.

Runs of words are hashed into a fixed number of buckets.  A bucket's gain is
the log ratio of its shares in the target and in the documents; a document's
weight is the mean gain of its runs.  Adding Gumbel noise to the weights and
taking the highest scores draws without replacement, in proportion to the
weights' exponentials, and the noise depends on the document's id alone, so
every run draws the same documents.

Texts are split once, by the tokenizers library's untrained regex splitter;
the bucket numbers are stored and both passes (histogram and weights) read
those.  Only histograms, whose size is fixed, reach the driver.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from ..operators.ranking import number_rows
from ..session import work_path

BUCKETS = 10_000
SEED = 2024
PERCENT = 10
LEAST_WORDS = 20
# Everything in ASCII but digits and letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

_SLICE = 1 << 14
_KNOWN_WORDS = 1 << 19
_GAIN_UNIT = 1000


def text_slices(text: str, size: int = _SLICE) -> Iterator[str]:
    """Cut a text into parts of about ``size`` characters, never inside a word."""
    separator, start = re.compile(f"[{SEPARATORS}]"), 0
    while len(text) - start > size:
        found = separator.search(text, start + size)
        if not found:
            break
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


class RunBuckets:
    """Buckets of all runs of 1 to ``longest`` words of a text."""

    def __init__(self, buckets: int, longest: int):
        self.buckets, self.longest = buckets, longest
        self.splitter = Split(Regex(f"[{SEPARATORS}]+"), "removed")
        self.known: dict[str, int] = {}

    def _bucket(self, run: str) -> int:
        return zlib.crc32(run.encode()) % self.buckets

    def _words(self, part: str) -> list[str]:
        pieces = PreTokenizedString(part)
        self.splitter.pre_tokenize(pieces)
        return [word for word, _, _ in pieces.get_splits("original", "byte")]

    def _single(self, words: list[str]) -> list[int]:
        known = self.known
        for word in set(words).difference(known):
            known[word] = self._bucket(word)
        found = [known[word] for word in words]
        if len(known) > _KNOWN_WORDS:
            known.clear()
        return found

    def _longer(self, before: list[str], words: list[str]) -> Iterator[int]:
        """Runs of two words or more that end in ``words``, as slices between word offsets."""
        joined, starts, ends, at = " ".join(before + words), [], [], 0
        for word in before + words:
            starts.append(at)
            ends.append(at + len(word))
            at = ends[-1] + 1
        for last in range(len(before), len(ends)):
            for first in range(max(0, last - self.longest + 1), last):
                yield self._bucket(joined[starts[first]:ends[last]])

    def of(self, text: str) -> tuple[int, list[int]]:
        """The number of words, and the bucket of every run."""
        n_words, buckets, before = 0, [], []
        for part in text_slices(text):
            words = self._words(part)
            n_words += len(words)
            buckets += self._single(words)
            if self.longest > 1:
                buckets += self._longer(before, words)
                before = (before + words)[-(self.longest - 1):]
        return n_words, buckets


def _run_buckets(docs: DataFrame, id_col: str | None, text_col: str, buckets: int, longest: int) -> DataFrame:
    """``id, n_words, runs`` with the bucket of every run of every text, stored."""
    rows = docs.select((F.col(id_col) if id_col else F.lit(None).cast("long")).alias("id"),
                       F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunBuckets(buckets, longest)
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                n_words, found = hasher.of(text.as_py() or "")
                runs = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), pa.array([n_words], pa.int64()), runs], names=["id", "n_words", "runs"])

    path = work_path(docs.sparkSession, "run-buckets")
    rows.mapInArrow(run, f"id {kind}, n_words long, runs array<int>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _histogram(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs each bucket has; at most one row per bucket and task is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": total[filled]})

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in runs.select("runs").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([
        math.floor(_GAIN_UNIT * math.log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))))
        for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = 1, buckets: int = BUCKETS, seed: int = SEED, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every document.

    ``rank`` numbers the drawn documents from 1: of those with ``least_words``
    words or more, the ``percent`` in a hundred with the highest scores, ties
    to the smaller id.  It is NULL for all others.  Weights and scores count in
    thousandths.  A text that is NULL or has no words has weight 0; a NULL id
    is drawn by the noise of an empty id and comes first among ties.  Repeated
    rows are documents of their own; other columns are ignored.
    """
    runs = _run_buckets(docs, id_col, text_col, buckets, longest)
    gains = bucket_gains(_histogram(runs, buckets), _histogram(
        _run_buckets(target, None, text_col, buckets, longest), buckets))
    kind = runs.schema["id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = np.cumsum(lists.value_lengths().to_numpy())
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            sizes = np.diff(ends, prepend=0)
            weights = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                names=["id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-_GAIN_UNIT * F.log(-F.log(uniform)))
    scored = runs.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long").select(
        "*", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("eligible"))
    drawn = runs.where(F.col("n_words") >= least_words).count() * percent // 100
    ranked = number_rows(scored, [F.desc("eligible"), F.desc("score"), F.asc("id")], "rank")
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
