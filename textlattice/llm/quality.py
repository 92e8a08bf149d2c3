"""Quality rules for documents: repetition counts and distribution divergence.

A document's histogram of character classes and its histogram of common words
are compared with those of its language.  The language references are the mean
histograms over the whole corpus, so no external model is needed.  Texts too
short for a histogram to mean anything are not judged by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ..session import checkpoint_dir
from .words import WHITESPACE_WORDS, byte_table, gram_hashes, split_words, text_slices

# The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to in is that for on was with as by this are be it from at or an
der die und das den dem von zu mit sich des auf für ist im nicht ein eine als auch
le la les de des et un une du en est que qui dans pour sur pas au par avec
el los las del y se por con para una no su al lo como más
""".split()

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Histograms are compared from these lengths on.
MIN_CHARACTERS = 80
MIN_COMMON_WORDS_TEXT = 60
# Jensen-Shannon distance (0: equal, 1: nothing in common) that is too far.
MOST_CLASS_DISTANCE = 0.155
# Distances of common words fall with the length of a text, so they are compared
# with those of texts of the same language and about the same length: so many
# ranges of length for each doubling.  Too far is this many standard deviations
# above the median, estimated by the median deviation, which junk doesn't move.
LENGTHS_PER_DOUBLING = 4
MOST_WORD_DEVIATIONS = 4.5
# The deviation is a tenth of the median at least: few texts can lie close together.
LEAST_DEVIATION = 0.1
# With fewer texts, the limit of the next shorter range that has them is used.
LENGTH_TEXTS = 30

# Digits and non-ASCII characters count with small letters: how many there are
# says little about quality.
_CLASSES = ("small letter or digit", "capital", "white space", "sentence mark", "other sign")
_INSIDE = len(_CLASSES)


def _class_table() -> np.ndarray:
    """The character class of each byte; _INSIDE for bytes within a character."""
    table = np.full(256, 4, dtype=np.uint8)
    table[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(0xC0, 0x100)]] = 0
    table[ord("A"):ord("Z") + 1] = 1
    table[list(b" \t\n\r\f\v")] = 2
    table[list(b".,;:?'\"()-")] = 3
    table[0x80:0xC0] = _INSIDE
    return table


_CLASS_OF = _class_table()
_LINES = byte_table(b"\n", lower=False)


def _word_hashes(words: list[str]) -> np.ndarray:
    _, data, offsets = next(text_slices(pa.array([" ".join(words)])))
    return split_words(data, offsets, WHITESPACE_WORDS).hashes


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Marks the hashes that occur more than once."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(hashes, twice) if len(twice) else np.zeros(len(hashes), dtype=bool)


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words inside sequences of REPEAT_WINDOW words that a text has twice."""
    grams, out = gram_hashes(hashes, REPEAT_WINDOW), np.zeros(len(first) - 1, dtype=np.int64)
    for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a > REPEAT_WINDOW:
            at = np.flatnonzero(_repeats(grams[a:b - REPEAT_WINDOW + 1]))
            if len(at):
                change = np.zeros(b - a + 1, dtype=np.int64)
                change[at] += 1
                change[at + REPEAT_WINDOW] -= 1
                out[row] = np.count_nonzero(np.cumsum(change))
    return out


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = split_words(data, offsets, _LINES)
    filled = np.concatenate([[0], np.cumsum(WHITESPACE_WORDS[data] != 0)])
    real = filled[lines.ends] > filled[lines.starts]
    rows, hashes = lines.rows()[real], lines.hashes[real]
    order = np.lexsort((hashes, rows))
    again = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    return np.bincount(rows[order][1:][again], minlength=len(offsets) - 1)


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Counts and histograms of every row.

    ``word_chars`` are code points in words, ``n_symbols`` characters of
    ``#*$%&|<>``, ``n_dup_lines`` lines equal to an earlier one, and
    ``n_repeat_words`` words in 8-word sequences found twice or more.
    ``classes`` and ``common`` are the histograms; the last entry of
    ``common`` counts all other words.  A NULL text has no words.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # Words are looked up without their sentence marks.
    separators = byte_table(b" \t\n\r\f\v.,;:!?\"()", lower=True)
    known = np.sort(np.unique(_word_hashes(COMMON_WORDS)))

    def lists(values: np.ndarray) -> pa.Array:
        ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(ends, pa.array(values.ravel()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                n = len(offsets) - 1
                words = split_words(data, offsets, WHITESPACE_WORDS)
                classes = _CLASS_OF[data]
                character = classes != _INSIDE
                kinds = _INSIDE + 1
                of_row = np.repeat(np.arange(n) * kinds, np.diff(offsets))
                by_class = np.bincount(of_row + classes, minlength=n * kinds).reshape(n, kinds)[:, :_INSIDE]
                plain = split_words(data, offsets, separators)
                slot = np.minimum(np.searchsorted(known, plain.hashes), len(known) - 1)
                slot = np.where(known[slot] == plain.hashes, slot, len(known))
                width = len(known) + 1
                common = np.bincount(plain.rows() * width + slot, minlength=n * width).reshape(n, width)
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(row, n), batch.column(2).slice(row, n), batch.column(3).slice(row, n),
                    pa.array(words.counts), pa.array(_per_row(character & (WHITESPACE_WORDS[data] != 0), offsets)),
                    pa.array(_per_row(np.isin(data, list(SYMBOLS)), offsets)),
                    pa.array(_repeated_lines(data, offsets)), pa.array(_repeated_words(words.hashes, words.first)),
                    lists(by_class), lists(common)],
                    names=["id", "lang", "text_hash", *counts, "classes", "common"])

    picked = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"),
                         F.col(lang_col).cast("string").alias("lang")).withColumn("text_hash", F.xxhash64("text"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, lang string, text_hash long, " + ", ".join(
        f"{c} long" for c in counts) + ", classes array<long>, common array<long>")


def _shares(counts: str) -> F.Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))


def _usual(shares: str, size: int) -> F.Column:
    """Median share of each class: odd documents don't move it."""
    return F.array(*[F.percentile_approx(F.col(shares)[i], 0.5, 1000) for i in range(size)])


def _mean(shares: str, size: int) -> F.Column:
    return F.array(*[F.avg(F.col(shares)[i]) for i in range(size)])


def _distance(p: str, q: str) -> F.Column:
    """Jensen-Shannon distance of two distributions, in bits."""
    half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b)) / 2).otherwise(0.0)
    parts = F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda s, x: s + x)))


def _word_limits(judged: DataFrame) -> DataFrame:
    """``lang_of, length_of, word_limit``: how far common words may be from the language's."""
    texts = judged.where("word_distance is not null and not base_failed")
    middle = lambda c: F.percentile_approx(c, 0.5, 1000)
    medians = texts.groupBy(F.col("lang").alias("m_lang"), F.col("length").alias("m_length")).agg(
        middle("word_distance").alias("median"))
    spread = texts.join(F.broadcast(medians), F.expr("lang <=> m_lang and length = m_length")).groupBy(
        F.col("lang").alias("lang_of"), F.col("length").alias("length_of")).agg(
        F.count("*").alias("texts"), F.first("median").alias("median"),
        middle(F.abs(F.col("word_distance") - F.col("median"))).alias("deviation"))
    # 1.4826 median deviations are a standard deviation if values are spread normally.
    own = F.col("median") + MOST_WORD_DEVIATIONS * F.greatest(
        1.4826 * F.col("deviation"), LEAST_DEVIATION * F.col("median"))
    shorter = Window.partitionBy("lang_of").orderBy("length_of")
    return spread.withColumn("own", own).select("lang_of", "length_of", F.coalesce(
        F.last(F.when(F.col("texts") >= LENGTH_TEXTS, F.col("own")), ignorenulls=True).over(shorter),
        "own").alias("word_limit"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """Measure every document and say whether to keep it.

    ``base_failed``: fewer than 20 words, or over 30 % of them repeated.
    ``kept``: not that, and both histograms near enough to the language's; for
    common words, how near is usual follows from all texts of the language.
    A language's references are mean histograms over all its documents that
    pass the base rules and are long enough; one without any is not judged by
    them.  A NULL language is a language of its own.  Repeated rows each get
    their result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = text_features(docs, id_col, text_col, lang_col).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        "judged_characters": F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x) >= MIN_CHARACTERS,
        "judged_words": F.col("n_words") >= MIN_COMMON_WORDS_TEXT,
        "classes": _shares("classes"), "common": _shares("common")}).checkpoint()
    n_common = len(set(COMMON_WORDS)) + 1
    usual = rows.where("judged_characters and not base_failed").groupBy(F.col("lang").alias("of")).agg(
        _usual("classes", len(_CLASSES)).alias("usual_classes"), _mean("common", n_common).alias("usual_common"))
    judged = rows.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left").withColumns({
        "class_distance": F.when(F.col("judged_characters"), _distance("classes", "usual_classes")),
        "word_distance": F.when(F.col("judged_words"), _distance("common", "usual_common")),
        "length": F.floor(LENGTHS_PER_DOUBLING * F.log2(F.col("n_words") / MIN_COMMON_WORDS_TEXT))})
    judged = judged.join(F.broadcast(_word_limits(judged)), F.expr("lang <=> lang_of and length = length_of"), "left")
    far = (F.coalesce(F.col("class_distance") > MOST_CLASS_DISTANCE, F.lit(False))
           | F.coalesce(F.col("word_distance") > F.col("word_limit"), F.lit(False)))
    return judged.select(
        F.col("id").alias(id_col), "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "class_distance", "word_distance", "base_failed", (~F.col("base_failed") & ~far).alias("kept"))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    bad = quality_verdicts(docs, id_col, text_col, **options).where("not kept").select(
        F.col(id_col).alias("__id"), F.col("text_hash").alias("__text")).distinct()
    return docs.join(bad, docs[id_col].eqNullSafe(bad["__id"])
                     & (F.xxhash64(docs[text_col]) == bad["__text"]), "left_anti")
