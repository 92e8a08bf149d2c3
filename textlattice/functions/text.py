"""Column expressions for splitting article text.

Everything here builds a JVM-side Spark expression, so tokenizing stays
inside whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens: maximal runs of characters other than CR, LF, tab, space and
# the punctuation , . / | ( ) < > { } ' "  (Java regex syntax).  Other
# characters, such as ; : ! ? - [ ], no-break space and form feed, stay
# inside a word.
WORD_PATTERN = r"""[^\r\n\t,./|()<>{} '"]+"""

# Index terms: the same delimiters without the period, so "sat" and "sat."
# are different terms.
TERM_PATTERN = r"""[^\r\n\t,/|()<>{} '"]+"""

# A line ends at CRLF, CR or LF; CRLF counts as one break.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the word tokens of ``text``, case and repeats kept.

    NULL text gives NULL, which explodes to no rows.
    """
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def terms(text: Column | str) -> Column:
    """Array of the distinct lower-cased index terms of ``text``.

    Each term is lower-cased on its own (Unicode full case mapping with the
    final-sigma rule decided inside the term), then repeats are removed.
    """
    return F.array_distinct(all_terms(text))


def all_terms(text: Column | str) -> Column:
    """Array of the lower-cased index terms of ``text``, repeats kept."""
    raw = F.regexp_extract_all(_col(text), F.lit(TERM_PATTERN), 0)
    return F.transform(raw, lambda t: F.lower(t))


def trigram_parts(word_array: Column | str) -> Column:
    """Array of ``struct(w1, w2, w3)`` for every three consecutive words.

    Built from three shifted slices of one word array, so each word array is
    produced once per record and the work stays linear in its length.
    A record of k words gives max(k - 2, 0) structs.
    """
    w = _col(word_array)
    m = F.greatest(F.size(w) - 2, F.lit(0))
    return F.arrays_zip(
        F.slice(w, 1, m).alias("w1"),
        F.slice(w, 2, m).alias("w2"),
        F.slice(w, 3, m).alias("w3"),
    )


def join_trigram(part: Column | str) -> Column:
    """The space-joined text of one ``struct(w1, w2, w3)``."""
    p = _col(part)
    return F.concat_ws(" ", p["w1"], p["w2"], p["w3"])


def lines(text: Column | str) -> Column:
    """Array of the text lines of ``text`` without their breaks.

    A body with b breaks gives b + 1 lines (empty pieces kept); empty text
    gives one empty line; NULL gives NULL.
    """
    return F.split(_col(text), LINE_BREAK_PATTERN, -1)


def check_needle(needle: str) -> str:
    """Reject a needle that cannot be searched for."""
    if not isinstance(needle, str) or needle == "":
        raise ValueError("needle must be a non-empty string")
    return needle


def occurrences(text: Column | str, needle: str) -> Column:
    """Number of non-overlapping, left-to-right matches of ``needle``.

    Matches are literal and case-sensitive and may fall inside words;
    NULL text has 0.  Lengths count code points, as Python's ``len`` does.
    """
    check_needle(needle)
    t = F.coalesce(_col(text), F.lit(""))
    removed = F.length(t) - F.length(F.replace(t, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("bigint")


def code_points(text: Column | str) -> Column:
    """Number of Unicode code points, 0 for NULL."""
    return F.coalesce(F.char_length(_col(text)), F.lit(0)).cast("bigint")
