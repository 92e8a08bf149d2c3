"""Tokenizers, line splitting and literal matching."""

import re

import pytest
from pyspark.sql import functions as F

from textlattice.functions import text as T
from textlattice.operators import tokens


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


WORD = re.compile(r"""[^\r\n\t,./|()<>{} '"]+""")
TERM = re.compile(r"""[^\r\n\t,/|()<>{} '"]+""")


@pytest.mark.parametrize("text, expected", [
    ("It's a (U.S.) e-mail; ok?", ["It", "s", "a", "U", "S", "e-mail;", "ok?"]),
    ("", []),
    ("...", []),
    ("a\xa0b\x0cc\x0bd", ["a\xa0b\x0cc\x0bd"]),
    ("x\ty\r\nz|{w}<v>/u", ["x", "y", "z", "w", "v", "u"]),
    ('say "hi" [now]!', ["say", "hi", "[now]!"]),
])
def test_words_split_only_on_listed_delimiters(spark, text, expected):
    assert one(spark, T.words("t"), text) == expected
    assert WORD.findall(text) == expected


def test_null_text_gives_no_words_and_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, contents string")
    assert tokens.tokenize(df).count() == 0
    assert tokens.trigrams(df).count() == 0
    assert tokens.document_terms(df).count() == 0


def test_terms_keep_periods_and_lower_case_each_term(spark):
    got = one(spark, T.terms("t"), "The cat sat. The CAT sat")
    assert sorted(got) == sorted({"the", "cat", "sat.", "sat"})


@pytest.mark.parametrize("word", ["ΟΔΟΣ", "İSTANBUL", "ΣΑΣ", "Straße", "ǅemal", "ＡＢＣ"])
def test_terms_use_full_unicode_lower_casing(spark, word):
    # Final sigma, dotted capital I and title-case letters follow the
    # locale-free Unicode mapping, as Python's str.lower does.
    assert one(spark, T.terms("t"), word) == [word.lower()]


def test_final_sigma_is_decided_within_the_term(spark):
    # The apostrophe splits terms, so each term is lower-cased on its own.
    assert one(spark, T.terms("t"), "ΟΔΟΣ'ΑΒ") == ["οδος", "αβ"]


def test_trigrams_are_consecutive_words_with_positions(spark):
    df = spark.createDataFrame([(7, "a b. c,d"), (8, "x y"), (9, None)],
                               "doc_id bigint, contents string")
    got = [tuple(r) for r in tokens.trigrams(df).orderBy("doc_id", "pos").collect()]
    assert got == [(7, 0, "a b c"), (7, 1, "b c d")]


def test_trigrams_match_brute_force_on_odd_articles(spark, data_dir):
    from textlattice.sources.tables import read_table
    arts = read_table(spark, f"{data_dir}/odd", "articles")
    got = sorted((r.doc_id, r.pos, r.trigram) for r in tokens.trigrams(arts).collect())
    want = []
    for r in arts.collect():
        w = WORD.findall(r.contents or "")
        want += [(r.doc_id, i, " ".join(w[i:i + 3])) for i in range(max(len(w) - 2, 0))]
    assert got == sorted(want)


def test_lines_split_at_crlf_cr_and_lf(spark):
    assert one(spark, T.lines("t"), "a\r\nb\rc\n\nd\n") == ["a", "b", "c", "", "d", ""]
    assert one(spark, T.lines("t"), "") == [""]
    assert one(spark, T.lines("t"), None) is None


@pytest.mark.parametrize("text, needle, hits", [
    ("aaaaa", "aa", 2), ("a.b axb", "a.b", 1), ("the other", "the", 2),
    ("", "x", 0), (None, "x", 0), ("é🙂é🙂", "🙂", 2), ("The", "the", 0),
])
def test_occurrences_are_literal_and_non_overlapping(spark, text, needle, hits):
    assert one(spark, T.occurrences("t", needle), text) == hits


def test_empty_needle_is_rejected():
    with pytest.raises(ValueError):
        T.occurrences("t", "")


def test_token_stats_count_code_points(spark):
    df = spark.createDataFrame([(1, "é🙂 a b c"), (2, None)], "doc_id bigint, contents string")
    got = {r.doc_id: (r.words, r.trigrams, r.chars) for r in tokens.token_stats(df).collect()}
    assert got == {1: (4, 2, 8), 2: (0, 0, 0)}


def test_tokenizer_runs_in_the_jvm(spark):
    df = spark.createDataFrame([(1, "a b c d")], "doc_id bigint, contents string")
    plan = tokens.trigrams(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
