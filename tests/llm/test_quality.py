"""Quality counts against a plain reading of each rule; verdicts on made-up junk."""

import random
import re
from collections import Counter

from textlattice.llm.quality import COMMON_WORDS, drop_low_quality, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts_of_odd_texts_and_whole_tables(spark, data_dir):
    odd = [None, "", " \n\t", "a\x00b c\x85d", "x\n\nx\n x\nx\r\n", "é ü <b> | 漢字 😀 z", "one two " * 40,
           "a b c d e f g h " * 2 + "tail", "#" * 30, "a\n" * 3000]
    rows = [(i, t, None, 1) for i, t in enumerate(odd)] + [(1, "", None, 1), (None, "q " * 25, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    for table in (df, *(spark.read.parquet(f"{data_dir}/{n}/documents.parquet") for n in ("sf0.01", "odd"))):
        want = sorted(((r.doc_id, *expected(r.text)) for r in table.select("doc_id", "text").collect()), key=str)
        got = sorted(((r.doc_id, *(r[c] for c in COUNTS)) for r in quality_verdicts(table).collect()), key=str)
        assert got == want
    assert quality_verdicts(df.limit(0)).count() == 0


def test_verdicts_follow_the_quality_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_verdicts(docs).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.999 * len(good)
    assert sum(bad) <= 0.06 * len(bad)


def test_junk_is_dropped_and_prose_stays(spark):
    # Invented sentences; the junk ones shout, or put a sign behind every word.
    prose = [f"The {a} of the {b} was in the {c}, and it is {a} that {b} for {c} on the way to a {a} {b} by {c}."
             for a in ("river", "garden", "market") for b in ("stone", "letter") for c in ("morning", "valley", "harbour")]
    junk = [prose[0].upper().replace(" ", "!! "), prose[1].replace(" ", " | "), prose[2].replace(" ", "### ")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + junk)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in drop_low_quality(docs).collect()) == list(range(len(prose)))


def test_texts_without_common_words_or_in_another_language_are_dropped(spark):
    # Invented texts of 200 words, a third of them common; the last two are labelled English.
    common = {"en": COMMON_WORDS[:20], "de": COMMON_WORDS[25:45]}

    def text(words, seed, share):
        pick = random.Random(seed)
        return " ".join(pick.choice(words) if pick.randrange(3) < share else f"word{pick.randrange(9999)}"
                        for _ in range(200))

    rows = [(i, text(common[lang], i, 1), lang) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(200, text([], 200, 0), "en"), (201, text(common["de"], 201, 1), "en")]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in got)
    assert sorted(r.doc_id for r in got if not r.kept) == [200, 201]
