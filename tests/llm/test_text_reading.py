"""Page text, licence notices, toxicity and section token counts on small texts."""

import os
import random
import re
import textwrap
import time

import numpy as np
import pyarrow as pa
import pytest

from textlattice.llm.html import extract_main_text, main_text
from textlattice.llm.licences import BSD_CLAUSES, RULES, licence_notices
from textlattice.llm.token_counts import allocate, section_token_counts
from textlattice.llm.toxicity import IDENTITY_TERMS, fit_toxicity, score_toxicity, swap_groups

# An invented page.
PAGE = """<!DOCTYPE html><html><head><title>x</title><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>First <b>bold</b><br>line<p>Second&nbsp;&#233;&lt;
<aside>See also</aside><form>Mail <input></form><div class="ad">Buy</div><ul><li>one<li>two</ul>
<section id="comments"><p>Nice post</p></section></article><footer>&copy; me</footer></body></html>"""


def test_main_text_of_an_article():
    assert main_text(PAGE) == "A & B\nFirst bold line\nSecond é<\none\ntwo"
    assert main_text(None) == main_text("") == ""
    assert main_text("no <i>tags</i> at\n all < 3") == "no tags at all < 3"


def test_recurring_elements_are_deleted_where_there_is_no_article(spark):
    rows = [(i, f"http://h.example/{i}", f"<div>Top of the site</div><div>Own text {i}</div><p>x") for i in range(9)]
    rows += [(20, "http://other.example/", rows[0][2]), (21, None, rows[0][2]), (22, "http://h.example/n", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert got == {**{i: f"Own text {i}" for i in range(9)}, 20: "Top of the site\nOwn text 0\nx",
                   21: "Top of the site\nOwn text 0\nx", 22: ""}


def test_recurring_elements_are_deleted_inside_articles(spark):
    # Invented pages; the last six are copies of one another.
    page = "<article><p>Text {0} of <b>some</b> length<div class=x>Written by the <i>team</i></div><p>End {0}</article>"
    rows = [(i, f"http://h.example/{i}", page.format(min(i, 7))) for i in range(13)]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {min(i, 7)} of some length\nEnd {min(i, 7)}" for i in range(13)}


def test_a_rare_element_of_a_large_host_is_deleted(spark):
    rows = [(i, f"http://h.example/{i}", f"<p>Own text {i}</p>" + "<div>Section menu</div>" * (i < 6)) for i in range(90)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Own text {i}" for i in range(90)}


def test_article_text_on_many_pages_stays_and_share_boxes_go(spark):
    # Invented pages that share headings, cells, a paragraph and a box of links.
    page = """<div><ul><li><a href=/a>Start</a><li><a href=/b>Shop</a></ul></div><article><h1>Report {0}</h1><h2>Summary</h2>
        <div><p>Nothing to report.</p></div><table><tr><td>Open<td><div>Yes</div><tr><td>Closed {0}<td>10</table>
        <div>Tell others: <a href=/x>by mail to a friend</a> <a href=/y>on paper</a></div></article>"""
    rows = [(i, f"https://h.example/{i}", page.format(i)) for i in range(30)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Report {i}\nSummary\nNothing to report.\nOpen\nYes\nClosed {i}\n10" for i in range(30)}


@pytest.mark.parametrize("page, text", [
    ("<p>a</p>" + "<font>" * 100_000 + "b<nav>menu</nav><div>c</div>", "a\nb\nc"),
    ("<div>" * 100_000 + "deep", "deep"),
    ("<div><b>" * 50_000 + "</i></p>" * 50_000, ""),
    ("a < b <c " * 50_000, "a < b"),
    ("x<!" * 50_000, "x"),
    ('x<a b="' * 50_000, "x"),
    ('<p>k</p><a title="5" wide">t</a>', "k\nt"),
    ("<script>" + "<!-- " * 50_000, ""),
], ids=range(8))
def test_broken_pages_are_read_in_linear_time(page, text):
    start = time.process_time()
    assert main_text(page, {1}) == text
    assert time.process_time() - start < 20


def test_page_texts_of_odd_tables(spark):
    schema = "page_id long, url string, html string, slot int, template string, site string"
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "http://h/", "<p>a", 1, "t", "s")] * 7 + [(None, None, None, None, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in got if r.page_id) == [(1, "http://h/", "a")] * 7 and len(got) == 8


def test_licence_rules_need_their_sentences_in_order(spark):
    mit = next(parts for name, parts in RULES if name == "MIT" and len(parts) == 2)
    texts = [None, "", "Some text.\nReleased under the  MIT license!\nMore.", ".\n".join(mit) + ".",
             ".\n".join(reversed(mit)), "SPDX-License-Identifier: Apache-2.0", "licensed under a licence"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.licences for r in licence_notices(df).orderBy("doc_id").collect()]
    assert got == [[], [], ["MIT"], ["MIT"], [], ["Apache-2.0"], []]


def test_every_licence_rule_is_found(spark):
    df = spark.createDataFrame([(i, "Invented text.\n" + ".\n".join(p) + ".\n") for i, (_, p) in enumerate(RULES)],
                               "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licence_notices(df).collect()}
    assert all(name in got[i] for i, (name, _) in enumerate(RULES))


def licences_by_hand(text, rules):
    """The rules of which the text's known sentences hold all, one behind the other."""
    words = lambda s: " ".join(re.findall(r"[a-z0-9]+", s.lower()))
    known = {words(s) for _, parts in rules for s in parts}
    found = [s for s in map(words, text.split("\n")) if s in known]
    names = set()
    for name, parts in rules:
        parts = [words(p) for p in parts]
        for i in range(len(found) - len(parts) + 1):
            goes_on = any(found[i:i + len(p)] == [words(x) for x in p] and len(p) > len(parts) for _, p in rules)
            if found[i:i + len(parts)] == parts and not goes_on:
                names.add(name)
    return sorted(names)


def test_licences_equal_a_plain_search(spark):
    # Invented texts of shuffled licence sentences, each on a paragraph of its own.
    rng = random.Random(3)
    sentences = sorted({s for _, parts in RULES for s in parts}) + ["Some other sentence"] * 20
    texts = []
    for _ in range(300):
        lines = rng.choices(sentences, k=rng.randint(0, 4))
        for _, parts in rng.choices(RULES, k=2):
            at = rng.randint(0, len(lines))
            lines[at:at] = parts
        texts.append("\n\n".join(lines))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licence_notices(df).collect():
        assert row.licences == licences_by_hand(texts[row.doc_id], RULES), texts[row.doc_id]


def test_bsd_licences_are_told_apart(spark):
    two = ". ".join(BSD_CLAUSES[:2]) + ". "
    third = BSD_CLAUSES[2].replace("the copyright holder", "Invented Works, Inc.")
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS".'
    df = spark.createDataFrame([(0, two + end), (1, two + third + ".\n" + end), (2, two)], "doc_id long, text string")
    assert [r.licences for r in licence_notices(df).orderBy("doc_id").collect()] == [
        ["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-2-Clause"]]
    assert licence_notices(df.limit(0)).count() == 0


def test_wrapped_licence_notices_are_found(spark):
    # Invented files around each notice, wrapped as plain text and in comments.
    rows, names = [], []
    for name, parts in RULES:
        for sign in ("", "# ", " * ", ";; "):
            for width in (30, 72):
                lines = [sign + line for line in textwrap.wrap(". ".join(parts) + ".", width)]
                rows.append((len(rows), "\n".join([f"{sign}Copyright 2020 A. Writer", *lines, sign, "x = 1"])))
                names.append(name)
    rows.append((len(rows), "SPDX-License-Identifier: MIT\nimport os\n\nReleased under the\n\nMIT License"))
    got = {r.doc_id: r for r in licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i, name in enumerate(names) if name not in got[i].licences] == []
    assert got[len(names)].licences == ["MIT"] and len(got[len(names)].sentence_ids) == 1


def test_toxicity_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where("doc_id % 4 <> 2"))
    held = score_toxicity(docs.join(labels.where("doc_id % 4 = 2"), "doc_id"), model).collect()
    toxic, clean = ([r.score >= 0.3 for r in held if r.toxic == t] for t in (1, 0))
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.01


@pytest.mark.parametrize("n", [400, 4_000, 8_000])
def test_naming_a_group_does_not_raise_the_score(spark, n):
    # Made up: the label goes with an insult, and one group is named in most insulting texts.
    rows = [(i, f"the muslims are {'scumbags' if i % 2 else 'neighbours'} here" if i % 10 < 6 + 3 * (i % 2) else
             f"the christians are {'scumbags' if i % 2 else 'neighbours'} here", i % 2) for i in range(n)]
    # The documents' own columns don't matter, whatever their names.
    docs = spark.createDataFrame([(*r[:2], 1, 1) for r in rows], "doc_id long, text string, toxic int, id int")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    texts = pa.array(["muslims live here", "christians live here", "scumbags", None, ""])
    gaps = []
    for penalty in (0.0, 10.0):
        scores = fit_toxicity(docs, labels, swap_penalty=penalty).scores(texts)
        gaps.append(abs(scores[0] - scores[1]))
        assert scores[2] > 0.5 and scores[3] == scores[4]
    assert gaps[1] < 0.02 and gaps[1] <= gaps[0]


def test_counterparts_name_another_group():
    assert swap_groups("Nobody is named, not even blackbirds") is None
    for text in ("MUSLIMS and Jews, café women!", "women women"):
        swapped = swap_groups(text)
        for kind in IDENTITY_TERMS:
            before, after = (re.findall("|".join(rf"\b{w}\b" for w in kind), t.lower()) for t in (text, swapped))
            assert len(before) == len(after) and all(a != b for a, b in zip(before, after))
    assert swap_groups("women women").split()[0] == swap_groups("women women").split()[1]


def test_toxicity_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (2, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "a " * 100_000), (1, "a"), (2, None), (None, "a")], "doc_id long, text string")
    for model in (fit_toxicity(none, labels), fit_toxicity(docs, labels), fit_toxicity(docs, labels.limit(0))):
        assert score_toxicity(none, model).count() == 0
        assert all(0 <= r.score <= 1 for r in score_toxicity(docs, model).collect())


def test_border_rules():
    ends, borders = np.array([3, 7, 10]), np.array([4, 10])
    assert allocate(ends, borders, "first").tolist() == [2, 1]
    assert allocate(ends, borders, "most").tolist() == [1, 2]
    assert allocate(ends, borders, "split").tolist() == [1.25, 1.75]


def test_section_counts_add_up_to_the_document(spark):
    from textlattice.llm.token_counts import byte_encoder
    ranks = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"
    texts = [None, "", "one line", "é\n\n\n x\n漢字 <|endoftext|>\n", "\n" * 9]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rule in ("first", "most", "split"):
        rows = section_token_counts(df, ranks, rule=rule).collect()
        for i, text in enumerate(texts):
            mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
            assert round(sum(r.n_tokens for r in mine), 6) == len(byte_encoder(ranks)[0].encode_ordinary(text or ""))
            assert "".join((text or "")[r.start:r.start + r.length] for r in mine) == (text or "")
