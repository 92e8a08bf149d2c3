"""Relevance search, keywords and unlinked mentions against plain Python versions."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from frames import rows
from textlattice.operators import mentions
from textlattice.operators.keywords import article_keywords
from textlattice.operators.search import ranked_search
from textlattice.plans import jobs
from textlattice.sources.tables import read_table

TERM = re.compile(r"""[^\r\n\t,/|()<>{} '"]+""")
WORD = re.compile(r"""[^\r\n\t,./|()<>{} '"]+""")


def terms(text):
    return [t.lower() for t in TERM.findall(text or "")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_dir, request):
    """The folder of the tables, and their rows."""
    folder = f"{data_dir}/{request.param}"
    return folder, {t: [tuple(r) for r in read_table(spark, folder, t).collect()]
                    for t in ["articles", "page_titles", "cite_links"]}


def scores_by_hand(articles, titles, query, n):
    texts = [(i, Counter(terms(text))) for i, text in articles]
    average = sum(c.total() for _, c in texts) / len(texts)
    ids, titled = Counter(i for i, _ in articles), Counter(i for _, i in titles)
    title = {i: t for t, i in titles}
    found = []
    for doc_id, counts in texts:
        score = 0
        for term in set(terms(query)) & set(counts):
            df, tf = sum(term in c for _, c in texts), counts[term]
            score += math.log(1 + (len(texts) - df + 0.5) / (df + 0.5)) * tf * 2.2 / (
                tf + 1.2 * (0.25 + 0.75 * counts.total() / average))
        if score and ids[doc_id] == titled[doc_id] == 1:
            found.append((-round(score, 6), doc_id))
    return [(rank, i, f"{title[i]}[{i}]", -s) for rank, (s, i) in enumerate(sorted(found)[:n], 1)]


@pytest.mark.parametrize("query", ["The 1987 STRASSE", "of, of (the)", "ΣΟΦΟΣ", "absentword"])
def test_ranked_search(spark, tables, query):
    folder, data = tables
    got = [tuple(r) for r in jobs.ranked_search(spark, folder, query, 20).collect()]
    expected = scores_by_hand(data["articles"], data["page_titles"], query, 20)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected], abs=1.5e-6)


def test_ranked_search_ignores_order_case_and_repeats(spark, tables):
    assert rows(jobs.ranked_search(spark, tables[0], "the 1987")) == rows(jobs.ranked_search(spark, tables[0], "1987 THE the"))


@pytest.mark.parametrize("query, n", [("", 10), (" ,/", 10), (None, 10), ("word", 0)])
def test_ranked_search_rejects(spark, query, n):
    docs = spark.createDataFrame([(1, "word")], "doc_id long, contents string")
    titles = spark.createDataFrame([("t", 1)], "title string, doc_id long")
    with pytest.raises(ValueError):
        ranked_search(titles, docs, query, n)


def test_article_keywords(spark, tables):
    folder, data = tables
    counts = defaultdict(Counter)
    for doc_id, text in set(data["articles"]):
        counts[doc_id].update(terms(text))
    df = Counter(t for c in counts.values() for t in c)
    expected = []
    for doc_id, c in counts.items():
        weights = sorted((-round(tf * math.log(len(counts) / df[t]), 6), t.encode()) for t, tf in c.items())
        expected += [(doc_id, rank, t.decode(), -w) for rank, (w, t) in enumerate(weights[:10], 1)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.article_keywords(spark, folder).collect()}
    assert len(got) == len(expected)
    for doc_id, rank, term, weight in expected:
        assert got[doc_id, rank][0] == term and got[doc_id, rank][1] == pytest.approx(weight, abs=1.5e-6)


def test_keywords_of_articles_without_terms(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " ,"), (4, "a b a")], "doc_id long, contents string")
    assert [(r.doc_id, r.rank, r.term) for r in article_keywords(docs).collect()] == [(4, 1, "a"), (4, 2, "b")]


def mentions_by_hand(articles, titles, links):
    owners = defaultdict(set)
    for title, page in titles:
        phrase = " ".join(WORD.findall(title))
        if phrase and page is not None:
            owners[phrase].add(page)
    lengths = {len(p.split(" ")) for p in owners}
    linked, found = defaultdict(set), Counter()
    for citing, cited in links:
        linked[citing].add(cited)
    for doc_id, text in set(articles):
        w = WORD.findall(text or "")
        for k in lengths:
            for i in range(len(w) - k + 1):
                phrase = " ".join(w[i:i + k])
                if phrase in owners and not owners[phrase] & (linked[doc_id] | {doc_id}):
                    found[doc_id, phrase] += 1
    return sorted(((i, p, n) for (i, p), n in found.items()), key=repr)


def test_unlinked_mentions(spark, tables):
    folder, data = tables
    assert rows(jobs.unlinked_mentions(spark, folder)) == mentions_by_hand(*data.values())


def test_unlinked_mentions_of_phrases_of_any_length(spark):
    rng = random.Random(4)
    text = lambda most: " ".join(rng.choice("abcd") for _ in range(rng.randint(0, most)))
    articles = [(i % 25, text(60)) for i in range(40)] + [(3, None), (90, "a, (b) 'c' d a. a a a"), (91, "x" * 50_000)]
    titles = [(text(7), rng.randint(0, 30)) for _ in range(60)] + [("a a", 50), ("d  a.a", 51), ("x" * 50_000, 52),
                                                                  ("b", None), (",", 3), (" ".join("ab" * 20), 4)]
    articles.append((92, "c " + " ".join("ab" * 25)))
    links = [(i % 25, rng.randint(0, 60)) for i in range(50)] + [(3, None)]
    got = mentions.unlinked_mentions(spark.createDataFrame(articles + articles[:9], "doc_id long, contents string"),
                                     spark.createDataFrame(titles + titles[:9], "title string, doc_id long"),
                                     spark.createDataFrame(links, "citing long, cited long"))
    assert rows(got) == mentions_by_hand(articles, titles, links)


def test_a_long_phrase_is_looked_up_by_a_pair_that_few_titles_have(spark):
    titles = [(f"History of the town {i}",) for i in range(20)] + [("of the",), ("lone",)]
    keys = {r.phrase: r for r in mentions.phrase_keys(spark.createDataFrame(titles, "phrase string")).collect()}
    assert {k.key for k in keys.values()} == {f"town {i}" for i in range(20)} | {"of the", "lone"}
    assert keys["History of the town 7"].offset == 3


def test_texts_are_reduced_to_parts_that_titles_may_have(spark):
    phrases = spark.createDataFrame([("lone",), ("a b c",), ("c d",)], "phrase string")
    shared = spark.sparkContext.broadcast(mentions.title_filter(phrases))
    records = [(1, "x a b c d lone b"), (2, "a c lone lone"), (3, "x y"), (4, "d"), (5, "a b"), (6, "c d")]
    parts = mentions.title_parts(spark.createDataFrame(records, "doc_id long, contents string"), shared)
    assert {r.doc_id: [" ".join(p) for p in r.parts] for r in parts.collect()} == {
        1: ["a b c d", "lone"], 2: ["lone", "lone"], 5: ["a b"], 6: ["c d"]}


def test_a_title_shared_by_many_pages_is_not_multiplied_by_them(spark):
    titles = [("Main page", i) for i in range(3000)] + [("other", 5000)]
    docs = spark.createDataFrame([(i, "the Main page, other") for i in range(9000, 12000)], "doc_id long, contents string")
    links = spark.createDataFrame([(i, i - 9000) for i in range(9000, 10000)] + [(11999, 5000)], "citing long, cited long")
    got = mentions.unlinked_mentions(docs, spark.createDataFrame(titles, "title string, doc_id long"), links)
    assert rows(got) == sorted([(i, "Main page", 1) for i in range(10000, 12000)] + [(i, "other", 1) for i in range(9000, 11999)], key=repr)
    joined = got._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in joined and "Join Inner, (phrase" not in joined
