"""Winnowed benchmark matches against a search for every window."""

import random
import re

from textlattice.llm.decontamination import contaminated_passages, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    out = {}
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + window]), set()).add(item)
    sizes = {len(w) for w in windows}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (here := windows.get(tuple(w[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= here
        out[doc] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def measured(docs, items):
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contaminated_passages(docs, items).collect()}


def test_random_texts_match_a_full_search(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "é", "x1", "zeta", "omega"]
    draw = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, draw(rng.choice([0, 1, 3, 5, 9, 10, 11, 25]) if i else 12)) for i in range(25)]
    items += [(None, draw(14)), (3, items[3][1]), (90, None), (91, "... --")]
    docs = [(i, draw(rng.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, f"{draw(7)} {text}, {draw(20)}".upper()) for i, (_, text) in enumerate(items[:20])]
    docs += [(200, None), (201, ""), (202, "one, two; THREE"), (203, items[0][1] * 300)]
    d = spark.createDataFrame([(a, b, "s") for a, b in docs], "doc_id long, text string, item_id string")
    i = spark.createDataFrame(items, "item_id long, text string")
    assert measured(d, i) == expected(docs, items)


def test_whole_tables(spark, data_dir):
    for name in ("sf0.01", "odd"):
        d, i = (spark.read.parquet(f"{data_dir}/{name}/{t}.parquet") for t in ("documents", "benchmark"))
        got = measured(d, i)
        assert got == expected(d.select("doc_id", "text").collect(), i.select("item_id", "text").collect())
        assert any(n for _, n, _ in got.values())


def test_empty_tables_and_repeated_rows(spark):
    d = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "z")], "doc_id long, text string")
    i = spark.createDataFrame([(7, "A b")], "item_id long, text string")
    got = sorted(((r.doc_id, r.n_hit) for r in contaminated_passages(d, i).collect()), key=str)
    assert got == [(1, 2), (2, 0), (None, 2)]
    assert [r.doc_id for r in drop_contaminated(d, i).collect()] == [2]
    assert drop_contaminated(d, i.limit(0)).count() == 4
    assert contaminated_passages(d.limit(0), i).count() == 0
