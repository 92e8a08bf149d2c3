"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from textlattice.llm.components import component_roots
from textlattice.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, k):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(docs, k):
    sets = {i: shingles(t, k) for i, t in docs}
    by_shingle, pairs = {}, set()
    for i, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    ids = sorted(sets)
    for p, a in enumerate(ids):
        for b in ids[p + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 10 * min(len(x), len(y)) >= 8 * max(len(x), len(y)) \
                    and 100 * len(x & y) >= 80 * len(x | y):
                pairs.add((a, b))
    groups = smallest_reachable(ids, pairs)
    return {i: (len(sets[i]), groups[i], groups[i] == i) for i in ids}


def measured(df, k):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(df, k=k).collect()}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice("abcdefgh") * 3
    return words


def test_groups_of_edited_copies(spark):
    """Chains of edits: copies linked only through other copies, and strays."""
    rng = random.Random(3)
    docs = [(0, None), (1, ""), (2, "one"), (3, "ONE "), (4, "one two"), (5, " \t\n")]
    for family in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(120)]
        for _ in range(40):
            docs.append((len(docs), " ".join(edited(rng, base, rng.randint(0, 12)))))
            if rng.random() < 0.2:
                base = edited(rng, base, 4)
    df = spark.createDataFrame([(i, t, "x", 5) for i, t in docs], "doc_id long, text string, node string, id int")
    for k in (2, 5):
        assert measured(df, k) == expected(docs, k)


def test_documents_table(spark, data_dir):
    for name in ("sf0.01", "odd"):
        df = spark.read.parquet(f"{data_dir}/{name}/documents.parquet")
        assert measured(df, 2) == expected(df.select("doc_id", "text").collect(), 2)


def test_repeated_rows_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (4, "x y z"), (None, None)],
                               "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(df, k=2).collect()), key=str)
    assert got == [(3, 3, True), (3, 3, True), (4, 4, True), (None, 3, False), (None, None, True)]
    assert near_duplicate_groups(df.limit(0)).count() == 0
    assert drop_near_duplicates(df).count() == 4


def test_component_roots_of_chains_and_stars(spark):
    rng = random.Random(1)
    nodes = list(range(300))
    rng.shuffle(nodes)
    links = list(zip(nodes[:99], nodes[1:100])) + [(nodes[150], n) for n in nodes[151:250]] + [(nodes[299], nodes[299])]
    df = spark.createDataFrame(links, "a long, b long")
    want = smallest_reachable({n for pair in links[:-1] for n in pair}, links[:-1])
    assert {r.node: r.root for r in component_roots(df).collect()} == want
