"""Repeated passages go from later documents and nothing else does."""

import random
import re

from textlattice.llm.line_duplicates import GUARANTEED_WORDS, NOISE_WORDS, drop_repeated_lines


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n)).capitalize() + "."


def passage(rng, words):
    out = []
    while sum(len(s.split()) for s in out) < words:
        out.append(sentence(rng, rng.randint(1, 12)))
    return " ".join(out)


def lines(text):
    return [s for s in re.split(r"\n|(?<=[.!?]) ", text or "") if s.split()]


def cleaned(df):
    return {r.doc_id: (r.text, r.removed_words) for r in drop_repeated_lines(df).collect()}


def test_planted_passages(spark):
    rng = random.Random(8)
    shared = [passage(rng, n) for n in (GUARANTEED_WORDS, 55, 90)]
    short = sentence(rng, NOISE_WORDS - 1)
    docs, own = {}, {}
    for i in range(60):
        parts = [passage(rng, 20) for _ in range(3)]
        own[i] = lines(" ".join(parts))
        docs[i] = f"{parts[0]} {shared[i % 3]}\n{parts[1]}\n{short}\n{parts[2]}"
    got = cleaned(spark.createDataFrame([(i, t, 0, i) for i, t in docs.items()],
                                        "doc_id long, text string, removed_words int, pos int"))
    for i, text in docs.items():
        if i < 3:
            assert got[i] == (text, 0)
        else:
            assert lines(got[i][0]) == own[i][:-len(lines(text.split("\n")[3]))] + [short] + lines(text.split("\n")[3])
            assert got[i][1] == len(shared[i % 3].split())


def test_no_guaranteed_run_occurs_twice_in_a_table(spark, data_dir):
    """After cleaning, every long run of lines has one place at most."""
    for name in ("sf0.01", "odd"):
        df = spark.read.parquet(f"{data_dir}/{name}/documents.parquet")
        seen, left, before = set(), 0, {r.doc_id: r.text for r in df.collect()}
        got = cleaned(df)
        for i in sorted(before):
            parts = lines(before[i])
            sizes = [len(s.split()) for s in parts]
            runs = set()
            for a in range(len(parts)):
                n, b = 0, a
                while b < len(parts) and n < GUARANTEED_WORDS:
                    n, b = n + sizes[b], b + 1
                if n >= GUARANTEED_WORDS:
                    runs.add(tuple(parts[a:b]))
            now = lines(got[i][0])
            if not got[i][1]:
                assert got[i][0] == before[i] and not runs & seen
            kept = {tuple(now[a:b]) for a in range(len(now)) for b in range(a + 1, min(a + 40, len(now)) + 1)}
            left += len(kept & runs & seen)
            seen |= runs
        assert left == 0


def longest_common_run(a, b):
    """Words of the longest run that two texts share."""
    a, b, best, row = a.split(), b.split(), 0, {}
    places = {}
    for j, word in enumerate(b):
        places.setdefault(word, []).append(j)
    for word in a:
        row = {j: row.get(j - 1, 0) + 1 for j in places.get(word, [])}
        best = max([best, *row.values()])
    return best


def test_passages_are_found_wherever_they_begin(spark):
    """Made-up passages of over 50 words that start and end inside sentences, some around a common sentence."""
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n))
    docs, pairs = [], []
    for i in range(80):
        common = sentence(rng, 20)
        shared = f"{words(20)}. {common} {words(20)}" if i % 2 else words(rng.randint(51, 80))
        docs.append(f"{passage(rng, 20)} {common} {passage(rng, 20)}")
        for _ in range(2):
            docs.append(f"{passage(rng, 60)} {words(3)} {shared} {words(4)}. {passage(rng, 60)}")
        pairs.append((len(docs) - 2, len(docs) - 1))
    got = cleaned(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    assert max(longest_common_run(got[a][0], got[b][0]) for a, b in pairs) < NOISE_WORDS + 5
    for a, b in pairs:  # nothing but the passage goes
        assert got[b][1] <= longest_common_run(docs[a], docs[b])


def test_odd_rows(spark):
    text = "One two three four five six seven eight. " * 6
    df = spark.createDataFrame([(None, text), (5, text), (5, text), (9, None), (8, ""), (7, " \n ")],
                               "doc_id long, text string")
    got = sorted(((r.doc_id, r.text, r.removed_words) for r in drop_repeated_lines(df).collect()), key=str)
    once = "One two three four five six seven eight. "
    assert got == sorted([(None, "", 48), (5, once, 40), (5, once, 40), (9, None, 0), (8, "", 0), (7, " \n ", 0)], key=str)
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_columns_with_the_names_of_helpers(spark):
    from textlattice.llm.decontamination import drop_contaminated
    from textlattice.llm.near_duplicates import drop_near_duplicates
    from textlattice.llm.quality import drop_low_quality
    text = " ".join(f"Invented sentence number {i} is about the weather and the sea." for i in range(9))
    df = spark.createDataFrame([(1, text, "en", 5, 6, 7), (2, text, "en", 5, 6, 7)],
                               "doc_id long, text string, lang string, __id long, __text long, __runs long")
    assert cleaned(df)[2] == ("", len(text.split()))
    assert drop_near_duplicates(df).columns == drop_low_quality(df).columns == df.columns
    assert [r.doc_id for r in drop_near_duplicates(df).collect()] == [1]
    assert drop_low_quality(df).count() in (0, 2)
    assert drop_contaminated(df, spark.createDataFrame([(1, text)], "item_id long, text string")).count() == 0
