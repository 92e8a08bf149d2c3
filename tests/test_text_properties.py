"""Text expressions against brute-force Python on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textlattice.functions import text as T

WORD = re.compile(r"""[^\r\n\t,./|()<>{} '"]+""")
TERM = re.compile(r"""[^\r\n\t,/|()<>{} '"]+""")

# Delimiters, other whitespace and punctuation, cased and uncased letters,
# Greek capitals (final sigma), Turkish dotted I, combining marks and emoji.
ALPHABET = list("\r\n\t ,./|()<>{}'\";:!?-[]aAbBzZ0") + [
    "\xa0", "\x0c", "\x0b", "\u2028", "Σ", "Ο", "Δ", "ς", "İ", "ı", "ß", "ǅ", "é", "\u0301",
    "Ａ", "中", "\U0001F600", "\u200b"]

texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)
needles = st.text(alphabet=list("aAb. Σ\n"), min_size=1, max_size=3)


def _lines(text):
    return re.split(r"\r\n|\r|\n", text)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts, needle=needles)
def test_expressions_match_python(spark, batch, needle):
    rows = [(i, t) for i, t in enumerate(batch)] + [(len(batch), None)]
    df = spark.createDataFrame(rows, "id int, t string")
    got = {r.id: r for r in df.select(
        "id", T.words("t").alias("w"), T.terms("t").alias("terms"), T.lines("t").alias("lines"),
        T.occurrences("t", needle).alias("hits"), T.code_points("t").alias("chars")).collect()}
    for i, text in rows:
        r = got[i]
        if text is None:
            assert r.w is None and r.terms is None and r.lines is None
            assert r.hits == 0 and r.chars == 0
            continue
        assert r.w == WORD.findall(text)
        want_terms = list(dict.fromkeys(t.lower() for t in TERM.findall(text)))
        assert r.terms == want_terms
        assert r.lines == _lines(text)
        assert r.hits == text.count(needle)
        assert r.chars == len(text)


def _classify(line):
    if "\t" not in line:
        return line, None, "no_tab"
    item, text = line.split("\t", 1)
    if text == "":
        return item, None, "empty_count"
    if re.fullmatch(r"[+-]?[0-9]+", text):
        value = int(text)
        if -2 ** 63 <= value < 2 ** 63:
            return item, value, None
        return item, None, "overflow"
    return item, None, "not_integer"


count_lines = st.lists(
    st.one_of(
        st.text(alphabet=list("0123456789+-\t \r.x,\"٣"), max_size=25),
        st.builds(lambda item, sign, digits: f"{item}\t{sign}{digits}",
                  st.text(alphabet=list("ab \""), max_size=4), st.sampled_from(["", "+", "-"]),
                  st.integers(min_value=0, max_value=10 ** 21).map(str))),
    min_size=1, max_size=80)
