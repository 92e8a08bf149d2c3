"""Key/value text, shards and SequenceFiles, written and read back."""

import glob
import os
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from textlattice.sources import text as X
from textlattice.sources.sequence_file import read_sequence_file, write_sequence_file

from frames import rows


def test_read_key_value_splits_at_the_first_tab(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('c\td\te\nnotab\n\tv\nk\t\n\n"q\tr"\n')
    got = [tuple(r) for r in X.read_key_value(spark, path).collect()]
    assert got == [("c", "d\te"), ("notab", ""), ("", "v"), ("k", ""), ("", ""), ('"q', 'r"')]


def test_write_key_value_round_trip_and_null(spark, scratch):
    df = spark.createDataFrame([("k", None), ("a", "1")], "key string, value string")
    out = os.path.join(scratch, "kv")
    X.write_key_value(df, out, "key", "value")
    assert rows(X.read_key_value(spark, out)) == [("a", "1"), ("k", "")]
    with pytest.raises(Exception):
        X.write_key_value(df, out, "key", "value")


@pytest.mark.parametrize("key, value, allow", [("k", "a\nb", False), ("k\tx", "v", False),
                                               ("k\r", "v", True)])
def test_write_key_value_refuses_unreadable_lines(spark, scratch, key, value, allow):
    df = spark.createDataFrame([(key, value)], "key string, value string")
    with pytest.raises(PySparkException):
        X.write_key_value(df, os.path.join(scratch, "bad"), "key", "value", allow_tab_in_key=allow)


def test_sharded_files_hold_whole_keys_in_byte_order(spark, scratch):
    keys = ["b", "10", "B", "é", "2", "b", "\U0001F600", "Ａ"] * 3
    df = spark.createDataFrame([(k, str(i)) for i, k in enumerate(keys)], "key string, value string")
    out = os.path.join(scratch, "shards")
    X.write_sharded_key_value(df, out, "key", "value", 2)
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    assert 1 <= len(files) <= 2
    seen = {}
    for f in files:
        with open(f, encoding="utf-8") as fh:
            lines = fh.read().split("\n")[:-1]
        ks = [ln.split("\t", 1)[0] for ln in lines]
        assert [k.encode() for k in ks] == sorted(k.encode() for k in ks)
        for k in ks:
            assert seen.setdefault(k, f) == f
    back = X.read_shards(spark, out)
    assert back.count() == len(keys)


def test_total_sort_is_utf8_byte_order(spark):
    from textlattice.operators.ranking import number_rows
    keys = ["b", "10", "B", "é", "2", "b", "\U0001F600", "Ａ"]
    df = spark.createDataFrame([(k, "") for k in keys], "key string, value string")
    got = [r.key for r in number_rows(df, ["key", "value"]).orderBy("pos").collect()]
    assert got == ["10", "2", "B", "b", "b", "é", "Ａ", "\U0001F600"]


def test_number_rows_matches_a_brute_force_order(spark):
    from textlattice.operators.ranking import number_rows
    data = [(f"k{(i * 7919) % 503}", str(i % 5)) for i in range(5000)]
    df = spark.createDataFrame(data, "key string, value string").repartition(7)
    got = sorted((r.pos, r.key, r.value) for r in number_rows(df, ["key", "value"]).collect())
    want = sorted(data, key=lambda kv: (kv[0].encode(), kv[1].encode()))
    assert [p for p, _, _ in got] == list(range(1, len(data) + 1))
    assert [(k, v) for _, k, v in got] == want


def _header(path):
    with open(path, "rb") as f:
        head = f.read(400)
    assert head[:3] == b"SEQ"
    return head


def test_sequence_file_long_values_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2 ** 40)], "word string, cnt bigint")
    out = os.path.join(scratch, "seq")
    write_sequence_file(df.coalesce(1), out, "word", "cnt")
    assert rows(read_sequence_file(spark, out, "word", "cnt")) == [("a", 1), ("b", 2 ** 40)]
    part = [f for f in glob.glob(os.path.join(out, "part-*")) if not f.endswith(".crc")][0]
    head = _header(part)
    assert b"org.apache.hadoop.io.Text" in head
    assert b"org.apache.hadoop.io.LongWritable" in head
    assert b"org.apache.hadoop.io.compress.DefaultCodec" in head
    # After the two class names come the 'compressed' and 'block-compressed' flags.
    flags_at = head.index(b"LongWritable") + len(b"LongWritable")
    assert head[flags_at:flags_at + 2] == b"\x01\x01"


def test_sequence_file_text_values_keep_order(spark, scratch):
    data = [(f"k{i:04d}", f"v{i}") for i in range(300)]
    df = spark.createDataFrame(data, "key string, value string").orderBy("key").coalesce(1)
    out = os.path.join(scratch, "seqtext")
    write_sequence_file(df, out, "key", "value", value_type="text")
    got = [tuple(r) for r in read_sequence_file(spark, out, value_type="text").collect()]
    assert got == data


def test_search_text_job_keeps_unusual_characters_in_lines(spark, scratch):
    import os
    from textlattice.plans import jobs
    tables = os.path.join(scratch, "tables")
    # Made-up bodies: lines with tabs, NEL, line separator and a trailing space.
    docs = spark.createDataFrame([(1, "the\tx\u0085y\nno\r\nthe\u2028end \nthe")],
                                 "doc_id bigint, contents string")
    docs.write.parquet(os.path.join(tables, "articles.parquet"))
    got = sorted(r.line for r in jobs.search_text_job(spark, tables, out=os.path.join(scratch, "o")).collect())
    assert got == sorted(["the\tx\u0085y", "the\u2028end ", "the"])


def test_packed_rows_reach_the_same_shards_in_fewer_bytes(spark, monkeypatch):
    monkeypatch.setattr(X, "PACK_BYTES", 20_000)
    # Made-up lines of random words, with repeated, empty and missing ones.
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 50 = 0 THEN '' WHEN id % 51 = 0 THEN NULL ELSE array_join(transform(sequence(1, 40), "
        "i -> substr(sha1(CAST((id % 2000) * i % 997 AS string)), 1, 5)), ' ') END AS line", "id % 3 AS cnt")
    parts = [X.shard_by_key(df, "line", 3, ["line", "cnt"], packed).select("*", F.spark_partition_id().alias("shard"))
             for packed in (False, True)]
    plain, packed = ([tuple(r) for r in part.collect()] for part in parts)
    assert plain == packed and {r[2] for r in packed} == {0, 1, 2}
    batches = df.select("*", F.lit(0).alias("_shard")).toArrow().to_batches()
    packs = list(X._pack(iter(batches)))
    assert sum(p.nbytes for p in packs) < sum(b.nbytes for b in batches) / 2
