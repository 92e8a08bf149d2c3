import pytest

from textlattice.operators.skew import lookup


@pytest.mark.parametrize("share", [0.0, 0.4, 1.0])
def test_lookup_equals_a_join_however_skewed(spark, share):
    rows = [(i, "hot" if i < 1000 * share else f"k{i % 90}") for i in range(1000)] + [(-1, None), (-2, "absent")]
    rows = spark.createDataFrame(rows, "id long, key string")
    table = rows.where("key IS NOT NULL AND key <> 'absent'").groupBy("key").count().selectExpr(
        "key", "count AS uses", "concat(key, '!') AS value")
    expected = sorted(map(tuple, rows.join(table.drop("uses"), "key").select("id", "key", "value").collect()))
    assert sorted(map(tuple, lookup(rows, table, "key", "uses", 1002).collect())) == expected
