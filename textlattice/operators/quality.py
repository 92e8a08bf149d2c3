"""Profiling tables before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row of row, key and repeat counts for ``df``.

    Columns: table_name, rows, null_keys, repeated_rows (rows minus distinct
    rows, NULLs equal), distinct_keys (non-NULL) and multi_keys (non-NULL
    keys on two or more rows).

    Exact repeats are collapsed first (grouping on every column), then the
    much smaller result is grouped by key; both steps combine map-side, so
    a key held by a large share of the rows does not load one task.  Text
    columns other than the key are grouped by their SHA-256 digest, so long
    bodies are never shuffled; equal digests stand for equal text (a
    collision is astronomically unlikely), and NULL stays NULL.
    """
    cols = [F.sha2(F.col(f.name), 256).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name != key else F.col(f.name)
            for f in df.schema.fields]
    groups = df.select(*cols).groupBy(*df.columns).agg(F.count("*").alias("_n"))
    per_key = groups.groupBy(key).agg(F.sum("_n").alias("_rows"),
                                      F.count("*").alias("_distinct"))
    has_key = F.col(key).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~has_key, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_if(has_key).alias("distinct_keys"),
        F.count_if(has_key & (F.col("_rows") >= 2)).alias("multi_keys"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def quality_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One profile row per ``name -> (DataFrame, key column)``."""
    rows = [profile(df, name, key) for name, (df, key) in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
