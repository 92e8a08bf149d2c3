"""Sorting, positions and top-n ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .counts import citation_count, trigram_count, word_count


def check_n(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError("n must be a positive integer")
    return n


def top_ranked(df: DataFrame, n: int, order: Sequence[Column],
               columns: Sequence[str], ascending: bool = False) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column.

    Spark plans ``orderBy().limit()`` as a per-task top-n followed by one
    small merge, so only ``n`` rows per task move.  ``ascending`` lists the
    chosen rows from the last rank to the first.
    """
    check_n(n)
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    ranked = ranked.select("rank", *columns)
    return ranked.orderBy(F.col("rank").desc() if ascending else F.col("rank"))


def top_counts(counts: DataFrame, n: int, key: str, cnt: str = "cnt",
               nulls_last: bool = True) -> DataFrame:
    """``(rank, key, cnt)``: largest counts first, ties by ascending key."""
    key_order = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc_nulls_first()
    return top_ranked(counts, n, [F.col(cnt).desc(), key_order], [key, cnt])


def sort_by_key(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Total sort by key, then value, in UTF-8 byte order; repeats kept."""
    return pairs.orderBy(key, value)


def number_rows(df: DataFrame, order: Sequence[Column | str], pos: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in a total ``order``.

    The sort runs range-partitioned over the cluster; the sorted rows are
    checkpointed to the shared folder so that every partition's row count
    and the rows themselves come from one evaluation.  Each row's position
    is its partition's offset (a running sum over one row per partition,
    broadcast) plus its index inside the partition.  No step gathers the
    rows in one task.
    """
    checkpoint_dir(df.sparkSession)
    cols = df.columns
    ordered = df.orderBy(*order).select(
        *cols, F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"))
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (ordered.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + local + 1).alias(pos), *cols))


def top_cited(links: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, cited, cnt)``: the ``n`` most cited values, NULL group last on ties."""
    return top_counts(citation_count(links), n, "cited")


def top_trigrams(docs: DataFrame, n: int = 10, text_col: str = "contents") -> DataFrame:
    """``(rank, trigram, cnt)``: the ``n`` most frequent trigrams."""
    return top_counts(trigram_count(docs, text_col), n, "trigram")


def top_words(docs: DataFrame, n: int = 10, text_col: str = "contents") -> DataFrame:
    """``(rank, word, cnt)``: the ``n`` most frequent words."""
    return top_counts(word_count(docs, text_col), n, "word")
