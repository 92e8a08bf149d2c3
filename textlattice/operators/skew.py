"""Joins that move fewer rows, or spread those of keys that hold most of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(rows: DataFrame, table: DataFrame, key: str, uses: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``key``.

    ``uses`` is a column of ``table``: how many of the ``total`` rows have the
    key.  A key with more than a shuffle partition's share would load one
    task.  There are fewer such keys than shuffle partitions, so their table
    rows are broadcast and their rows are spread over all tasks of the join
    that serves the other keys.  ``uses`` is left out of the result.
    """
    share = F.lit(total / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    columns = [c for c in table.columns if c not in (key, uses)]
    found = F.struct(F.lit(True).alias("_"), *columns)
    is_hot = F.col(uses) > share
    hot = table.where(is_hot).select(F.col(key).alias("_hot"), found.alias("_hot_row"))
    # Always 0, but not a literal: Spark would leave that out of the join's keys.
    usual = table.where(~is_hot).select(F.col(key).alias("_key"), found.alias("_row"), is_hot.cast("int").alias("_part"))
    spread = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.hash(*rows.columns), F.lit(1 << 30)))
    joined = (rows.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left").withColumn("_spread", spread)
              .join(usual, (F.col(key) == F.col("_key")) & (F.col("_spread") == F.col("_part")), "left")
              .withColumn("_found", F.coalesce("_hot_row", "_row")))
    return joined.where(F.col("_found").isNotNull()).select(*rows.columns, *[f"_found.{c}" for c in columns])


def split_by_hash(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: str,
                  slots: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """The rows that may have a wanted key, and those that don't.

    Both keys are integer hashes.  What is broadcast to tell rows apart has at
    most ``slots`` numbers, so wide rows without a match needn't be shuffled for
    a join, however many there are.  Some rows of the first part have no match.
    """
    marked = F.broadcast(wanted.select(F.pmod(wanted_key, F.lit(slots)).alias("_slot")).distinct())
    placed = rows.withColumn("_slot", F.pmod(key, F.lit(slots)))
    return placed.join(marked, "_slot").select(rows.columns), placed.join(marked, "_slot", "left_anti").select(rows.columns)
