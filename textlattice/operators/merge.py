"""Upserting new batches into stored count tables and indexes.

A merge is a full outer join of the stored rows (one per key) with the
batch, reduced to one row per key first.  When the stored table is bucketed
by the key (see :class:`VersionedTable`), the join reads the stored rows
where they lie and shuffles only the batch, and each merged row stays in its
bucket, so writing the next version needs no shuffle either.  Rows whose key
is NULL (one group at most) never match in an equi-join and are merged on
the side.  The merged result is committed as a new version; the stored table
changes only when that write completes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.versioned import VersionedTable


def _merge_by_key(stored: DataFrame, batch: DataFrame, key: str, value: str,
                  combine: Callable[[Column, Column], Column],
                  reduce: Callable[[str], Column]) -> DataFrame:
    batch = batch.groupBy(key).agg(reduce(value).alias(value))
    old = stored.select(key, F.col(value).alias("_old"))
    new = batch.select(key, F.col(value).alias("_new"))
    has_key = F.col(key).isNotNull()
    merged = (old.where(has_key).join(new.where(has_key), key, "full_outer")
              .select(key, combine(F.col("_old"), F.col("_new")).alias(value)))
    nulls = (old.where(~has_key).select(key, F.col("_old").alias(value))
             .unionByName(new.where(~has_key).select(key, F.col("_new").alias(value)))
             .groupBy(key).agg(reduce(value).alias(value)))
    return merged.unionByName(nulls)


def merge_counts(stored: DataFrame, batch: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Add ``batch`` counts to ``stored`` counts; new keys are inserted."""
    return _merge_by_key(
        stored, batch, key, cnt,
        lambda old, new: (F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))).cast("bigint"),
        lambda c: F.sum(c).cast("bigint"))


def merge_postings(stored: DataFrame, batch: DataFrame, key: str = "term",
                   ids: str = "doc_ids") -> DataFrame:
    """Append ``batch`` ids to each stored term's ids, keeping them sorted."""
    empty = F.array().cast(stored.schema[ids].dataType)
    return _merge_by_key(
        stored, batch, key, ids,
        lambda old, new: F.sort_array(F.concat(F.coalesce(old, empty), F.coalesce(new, empty))),
        lambda c: F.sort_array(F.flatten(F.collect_list(c))))


def upsert(table: VersionedTable, batch: DataFrame, merge, version: int | None = None) -> int:
    """Merge ``batch`` into the table's current contents and commit the result.

    With an explicit ``version`` the merge starts from the newest version
    below it, so running the same one again produces the same table instead
    of counting the batch twice.
    """
    base_version = table.latest_version(before=version) if version is not None else table.latest_version()
    current = table.read(base_version) if base_version is not None else None
    merged = batch if current is None else merge(current, batch)
    return table.commit(merged, version)
