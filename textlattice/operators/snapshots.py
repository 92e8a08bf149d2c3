"""Comparing two snapshots of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(doc_id, change)`` for every id whose set of records differs.

    ``change`` is ``added``, ``removed`` or ``changed``.  Records are compared by
    a digest of their exact text, so texts don't move; NULL text differs from
    empty text, and repeated records count once.
    """
    digest = F.coalesce(F.sha2("contents", 256), F.lit("null")).alias("digest")
    records = (old.select("doc_id", digest, F.lit(True).alias("old"), F.lit(False).alias("new"))
               .unionByName(new.select("doc_id", digest, F.lit(False).alias("old"), F.lit(True).alias("new")))
               .groupBy("doc_id", "digest").agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new")))
    ids = records.groupBy("doc_id").agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"),
                                        F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed")
    return ids.where("differs").select("doc_id", change.alias("change"))


def records_to_load(new: DataFrame, changes: DataFrame) -> DataFrame:
    """``(doc_id, contents)``: the new snapshot's records of added and changed ids, each once."""
    ids = changes.where(F.col("change") != "removed").select("doc_id")
    digest = F.coalesce(F.sha2("contents", 256), F.lit("null"))
    return (new.select("doc_id", "contents").join(ids, "doc_id")
            .groupBy("doc_id", digest.alias("digest")).agg(F.first("contents").alias("contents"))
            .select("doc_id", "contents"))
