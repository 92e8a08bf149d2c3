"""Finding page titles in article texts.

A title's phrase may have any number of words.  It is looked up by one key: a
single word, or its pair of neighbouring words that the fewest titles have.
Each text gives its words and pairs once, whatever the number and length of
the titles, so no text is compared with every title.  Longer phrases are then
compared word by word at the few places where their pair stands.

Most of a text can't be part of any title.  It is left out before anything is
shuffled, by a filter of fixed size that knows the words and pairs of all
titles.  The filter may let other words pass, but never stops a title.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import words
from ..session import work_path
from .skew import lookup

# Places of the filter, one bit each: 32 MB.
FILTER_BITS = 1 << 28


def title_phrases(titles: DataFrame) -> DataFrame:
    """``(phrase, doc_id)``: the space-joined words of every page's titles."""
    phrase = F.array_join(words("title"), " ")
    return (titles.where(F.col("doc_id").isNotNull()).select(phrase.alias("phrase"), "doc_id")
            .where(F.col("phrase") != "").distinct())


def phrase_keys(phrases: DataFrame) -> DataFrame:
    """``(phrase, key, offset, n_words)`` with the key that each phrase is looked up by.

    ``offset`` is the key's place in the phrase.
    """
    split = phrases.select("phrase").distinct().select("phrase", F.split("phrase", " ").alias("w"))
    single = split.where(F.size("w") == 1).select(
        "phrase", F.col("phrase").alias("key"), F.lit(0).alias("offset"), F.lit(1).alias("n_words"))
    pairs = split.where(F.size("w") > 1).select(
        "phrase", F.size("w").alias("n_words"), F.posexplode(_pairs("w")).alias("offset", "key"))
    common = pairs.groupBy("key").agg(F.count("*").alias("titles"))
    rarest = pairs.join(common, "key").groupBy("phrase", "n_words").agg(
        F.min(F.struct("titles", -F.length("key"), "offset", "key")).alias("best"))
    return single.unionByName(rarest.select("phrase", "best.key", "best.offset", "n_words"))


def _pairs(w: str):
    """All pairs of neighbouring words, each joined by a space."""
    n = F.size(w) - 1
    return F.zip_with(F.slice(w, 1, F.greatest(n, F.lit(0))), F.slice(w, 2, F.greatest(n, F.lit(0))),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def _place(*words: Column) -> Column:
    """The filter's place for a word, or for a pair of neighbouring words."""
    return F.pmod(F.xxhash64(*words), F.lit(FILTER_BITS))


def _pair_places(w: str) -> Column:
    n = F.greatest(F.size(w) - 1, F.lit(0))
    return F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: _place(a, b))


def title_filter(phrases: DataFrame) -> np.ndarray:
    """Bits that are set for every one-word phrase and for every pair of words of the others."""
    w = phrases.select(F.split("phrase", " ").alias("w"))
    places = w.select(F.explode(F.when(F.size("w") == 1, F.transform("w", lambda a: _place(a))).otherwise(_pair_places("w"))).alias("p"))
    blocks = places.groupBy(F.bitmap_bucket_number(F.col("p") + 1).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("p") + 1)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, part in blocks.toLocalIterator():
        bits[(block - 1) * len(part):block * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _find_parts(shared):
    """The parts of each record in which titles may stand, as lists of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value

        def known(places: pa.Array) -> np.ndarray:
            p = places.flatten().to_numpy()
            return (bits[p >> 3] >> (p & 7) & 1).astype(bool)

        for batch in batches:
            doc_id, digest, w, single, pairs = batch.columns
            ends = np.cumsum(w.value_lengths().to_numpy())
            values = w.flatten()
            # Whether a word belongs together with the next one of its record.
            joined = np.ones(len(values), bool)
            joined[ends - 1] = False
            joined[joined] = known(pairs)
            start = np.flatnonzero(~np.concatenate([[False], joined[:-1]])[:len(values)])
            size = np.diff(start, append=len(values))
            kept = (size > 1) | known(single)[start]
            start, size = start[kept], size[kept]
            offsets = np.concatenate([[0], np.cumsum(size)])
            within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size)
            parts = pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(pa.array(np.repeat(start, size) + within)))
            bounds = np.concatenate([[0], np.searchsorted(start, ends)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([doc_id, digest, pa.ListArray.from_arrays(bounds, parts)], ["doc_id", "digest", "parts"])

    return run


def title_parts(docs: DataFrame, shared) -> DataFrame:
    """``(doc_id, digest, parts)``: the records with parts that may hold a title, by a broadcast ``title_filter``."""
    split = docs.select("doc_id", F.sha2("contents", 256).alias("digest"), words("contents").alias("w")).where(F.size("w") > 0)
    return split.select("*", F.transform("w", lambda a: _place(a)), _pair_places("w")).mapInArrow(
        _find_parts(shared), "doc_id long, digest string, parts array<array<string>>").where(F.size("parts") > 0)


def phrase_mentions(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(doc_id, phrase, mentions)``: how often each record's words hold a phrase.

    ``phrases`` has one row per ``phrase``, of words joined by single spaces.
    Overlapping mentions all count; exactly repeated records count once.
    """
    spark = docs.sparkSession
    path = work_path(spark, "mentions")
    shared = spark.sparkContext.broadcast(title_filter(phrases))
    # A record is one part of a text here.
    (title_parts(docs, shared).groupBy("doc_id", "digest").agg(F.first("parts").alias("parts"))
     .select("doc_id", F.explode("parts").alias("w"))
     .select("doc_id", F.monotonically_increasing_id().alias("record"), "w").write.parquet(f"{path}/records"))
    phrase_keys(phrases).write.parquet(f"{path}/phrases")
    records, keys = spark.read.parquet(f"{path}/records"), spark.read.parquet(f"{path}/phrases")

    places = records.select("doc_id", "record", F.posexplode("w").alias("at", "key")).unionByName(
        records.select("doc_id", "record", F.posexplode(_pairs("w")).alias("at", "key")))
    short = places.join(keys.where(F.col("n_words") <= 2), "key").select("doc_id", "phrase")
    candidates = (places.join(keys.where(F.col("n_words") > 2), "key")
                  .select("record", "phrase", (F.col("at") - F.col("offset")).alias("start"))
                  .where(F.col("start") >= 0)
                  .groupBy("record").agg(F.collect_list(F.struct("phrase", "start")).alias("candidates")))
    size = F.size(F.split("c.phrase", " "))
    long = (records.join(candidates, "record")
            .select("doc_id", "w", F.explode("candidates").alias("c"))
            .where(F.array_join(F.slice("w", F.col("c.start") + 1, size), " ") == F.col("c.phrase"))
            .select("doc_id", "c.phrase"))
    return short.unionByName(long).groupBy("doc_id", "phrase").agg(F.count("*").alias("mentions"))


def unlinked_mentions(docs: DataFrame, titles: DataFrame, links: DataFrame) -> DataFrame:
    """``(doc_id, phrase, mentions)``: page titles that an article mentions without a link.

    A phrase is left out if it is a title of the article itself or of any page
    that the article cites.
    """
    spark = docs.sparkSession
    path = work_path(spark, "title-phrases")
    title_phrases(titles).write.parquet(f"{path}/owners")
    owners = spark.read.parquet(f"{path}/owners")
    phrase_mentions(docs, owners).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    # The titles of cited pages are looked up, not the owners of each phrase
    # found: any number of pages may share a title.
    (links.select(F.col("citing").alias("doc_id"), F.col("cited").alias("owner")).where(F.col("owner").isNotNull())
     .join(found.select("doc_id").distinct(), "doc_id", "left_semi").write.parquet(f"{path}/cited"))
    cited = spark.read.parquet(f"{path}/cited")
    titled = (owners.groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list("phrase").alias("phrases"))
              .join(cited.groupBy("owner").agg(F.count("*").alias("uses")), "owner"))
    known = (lookup(cited, titled, "owner", "uses", cited.count()).select("doc_id", F.explode("phrases").alias("phrase"))
             .unionByName(owners.select("doc_id", "phrase")))
    return found.join(known, ["doc_id", "phrase"], "left_anti")
