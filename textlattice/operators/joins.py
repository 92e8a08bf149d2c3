"""Joining page titles to per-page values.

The strict join keeps an id only when it has exactly one title row and
exactly one row on the other side.  Both sides are first reduced to one
row per id by an aggregation on the id, so the join itself needs no further
shuffle: both inputs arrive hash-partitioned on the id, and a popular id
is never repeated on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .counts import citation_count


def label(title: Column | str, doc_id: Column | str) -> Column:
    """``title[id]``: the title exactly as stored and the decimal id."""
    t = F.col(title) if isinstance(title, str) else title
    i = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.concat(t, F.lit("["), i.cast("string"), F.lit("]"))


def rekey_by_value(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Swap a pair's roles: the value becomes the key."""
    return pairs.select(F.col(value).alias(key), F.col(key).alias(value))


def rekey_titles(titles: DataFrame) -> DataFrame:
    """Title-first rows as id-keyed ``(doc_id, title)`` rows, unchanged."""
    return titles.select("doc_id", "title")


def unique_by_key(df: DataFrame, key: str, payload: str) -> DataFrame:
    """``(key, payload)`` for keys that occur on exactly one row.

    NULL keys are dropped, since they never join.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("_rows"), F.min(payload).alias(payload))
            .where(F.col("_rows") == 1)
            .drop("_rows"))


def join_titles(titles: DataFrame, values: DataFrame, value: str,
                key: str = "doc_id", strict: bool = True) -> DataFrame:
    """``(doc_id, label, value)`` for ids present on both sides.

    With ``strict`` (the default) an id joins only when it has exactly one
    title row and exactly one value row.  Otherwise this is a plain inner
    join and an id with k title rows gives k rows.
    """
    if strict:
        left = unique_by_key(titles.select(key, "title"), key, "title")
        right = unique_by_key(values.select(key, value), key, value)
    else:
        left = titles.select(key, "title").where(F.col(key).isNotNull())
        right = values.select(key, value).where(F.col(key).isNotNull())
    joined = left.join(right, key, "inner")
    return joined.select(key, label("title", key).alias("label"), value)


def cited_counts(links: DataFrame) -> DataFrame:
    """``(doc_id, cnt)``: in-degree of every non-NULL cited id."""
    return citation_count(links, keep_null=False).withColumnRenamed("cited", "doc_id")


def union_sources(sources: dict[str, DataFrame], key: str = "doc_id",
                  value: str = "value") -> DataFrame:
    """UNION ALL of several ``(key, value)`` inputs, each tagged with ``source``."""
    parts = [df.select(F.col(key), F.col(value).cast("string").alias(value),
                       F.lit(tag).alias("source"))
             for tag, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def title_id_conflicts(titles: DataFrame) -> DataFrame:
    """``(doc_id, title_rows, titles)`` for ids with two or more title rows.

    Titles are listed in UTF-8 byte order with repeats kept.
    """
    return (titles.where(F.col("doc_id").isNotNull())
            .groupBy("doc_id")
            .agg(F.count("*").alias("title_rows"),
                 F.sort_array(F.collect_list("title")).alias("titles"))
            .where(F.col("title_rows") >= 2))


def untitled_cited_ids(titles: DataFrame, links: DataFrame) -> DataFrame:
    """``(cited, cnt)`` for cited ids that have no title row.

    The links are counted first and only then matched with the titles: a
    left join plus a NULL test keeps the join above the aggregation, so
    only one row per cited id is shuffled for it.  (An anti join would be
    pushed below the aggregation and move every raw link, hub pages
    included, to the reducers.)
    """
    titled = (titles.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
              .withColumn("_titled", F.lit(True)))
    counts = cited_counts(links)
    return (counts.join(titled, "doc_id", "left").where(F.col("_titled").isNull())
            .select(F.col("doc_id").alias("cited"), "cnt"))


def mutual_citations(links: DataFrame) -> DataFrame:
    """``(page_a, page_b, links_ab, links_ba)`` for pages that cite each other.

    One row per unordered pair with ``page_a < page_b``, counting the link
    rows (repeats included) in each direction.  Links are counted per
    directed pair first, so the self-join is keyed by the pair and no single
    page concentrates the work.
    """
    pairs = (links.where(F.col("cited").isNotNull() & (F.col("citing") != F.col("cited")))
             .groupBy("citing", "cited").agg(F.count("*").alias("n")))
    forward = pairs.where(F.col("citing") < F.col("cited")).select(
        F.col("citing").alias("page_a"), F.col("cited").alias("page_b"), F.col("n").alias("links_ab"))
    backward = pairs.where(F.col("citing") > F.col("cited")).select(
        F.col("cited").alias("page_a"), F.col("citing").alias("page_b"), F.col("n").alias("links_ba"))
    return forward.join(backward, ["page_a", "page_b"])


def uncited_records(docs: DataFrame, links: DataFrame) -> DataFrame:
    """``(doc_id, records)`` for article ids that no link cites.

    ``records`` is the number of article rows with the id.  Both sides are
    reduced to one row per id before they meet.
    """
    per_id = docs.groupBy("doc_id").agg(F.count("*").alias("records"))
    cited = (links.select(F.col("cited").alias("doc_id")).where(F.col("doc_id").isNotNull())
             .distinct().withColumn("_cited", F.lit(True)))
    return (per_id.join(cited, "doc_id", "left").where(F.col("_cited").isNull())
            .select("doc_id", "records"))
