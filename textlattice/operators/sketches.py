"""Bounded-memory estimates: distinct counts, heavy hitters, quantiles.

* Distinct counts use Spark's Apache DataSketches HLL aggregate: a compact
  fixed-size sketch per task (2^lg_k registers), merged map-side, one pass
  over the data.
* Heavy hitters use Spark's frequent-items sketch: each task keeps a bounded
  number of counters, merged into one sketch of the same size.
* Quantiles use Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import top_ranked


def approx_distinct(df: DataFrame, col: str, lg_k: int = 16, alias: str = "distinct") -> DataFrame:
    """One row: the estimated number of distinct non-NULL values of ``col``.

    With the default ``lg_k`` of 16 the sketch has 65,536 registers (about
    32 KiB whatever the number of distinct values) and a relative standard
    error near 0.4%.
    """
    sketch = F.hll_sketch_agg(col, lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def heavy_hitter_counts(df: DataFrame, col: str, tracked: int = 100_000) -> DataFrame:
    """``(item, est_cnt)``: the frequent non-NULL values of ``col``.

    With N values in all, estimates are within 3.5 N / ``tracked`` of the true
    count and every item with a larger count than that is present.  With at
    most ``tracked`` / 2 distinct values all are present and exact.
    """
    if tracked < 1:
        raise ValueError("tracked must be at least 1")
    found = (df.where(F.col(col).isNotNull())
             .agg(F.call_function("approx_top_k", F.col(col), F.lit(tracked), F.lit(tracked)).alias("_top"))
             .select(F.inline("_top")))
    return found.select("item", F.col("count").cast("bigint").alias("est_cnt"))


def approx_top(df: DataFrame, col: str, n: int = 10, tracked: int = 100_000) -> DataFrame:
    """``(rank, <col>, est_cnt)``: the ``n`` items with the largest estimates."""
    counts = heavy_hitter_counts(df, col, tracked).withColumnRenamed("item", col)
    return top_ranked(counts, n, [F.col("est_cnt").desc(), F.col(col).asc()], [col, "est_cnt"])


def approx_quantiles(df: DataFrame, col: str, quantiles: Sequence[float],
                     accuracy: int = 10000, alias: str | None = None) -> DataFrame:
    """``(q, <col>)``: one estimated quantile per requested ``q``.

    The rank of each answer is within 1 / accuracy of q (0.01% by default).
    """
    qs = [float(q) for q in quantiles]
    est = df.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    out = est.select(F.posexplode("_v").alias("_i", "_value"))
    q_col = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1)
    return out.select(q_col.alias("q"), F.col("_value").cast("bigint").alias(alias or col))
