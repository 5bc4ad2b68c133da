"""Approximate and heavy-hitter aggregates for dashboards at scale.

* Distinct counts use the HyperLogLog sketch of Apache DataSketches
  (``hll_sketch_agg``).  Sketches merge, so per-day sketches can be stored and
  unioned into weeks or months without rescanning; below a few hundred
  distinct values the sketch holds the values' hashes and the estimate is
  exact.
* Heavy hitters are found with exact per-key counts (partial aggregation on the
  map side makes this one small shuffle) and a threshold against the total,
  which Spark evaluates once as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the sketch size: 2^14 buckets give about 0.8% relative standard error.
DEFAULT_LG_K = 14


def distinct_sketches(df: DataFrame, group: Column | str, value: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One mergeable HLL sketch of ``value`` per group (column ``sketch``)."""
    g = F.col(group) if isinstance(group, str) else group
    return df.groupBy(g).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def approx_distinct(df: DataFrame, group: Column | str, value: str, out: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated number of distinct ``value`` per group."""
    sk = distinct_sketches(df, group, value, lg_k)
    key = sk.columns[0]
    return sk.select(key, F.hll_sketch_estimate("sketch").alias(out))


def merge_sketches(sketches: DataFrame, group: Column | str, out: str) -> DataFrame:
    """Estimate over coarser groups by unioning stored sketches."""
    g = F.col(group) if isinstance(group, str) else group
    return sketches.groupBy(g).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(out))


def heavy_hitters(
    df: DataFrame, key: str, fraction: float, out: str = "hits", stage_path: str | None = None
) -> DataFrame:
    """Keys holding at least ``fraction`` of all rows, with their row counts.

    With ``stage_path`` the per-key counts are written there once and both
    the total and the filter read that small table, so the input is scanned
    and parsed a single time."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    if stage_path is not None:
        counts.write.mode("overwrite").parquet(stage_path)
        counts = df.sparkSession.read.parquet(stage_path)
    total = counts.select(F.sum(out)).scalar()
    return counts.where(F.col(out) >= F.lit(fraction) * total)
