"""How much a cache in front of the site would answer, for every size at once.

A cache that drops the url unused for longest answers a request if fewer urls
than it holds were asked for since the last request for the same url (Mattson et
al., 1970).  So one number per request, its distance, settles all sizes.

The log is cut into slices of time.  What a distance counts inside one slice is
found there from positions alone.  Beyond it, only the first and last request for
each url in each slice matter, however often it was asked for."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lograft.functions import logline as L
from lograft.session import run_folder
from lograft.sources.tables import stage_table

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# monotonically_increasing_id puts the number of the partition above these bits.
ROW_BITS = 33


def earlier_as_great(values: np.ndarray) -> np.ndarray:
    """For each value, how many before it are at least as great.

    Of two different ranks, the greater has a 1 at the first bit that differs.
    So the ones before each zero are counted, bit by bit, among the ranks that
    agree in all bits above."""
    order = np.lexsort((-np.arange(len(values)), values))
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values))
    found = np.zeros(len(values), np.int64)
    rows = np.arange(len(values))
    for bit in reversed(range(len(values).bit_length())):
        lead = rank[rows] >> bit
        one = lead & 1
        ones = np.cumsum(one)
        first = np.searchsorted(lead >> 1, lead >> 1)
        zero = one == 0
        found[rows[zero]] += (ones - (ones - one)[first])[zero]
        rows = rows[np.argsort(lead, kind="stable")]
    return found


def _slice(at: str) -> Column:
    return F.shiftright(at, ROW_BITS)


def _count_earlier(rows: DataFrame) -> DataFrame:
    """``rows`` (``slice, at, value``) with ``more``: how many rows of the slice
    with a lower ``at`` have a ``value`` at least as great."""

    def count(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        return part.assign(more=earlier_as_great(part["value"].to_numpy()))

    return rows.groupBy("slice").applyInPandas(count, "slice long, at long, value long, more long")


def _urls_between(spans: DataFrame, slices: int) -> DataFrame:
    """slice, next, between: how many different urls were asked for after the end
    of ``slice`` and before the start of slice ``next``, for all pairs of slices.

    Each url counts in the last slice before ``next`` in which it occurs."""
    used = spans.groupBy(_slice("last").alias("slice"), "next").agg(F.count("*").alias("n"))
    pairs = spans.sparkSession.range(slices).select(F.col("id").alias("slice"), F.explode(F.expr(f"sequence(id + 1, {slices}L)")).alias("next"))
    later = Window.partitionBy("slice").orderBy(F.desc("next"))
    inside = Window.partitionBy("next").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    unused = pairs.join(used, ["slice", "next"], "left").select("slice", "next", F.sum(F.coalesce("n", F.lit(0))).over(later).alias("n"))
    return unused.select("slice", "next", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("between"))


def answered_by_cache_size(log: DataFrame, slices: int | None = None) -> DataFrame:
    """urls, answered: how many requests a cache of 1, 2, 4, ... urls answers, up
    to the first size that holds every url.  It starts empty, takes in every url
    asked for and drops the one unused for longest.

    Requests come by instant and then by url in byte order.  Lines without an
    existing date and time, or whose request has no url, are left out; a log
    without requests gives no rows.

    The number of ``slices`` grows with the square root of the log.  So do the
    rows in a slice, which one task holds as a few numbers each, and the pairs of
    slices stay far fewer than the requests."""
    spark = log.sparkSession
    folder = run_folder(spark, "answered_by_cache_size")
    asked = log.where("verb IS NOT NULL").select(L.instant(F.col("time_raw")).alias("ts"), "url").where("ts IS NOT NULL")
    hits = stage_table(asked.groupBy("ts", "url").agg(F.count("*").alias("hits")), f"{folder}/hits")
    slices = slices or math.isqrt(hits.count()) // 16 + 1
    in_order = hits.repartitionByRange(slices, "ts", "url").sortWithinPartitions("ts", "url")
    placed = stage_table(in_order.select("url", "hits", F.monotonically_increasing_id().alias("at")), f"{folder}/placed")

    spans = placed.groupBy("url", _slice("at").alias("slice")).agg(F.min("at").alias("at"), F.max("at").alias("last"))
    by_slice = Window.partitionBy("url").orderBy("slice")
    before, following = F.lag("last").over(by_slice), F.coalesce(F.lead("slice").over(by_slice), F.lit(slices))
    spans = stage_table(spans.select("at", "last", before.alias("before"), following.cast("long").alias("next")), f"{folder}/spans")
    different = spans.where("before IS NULL").count()
    if not different:
        return spans.select(F.col("at").alias("urls"), F.col("at").alias("answered"))

    # Inside the slice of the request: requests since the last one for the url,
    # or since the slice began, less those whose url was already among them.
    within = F.lag("at").over(Window.partitionBy("url", _slice("at")).orderBy("at"))
    again = placed.select("at", within.alias("value")).where("value IS NOT NULL")
    requests = again.union(spans.select("at", F.coalesce("before", F.lit(-1))))
    start = F.shiftleft("slice", ROW_BITS)
    since = F.col("at") - F.greatest(F.col("value"), start - 1) - 1
    inside = _count_earlier(requests.select(_slice("at").alias("slice"), "at", "value")).where("value >= 0")
    inside = inside.select(F.col("value").alias("before"), (since - F.col("more")).alias("inside"))

    # Beyond it: urls last used after the last request for this one, in the same
    # slice as that or between the two slices.
    ends = _count_earlier(spans.select(_slice("last").alias("slice"), (-F.col("last")).alias("at"), F.col("next").alias("value")))
    ends = ends.where(F.col("value") < slices).withColumnRenamed("value", "next").join(_urls_between(spans, slices), ["slice", "next"])
    beyond = ends.select((-F.col("at")).alias("before"), (F.col("more") + F.col("between")).alias("beyond"))

    distance = F.col("inside") + F.coalesce("beyond", F.lit(0))
    power = F.when(distance == 0, 0).otherwise(F.length(F.bin(distance)))
    found = inside.join(beyond, "before", "left").groupBy(power.alias("power")).agg(F.count("*").alias("n"))
    # Repeats within an instant follow each other, so any cache answers them.
    repeats = placed.select(F.lit(0).alias("power"), F.sum(F.col("hits") - 1).alias("n"))
    answers = found.union(repeats).groupBy("power").agg(F.sum("n").alias("n"))
    sizes = spark.range((different - 1).bit_length() + 1).select(F.col("id").cast("int").alias("power"))
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("power"))
    return sizes.join(answers, "power", "left").select(F.expr("shiftleft(1L, power)").alias("urls"), so_far.alias("answered"))
