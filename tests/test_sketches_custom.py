"""Approximate aggregates against exact figures, and the caller-function
hooks against plain Python over the same rows."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from conftest import DATA_DIR, duck_for
from lograft.operators import custom as C
from lograft.operators import sketches as K
from lograft.plans import custom as plans


def test_distinct_hosts_estimate_within_bounds(spark):
    base = f"{DATA_DIR}/sf0.01"
    exact = dict(duck_for(base).execute(plans.EXACT_DISTINCT_HOSTS_BY_DAY_SQL).fetchall())
    got = {r.date: r.hosts for r in plans.approx_distinct_hosts_by_day(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_sketches_merge_into_coarser_groups(spark):
    rows = [(d, f"h{i}") for d in range(3) for i in range(d * 50, d * 50 + 120)]
    df = spark.createDataFrame(rows, "d int, host string")
    daily = K.distinct_sketches(df, "d", "host")
    total = K.merge_sketches(daily.withColumn("all", F.lit(1)), "all", "hosts").first().hosts
    assert total == len({h for _, h in rows})


def test_heavy_hitters_bounds(spark):
    # 10,000 rows: 'hot' holds 30%, 'warm' 0.8%, the rest are single rows.
    rows = [("hot",)] * 3000 + [("warm",)] * 80 + [(f"h{i}",) for i in range(6920)]
    df = spark.createDataFrame(rows, "host string").repartition(7)
    got = {r.host: r.hits for r in K.heavy_hitters(df, "host", 0.01).collect()}
    assert got == {"hot": 3000}


def test_derive_with_udf_matches_python(spark):
    urls = ["/a/b.PNG?x=1", "/wiki/Main_Page", "", "/x.tar.gz", None, "/dir.d/file"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.url_ext for r in C.derive_with_udf(df, plans.url_extension, "string", ["url"], "url_ext").collect()]
    assert got == ["png", "", "", "gz", "", ""]


def test_expand_with_udtf_pairs(spark):
    df = spark.createDataFrame([("f", "a b  c"), ("g", "solo"), ("h", "")], "file string, line string")
    got = sorted(tuple(r) for r in plans.C.expand_with_udtf(df, plans.AdjacentWords, "position int, word string, next_word string", ["line"], keep=["file"]).collect())
    assert got == [("f", 0, "a", "b"), ("f", 1, "b", "c")]


def test_fold_in_stretches_equals_plain_fold(spark):
    # Made-up visits: one hot host with many rows and a few light hosts.
    rows = [("hot", t) for t in range(0, 50_000, 7)] + [("a", 5), ("a", 100), ("b", 42), (None, 9)]
    df = spark.createDataFrame(rows, "host string, t bigint")
    plain = C.reduce_groups(df, ["host"], plans._fold_visits, plans.VISIT_SCHEMA, order_by=["t"])
    sliced = C.reduce_groups(df, ["host"], plans._fold_visits, plans.VISIT_SCHEMA, order_by=["t"], merge=plans._merge_visits)
    key = lambda r: repr(r)
    assert sorted(map(tuple, plain.collect()), key=key) == sorted(map(tuple, sliced.collect()), key=key)
    hot = [r for r in sliced.collect() if r.host == "hot"][0]
    assert (hot.hits, hot.first_s, hot.last_s, hot.longest_gap_s) == (len(range(0, 50_000, 7)), 0, 49_994, 7)


def test_fold_can_return_frames(spark):
    df = spark.createDataFrame([("k", 1), ("k", 2), ("j", 3)], "key string, v bigint")
    out = C.reduce_groups(df, ["key"], lambda g: pd.DataFrame({"key": [g["key"].iat[0]] * len(g), "v": g["v"].cumsum()}), "key string, v bigint", order_by=["v"])
    assert sorted(tuple(r) for r in out.collect()) == [("j", 3), ("k", 1), ("k", 3)]


def test_a_burst_of_one_host_falls_to_several_tasks(spark):
    # Made-up hits: nearly all from one host, within a minute.
    rows = [("hot", i % 60) for i in range(6000)] + [("a", 5_000_000), ("b", -5_000_000)]
    df = spark.createDataFrame(rows, "host string, t bigint")
    count = lambda g: {"host": g["host"].iat[0], "n": len(g), "most": len(g)}
    merge = lambda g: {"host": g["host"].iat[0], "n": int(g["n"].sum()), "most": int(g["n"].max())}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # else so few rows end in one task again
    try:
        folded = C.reduce_groups(df, ["host"], count, "host string, n bigint, most bigint", ["t"], merge)
        got = {r.host: r for r in folded.collect()}
    finally:
        spark.conf.unset(setting)
    assert (got["hot"].n, got["a"].n, got["b"].n) == (6000, 1, 1)
    assert got["hot"].most < 3000
