"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

import re

from lograft.plans import custom, geo, weblog


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_scans_read_only_the_line_column(spark, sf_small):
    plan = _plan(weblog.daily_hits_utc(spark, sf_small))
    assert set(re.findall(r"ReadSchema: struct<([^>]*)>", plan)) == {"line:string"}


def test_block_lookup_is_map_side(spark, sf_small):
    plan = _plan(geo.hits_with_block_country(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    for bad in ("SortMergeJoin", "NestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_heavy_hitters_parse_the_log_once(spark, sf_small):
    plan = _plan(custom.approx_top_hosts(spark, sf_small))
    assert "Generate" not in plan  # the counts are read back from the staged table


def test_aggregations_are_partial_before_the_shuffle(spark, sf_small):
    for df in (weblog.top_hosts(spark, sf_small), weblog.page_hits(spark, sf_small)):
        plan = _plan(df)
        assert plan.count("HashAggregate") >= 2
        assert "partial_count" in plan
