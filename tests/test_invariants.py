"""Properties that hold whatever the data: partitioning does not change
results, complementary reports cover every line exactly once."""

from __future__ import annotations

from pyspark.sql import functions as F

from lograft.operators import weblog as W
from lograft.plans import geo, weblog


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/access_log.parquet")
    a = W.page_hits(W.valid_log(lines.repartition(1)))
    b = W.page_hits(W.valid_log(lines.repartition(13)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_with_and_without_country_cover_every_valid_line(spark, odd_dir):
    valid = weblog.parse_access_log(spark, odd_dir).where("is_valid").count()
    assert geo.hits_with_country(spark, odd_dir).count() + geo.hits_without_country(spark, odd_dir).count() == valid


def test_bot_plus_nonbot_is_total(spark, odd_dir):
    for r in weblog.bot_stats_by_month(spark, odd_dir).collect():
        assert r["count"] == r.botcount + r.nonbotcount


def test_daily_sums_equal_valid_lines(spark, odd_dir):
    valid = weblog.parse_access_log(spark, odd_dir).where("is_valid").count()
    assert weblog.daily_hits(spark, odd_dir).agg(F.sum("hits")).first()[0] == valid
    assert weblog.daily_hits_utc(spark, odd_dir).agg(F.sum("hits")).first()[0] == valid


def test_block_tagging_keeps_every_hit(spark, odd_dir):
    valid = weblog.parse_access_log(spark, odd_dir).where("is_valid").count()
    assert geo.hits_with_block_country(spark, odd_dir).count() == valid
