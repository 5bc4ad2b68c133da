"""Hidden bots are told from people by what they do.  All hits are made up."""

from __future__ import annotations

import random
from statistics import mean

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lograft.operators.bots import host_behaviour, score_hosts, undeclared_bots


def hits_of(rng, host, robotic, agent):
    """A day of a crawler, or a few visits of a reader."""
    start = rng.randrange(24)
    for n in range(rng.randrange(30, 80) if robotic else rng.randrange(5, 60)):
        if robotic:
            hour, url, referrer = rng.randrange(24) if rng.random() < 0.8 else start, f"/wiki/{rng.randrange(10**6)}", "-"
        else:
            hour, url = (start + rng.randrange(2)) % 24, rng.choice(("/a.css", "/logo.png", f"/wiki/{rng.randrange(20)}"))
            referrer = "http://x/" if rng.random() < 0.7 else "-"
        status = 404 if rng.random() < (0.2 if robotic else 0.03) else 200
        yield host, f"01/Mar/2012:{hour:02d}:{n % 60:02d}:00 +0000", "GET", url, status, referrer, agent


@pytest.fixture(scope="module")
def log(spark):
    rng = random.Random(4)
    rows = [r for i in range(60) for r in hits_of(rng, f"declared{i}", True, "SomeBot/1")]
    rows += [r for i in range(60) for r in hits_of(rng, f"hidden{i}", True, "Mozilla")]
    rows += [r for i in range(200) for r in hits_of(rng, f"reader{i}", False, "Mozilla")]
    return spark.createDataFrame(rows, "host string, time_raw string, verb string, url string, status int, referrer string, agent string")


def test_hidden_bots_score_above_readers(log):
    found = {r.host: r.score for r in undeclared_bots(log).collect()}
    assert len(found) == 260 and all(0 <= s <= 1 for s in found.values())
    hidden, readers = ([s for h, s in found.items() if h.startswith(kind)] for kind in ("hidden", "reader"))
    above = mean(h > r for h in hidden for r in readers)
    assert above > 0.97 and mean(hidden) > 0.7 > 0.2 > mean(readers)


def test_declared_bots_left_out_rank_above_others_and_agents_play_no_part(log):
    hosts = host_behaviour(log).withColumn("bot", F.col("declared") >= 0.5)
    scored = score_hosts(hosts).where("held_out").collect()
    bots, readers = ([r.score for r in scored if r.host.startswith(kind)] for kind in ("declared", "reader"))
    assert len(bots) > 3 and mean(b > r for b in bots for r in readers) > 0.97
    renamed = log.withColumn("agent", F.when(F.col("host").startswith("hidden"), F.lit("Lynx")).otherwise(F.col("agent")))
    scores = lambda rows: {r.host: pytest.approx(r.score) for r in undeclared_bots(rows).collect()}
    assert scores(renamed) == {h: s.expected for h, s in scores(log).items()}


def test_logs_without_declared_bots(log):
    found = undeclared_bots(log.where("host LIKE 'reader1%'")).collect()
    assert found and all(r.score is None for r in found)
    assert undeclared_bots(log.limit(0)).collect() == []


def test_scores_in_a_session_that_observed_another_table(spark, log):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert undeclared_bots(log).where("score > 0").count() > 0
    assert len(undeclared_bots(log).collect()) == 260
