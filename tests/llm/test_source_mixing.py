"""Mixes meet their targets, take whole epochs first and agree when repeated."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lograft.llm.source_mixing import mix_sources, share_out


def test_targets_stop_at_a_multiple_of_their_source():
    assert share_out({"b": 100, "a": 10, None: 100}, (3, 1, 2), 315, 2) == {"a": 20.0, "b": pytest.approx(295 / 3), None: pytest.approx(590 / 3)}
    assert share_out({"a": 10, "b": 10}, (1,), 40, 2) == {"a": 20.0, "b": 20.0}
    assert share_out({"a": 0, "b": 10}, (3, 1), 15, 2) == {"a": 0.0, "b": 15.0}
    assert share_out({}, (1,), 0, 2) == {}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, " ".join(["word"] * (1 + i * 7919 % 60)), ["big", "big", "mid", None][i % 4], "x") for i in range(2000)]
    rows += [(5000, None, "mid", "x"), (5001, "", "empty", "x"), (7, "one two", "big", "x"), (7, "one two", "big", "x"), (None, "a\tb\x0bc", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, _note string")


def test_every_source_comes_near_its_target(corpus):
    rows = mix_sources(corpus, (3, 1, 2)).collect()
    assert len(rows) == corpus.count()
    taken, largest, total = defaultdict(int), defaultdict(int), sum(r._size for r in rows)
    for r in rows:
        assert r._size == len((r.text or "").split())
        assert 0 <= r._copies <= 2
        taken[r.source] += r._size * r._copies
        largest[r.source] = max(largest[r.source], r._size)
    targets = {r.source: r._target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6
        copies = {r._copies for r in rows if r.source == source and r._size}
        assert max(copies, default=0) - min(copies, default=0) <= 1


def test_reruns_agree_whatever_the_partitions(corpus):
    key = lambda df: sorted((tuple(r) for r in mix_sources(df, (3, 1, 2)).collect()), key=repr)
    assert key(corpus) == key(corpus.repartition(7))


def test_no_rows(corpus):
    assert mix_sources(corpus.limit(0), (1,)).collect() == []


def test_agrees_with_sorting_all_keys_and_adding_up(spark):
    rows = [(i, " ".join(["word"] * (1 + i * 7919 % 60)), "ab"[i % 3 > 0], 1.0 + i % 4, "x") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, good double, _key string")
    drawn = df.select("*", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 11).alias("drawn")).collect()
    mixed = mix_sources(df, (3, 1), quality=F.col("good")).collect()
    assert {r._key for r in mixed} == {"x"}
    found = {r.doc_id: r._copies for r in mixed}
    for source in "ab":
        own = [r for r in drawn if r.source == source]
        total, target = sum(len(r.text.split()) for r in own), next(r._target for r in mixed if r.source == source)
        rest, want = target % total, {}
        for r in sorted(own, key=lambda r: -math.log((r.drawn + 0.5) / 2**53) / r.good):
            size = len(r.text.split())
            want[r.doc_id] = int(target // total) + (rest >= size / 2)
            rest = rest - size if rest >= size / 2 else -1
        assert {i: found[i] for i in want} == want


def test_equal_rows_do_not_overshoot_the_target(spark):
    equal = [(1, " ".join(["same"] * 50), "a")] * 1000
    rows = equal + [(10 + i, " ".join(["own"] * 50), "a") for i in range(1000)]
    for seed in range(4):
        mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1,), total_share=0.6, seed=seed)
        taken = mixed.agg(F.sum(F.col("_copies") * F.col("_size"))).first()[0]
        assert abs(taken - 60_000) < 3_000
