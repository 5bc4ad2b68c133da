"""Answers of a cache against one that is played through.  All requests are made up."""

from __future__ import annotations

import random
from collections import OrderedDict

import numpy as np
import pytest

from lograft.operators import caches


def played(requests, size):
    """Requests answered by a cache of ``size`` urls, one request at a time."""
    held, answered = OrderedDict(), 0
    for _, url in sorted(requests, key=lambda r: (r[0], r[1].encode())):
        answered += url in held
        held[url] = True
        held.move_to_end(url)
        if len(held) > size:
            held.popitem(last=False)
    return answered


def answers(spark, requests, **options):
    rows = [(f"02/Jan/2012:10:{t // 60:02d}:{t % 60:02d} +0000", "GET", url) for t, url in requests]
    log = spark.createDataFrame(rows, "time_raw string, verb string, url string")
    return {r.urls: r.answered for r in caches.answered_by_cache_size(log, **options).collect()}


def test_counts_of_earlier_values():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 7, 64, 300):
        values = rng.integers(0, max(1, size // 2), size)
        want = [int((values[:i] >= v).sum()) for i, v in enumerate(values)]
        assert caches.earlier_as_great(values).tolist() == want


@pytest.mark.parametrize("slices", [1, 2, 9, None])
def test_every_size_agrees_with_a_cache_played_through(spark, slices):
    rng = random.Random(slices)
    # A third of all requests go to one page, some urls are asked for in bursts,
    # and many requests share an instant.
    requests = [(rng.randrange(900), "/hot" if rng.random() < 0.33 else f"/é{int(rng.paretovariate(0.6)) % 90}") for _ in range(1200)]
    requests += [(t, f"/burst{t // 100}") for t in range(0, 900, 7)]
    different = len({url for _, url in requests})
    found = answers(spark, requests, slices=slices)
    assert list(sorted(found)) == [2**k for k in range((different - 1).bit_length() + 1)]
    assert found == {size: played(requests, size) for size in found}
    assert found[max(found)] == len(requests) - different


def test_small_logs(spark):
    assert answers(spark, [(1, "/a")]) == {1: 0}
    assert answers(spark, [(1, "/a")] * 4) == {1: 3}
    assert answers(spark, [(1, "/a"), (2, "/b"), (3, "/a")]) == {1: 0, 2: 1}
    assert answers(spark, []) == {}


def test_lines_without_time_or_url_are_no_requests(spark):
    rows = [("31/Feb/2012:10:00:00 +0000", "GET", "/a"), ("01/Feb/2012:10:00:00 +0000", None, ""), ("01/Feb/2012:10:00:00 +0000", "GET", "")]
    log = spark.createDataFrame(rows, "time_raw string, verb string, url string")
    assert [tuple(r) for r in caches.answered_by_cache_size(log).collect()] == [(1, 0)]
