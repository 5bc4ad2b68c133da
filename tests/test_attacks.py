"""Steps of attacks against all sequences of a small log.  All hits are made up."""

from __future__ import annotations

import random
from itertools import combinations

from lograft.operators import attacks
from lograft.operators.attacks import attack_steps


def sequences(hits):
    """Every one to three paths at increasing instants."""
    return {tuple(p for _, p in some) for n in (1, 2, 3) for some in combinations(sorted(hits), n) if all(a[0] < b[0] for a, b in zip(some, some[1:]))}


def test_sequences_agree_with_listing_all(spark):
    rng = random.Random(8)
    hits = {h: [(rng.randrange(30), f"/{rng.choice('abcd')}") for _ in range(rng.randrange(1, 12))] for h in "klmnopqrst"}
    attackers = set("klmn")
    rows = [(h, f"01/Mar/2012:10:00:{t:02d} +0000", "GET", f"{p}?x={t}", f"GET {p} HTTP/1.1") for h in hits for t, p in hits[h]]
    for i, h in enumerate(attackers):
        hits[h] += [(40 + i, "/q")]
        rows += [(h, f"01/Mar/2012:10:00:{40 + i} +0000", "GET", "/q?1", "GET /q?1+SELECT+x+From+y HTTP/1.1")] * 2
    rows += [("z", "01/Mar/2012:10:00:00 +0000", None, "", "-"), ("z", "31/Feb/2012:10:00:00 +0000", "GET", "/a", "select from")]
    log = spark.createDataFrame(rows, "host string, time_raw string, verb string, url string, request string")
    has = {h: sequences(hits[h]) for h in hits}
    want = set()
    for s in set().union(*has.values()):
        n, m = (sum(s in has[h] for h in group) for group in (attackers, hits.keys() - attackers))
        if n > 2 and n / 4 > m / 7:
            want.add((*s, *[None] * (3 - len(s)), n, m))
    found = [tuple(r) for r in attack_steps(log).collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 10
    assert attack_steps(log.where("host = 'z'")).collect() == []


def test_more_hits_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(attacks, "HITS_PER_TASK", 10)
    dealt, repartition = [], type(spark.range(0)).repartition
    monkeypatch.setattr(type(spark.range(0)), "repartition", lambda df, n, *by: dealt.append((n, *by)) or repartition(df, n, *by))
    rows = [(f"h{n % 7}", f"01/Mar/2012:10:{n // 60:02d}:{n % 60:02d} +0000", "GET", f"/{n % 3}", "select from") for n in range(300)]
    found = attack_steps(spark.createDataFrame(rows, "host string, time_raw string, verb string, url string, request string")).collect()
    assert dealt == [(30, "host")] and len(found) == 3 + 9 + 27
