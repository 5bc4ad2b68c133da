"""Fingerprints are mergeable and estimate shares of shingles."""

import random

import pytest
from pyspark.sql import functions as F

from lograft.llm import fingerprints as P


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


@pytest.fixture(scope="module")
def pairs(spark):
    pick = random.Random(8)
    say = lambda n: " ".join(f"w{pick.randrange(300)}" for _ in range(n))
    long = say(4000)
    rows = [(long, " ".join(long.split()[1000:1400])), (say(50), say(50)), ("a b c", "a b c"), ("a b", "a c"), (None, ""), ("  ", "\n")]
    rows += [(t := say(600), t[: len(t) // 2] + say(200))]
    return spark.createDataFrame(rows, "a string, b string")


def test_all_hashes_give_exact_shares(pairs):
    a, b = (P.fingerprint(F.col(c), fraction=1) for c in "ab")
    for r in pairs.select("a", "b", P.resemblance(a, b).alias("r"), P.containment(b, a).alias("c")).collect():
        x, y = shingles(r.a), shingles(r.b)
        assert r.r == pytest.approx(len(x & y) / len(x | y))
        assert r.c == pytest.approx(len(x & y) / len(y))


def test_a_fraction_estimates_them_and_is_never_empty(pairs):
    a, b = (P.fingerprint(F.col(c)) for c in "ab")
    rows = pairs.select("a", "b", F.size(a).alias("n"), P.containment(b, a).alias("c"), P.as_text(a).alias("t")).collect()
    assert all(r.n >= 1 and len(r.t) == 12 * r.n for r in rows)
    assert rows[0].c == 1.0 and 1900 < rows[0].n < 2100


def test_short_texts_that_share_half_are_never_strangers(spark):
    pick = random.Random(4)
    say = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    rows = [(f"{kept} {say(7)}", f"{kept} {say(7)}") for kept in (say(18) for _ in range(300))]
    a, b = (P.fingerprint(F.col(c)) for c in "ab")
    assert spark.createDataFrame(rows, "a string, b string").where(P.resemblance(a, b) == 0).count() == 0


def test_the_merged_fingerprint_is_that_of_all_shingles(pairs):
    hashes = F.concat(*[P.shingle_hashes(F.col(c)) for c in "ab"])
    merged = P.merge(*[P.fingerprint(F.col(c)) for c in "ab"])
    assert pairs.select((merged == P.sketch(hashes)).alias("same")).distinct().collect() == [(True,)]
