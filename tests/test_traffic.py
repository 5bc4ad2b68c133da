"""Long-term traffic reports against direct computations.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from lograft.operators import text as X


def log_of(spark, days):
    rows = [(f"{day:%d/%b/%Y}:10:00:00 +0000",) for day, n in days for _ in range(n)]
    return spark.createDataFrame(rows, "time_raw string")


def dense_ranks(hits):
    pages = sorted({p for pair in hits for p in pair})
    moves = np.zeros((len(pages), len(pages)))
    for (a, b), n in hits.items():
        moves[pages.index(b), pages.index(a)] += n
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / len(pages))
    n = len(pages)
    return dict(zip(pages, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_phrases_by_a_table_counted_by_hand(spark):
    lines = ["New -- York  grew"] * 5 + ["the new house", "york the new", "new york", "single", ""]
    found = X.fixed_phrases(spark.createDataFrame([(line,) for line in lines], "line string"), least_score=0).collect()
    # new york 6, york grew 5, the new 2, new house 1, york the 1: 15 pairs.
    score = lambda table, n: 2 * sum(o * math.log(o * n / (r * c)) for o, r, c in table if o)
    want = {("new", "york"): (6, score([(6, 7, 6), (1, 7, 9), (0, 8, 6), (8, 8, 9)], 15)), ("york", "grew"): (5, score([(5, 6, 5), (1, 6, 10), (0, 9, 5), (9, 9, 10)], 15))}
    assert {(r.first_word, r.second_word): (r.n, pytest.approx(r.score)) for r in found} == want
