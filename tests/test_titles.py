"""Merged titles agree with comparing all pairs.  All records are made up."""

from __future__ import annotations

import random
from decimal import Decimal

from lograft.operators.titles import alike_titles, pay_by_merged_title


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def alike(a, b):
    a, b = a.split(" "), b.split(" ")
    free = lambda w: len(w) >= 5 and not any(c.isdigit() for c in w)
    return len(a) == len(b) and all(x == y or (free(x) and free(y) and distance(x, y) <= 1) for x, y in zip(a, b))


def misspelt(rng, title):
    letters = list(title)
    for _ in range(rng.choice((0, 1, 1, 2))):
        i = rng.randrange(len(letters))
        letters[i : i + rng.randrange(2)] = rng.choice(("", "X", "E"))
    return " ".join("".join(letters).split())


def test_links_agree_with_comparing_all_pairs(spark):
    rng = random.Random(6)
    base = ["POLICE OFFICER II", "POLICE OFFICER III", "CLERK", "NURSE", "SENIOR NURSE", "ÖFFNER LEVEL5", "AAAAA", "AAAA"]
    titles = sorted({misspelt(rng, rng.choice(base)) for _ in range(250)})
    found = [tuple(r) for r in alike_titles(spark.createDataFrame([(t,) for t in titles], "title string")).collect()]
    want = {(a, b) for a in titles for b in titles if a < b and alike(a, b)}
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 50


def test_pay_of_merged_titles(spark):
    rows = [("Police  Officer", "10.90"), ("POLICE OFFICER", "20.00"), ("POLICE OFFICR", None), ("POLICE OFICR", "31.00"), ("CLERK I", None), ("CLERK II", "5.50"), ("", "1.00")]
    df = spark.createDataFrame([(t, s and Decimal(s)) for t, s in rows], "job_title string, annual_salary decimal(18,2)")
    assert {tuple(r) for r in pay_by_merged_title(df).collect()} == {
        ("POLICE OFICR", 4, 4, 3, 20), ("CLERK I", 1, 1, 0, None), ("CLERK II", 1, 1, 1, 5), ("", 1, 1, 1, 1)}
    assert pay_by_merged_title(df.limit(0)).collect() == []
