"""Searches from an index agree with reading every text.  All texts are made up."""

from __future__ import annotations

import math
import random
import re

from lograft.operators.search import read_postings, search, write_index


def test_phrases_and_words_agree_with_a_plain_search(spark, tmp_path):
    rng = random.Random(1)
    texts = [rng.choice((" ", "-", ", ")).join(rng.choice(("Tea", "tea", "Röst", "x1", "de", "teas")) for _ in range(rng.randrange(9))) for _ in range(120)]
    texts += ["", "...", texts[5], texts[5]]
    write_index(spark.createDataFrame([("f", t) for t in texts], "file string, line string").repartition(3), f"{tmp_path}/index")
    found = search(spark, f"{tmp_path}/index", ["tea tea", "RÖST, x1 de", "absent tea"], ["de absent", "Röst tea", "tea tea", "--"]).collect()

    split = [re.findall(r"[^\W_]+", t.lower()) for t in texts]
    want = []
    for asked, exact in (("tea tea", 1), ("RÖST, x1 de", 1), ("absent tea", 1), ("de absent", 0), ("Röst tea", 0), ("tea tea", 0)):
        terms = re.findall(r"[^\W_]+", asked.lower())
        for text, held in zip(texts, split):
            if f" {' '.join(terms)} " in f" {' '.join(held)} " if exact else set(terms) & set(held):
                rarity = {t: math.log(len(texts) / max(1, sum(t in s for s in split))) for t in set(terms)}
                want.append((asked, text, round(sum(held.count(t) * r for t, r in rarity.items()), 6)))
    assert sorted((r.search, r.line, round(r.score, 6)) for r in found) == sorted(want) and len(want) > 100
    for a, b in zip(found, found[1:]):
        assert (a.search, -a.score) <= (b.search, -b.score)


def test_a_search_reads_only_the_parts_of_its_words(spark, tmp_path):
    lines = spark.range(300).selectExpr("'f' AS file", "concat('w', id, ' common') AS line")
    write_index(lines, f"{tmp_path}/index")
    few = read_postings(spark, f"{tmp_path}/index", ["w7", "common"])
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan and re.search(r"PushedFilters: \[.*In\(word", plan)
    assert few.count() == 301
