"""The passage search finds what a plain comparison of all windows finds."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lograft.llm.decontamination import drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    own, hits, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        n = min(window, len(other))
        stretches = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in stretches:
                hits.update(range(i, i + n))
                found.add("" if item is None else str(item))
    return len(own), sorted(hits), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(5)
    say = lambda n: " ".join(pick.choice(["a", "b", "c", "Dé", "e1"]) for _ in range(n))
    items = [(i, say(pick.choice([3, 9, 10, 14, 30]))) for i in range(12)] + [(3, say(12)), (None, say(11)), (90, None), (91, "...")]
    texts = [say(pick.choice([0, 2, 12, 60, 300])) for _ in range(30)]
    texts += [None, "", items[4][1].upper().replace(" ", " -- "), f"{say(5)}\n{items[4][1]}, {say(9)}", "e1"]
    rows = [(i % 33, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    return rows, items, docs, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [4_000_000, 250])
def test_finds_what_comparing_all_windows_finds(tables, block_bytes):
    rows, items, docs, benchmark = tables
    got = find_passages(docs, benchmark, block_bytes=block_bytes).collect()
    want = [(doc_id, *brute_force(text, items)) for doc_id, text, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_drops_documents_with_a_passage_and_keeps_all_columns(tables):
    rows, items, docs, benchmark = tables
    long_items = benchmark.where(F.length("text") > 25)
    kept = drop_contaminated(docs, long_items)
    listed = [tuple(r) for r in long_items.collect()]
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([r for r in rows if not brute_force(r[1], listed)[1]], key=repr)


def test_empty_tables(spark, tables):
    _, _, docs, benchmark = tables
    assert find_passages(docs.limit(0), benchmark).collect() == []
    assert all(not r.hits for r in find_passages(docs, benchmark.limit(0)).collect())
