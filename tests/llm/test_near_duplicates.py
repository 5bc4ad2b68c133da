"""Classes of near duplicates agree with comparing all pairs."""

import random

import numpy as np
import pytest

from lograft.llm.near_duplicates import distinct, drop_near_duplicates, near_duplicates, prob_minhash, unsettled


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def all_pairs(rows):
    """Lowest id of the class of each row, by comparing every pair."""
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [min(rows[k][0] for k in range(len(rows)) if label[k] == label[i]) for i in range(len(rows))]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    say = lambda n: [f"w{pick.randrange(400)}" for _ in range(n)]
    texts = []
    for _ in range(25):
        base = say(pick.choice([20, 60, 150, 400]))
        for _ in range(pick.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 1, 2, 5, 12])):
                copy[pick.randrange(len(copy))] = "edit" + str(pick.randrange(1000))
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "one two", "one  two", "one two three", texts[0], " ".join(["again and again it says"] * 3000)]
    pick.shuffle(texts)
    return list(enumerate(texts))


def test_classes_agree_with_comparing_all_pairs(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _class string")
    got = near_duplicates(df).collect()
    assert {r.doc_id: r._class for r in got} == {r[0]: c for r, c in zip(rows, all_pairs(rows))}
    assert sorted(r.doc_id for r in got if r._first) == sorted(set(all_pairs(rows)))
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(all_pairs(rows)))


def test_copies_that_repeat_a_passage_more_often(spark):
    pick, texts = random.Random(5), []
    for _ in range(8):
        words = [f"w{pick.randrange(10**6)}" for _ in range(150)]
        footer = [f"w{pick.randrange(10**6)}" for _ in range(15)]
        texts += [" ".join(words), " ".join(words + words[100:] * 50), " ".join(words + footer * 100)]
    rows = list(enumerate(texts))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r._class for r in got} == dict(enumerate(all_pairs(rows))) == {i: i - i % 3 for i in range(24)}


def test_twins_among_many_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr("lograft.llm.near_duplicates.BLOCK", 100, raising=False)
    pick, texts = random.Random(3), []
    template = [f"w{i}" for i in range(100)]
    for n in range(150):
        words = list(template)
        for k in pick.sample(range(5, 95), 2):
            words[k] = f"own{n}"
        texts += [" ".join(words), " ".join([*words, f"more{n}"])]
    rows = list(enumerate(texts))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r._class for r in got} == dict(enumerate(all_pairs(rows)))


def test_members_are_compared_in_full_once(spark):
    buckets = {10: [1, 2], 11: [1, 2, 3], 12: [3, 1, 2], 13: [1, 2, 4], 14: [4, 5, 6], 15: [2, 3, 4, 5]}
    crowded = spark.createDataFrame([(b, r, len(m)) for b, m in buckets.items() for r in m], "band long, _row long, size long")
    labels = spark.createDataFrame([(4, 4), (5, 4), (6, 4)], "node long, label long")
    sets = spark.createDataFrame([(r, [r]) for r in range(1, 7)], "_row long, _set array<long>")
    found = {}
    for r in unsettled(crowded, labels, sets).collect():
        found.setdefault(r.band, []).append(r._row)
    assert {b: sorted(m) for b, m in found.items()} == {11: [1, 2, 3], 13: [1, 2, 4], 15: [2, 3, 4, 5]}


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "other words stand here now"), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(df).collect()), key=repr) == [(1, "a b c d e f"), (2, None), (None, rows[3][1])]
    assert near_duplicates(df).count() == len(rows)
    assert near_duplicates(df.limit(0)).collect() == []


def test_registers_estimate_the_similarity():
    words = np.random.default_rng(1).integers(0, 2**62, 1200)
    a, b = words[:1000], words[200:]
    registers = prob_minhash(np.repeat([0, 1, 2], [1000, 1000, 1]), np.concatenate([a, b, a[:1]]), 3)
    assert abs((registers[0] == registers[1]).mean() - 800 / 1200) < 0.13
    assert set(registers[2]) == {a[0]}


def test_registers_depend_neither_on_repeats_nor_on_other_texts():
    rng = np.random.default_rng(2)
    texts = [rng.integers(-(2**62), 2**62, n) for n in (1, 3, 40, 2000, 0, 7)]
    repeated = [rng.permutation(np.concatenate([t, t, t[:5]])) for t in texts]
    together = prob_minhash(np.repeat(range(6), [len(t) for t in repeated]), np.concatenate(repeated), 6)
    alone = [prob_minhash(np.zeros(len(t), np.int64), t, 1)[0] for t in texts]
    assert (together == alone).all()
    assert distinct(np.array([7, 3, 7, 5, 3])).size == 3 and distinct(np.array([], np.uint64)).size == 0


def test_equal_rows_and_columns_named_like_internal_ones(spark):
    rows = [(1, "one text in a thousand copies", "k", "d", "r")] * 1000 + [(2, "another text that stands alone", "k", "d", "r")]
    df = spark.createDataFrame(rows, "doc_id long, text string, _key string, _digest string, row string")
    assert sorted(map(tuple, drop_near_duplicates(df).collect())) == sorted(set(rows))
