"""Codes agree with comparing every part with every entry."""

import math

import numpy as np
import pytest

from lograft.llm import vector_codes as V


def all_pairs(parts, entries):
    away = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return away.argmin(axis=1), away.min(axis=1)


@pytest.mark.parametrize("spread", [2, 1000])
def test_search_agrees_with_all_pairs(spread):
    rng = np.random.default_rng(5)
    for n in (1, 2, 40, 256):
        entries = rng.integers(-spread, spread + 1, (n, 3))
        parts = rng.integers(-spread, spread + 1, (500, 3))
        index, error = V.OrchardSearch(entries).nearest(parts)
        want = all_pairs(parts, entries)
        assert (index == want[0]).all() and (error == want[1]).all()


def by_hand(rows, parts=4, rounds=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([v for _, v in kept])
    width = whole.shape[1] // parts
    codes, books = [], []
    for p in range(parts):
        part = whole[:, p * width : (p + 1) * width]
        book = part[:256].copy()
        for _ in range(rounds):
            index, _ = all_pairs(part, book)
            for e in set(index.tolist()):
                book[e] = part[index == e].sum(axis=0) // (index == e).sum()
        codes.append(all_pairs(part, book))
        books.append(book)
    return {i: (bytes(int(c[0][k]) for c in codes), int(sum(c[1][k] for c in codes))) for k, (i, _) in enumerate(kept)}, books


def test_codes_and_codebooks(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(size=8)], "x") for i in range(700)]
    rows += [(1000, None, "x"), (1001, [None] + [0.0] * 7, "x"), (1002, [float("nan")] * 8, "x"), (1003, [float("-inf")] * 8, "x")]
    rows += [rows[3]] * 50
    df = spark.createDataFrame(rows, "id long, embedding array<double>, v string").repartition(5)
    codes, books = V.compress_vectors(df, "id")
    want, want_books = by_hand([r[:2] for r in rows])
    found = codes.collect()
    assert len(found) == 750
    assert {r.id: (bytes(r.code), r.error) for r in found} == want
    assert all((a == b).all() for a, b in zip(books, want_books))
    near = V.decode(found[0].code, books) - np.array(dict(r[:2] for r in rows)[found[0].id])
    assert abs((near * V.SCALE) ** 2).sum() < found[0].error + 20 * V.SCALE


def test_tables_without_whole_vectors(spark):
    df = spark.createDataFrame([(1, None), (2, [None, 1.0])], "vec_id long, embedding array<double>")
    for rows in (df, df.limit(0)):
        codes, books = V.compress_vectors(rows)
        assert codes.collect() == [] and books == []
