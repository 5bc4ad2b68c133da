"""Removed bytes agree with comparing all strings of the window's length."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from lograft.llm import repeated_text as R


def by_comparison(texts, window):
    """Bytes, removed bytes, removed stretches and the rest of each text."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if times[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_matches_are_the_longest_common_beginnings(seed):
    pick = random.Random(seed)
    texts = [bytes(pick.choice(b"ab" if seed % 2 else b"\0ab\xff") for _ in range(pick.randint(1, 40))) for _ in range(pick.randint(1, 9))]
    suffixes = [t[i:] for t in texts for i in range(len(t))]
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    want = [max((common(a, b) for j, b in enumerate(suffixes) if i != j), default=0) for i, a in enumerate(suffixes)]
    assert R.RunIndex(texts).matches().tolist() == want


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(2)
    say = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    passage, page = say(90), say(400)
    texts = [say(pick.choice([0, 10, 39, 200])) for _ in range(15)]
    texts += [say(30) + passage + say(20), passage[5:], passage[:70] + "!" + passage[71:], say(50) + passage[:38], page, page]
    texts += [page[:200] + pick.choice("xyz") + page[200 + i :] for i in range(12)]
    return [*texts, None, "", "z" * 3000, "xy" * 100, say(60) * 2, texts[3]]


@pytest.mark.parametrize("most_segments", [5000, 2])
def test_agrees_with_comparing_all_strings(spark, texts, monkeypatch, most_segments):
    monkeypatch.setattr(R.repeated_spans, "__defaults__", (2_000, most_segments))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.remove_repeats(df, window=40).collect()}
    want = by_comparison(texts, 40)
    assert [got[i] for i in range(len(texts))] == want


def test_windows_have_hashes_of_their_own():
    pick = random.Random(6)
    data = np.frombuffer(bytes(pick.choice(b"ab") for _ in range(20_000)), np.uint8)
    hashes = R.Cutter(40).windows(data)
    assert len(set(hashes.tolist())) == len({data[i : i + 40].tobytes() for i in range(len(data) - 39)})
    assert R.Cutter(40).windows(data[7:])[:100].tolist() == hashes[7:107].tolist()


def test_long_texts_are_cut_into_pieces(monkeypatch):
    monkeypatch.setattr(R, "PIECE_BYTES", 100)
    pick = random.Random(4)
    texts = [bytes(pick.choice(b"abcd") for _ in range(n)) for n in (30, 950, 41, 40, 0, 333)]
    windows = Counter()
    for numbers, starts, sizes, *_ in R.Cutter(40).segments(iter(texts)):
        for number, start, size in zip(numbers, starts, sizes):
            windows.update((number, i) for i in range(start, start + size - 39))
    assert windows == Counter((k, i) for k, t in enumerate(texts) for i in range(len(t) - 39))


def test_repeated_rows_rows_without_id_and_none(spark):
    long = "".join(chr(97 + i * i % 26) for i in range(60))
    df = spark.createDataFrame([(1, long), (1, long), (None, "short"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in R.remove_repeats(df, window=40).collect()) == [0, 0, 60, 60]
    assert R.remove_repeats(df.limit(0)).collect() == []


def test_the_largest_index_fits_in_a_task():
    # Made-up copies of one passage, each with a change of its own.
    pick = random.Random(9)
    batch_bytes, most_segments = R.repeated_spans.__defaults__
    longest = R.SEGMENT_WINDOWS + R.WINDOW - 1
    passage = bytes(pick.choice(b"abcdefgh") for _ in range(longest))
    texts = [passage[:i] + b"!" + passage[i + 1 :] for i in (pick.randrange(longest) for _ in range(batch_bytes // longest + most_segments))]
    tracemalloc.start()
    R.RunIndex(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300_000_000
