"""Rearranged texts agree with a rearrangement text by text, and read back."""

import hashlib
import re

import numpy as np
import pytest

from lograft.llm import fill_in_middle as M

# Made up for the test, some with the marks of the format in them.
TEXTS = ["", None, "one", "two words", "é", "Größe 12, naïve – 漢字 ok", "a <P> b", "x<S>", "<M", ">S><", "a\nb\r\n\tc", "don't " * 3000, "<", "P>q", "漢" * 50]


def one_by_one(text_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{text_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", n, None, None
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", n, len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", n, len(prefix), len(middle)


@pytest.mark.parametrize("block,group", [(M.BLOCK, M.GROUP_BYTES), (7, 20)])
def test_many_texts_at_once_agree_with_one_by_one(monkeypatch, block, group):
    monkeypatch.setattr(M, "BLOCK", block)
    monkeypatch.setattr(M, "GROUP_BYTES", group)
    import pyarrow as pa

    rows = list(enumerate(TEXTS * (20 if block > 7 else 1)))
    texts = pa.array(["left out", *[t for _, t in rows]])[1:]
    for part, data, offsets in M._groups(texts):
        drawn = np.array([M.draws(i, 1) for i, _ in rows[part]], np.int64)
        out, out_offsets, form, units, chars = M.rearrange(data, offsets, drawn, 90, 20)
        found = M._strings(out, out_offsets).to_pylist()
        for (i, text), output, f, n, c in zip(rows[part], found, form, units, chars):
            lengths = (None, None) if f == M.PLAIN else tuple(c)
            assert (output, M.FORMS[f], n, *lengths) == one_by_one(i, text)
        restored = M._strings(*M.put_back(out, out_offsets, form)).to_pylist()
        assert restored == [t or "" for _, t in rows[part]]


def test_rows_with_repeats_and_other_columns(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(TEXTS)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, form string, kept string")
    moved = M.fill_in_middle(df)
    want = sorted(((i, *one_by_one(i, t)) for i, t, *_ in rows), key=repr)
    assert sorted(map(tuple, moved.collect()), key=repr) == want
    back = M.restore_texts(moved)
    assert sorted(map(tuple, back.collect())) == sorted((i, t or "") for i, t, *_ in rows)
    assert M.fill_in_middle(df.limit(0)).collect() == []


def test_an_output_without_its_marks_is_refused():
    data = np.frombuffer(b"no marks", np.uint8)
    with pytest.raises(ValueError):
        M.put_back(data, np.array([0, 8]), np.array([M.PSM]))
