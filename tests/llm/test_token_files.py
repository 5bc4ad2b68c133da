"""Token files read back exactly, document by document."""

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from tokenizers import Tokenizer

from lograft.llm import token_files as T
from lograft.llm.texts import tokenizer_path

TOKENIZER = "word_bpe_49k.json"
TEXTS = ["", None, "One  two\nthree", "x" * 3000, "a<|endoftext|>b <|STARTOFTEXT|>", "Ünïcode ΣΑΣ éa \x1cb\x1d \x85c", "it's 42!?"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=700))
def test_boundaries_give_every_value_back(steps):
    values = np.cumsum(np.array(steps, np.int64), dtype=np.int64)
    code = T.Boundaries.encode(values)
    assert code.values().tolist() == values.tolist()
    for i in {0, len(values) // 2, len(values) - 1} if steps else ():
        assert code.select(i) == values[i]


def test_files_hold_what_the_library_encodes(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    rows = [(i * 3, t, "x") for i, t in reversed(list(enumerate(TEXTS)))] + [(None, "no id", "x"), (6, "One  two\nthree", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string")
    folder = f"file://{tmp_path}/out"
    listed = T.write_token_files(df, tokenizer_path(TOKENIZER), 2, folder)
    assert sum(r.n_docs for r in listed.collect()) == len(rows)

    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = sorted(map(tuple, T.read_token_digests(spark, folder).collect()), key=lambda r: r[1])
    assert got == want

    first = min(listed.collect(), key=lambda r: r.shard)
    with fs.LocalFileSystem().open_input_file(f"{tmp_path}/out/{first.file}") as source:
        file = T.TokenFile(source)
        for i, (_, _, ids) in enumerate(file.documents()):
            assert file.document(i).tolist() == ids.tolist()


def test_no_rows(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert T.write_token_files(df, tokenizer_path(TOKENIZER), 2, f"{tmp_path}/none").collect() == []
    assert T.read_token_digests(spark, f"{tmp_path}/none").collect() == []
