"""Token counts agree with the tokenizers library on ordinary and odd texts."""

from tokenizers import Tokenizer

from lograft.llm.texts import tokenizer_path
from lograft.llm.token_counts import count_tokens, merged_length

TEXTS = [
    "", None, " ", "\n\n", "a", "The  cat\tsat.\n\n  It's 12,345 o'clock!", "x" * 5000, "ab" * 3000 + " end",
    "before<|endoftext|>after <|endoftext|>", "<|endoftext", "naïve café ÀÉ", "日本語のテキスト 한국어", "\x1c a\x1db \x85c d",
    "👩‍👩‍👧 family", "  leading", "trailing  ", "a \n b", "՘႔0 rare letters", "\x00nul", "'ll I'LL don't",
]


def test_merges_the_lowest_rank_first_and_the_leftmost_of_equals():
    a, b, c, bc, abc, aa = range(6)
    merges = {(a, b): (1, 9), (b, c): (0, bc), (a, bc): (2, abc), (a, a): (3, aa)}
    assert merged_length([a, b, c], merges) == 1
    assert merged_length([a, a, a], merges) == 2
    assert merged_length([a, a, a, a], merges) == 2
    assert merged_length([], merges) == 0


def test_counts_agree_with_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(df, path, limit=512).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 512), repr(text)[:40]


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(df, tokenizer_path("byte_bpe_50k.json"), limit=512).collect() == []


def test_every_document_agrees_with_the_library(spark, sf_small):
    from lograft.llm.token_counts import token_counts

    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    got = {r.doc_id: r.n_tokens for r in token_counts(spark, sf_small).collect()}
    assert got == {i: len(library.encode(t or "").ids) for i, t in texts.items()}
