"""Token counts of whole texts by byte-pair merging.

The count of a piece of text needs no token ids: it is the number of initial
symbols less the number of merges.  Merges are found with a heap of adjacent
pairs and a linked list of symbols, so a piece of n symbols takes O(n log n)
steps, however long a run without spaces is."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from lograft.llm.texts import WHITE_SPACE, kept_in_worker, map_texts, tokenizer_path
from lograft.session import read_table

# Unicode versions agree on letters and numbers in these ranges (Latin, Greek,
# Cyrillic and general punctuation); the tokenizer's own splitter takes other texts.
SETTLED = [*range(0x530), *range(0x2010, 0x2060)]
UNSETTLED = re.compile("[^\0-\u052f\u2010-\u205f]")
LETTERS = "".join(chr(c) for c in SETTLED if unicodedata.category(chr(c))[0] == "L")
NUMBERS = "".join(chr(c) for c in SETTLED if unicodedata.category(chr(c))[0] == "N")
PIECES = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{WHITE_SPACE}{LETTERS}{NUMBERS}]+"
    f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)


def merged_length(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Number of symbols left when the adjacent pair of lowest rank, the
    leftmost of equals, is merged again and again.  ``merges`` gives the rank
    of each pair that may merge, and the symbol it becomes."""
    end = left_over = len(symbols)
    symbols = [*symbols, -1]
    after, before = list(range(1, end + 2)), list(range(-1, end))
    found = map(merges.get, zip(symbols, symbols[1:]))
    heap = [(merge, i) for i, merge in enumerate(found) if merge]
    heapq.heapify(heap)
    while heap:
        merge, i = heapq.heappop(heap)
        j = after[i]
        # An entry is stale once either side has become part of another symbol.
        if merges.get((symbols[i], symbols[j])) is not merge:
            continue
        symbols[i], symbols[j] = merge[1], -1
        left_over -= 1
        after[i] = k = after[j]
        before[k] = i
        if new := merges.get((merge[1], symbols[k])):
            heapq.heappush(heap, (new, i))
        if i and (new := merges.get((symbols[before[i]], merge[1]))):
            heapq.heappush(heap, (new, before[i]))
    return left_over


class PieceCounts(dict):
    """Token counts of the pieces seen so far, each computed when first asked for."""

    def __init__(self, symbols: list[int], merges: dict, most: int = 1_000_000):
        super().__init__()
        self.symbols, self.merges, self.most = symbols, merges, most

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
        count = merged_length([self.symbols[b] for b in piece.encode()], self.merges)
        if len(piece) < 100:
            self[piece] = count
        return count


def token_counter(definition: str) -> Callable[[str], int]:
    """Function that counts the tokens of a text under a byte-level BPE
    tokenizer, given as the text of its JSON file.  Strings of the added
    tokens inside a text count as one token each, as the tokenizers library
    has it by default."""
    spec = json.loads(definition)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
    vocabulary, split = spec["model"]["vocab"], ByteLevel(add_prefix_space=False).pre_tokenize_str
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
    # The vocabulary names each byte by a printable character, in byte order
    # for printable bytes and then from U+0100 on for the others.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    names = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    counts = PieceCounts([vocabulary[names[b]] for b in range(256)], merges)
    added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
    special = re.compile("|".join(map(re.escape, added)) or "(?!)")

    def pieces(text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[start:end] for _, (start, end) in split(text)]
        return PIECES.findall(text)

    def count(text: str) -> int:
        plain = special.split(text)
        return len(plain) - 1 + sum(sum(map(counts.__getitem__, pieces(p))) for p in plain)

    return count


def count_tokens(
    df: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Size of every text: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a tokenizer's JSON file on the machine that
    plans the job; its content travels with the tasks.  No begin, end or other
    tokens are added.  A NULL text is empty and has no tokens; repeated rows
    give repeated results, and a table without rows gives none."""
    with open(tokenizer, encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast({"definition": f.read()})

    def make():
        count = kept_in_worker(shared, token_counter)

        def measure(text: str) -> tuple:
            n = count(text)
            return len(text.encode()), n, n > limit

        return measure

    return map_texts(df, [id_col], text_col, make, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"})


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 512."""
    return count_tokens(read_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=512)
