"""Token-id files: one long array of ids with Elias-Fano coded boundaries.

A data loader maps such a file into memory and jumps to any document.  The
boundaries are a rising sequence, so the lowest bits of each are stored as they
are and the rest as a bitmap with one set bit per document: about two bits and
the logarithm of the mean length for each, where a table of offsets takes 64.
Positions of every 256th set bit lead ``select`` to a document in one step.

Layout of a file: the ids, little-endian, in 2 or 4 bytes each; the document
ids in 8 bytes each, NULL ones first; low bits, bitmap and sampled positions;
a footer of fixed size."""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lograft.llm.token_counts import LETTERS, NUMBERS, UNSETTLED
from lograft.llm.texts import WHITE_SPACE, kept_in_worker, record_batches, schema_text, tokenizer_path
from lograft.session import read_table, run_folder

SAMPLED = 256
MAGIC = b"TOKIDS01"
# Magic, bytes per id, documents, documents without id, ids, low bits per
# boundary, bytes of low bits, bytes of the bitmap, sampled positions.
FOOTER = "<8s8q"
READ_IDS = 4_000_000
SHARD_FIELDS = {"shard": "long", "file": "string", "n_docs": "long", "n_ids": "long"}


class Boundaries:
    """Elias-Fano code of a sequence that never falls; ``select(i)`` is its i-th value."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(count)
        bitmap = np.zeros((top >> low_bits) + count + 1, np.uint8)
        bitmap[ones] = 1
        pack = lambda x: np.packbits(x, bitorder="little")
        return cls(count, low_bits, pack(bits.astype(np.uint8).ravel()), pack(bitmap), ones[::SAMPLED].astype("<i8"))

    def _join(self, first: int, ones: np.ndarray) -> np.ndarray:
        index = np.arange(first, first + len(ones))
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return ((ones - index) << self.low_bits) + (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """Value at index ``i``, from the bitmap between two sampled positions."""
        block = i // SAMPLED
        start = int(self.samples[block]) // 8
        end = int(self.samples[block + 1]) // 8 + 1 if block + 1 < len(self.samples) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start:end], bitorder="little")) + start * 8
        ones = ones[np.searchsorted(ones, self.samples[block]) :]
        return int(self._join(i, ones[i % SAMPLED :][:1])[0])

    def values(self) -> np.ndarray:
        return self._join(0, np.flatnonzero(np.unpackbits(self.high, bitorder="little")))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a path or a URI."""
    if "://" not in uri:
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


WORDS = re.compile(f"[^{WHITE_SPACE}]+")
# How tokenizers of lower-case words split them further, and the same pattern
# for texts whose characters all Unicode versions class alike.
PARTS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PARTS = re.compile(f"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{NUMBERS}]|[^{WHITE_SPACE}{LETTERS}{NUMBERS}]+")


class TextEncoder:
    """Packs the ids of texts, which the tokenizers library encodes.

    Tokenizers that mark word ends drop white space and encode each word by
    itself.  For them a word, or part of one where the tokenizer splits words,
    is encoded once, together with the other new ones of some texts, and looked
    up from then on; others get whole texts."""

    def __init__(self, definition: str, kind: str, most_words: int = 1_000_000, group_chars: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        self.tokenizer, self.kind = Tokenizer.from_str(definition), kind
        spec = json.loads(definition)
        self.by_word = bool(spec["model"].get("end_of_word_suffix"))
        steps = [*(spec["normalizer"] or {}).get("normalizers", []), *(spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self.by_part = {"type": "Lowercase"} in steps and any(s.get("pattern") == {"Regex": PARTS_PATTERN} for s in steps)
        self.known: dict[str, bytes] = {}
        self.most_words, self.group_chars = most_words, group_chars

    def pack(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in encoded]

    def split(self, text: str) -> list[str]:
        # Marks of added tokens, decomposed letters and the final sigma need their context.
        if self.by_part and not (UNSETTLED.search(text) or "<|" in text or "Σ" in text) and is_normalized("NFC", text):
            return PARTS.findall(text.lower())
        return WORDS.findall(text)

    def pack_words(self, texts: list[str]) -> Iterator[bytes]:
        split = [self.split(t) for t in texts]
        if len(self.known) > self.most_words:
            self.known = {}
        new = list(set(chain.from_iterable(split)).difference(self.known))
        self.known.update(zip(new, self.pack(new)))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))

    def __call__(self, texts: Iterator[str]) -> Iterator[bytes]:
        pack, group, size = self.pack_words if self.by_word else self.pack, [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= self.group_chars:
                yield from pack(group)
                group, size = [], 0
        yield from pack(group)


def write_token_files(
    df: DataFrame, tokenizer: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Writes the ids of every text, each followed by ``end_id``, to files in
    ``folder`` in ascending order of ``id_col``, and returns the list of files
    (``shard, file, n_docs, n_ids``), which is kept as a table beside them.

    Each task writes one file under a name of its own.  A task that is run
    again writes another file, and only the file of the attempt that succeeded
    is listed.  NULL texts are empty and still get ``end_id``; NULL ids come
    first; rows with equal ids are all written, ordered by text."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    kind = "<u2" if max(end_id, Tokenizer.from_str(definition).get_vocab_size()) < 2**16 else "<u4"
    shared = df.sparkSession.sparkContext.broadcast({"definition": definition})
    files, path = open_folder(folder)
    files.create_dir(f"{path}/ids", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        encode = kept_in_worker(shared, lambda definition: TextEncoder(definition, kind))
        end = np.array([end_id], kind).tobytes()
        shard = TaskContext.get().partitionId()
        name = f"ids/{shard:06d}-{uuid.uuid4().hex}.ids"
        files, path = open_folder(folder)
        ids, sizes, without_id = [], [], 0
        with files.open_output_stream(f"{path}/{name}") as out:
            while batch is not None:
                without_id += batch.column(0).null_count
                ids.append(batch.column(0).fill_null(0).to_numpy())
                for packed in encode(t.as_py() for t in batch.column(1)):
                    out.write(packed + end)
                    sizes.append(len(packed) // len(end) + 1)
                batch = next(batches, None)
            ends = Boundaries.encode(np.cumsum(sizes, dtype=np.int64))
            for part in (np.concatenate(ids).astype("<i8"), ends.low, ends.high, ends.samples):
                out.write(part.tobytes())
            counts = (len(end), len(sizes), without_id, sum(sizes), ends.low_bits)
            out.write(struct.pack(FOOTER, MAGIC, *counts, len(ends.low), len(ends.high), len(ends.samples)))
        yield from record_batches(iter([(shard, name, len(sizes), sum(sizes))]), SHARD_FIELDS)

    (
        df.select(F.col(f"`{id_col}`").cast("long").alias("i"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("t"))
        .repartitionByRange("i")
        .sortWithinPartitions("i", "t")
        .mapInArrow(write, schema_text(SHARD_FIELDS))
        .write.parquet(f"{folder}/files")
    )
    return df.sparkSession.read.schema(schema_text(SHARD_FIELDS)).parquet(f"{folder}/files")


class TokenFile:
    """One file of ids, open for reading."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        source.seek(size - struct.calcsize(FOOTER))
        magic, self.width, n, self.without_id, self.n_ids, low_bits, low, high, samples = struct.unpack(FOOTER, source.read())
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        source.seek(self.n_ids * self.width)
        self.doc_ids = np.frombuffer(source.read(8 * n), "<i8")
        parts = [np.frombuffer(source.read(k), t) for k, t in ((low, np.uint8), (high, np.uint8), (8 * samples, "<i8"))]
        self.ends = Boundaries(n, low_bits, *parts)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` to before ``end``."""
        self.source.seek(start * self.width)
        return np.frombuffer(self.source.read((end - start) * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        return self.ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Document id, first position and ids of each document, in order,
        read in pieces of about ``READ_IDS`` ids."""
        ends = self.ends.values()
        starts = np.concatenate([[0], ends[:-1]])
        i = 0
        while i < len(ends):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + READ_IDS, "right")))
            ids = self.ids(int(starts[i]), int(ends[j - 1]))
            for k in range(i, j):
                part = ids[starts[k] - starts[i] : ends[k] - starts[i]]
                yield None if k < self.without_id else int(self.doc_ids[k]), int(starts[k]), part
            i = j


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the files of ``folder`` back: for each document its ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (checksum of its ids as little-endian 32-bit integers)."""
    listed = spark.read.schema(schema_text(SHARD_FIELDS)).parquet(f"{folder}/files")
    # One row per file, so the running sum over all files is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = listed.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    fields = {"doc_id": "long", "start": "long", "n_tokens": "long", "ids_crc32": "long"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)

        def rows():
            for batch in batches:
                for name, base in zip(*(c.to_pylist() for c in batch.columns)):
                    with files.open_input_file(f"{path}/{name}") as source:
                        for doc_id, start, ids in TokenFile(source).documents():
                            yield doc_id, base + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())

        yield from record_batches(rows(), fields)

    return placed.repartition(max(1, listed.count())).mapInArrow(read, schema_text(fields))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token-id files and returns what a reader of the
    files finds for each document."""
    folder = run_folder(spark, "token_files")
    write_token_files(read_table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"), 2, folder)
    return read_token_digests(spark, folder)
