"""Vectors compressed to one byte for each of a few equal parts.

Every part position has a codebook of typical parts; a vector is stored as the
indexes of its parts' nearest entries.  The nearest entry is found by Orchard's
search: each entry keeps a list of all others, nearest first.  A search holds
its best entry so far and walks that entry's list; whenever it meets a nearer
entry, it goes on in the list of that one.  It ends where the list is more than
twice as far from the best entry as the searched part, since by the triangle
inequality nothing behind can be nearer.  Many parts search at a time.

All arithmetic is on integers, so codes don't depend on how rows are dealt out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.session import read_table, run_folder

SCALE = 1024
# Largest scaled component for which all squared distances fit into 64 bits.
MOST = 2**26


class OrchardSearch:
    """Nearest entry of one codebook for many vectors at a time."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        away = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.lists = np.argsort(away, axis=1, kind="stable")
        self.away = np.take_along_axis(away, self.lists, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry, the lowest where several are, and its
        squared distance, for each row of ``parts``."""
        best = np.zeros(len(parts), np.int64)
        error = ((parts - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(parts), len(self.entries)), bool)
        visited[:, 0] = True
        place = np.zeros(len(parts), np.int64)
        open_rows = np.arange(len(parts))
        while len(open_rows):
            at, of = place[open_rows], best[open_rows]
            # Twice the distance is four times its square; at exactly twice, an
            # entry may still be as near as the best one and have a lower index.
            on = self.away[of, at] <= 4 * error[open_rows]
            open_rows, at, of = open_rows[on], at[on], of[on]
            entry = self.lists[of, at]
            place[open_rows] += 1
            new = ~visited[open_rows, entry]
            rows, entry = open_rows[new], entry[new]
            visited[rows, entry] = True
            found = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < error[rows]) | ((found == error[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], error[rows], place[rows] = entry[better], found[better], 0
            open_rows = open_rows[place[open_rows] < len(self.entries)]
        return best, error


def whole_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``, the scaled integer components, of the rows whose vector
    and all of its components are there and finite."""
    vector = F.col(f"`{vector_col}`")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return df.where(vector.isNotNull() & ~bad).select(F.col(f"`{id_col}`").alias("id"), scaled.alias("v"))


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(flat) != len(vectors) * dims or len(vectors) and (np.diff(vectors.offsets.to_numpy()) != dims).any():
        raise ValueError(f"vectors must all have {dims} components")
    if len(flat) and max(flat.max(), -flat.min()) > MOST:
        raise ValueError(f"components must lie within {MOST / SCALE:g} of zero")
    return flat.reshape(len(vectors), dims)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """A codebook for each of ``parts`` equal parts of the rows of ``whole_vectors``.

    It begins with the parts of the ``entries`` smallest ids; each round gives
    every entry the mean, rounded down, of all parts nearest to it; an entry
    without any stays.  Tasks add up their own parts first, so only one row per
    entry and task is shuffled, and one per entry reaches the driver."""
    first = [r.v for r in vectors.orderBy("id", "v").limit(entries).collect()]
    if not first:
        return []
    if len({len(v) for v in first}) > 1 or len(first[0]) % parts:
        raise ValueError(f"vectors must all have the same number of components, a multiple of {parts}")
    dims, width = len(first[0]), len(first[0]) // parts
    books = [np.array(first, np.int64)[:, p * width : (p + 1) * width] for p in range(parts)]
    for _ in range(rounds):
        now = books

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = [OrchardSearch(b) for b in now]
            sums = np.zeros((parts, len(first), width + 1), np.int64)
            for batch in batches:
                rows = _matrix(batch.column("v"), dims)
                for p, search in enumerate(searches):
                    part = rows[:, p * width : (p + 1) * width]
                    index, _ = search.nearest(part)
                    np.add.at(sums[p], index, np.append(part, np.ones((len(part), 1), np.int64), axis=1))
            used = np.argwhere(sums[:, :, -1])
            columns = [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(list(sums[used[:, 0], used[:, 1]]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "sums"])

        totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width + 1)]
        summed = vectors.select("v").mapInArrow(add_up, "part long, entry long, sums array<long>").groupBy("part", "entry").agg(*totals)
        books = [b.copy() for b in now]
        for part, entry, *sums, count in summed.collect():
            books[part][entry] = [int(s) // int(count) for s in sums]
    return books


def encode(vectors: DataFrame, books: Sequence[np.ndarray]) -> DataFrame:
    """``id``, ``code``, a byte per part, and ``error``, the summed squared
    distance of its parts from their entries, of the rows of ``whole_vectors``."""
    kind = vectors.schema["id"].dataType.simpleString()
    width = books[0].shape[1] if books else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [OrchardSearch(b) for b in books]
        for batch in batches:
            rows = _matrix(batch.column("v"), width * len(books))
            found = [s.nearest(rows[:, p * width : (p + 1) * width]) for p, s in enumerate(searches)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = sum(e for _, e in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], names=["id", "code", "error"]
            )

    return vectors.mapInArrow(run, f"id {kind}, code binary, error long")


def decode(code: bytes, books: Sequence[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[index] for book, index in zip(books, code)]) / SCALE


def compress_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of the vectors of ``df`` and the codebooks to read them with.

    Rows without a vector, or with a component that is NULL or not finite, are
    left out; repeated rows count each time; a table without whole vectors has
    no codes and no codebooks.  Vectors of different lengths, or with components
    beyond 65,536, are refused.  The integer vectors are kept as a table, which
    every round reads.  Other columns aren't read."""
    folder = run_folder(df.sparkSession, "vector_codes")
    whole = whole_vectors(df, id_col, vector_col)
    whole.write.parquet(folder)
    kept = df.sparkSession.read.schema(whole.schema).parquet(folder)
    books = fit_codebooks(kept, parts)
    return encode(kept, books), books


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings with their error, the error of all that have the
    same label, and a digest of the codebooks."""
    rows = read_table(spark, base_dir, "embeddings")
    codes, books = compress_vectors(rows.select(F.struct("vec_id", "label").alias("key"), "embedding"), "key")
    folder = run_folder(spark, "embedding_codes")
    codes.select("id.*", "code", "error").write.parquet(folder)
    coded = spark.read.schema("vec_id long, label int, code binary, error long").parquet(folder)
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
