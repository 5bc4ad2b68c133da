"""Helpers to run a function of whole texts over a table, batch by batch."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

# White space as tokenizers see it: Unicode's White_Space property, which
# leaves out the separators U+001C to U+001F that ``str.split`` splits at.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def kept_in_worker(shared: Broadcast, build: Callable[[str], object]) -> object:
    """``build(shared.value["definition"])``, built once in each Python worker.

    A worker keeps the dictionary of a broadcast from task to task, and with it
    the object and all it has learned from the texts so far."""
    if "built" not in shared.value:
        shared.value["built"] = build(shared.value["definition"])
    return shared.value["built"]


def record_batches(
    rows: Iterator[tuple], fields: dict[str, str], batch_rows: int = 20_000
) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the tuples that ``rows`` yields, one value per field."""
    types = [ARROW_TYPES[kind] for kind in fields.values()]

    def batch(held: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*held)) if held else [()] * len(types)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=list(fields)
        )

    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= batch_rows:
            yield batch(held)
            held = []
    if held:
        yield batch(held)


def schema_text(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields.items())


def map_texts(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    make: Callable[[], Callable[[str], tuple]],
    fields: dict[str, str],
) -> DataFrame:
    """One row per row of ``df``: its ``keys`` and what a function finds in its text.

    ``make`` is called once per task and returns the function, which gets one
    whole text (NULL: the empty text) and returns one value per field.  Other
    columns of ``df`` are not read.  Memory holds one Arrow batch at a time."""
    names = [f"k{i}" for i in range(len(keys))]
    narrow = df.select(
        *[F.col(f"`{k}`").alias(n) for k, n in zip(keys, names)],
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"),
    )
    types = [ARROW_TYPES[kind] for kind in fields.values()]
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        for batch in batches:
            found = [measure(t.as_py()) for t in batch.column(len(names))]
            columns = list(zip(*found)) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=[*names, *fields],
            )

    out = narrow.mapInArrow(run, f"{key_schema}, {schema_text(fields)}" if keys else schema_text(fields))
    return out.select(*[F.col(n).alias(k) for k, n in zip(keys, names)], *fields)
