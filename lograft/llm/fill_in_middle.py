"""Texts rearranged so that a model learns to fill in their middle.

A text is cut twice, between words or other characters.  Its output holds the
three pieces behind the marks ``<P>`` (prefix), ``<S>`` (suffix) and ``<M>``
(middle), the middle last.  Texts are moved many at a time: the cuts say how far
each piece moves, a difference array turns that into the shift of every byte,
and one scatter writes all outputs.  A gather along the same shifts, found from
the marks alone, restores the texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.session import read_table

PREFIX, SUFFIX, MIDDLE = (np.frombuffer(mark, np.uint8) for mark in (b"<P>", b"<S>", b"<M>"))
MARK = 3
PLAIN, PSM, SPM = range(3)
FORMS = ("plain", "psm", "spm")
# Texts moved together, in bytes; a longer text is moved alone.
GROUP_BYTES = 4_000_000
# Bytes whose shifts are held at once.
BLOCK = 1_000_000


def draws(text_id: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if text_id is None else text_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def shifted(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of ``size`` bytes goes, block by block, if the bytes from
    ``starts[i]`` (ascending) up to the next start move by ``shifts[i]``."""
    steps = np.diff(shifts, prepend=0)
    carried = 0
    for low in range(0, size, BLOCK):
        high = min(low + BLOCK, size)
        here = slice(*np.searchsorted(starts, (low, high)))
        difference = np.zeros(high - low, np.int64)
        np.add.at(difference, starts[here] - low, steps[here])
        shift = np.cumsum(difference) + carried
        carried = shift[-1]
        yield slice(low, high), np.arange(low, high) + shift


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which a stretch of letters A-Z and a-z, or any other
    character, begins in UTF-8 texts that lie one after another."""
    letter = (data | 32) - np.uint8(97) < 26
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def has_mark(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all marks within the texts, and the text of each."""
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]))
    at = at[np.isin(data[at + 1], [m[1] for m in (PREFIX, SUFFIX, MIDDLE)])]
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + MARK <= offsets[text + 1]
    return at[inside], text[inside]


def places(form: np.ndarray, begin: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix stand in outputs that begin at ``begin``,
    from the lengths of the pieces: one row per text."""
    first = begin + np.where(form == PLAIN, 0, MARK)
    at_prefix = np.where(form == SPM, first + suffix + MARK, first)
    at_suffix = np.where(form == SPM, first, first + prefix + MARK)
    return np.stack([at_prefix, first + prefix + suffix + 2 * MARK, at_suffix], axis=1)


def rearrange(data: np.ndarray, offsets: np.ndarray, drawn: np.ndarray, plain_from: int, spm_below: int):
    """Outputs of texts that lie one after another: their bytes, offsets, forms,
    numbers of units, and the lengths of prefix and middle in characters."""
    size = np.diff(offsets)
    starts = unit_starts(data, offsets)
    first = np.searchsorted(starts, offsets)
    units = np.diff(first)
    form = np.where(drawn[:, 3] % 100 < spm_below, SPM, PSM)
    form[(size == 0) | (drawn[:, 2] % 100 >= plain_from)] = PLAIN
    form[has_mark(data, offsets)[1]] = PLAIN

    cuts = np.sort(drawn[:, :2] % (units + 1)[:, None], axis=1)
    cuts[form == PLAIN] = units[form == PLAIN, None]
    # A cut after the last unit is the end of the text.
    ends = np.append(starts, offsets[-1])
    cut = np.where(cuts < units[:, None], ends[first[:-1, None] + cuts], offsets[1:, None])
    pieces = np.stack([offsets[:-1], cut[:, 0], cut[:, 1]], axis=1)
    lengths = np.diff(np.append(pieces, offsets[1:, None], axis=1), axis=1)

    out_offsets = np.concatenate([[0], np.cumsum(size + np.where(form == PLAIN, 0, 3 * MARK))])
    target = places(form, out_offsets[:-1], *lengths.T)
    out = np.empty(out_offsets[-1], np.uint8)
    for source, to in shifted(pieces.ravel(), (target - pieces).ravel(), len(data)):
        out[to] = data[source]
    for mark, at in zip((PREFIX, MIDDLE, SUFFIX), target[form != PLAIN].T):
        out[at[:, None] - MARK + np.arange(MARK)] = mark
    is_char = (data & 0xC0) != 0x80
    chars = [[np.count_nonzero(is_char[a:b]), np.count_nonzero(is_char[b:c])] for a, b, c in pieces]
    return out, out_offsets, form, units, chars


def put_back(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts, and their offsets, behind outputs of the given forms."""
    moved = form != PLAIN
    at, text = has_mark(data, offsets)
    at = at[moved[text]]
    prefix, middle, suffix = (at[data[at + 1] == m[1]] for m in (PREFIX, MIDDLE, SUFFIX))
    if not len(prefix) == len(middle) == len(suffix) == np.count_nonzero(moved):
        raise ValueError("a rearranged text must hold each mark once")
    lengths = np.zeros((len(form), 3), np.int64)
    lengths[:, 0] = np.diff(offsets)
    spm = form[moved] == SPM
    lengths[moved] = np.stack(
        [np.where(spm, middle, suffix) - prefix, offsets[1:][moved] - middle, np.where(spm, prefix, middle) - suffix], axis=1
    ) - MARK
    text_offsets = np.concatenate([[0], np.cumsum(lengths.sum(axis=1))])
    pieces = text_offsets[:-1, None] + np.cumsum(lengths, axis=1) - lengths
    source = places(form, offsets[:-1], *lengths.T)
    texts = np.empty(text_offsets[-1], np.uint8)
    for target, of in shifted(pieces.ravel(), (source - pieces).ravel(), len(texts)):
        texts[target] = data[of]
    return texts, text_offsets


def _groups(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Stretches of rows with their bytes and offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(int(np.searchsorted(offsets, offsets[low] + GROUP_BYTES, "right")) - 1, low + 1)
        here = offsets[low : high + 1]
        yield slice(low, high), data[here[0] : here[-1]], here - here[0]
        low = high


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def fill_in_middle(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_share: int = 10, spm_share: int = 20
) -> DataFrame:
    """``id``, ``output``, ``form``, ``units``, ``prefix_chars`` and
    ``middle_chars`` of every text of ``df``, one row for each of its rows.

    ``form`` is ``psm`` or ``spm``, after the order of the pieces, or ``plain``
    for a text left as it is: ``plain_share`` in a hundred texts, empty ones and
    those that hold a mark already; the last two columns are NULL there.  Of the
    others, ``spm_share`` in a hundred take that order.  NULL is an empty text.  Cuts depend on the seed and
    the id, so repeated rows come out alike.  Other columns aren't read."""
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "output", "form", "units", "prefix_chars", "middle_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in _groups(batch.column("text")):
                ids = batch.column("id")[rows.start : rows.stop]
                drawn = np.array([draws(i, seed) for i in ids.to_pylist()], np.int64)
                out, out_offsets, form, units, chars = rearrange(data, offsets, drawn, 100 - plain_share, spm_share)
                lengths = [c if f != PLAIN else (None, None) for f, c in zip(form, chars)]
                columns = [ids, _strings(out, out_offsets), pa.array([FORMS[f] for f in form]), pa.array(units, pa.int64())]
                columns += [pa.array([c[i] for c in lengths], pa.int64()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"id {kind}, output string, form string, units long, prefix_chars long, middle_chars long"
    return rows.mapInArrow(run, schema)


def restore_texts(df: DataFrame, keep: Sequence[str] = ("id",), output_col: str = "output", form_col: str = "form") -> DataFrame:
    """The columns ``keep`` and ``restored``, the text that each output was made
    from, told from the output and its form alone."""
    kept = F.struct(*[F.col(f"`{c}`") for c in keep])
    rows = df.select(kept.alias("kept"), F.col(f"`{output_col}`").alias("output"), F.col(f"`{form_col}`").alias("form"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.array([FORMS.index(f) for f in batch.column("form").to_pylist()], np.int64)
            for rows, data, offsets in _groups(batch.column("output")):
                texts = _strings(*put_back(data, offsets, forms[rows]))
                yield pa.RecordBatch.from_arrays([batch.column("kept")[rows.start : rows.stop], texts], names=["kept", "restored"])

    out = rows.mapInArrow(run, f"kept {rows.schema['kept'].dataType.simpleString()}, restored string")
    return out.select("kept.*", "restored")


def middle_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged and restored: digests of both texts."""
    moved = fill_in_middle(read_table(spark, base_dir, "documents"))
    digests = moved.withColumn("output_sha256", F.sha2("output", 256)).withColumnsRenamed({"id": "doc_id", "units": "n"})
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return restore_texts(digests, columns).select(*columns, F.sha2("restored", 256).alias("restored_sha256"))
