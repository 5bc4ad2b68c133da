"""Removal of long strings that a corpus contains more than once.

Every string of ``window`` bytes that also starts anywhere else, in the same
text or another, is marked, and all marked bytes are removed.

An index of the whole corpus would fit no machine, so the texts are cut such
that equal strings meet.  The lowest hash among the short stretches inside a
window is its anchor; equal windows have equal anchors, and neighbouring windows
mostly share one, so a text falls into segments of windows with one anchor.
Anchors that occur once hold no repeat and are dropped.

The segments of the other anchors are indexed in batches.  The Burrows-Wheeler
transform of repetitive text has few runs, and it is enough to know, at the ends
of its runs, how far a position agrees with its neighbours in suffix order:
within a run each next position of the text agrees for one byte less.  One pass
over the text so gives the longest match of every position, and those of at
least ``window`` bytes are repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.near_duplicates import mixed, staged
from lograft.session import read_table, run_folder

WINDOW = 400
PIECE_BYTES = 250_000
SEGMENT_WINDOWS = 1024
BASE = 0x9E3779B97F4A7C15


class Cutter:
    """Cuts texts into segments of neighbouring windows with the same anchor."""

    def __init__(self, window: int):
        self.window, self.gram = window, max(1, window // 4)
        size = PIECE_BYTES + window
        power = lambda base: np.cumprod(np.array([1] + size * [base], np.uint64), dtype=np.uint64)
        self.powers, self.inverse = power(BASE), power(pow(BASE, -1, 2**64))
        self.codes = mixed(np.arange(1, 257, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[data] * self.powers[: len(data)])])

    def hashes(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.inverse[: len(sums)][start])

    def windows(self, data: np.ndarray) -> np.ndarray:
        """Hash of each window of ``data``."""
        n = len(data) - self.window + 1
        return self.hashes(self.sums(data), slice(0, n), slice(self.window, None))

    def pieces(self, texts: Iterator[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
        """Texts joined, and long ones divided, to pieces of bounded size, with
        the number, offset in the text and length of each part."""
        parts, held, size = [], [], 0
        for number, text in enumerate(texts):
            for offset in range(0, max(len(text) - self.window, 0) + 1, PIECE_BYTES):
                part = text[offset : offset + PIECE_BYTES + self.window - 1]
                if size + len(part) > PIECE_BYTES + self.window and parts:
                    yield parts, b"".join(held)
                    parts, held, size = [], [], 0
                parts.append((number, offset, len(part)))
                held.append(part)
                size += len(part)
        if parts:
            yield parts, b"".join(held)

    def segments(self, texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Number of the text, start, length, anchor and hash of each segment,
        and whether its anchor may occur in it twice."""
        for parts, joined in self.pieces(texts):
            data = np.frombuffer(joined, np.uint8)
            if len(data) < self.window:
                continue
            sums, span = self.sums(data), self.window - self.gram + 1
            n = len(data) - self.gram + 1
            grams = self.hashes(sums, slice(0, n), slice(self.gram, None))
            lowest = sliding_minimum(grams, span)
            lengths = np.array([p[2] for p in parts])
            begins = np.cumsum(lengths) - lengths
            part = np.repeat(np.arange(len(parts)), lengths)[: len(lowest)]
            valid = np.arange(len(lowest)) + self.window <= (begins + lengths)[part]
            new = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | ~valid[:-1]]) & valid
            starts = np.flatnonzero(new)
            ends = np.flatnonzero(valid & np.concatenate([new[1:] | ~valid[1:], [True]])) + 1
            # Of the stretches that are lowest in any window, equal neighbours
            # are one anchor that returns, as it does in periodic text.
            edge = np.zeros(span - 1, np.uint64)
            lows = np.flatnonzero(~sliding_minimum(~np.concatenate([edge, lowest, edge]), span) == grams)
            returns = np.concatenate([[0, 0], np.cumsum(grams[lows[1:]] == grams[lows[:-1]])])
            # A monotonous text can have one anchor throughout.
            pieces = -(-(ends - starts) // SEGMENT_WINDOWS)
            index = np.repeat(np.arange(len(starts)), pieces)
            step = np.arange(len(index)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = starts[index] + step * SEGMENT_WINDOWS
            ends = np.minimum(ends[index], starts + SEGMENT_WINDOWS) + self.window - 1
            own = part[starts]
            numbers, offsets = (np.array([p[i] for p in parts])[own] for i in (0, 1))
            anchors, digests = lowest[starts], self.hashes(sums, starts, ends) + (ends - starts).astype(np.uint64)
            first, last = np.searchsorted(lows, starts), np.searchsorted(lows, ends - self.gram, "right")
            twice = returns[last] > returns[np.minimum(first + 1, last)]
            yield numbers, starts - begins[own] + offsets, ends - starts, anchors.astype(np.int64), digests.astype(np.int64), twice


def sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each ``span`` consecutive values, from running minima forward
    and backward within blocks of that size."""
    n = len(values) - span + 1
    blocks = np.concatenate([values, np.full(-len(values) % span, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, span)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[span - 1 : span - 1 + n])


class RunIndex:
    """Run-compressed Burrows-Wheeler transform of some texts, with the match
    lengths at the ends of its runs."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        lengths = np.array([len(t) for t in texts])
        self.begins = np.repeat((np.cumsum(lengths) - lengths).astype(np.int32), lengths)
        self.ends = np.repeat(np.cumsum(lengths).astype(np.int32), lengths)
        self.ranks: list[tuple[int, np.ndarray]] = []
        order = self.sort_suffixes(int(lengths.max()))
        # The byte before each suffix; 0, which ends every run, where a text begins.
        at = np.arange(len(self.data))
        before = np.where(at > self.begins, self.data[at - 1].astype(np.int16) + 1, 0)[order]
        cut = (before[1:] != before[:-1]) | (before[1:] == 0)
        self.heads = self.sample(order[1:][cut], order[:-1][cut], order[0])
        cut = (before[1:] != before[:-1]) | (before[:-1] == 0)
        self.tails = self.sample(order[:-1][cut], order[1:][cut], order[-1])

    def sort_suffixes(self, longest: int) -> np.ndarray:
        """Positions in suffix order, by doubling the length compared."""
        n, at = len(self.data), np.arange(len(self.data))
        padded = np.concatenate([self.data.astype(np.int64) + 1, np.zeros(7, np.int64)])
        key = np.zeros(n, np.int64)
        for k in range(7):
            key = (key << 9) | np.where(at + k < self.ends, padded[k : k + n], 0)
        length = 7
        while True:
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
            self.ranks.append((length, rank.astype(np.int32)))
            if length >= longest or rank[order[-1]] == n:
                return order
            later = np.where(at + length < self.ends, rank[np.minimum(at + length, n - 1)], 0)
            key, length = rank * (n + 1) + later, 2 * length

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of the suffixes at a and b."""
        most = np.minimum(self.ends[a] - a, self.ends[b] - b)
        done = np.zeros(len(a), np.int64)
        for length, rank in reversed(self.ranks):
            open_ = done < most
            here, there = np.where(open_, a + done, 0), np.where(open_, b + done, 0)
            done += length * (open_ & (rank[here] == rank[there]))
        for _ in range(6):
            open_ = done < most
            here, there = np.where(open_, a + done, 0), np.where(open_, b + done, 0)
            stop = ~open_ | (self.data[here] != self.data[there])
            if stop.all():
                break
            most = np.where(stop, np.minimum(done, most), most)
            done += ~stop
        return np.minimum(done, most)

    def sample(self, at: np.ndarray, neighbour: np.ndarray, alone: int) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions in the order of the text, with their match lengths."""
        positions = np.concatenate([[alone], at])
        matches = np.concatenate([[0], self.agreement(at, neighbour)])
        order = np.argsort(positions)
        return positions[order], matches[order]

    def matches(self) -> np.ndarray:
        """Longest match of each position with any other, streamed from the
        samples: a position without one of its own matches one byte less than
        the position before it."""
        found = np.zeros(len(self.data), np.int64)
        for positions, lengths in (self.heads, self.tails):
            gap = np.diff(np.append(positions, len(self.data)))
            steps = np.arange(len(self.data)) - np.repeat(positions, gap)
            np.maximum(found, np.repeat(lengths, gap) - steps, out=found)
        return found


def spans(starts: np.ndarray, window: int) -> list[int]:
    """Start and end, in turn, of the stretches that windows at ``starts`` cover."""
    if not len(starts):
        return []
    apart = np.flatnonzero(np.diff(starts) > window)
    return np.column_stack([starts[np.append(0, apart + 1)], starts[np.append(apart, len(starts) - 1)] + window]).ravel().tolist()


def index_segments(segments: DataFrame, window: int, batch_bytes: int) -> DataFrame:
    """``anchor, digest, spans`` of the segments (``anchor, digest, body``), all
    segments of an anchor being indexed together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            repeated = RunIndex([r[2] for r in rows]).matches() >= window
            ends = np.cumsum([len(r[2]) for r in rows])
            found = [spans(np.flatnonzero(part), window) for part in np.split(repeated, ends[:-1])]
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)]
            return pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.int32()))], names=["anchor", "digest", "spans"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > batch_bytes and row[0] != held[-1][0]:
                    yield marked(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield marked(held)

    ordered = segments.select("anchor", "digest", "body").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "anchor long, digest long, spans array<int>")


def count_windows(segments: DataFrame, window: int) -> DataFrame:
    """The same for anchors with too many segments for one task: their windows
    are counted one by one, wherever they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(window)
        for batch in batches:
            for anchor, digest, body in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = cutter.windows(np.frombuffer(body, np.uint8)).astype(np.int64)
                same = [pa.array(np.full(len(hashes), v)) for v in (anchor, digest)]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes)], names=["anchor", "digest", "at", "hash"]
                )

    single = segments.select("anchor", "digest", "body").mapInArrow(run, "anchor long, digest long, at int, hash long")
    repeated = single.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    marked = single.join(repeated, "hash").groupBy("anchor", "digest").agg(F.collect_list("at").alias("at"))
    return marked.select("anchor", "digest", F.flatten(F.transform("at", lambda a: F.array(a, a + window))).alias("spans"))


def repeated_spans(
    df: DataFrame, id_col: str, text_col: str, window: int, batch_bytes: int = 250_000, most_segments: int = 1_000
) -> tuple[DataFrame, DataFrame]:
    """``df`` as ``_a, _b, _id, _text`` with a key of two hashes, and the
    ``spans`` of repeated bytes for the keys that have any.

    An index takes some hundred times the bytes it covers: ``batch_bytes`` and the
    ``most_segments`` of one anchor at most."""
    folder = run_folder(df.sparkSession, "repeated_text")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    doc = F.col(f"`{id_col}`")
    texts = df.select(F.xxhash64(doc, text).alias("_a"), F.xxhash64(text, doc).alias("_b"), doc.alias("_id"), text.cast("binary").alias("_text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(window)
        names = ["_a", "_b", "start", "size", "anchor", "digest", "twice"]
        for batch in batches:
            for numbers, *columns in cutter.segments(t.as_py() for t in batch.column(2)):
                keys = [batch.column(i).take(pa.array(numbers)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], names=names)

    cuts = texts.select("_a", "_b", "_text").where(F.octet_length("_text") >= window)
    segments = staged(cuts.mapInArrow(cut, "_a long, _b long, start long, size long, anchor long, digest long, twice boolean"), folder, "segments")
    often = segments.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("t")).where("n > 1 or t").select("anchor")
    shared = staged(segments.join(often, "anchor"), folder, "shared")

    where = ("_a", "_b", "start", "size", "twice")
    kinds = shared.groupBy("anchor", "digest").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in where])
    variants = kinds.groupBy("anchor").agg(F.count("*").alias("variants"))
    kinds = staged(kinds.join(variants, "anchor"), folder, "kinds")
    # A segment that occurs twice as a whole is repeated throughout.
    whole = kinds.where("n > 1").select("anchor", "digest", F.array(F.lit(0), F.col("size").cast("int")).alias("spans"))

    wanted = kinds.where("variants > 1 or n = 1 and twice").groupBy("_a", "_b").agg(
        F.collect_list(F.struct("start", "size", "anchor", "digest", "variants")).alias("parts")
    )
    bodies = staged(
        texts.select("_a", "_b", "_text")
        .join(wanted, ["_a", "_b"])
        .select("_text", F.inline("parts"))
        .select("anchor", "digest", "variants", F.substring("_text", F.col("start").cast("int") + 1, F.col("size").cast("int")).alias("body")),
        folder,
        "bodies",
    )
    indexed = index_segments(bodies.where(F.col("variants") <= most_segments), window, batch_bytes)
    counted = count_windows(bodies.where(F.col("variants") > most_segments), window)
    marks = whole.union(indexed).union(counted).where(F.size("spans") > 0)
    placed = shared.join(marks, ["anchor", "digest"]).select(
        "_a", "_b", F.transform("spans", lambda s: s + F.col("start").cast("int")).alias("spans")
    )
    # Equal rows have equal spans, which are needed once.
    return texts, staged(placed.groupBy("_a", "_b").agg(F.flatten(F.collect_set("spans")).alias("spans")), folder, "spans")


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Each text without the bytes of any ``window``-byte string that also
    starts elsewhere: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept`` (the remaining bytes, which may begin or
    end inside a character).

    Strings overlap, never cross texts, and are judged on the texts as given.
    A NULL text is empty, and texts shorter than the window stay whole.
    Repeated rows are copies of each other, so long ones vanish."""
    texts, found = repeated_spans(df, id_col, text_col, window)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, marked in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, at, removed, count = [], 0, 0, 0
                end = -1
                for start, stop in sorted(zip(marked[::2], marked[1::2])) if marked else ():
                    if start > end:
                        kept.append(text[at:start])
                        count += 1
                    removed += max(0, stop - max(start, end))
                    end = at = max(end, stop)
                kept.append(text[at:])
                rows.append((len(text), removed, count, b"".join(kept)))
            columns = list(zip(*rows)) if rows else [()] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)], names=["_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    joined = texts.join(found, ["_a", "_b"], "left").select("_id", "_text", "spans")
    kind = joined.schema["_id"].dataType.simpleString()
    out = joined.mapInArrow(keep, f"_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("_id", id_col)


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes takes from each document,
    and a digest of what stays."""
    cut = remove_repeats(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
