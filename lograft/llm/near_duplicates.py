"""Classes of nearly equal documents, by ProbMinHash, banding and verification.

Two texts are linked when at least 80% of their five-word shingles, taken
together, are shared; a class is what links connect.

* Equal texts are folded first, so thousands of copies cost as much as one.
* Every distinct shingle of a text sends out arrivals of a Poisson process, all at
  the same rate; each arrival hits one of the registers, which keep their
  earliest.  A text is done when no arrival can be early enough any more.  Two
  texts agree in a register with a probability of the share of shingles that is
  verified later, however often a passage repeats.
* Texts that agree in all registers of a band meet in a bucket.  A bucket names
  two leaders, the text that meets most others anywhere and one picked by hash,
  and its other members are compared with these first, which connects most of
  what belongs together.
* Pairs whose registers allow the required similarity are verified on all
  shingles, and verified links are followed to their ends.
* Buckets that still hold several classes are compared in full, member by
  member: blocks of a bucket meet in one task each, which returns only links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.fingerprints import resemblance, shingle_hashes
from lograft.operators.graph import connected
from lograft.session import read_table, run_folder

SIMILARITY = 0.8
BANDS = 32
ROWS = 4
REGISTERS = BANDS * ROWS
# Four standard errors of the share of equal registers at the similarity.
SLACK = 4 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5
# Members of a bucket that are compared with as many others in one task, and the
# shingles that they may have together, unless one text alone has more.
BLOCK = 500
BLOCK_SHINGLES = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Places, in order, of one of each value."""
    order = np.argsort(values)
    values = values[order]
    return np.sort(order[np.append(True, values[1:] != values[:-1])[: len(order)]])


def prob_minhash(texts: np.ndarray, shingles: np.ndarray, count: int) -> np.ndarray:
    """Registers of ``count`` texts, one row each: the shingle of the earliest
    arrival in every register.  ``shingles[i]`` belongs to text ``texts[i]``.

    A shingle counts once, however often it occurs.  All texts take one arrival
    of each shingle at a time; a shingle drops out once it is later than every
    register of its text.  The latest register of a text is looked
    up again only when one of them has changed."""
    shingles = shingles.astype(np.uint64)
    kept = distinct(mixed(shingles + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    text, shingle = texts[kept], shingles[kept]
    registers = np.zeros(count * REGISTERS, np.uint64)
    earliest = np.full(count * REGISTERS, np.inf)
    latest = np.full(count, np.inf)
    at, draw = np.zeros(len(text)), mixed(shingle)
    while len(text):
        draw = mixed(draw + np.uint64(0x9E3779B97F4A7C15))
        at = at - np.log(((draw >> np.uint64(11)) + 0.5) / 2.0**53)
        place = text * REGISTERS + (mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, place, at)
        won = np.flatnonzero(at == earliest[place])
        registers[place[won]] = shingle[won]
        changed = text[won]
        changed = changed[np.diff(changed, prepend=-1) > 0]
        latest[changed] = earliest.reshape(count, REGISTERS)[changed].max(axis=1)
        alive = np.flatnonzero(at < latest[text])
        text, shingle, at, draw = text[alive], shingle[alive], at[alive], draw[alive]
    return registers.reshape(count, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band: equal where two texts agree in all its registers."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for row in range(ROWS):
        keys = mixed(keys + registers[:, row::ROWS])
    return keys.astype(np.int64)


def signatures(df: DataFrame, id_col: str, text_col: str, group_shingles: int = 1_000_000) -> DataFrame:
    """``_id``, ``_digest`` of the text, ``_bands`` and ``_registers``, which
    holds 16 bits of each register."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    hashed = df.select(F.col(f"`{id_col}`").alias("_id"), F.md5(text).alias("_digest"), shingle_hashes(text).alias("s"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            sizes = np.cumsum(batch.column(2).value_lengths().to_numpy(zero_copy_only=False)) if batch.num_rows else []
            while start < batch.num_rows:
                done = int(sizes[start - 1]) if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, done + group_shingles, "right")))
                part = batch.slice(start, end - start)
                lengths = part.column(2).value_lengths().to_numpy(zero_copy_only=False)
                texts = np.repeat(np.arange(len(lengths)), lengths)
                registers = prob_minhash(texts, part.column(2).flatten().to_numpy(), len(lengths))
                bands = pa.ListArray.from_arrays(np.arange(0, (len(lengths) + 1) * BANDS, BANDS, np.int32), band_keys(registers).ravel())
                short = pa.array([r.tobytes() for r in registers.astype("<u2")], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), bands, short], names=["_id", "_digest", "_bands", "_registers"]
                )
                start = end

    kind = hashed.schema["_id"].dataType.simpleString()
    return hashed.mapInArrow(run, f"_id {kind}, _digest string, _bands array<long>, _registers binary")


def agreement(pairs: DataFrame) -> DataFrame:
    """``a, b, main`` of the pairs whose registers ``ra`` and ``rb`` agree
    often enough for the required similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ra, rb = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("ra", "rb"))
                near = (ra == rb).mean(axis=1) >= SIMILARITY - SLACK
                yield batch.select(["a", "b", "main"]).filter(pa.array(near))

    return pairs.select("a", "b", "main", "ra", "rb").mapInArrow(run, "a long, b long, main boolean")


def staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to the run's folder and read back, which cuts its lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``band, _row, size`` of the members of every bucket with several."""
    members = texts.select("_row", F.explode("_bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "band")


def candidate_pairs(crowded: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of each member of a bucket with the bucket's leaders;
    ``main`` marks those with the leader that meets most other texts."""
    met = crowded.groupBy("_row").agg(F.sum("size").alias("met"))
    leaders = (
        crowded.join(met, "_row")
        .groupBy("band")
        .agg(F.max_by("_row", F.struct("met", "_row")).alias("first"), F.min_by("_row", F.xxhash64("_row", "band")).alias("second"))
    )
    named = [F.struct(F.col(c).alias("leader"), F.lit(c == "first").alias("main")) for c in ("first", "second")]
    led = crowded.join(leaders, "band").select("_row", F.inline(F.array(*named)))
    return (
        led.where(F.col("_row") != F.col("leader"))
        .groupBy(F.least("_row", "leader").alias("a"), F.greatest("_row", "leader").alias("b"))
        .agg(F.max("main").alias("main"))
    )


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    side = lambda s: sets.select(F.col("_row").alias(s), F.col("_set").alias(f"_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(resemblance(F.col("_a"), F.col("_b")) >= SIMILARITY).select("a", "b")


def unsettled(crowded: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """``band, i, j, _row, label``: the members of buckets that hold several
    labels, dealt out so that every two blocks ``i <= j`` of a bucket meet.

    A bucket of two is settled, since one of them led it.  Texts much alike meet in
    many bands; of buckets with the same members one is returned."""
    crowded = crowded.where("size > 2")
    named = crowded.join(labels, crowded["_row"] == labels["node"], "left").select("band", "_row", F.coalesce("label", "_row").alias("label"))
    sized = named.join(sets.select("_row", F.size("_set").alias("shingles")), "_row")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("shingles") / BLOCK_SHINGLES)).cast("int")
    members = F.struct(F.count("*"), F.min("_row"), F.max("_row"), F.bit_xor(F.xxhash64("_row")))
    mixed_bands = (
        sized.groupBy("band")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"), blocks.alias("blocks"), members.alias("members"))
        .where("low < high")
        .groupBy("members", "blocks")
        .agg(F.min("band").alias("band"))
    )
    own = F.pmod(F.hash("_row"), "blocks").alias("own")
    return (
        named.join(mixed_bands.select("band", "blocks"), "band")
        .select("band", "_row", "label", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "_row", "label")
    )


def with_close_registers(group: pa.Table) -> pa.Table:
    """The members whose registers allow the required similarity to a member
    with another label."""
    label = group["label"].to_numpy()
    registers = np.frombuffer(b"".join(group["_registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
    close = np.zeros(len(label), bool)
    for i in range(len(label) - 1):
        near = (registers[i + 1 :] == registers[i]).mean(axis=1) >= SIMILARITY - SLACK
        near &= label[i + 1 :] != label[i]
        close[i + 1 :] |= near
        close[i] |= near.any()
    return group.drop_columns("_registers").filter(pa.array(close))


def links_between(group: pa.Table) -> pa.Table:
    """Links ``a, b`` between members with different labels, by all shingles; one
    for each two labels, which is enough to connect them."""
    row, label, sets = group["_row"].to_numpy(), group["label"].to_numpy(), group["_set"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    values, shingles = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    found = [np.empty((0, 2), np.int64)]
    for i in range(len(row) - 1):
        own = np.zeros(len(values), np.int64)
        own[shingles[starts[i] : starts[i] + sizes[i]]] = 1
        both = np.add.reduceat(own[shingles[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        alike = both / (sizes[i] + sizes[i + 1 :] - both) >= SIMILARITY
        others = i + 1 + np.flatnonzero(alike & (label[i + 1 :] != label[i]))
        others = others[np.unique(label[others], return_index=True)[1]]
        found.append(np.column_stack([np.full(len(others), i), others]))
    links = np.concatenate(found)
    _, one = np.unique(np.sort(label[links], axis=1), axis=0, return_index=True)
    a, b = row[links[one]].T
    return pa.table({"a": a, "b": b})


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``id_col``, ``_digest`` (MD5 of its text), ``_class`` (the
    lowest id of its class) and ``_first``, true for one row of each class.

    A text of fewer than five words is one shingle; NULL counts as an empty
    text, and empty texts are equal.  Repeated rows are copies; rows without id
    belong to classes like others and are the first of one only when the class
    has no id.  Intermediate tables are kept in the run's folder, so a lost
    executor costs its tasks alone."""
    spark = df.sparkSession
    folder = run_folder(spark, "near_duplicates")
    rows = staged(signatures(df, id_col, text_col).withColumn("_row", F.monotonically_increasing_id()), folder, "signatures")
    copies = rows.groupBy("_digest").agg(F.min("_row").alias("_row"))
    texts = rows.join(copies, ["_digest", "_row"], "left_semi")

    crowded = staged(shared_buckets(texts), folder, "buckets")
    pairs = candidate_pairs(crowded)
    short = lambda s: texts.select(F.col("_row").alias(s), F.col("_registers").alias(f"r{s}"))
    near = staged(agreement(pairs.join(short("a"), "a").join(short("b"), "b")), folder, "pairs")

    wanted = rows.join(crowded, "_row", "left_semi").select("_row", "_digest", F.xxhash64("_id").alias("_key"))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    source = df.select(F.md5(text).alias("_digest"), F.xxhash64(F.col(f"`{id_col}`")).alias("_key"), text.alias("_text"))
    sets = source.join(wanted, ["_digest", "_key"]).select("_row", F.array_distinct(shingle_hashes(F.col("_text"))).alias("_set"))
    sets = staged(sets, folder, "sets")

    first = staged(verified(near.where("main"), sets), folder, "links1")
    # Texts with a common leader are connected already.
    led = staged(first.union(first.select("b", "a")).groupBy("a").agg(F.min("b").alias("via")), folder, "led")
    via = lambda s: led.select(F.col("a").alias(s), F.least("a", "via").alias(f"v{s}"))
    rest = near.where("not main").join(via("a"), "a", "left").join(via("b"), "b", "left")
    rest = rest.where(~F.coalesce(F.col("va") == F.col("vb"), F.lit(False))).select("a", "b")
    links = staged(first.union(verified(rest, sets)), folder, "links")
    labels = connected(links, f"{folder}/labels")

    blocks = unsettled(crowded, labels, sets).join(texts.select("_row", "_registers"), "_row").groupBy("band", "i", "j")
    close = staged(blocks.applyInArrow(with_close_registers, "_row long, band long, i int, j int, label long"), folder, "close")
    missed = close.join(sets, "_row").groupBy("band", "i", "j").applyInArrow(links_between, "a long, b long")
    missed = staged(missed.distinct(), folder, "missed")
    if not missed.isEmpty():
        labels = connected(links.union(missed), f"{folder}/joined")

    named = copies.join(labels, copies["_row"] == labels["node"], "left").select(
        "_digest", F.coalesce("label", "_row").alias("_label")
    )
    placed = staged(rows.select("_id", "_digest", "_row").join(named, "_digest"), folder, "placed")
    order = F.struct(F.col("_id").isNull(), "_id", "_row")
    lowest = placed.groupBy("_label").agg(F.min("_id").alias("_class"), F.min_by("_row", order).alias("_lead"))
    return placed.join(lowest, "_label").select(
        F.col("_id").alias(id_col), "_digest", "_class", (F.col("_row") == F.col("_lead")).alias("_first")
    )


def duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of nearly equal documents that each document belongs to, named
    by its lowest document id, and whether the document stays for it."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.col("_class").alias("class_id"), F.col("_first").alias("kept"))


def drop_near_duplicates(df: DataFrame) -> DataFrame:
    """One row of ``df`` for each class of nearly equal documents, all its columns
    as they were.

    That is the row of the lowest ``doc_id``; of repeated rows one stays.  NULL
    and empty texts are equal, a table without rows gives none, and a NULL
    ``doc_id`` stays only where its class has no other."""
    kept = near_duplicates(df).where("_first").select(F.xxhash64("doc_id").alias("_key"), "_digest")
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = df.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("_key"), F.md5(text).alias("_digest"))
    return keyed.join(kept, ["_key", "_digest"], "left_semi").dropDuplicates(["_key", "_digest"]).select("row.*")
