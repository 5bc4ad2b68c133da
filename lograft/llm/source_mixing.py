"""Samples of a corpus that meet a target share per source.

A source whose target exceeds its size is read in whole epochs first; the rest
of the target is met by a weighted sample without replacement.  By the method
of Efraimidis and Spirakis each document draws an exponential key, divided by
its quality weight, and the smallest keys are taken until their sizes add up to
the rest.  Keys come from a hash, so the same corpus gives the same sample.

The running sum needs no sort of a whole source: keys fall into bins, sums per
bin show in which bin the rest is reached, and only that bin is sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.session import read_table, run_folder
from lograft.sources.text import spread_lines

BINS = 4096


def count_words(text: Column) -> Column:
    """Number of stretches without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plain_text_weight(text: Column, size: Column) -> Column:
    """Quality weight by a cheap sign of running text: words of usual length."""
    mean = F.try_divide(F.char_length(text), size)
    return F.when(mean.between(3, 12), 1.0).otherwise(0.25)


def share_out(sizes: dict[str | None, int], weights: Sequence[float], total: float, most: float) -> dict[str | None, float]:
    """Targets of the sources: ``total`` shared by weight, none above ``most``
    times its source's size, what is over shared anew among the others.

    ``weights`` go to the sources in order of their names, NULL last, and
    start again when they run out."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(names):
        free = [s for s in names if s not in targets]
        unit = (total - sum(targets.values())) / sum(weight[s] for s in free)
        over = {s: float(most * sizes[s]) for s in free if unit * weight[s] > most * sizes[s]}
        targets |= over or {s: unit * weight[s] for s in free}
    return targets


def mix_sources(
    df: DataFrame,
    weights: Sequence[float],
    total_share: float = 1.5,
    most_epochs: float = 2.0,
    text_col: str = "text",
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
    quality: Column | None = None,
) -> DataFrame:
    """Every row of ``df`` with ``_size`` (words), ``_source_size``,
    ``_target`` (words to take from its source) and ``_copies`` (how often the
    mix takes the row), in place of columns of these names.

    ``quality``, a column above 0, makes a row that much likelier to be taken;
    without it, a cheap look at the words decides.

    A source takes whole rows; the one at which the rest is reached is taken
    if at least half of it fits, so a source misses its target by at most half
    a document.  NULL sources are a source.  Rows with equal ids and texts draw
    equal keys; where the rest is reached among them, chance takes as many of
    them as are missing.  Empty texts have size 0; a table without rows gives none.  The sizes are kept as a table, so texts are read twice,
    and only one row per source is gathered on the driver."""
    spark = df.sparkSession
    text = F.col(f"`{text_col}`")
    drawn = F.xxhash64(F.lit(seed), *[F.col(f"`{k}`") for k in key_cols], text)
    uniform = (F.shiftrightunsigned(drawn, 11) + 0.5) / float(2**53)
    # The caller's columns travel in one, so none can clash with those made here.
    columns = [F.col(f"`{c}`") for c in df.columns if c not in ("_size", "_source_size", "_target", "_copies")]
    weight = plain_text_weight(text, count_words(text)) if quality is None else quality
    drawn_keys = df.select(
        F.struct(*columns).alias("_row"), F.col(f"`{source_col}`").alias("_source"), count_words(text).alias("_size"), (-F.log(uniform) / weight).alias("_key")
    )
    sized = drawn_keys.withColumn("_bin", F.floor((1 - F.exp(-F.col("_key"))) * BINS).cast("int"))
    folder = run_folder(spark, "source_mixing")
    sized.select("_source", "_bin", "_key", "_size").write.parquet(folder)
    sizes = spark.read.schema("_source string, _bin int, _key double, _size long").parquet(folder)

    def with_plan(rows: DataFrame, plan: list[tuple], fields: str) -> DataFrame:
        # One row per source: small enough to send to every task.
        planned = spark.createDataFrame(plan, f"s string, {fields}")
        return rows.join(F.broadcast(planned), F.col("_source").eqNullSafe(F.col("s"))).drop("s")

    per_bin = sizes.groupBy("_source", "_bin").agg(F.sum("_size").alias("words"))
    totals = {r._source: r.words for r in per_bin.groupBy("_source").agg(F.sum("words").alias("words")).collect()}
    targets = share_out(totals, weights, total_share * sum(totals.values()), most_epochs)
    epochs = {s: int(targets[s] // n) if n else 0 for s, n in totals.items()}
    rests = [(s, targets[s] - epochs[s] * n) for s, n in totals.items()]

    # The bin of each source in which the rest is reached, and its last row taken.
    in_bins = Window.partitionBy("_source").orderBy("_bin")
    upto = with_plan(per_bin.withColumn("upto", F.sum("words").over(in_bins)), rests, "rest double")
    cuts = upto.where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest"))).select(
        "_source", "_bin", (F.col("rest") - F.col("upto") + F.col("words")).alias("left")
    )
    cuts = {r._source: (r._bin, r.left) for r in cuts.collect()}
    at_cut = with_plan(sizes, [(s, *c) for s, c in cuts.items()], "cut int, left double").where("_bin = cut")
    # Equal keys are equal rows, or as good as: one line for each key.
    ties = at_cut.groupBy("_source", "_key", "left").agg(F.count("*").alias("n"), F.sum("_size").alias("words"))
    earlier = Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("left") - F.coalesce(F.sum("words").over(earlier), F.lit(0))
    # How many of them fit, the last one if at least half of it does.
    fit = F.least(F.floor(F.coalesce(F.try_divide(missing * F.col("n"), F.col("words")), F.col("n")) + 0.5), "n")
    last = ties.withColumn("fit", fit).where("fit > 0").groupBy("_source").agg(F.max_by(F.struct("_key", F.col("fit") / F.col("n")), "_key").alias("last"))
    last = {r._source: tuple(r.last) for r in last.collect()}

    plan = [(s, n, targets[s], epochs[s], cuts.get(s, (0,))[0], *last.get(s, (-1.0, 0.0))) for s, n in totals.items()]
    placed = with_plan(sized, plan, "_source_size long, _target double, _epochs int, _cut int, _last double, _share double")
    key, at_last = F.col("_key"), F.col("_key") == F.col("_last")
    taken = (F.col("_bin") < F.col("_cut")) | ((F.col("_bin") == F.col("_cut")) & ((key < F.col("_last")) | (at_last & (F.rand(seed) < F.col("_share")))))
    copies = (F.col("_epochs") + taken.cast("int")).alias("_copies")
    return placed.select("_row.*", "_size", "_source_size", "_target", copies)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of one and a half corpus sizes takes from each document,
    sources weighing 3, 1 and 2 in turn."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(spread_lines(docs), weights=(3, 1, 2))
    return mixed.select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
    )
