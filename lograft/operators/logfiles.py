"""Checks of a folder of daily logs before reports rely on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import logline as L
from lograft.operators.weblog import parse_access_log
from lograft.sources.logfiles import damaged_files, list_log_files, log_date, log_node, scan_log_lines

COUNTS = ("lines", "invalid", "misplaced", "repeated")


def count_log_lines(lines: DataFrame) -> DataFrame:
    """node, log_date, lines, invalid, misplaced, repeated of daily logs, from
    their ``file, line`` rows.

    ``misplaced`` are valid lines written on another day than the file's, in
    their own clock; ``repeated`` are lines that an equal one in the same file
    comes before.  Equal lines are found by a digest, so texts aren't shuffled."""
    parsed = parse_access_log(lines)
    day = log_date(F.col("file"))
    elsewhere = F.col("is_valid") & ~L.local_date(F.col("time_raw")).eqNullSafe(day)
    flags = parsed.select(
        log_node(F.col("file")).alias("node"),
        day.alias("log_date"),
        F.unhex(F.sha2("line", 256)).alias("digest"),
        (~F.col("is_valid")).cast("long").alias("invalid"),
        elsewhere.cast("long").alias("misplaced"),
    ).where("log_date is not null")
    different = flags.groupBy("node", "log_date", "digest").agg(
        F.count("*").alias("lines"), F.sum("invalid").alias("invalid"), F.sum("misplaced").alias("misplaced")
    )
    return different.groupBy("node", "log_date").agg(
        *[F.sum(c).alias(c) for c in COUNTS[:3]], (F.sum("lines") - F.count("*")).alias("repeated")
    )


def audit_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """node, log_date, present, damaged and the counts of ``count_log_lines`` for
    every node and every day from the first to the last of any file.

    A missing file has counts of 0.  A damaged one counts with the lines before
    the damage.  Files with other names have no row; ``list_log_files`` shows them."""
    named = list_log_files(spark, folder).where("log_date is not null")
    first, last = named.select(F.min("log_date"), F.max("log_date")).first()
    calendar = named.select("node").distinct().select("node", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("log_date"))
    damaged = damaged_files(spark, folder).select("path", F.lit(True).alias("damaged"))
    files = named.join(damaged, "path", "left").groupBy("node", "log_date").agg(F.max(F.coalesce("damaged", F.lit(False))).alias("damaged"))
    counts = count_log_lines(scan_log_lines(spark, folder))
    found = calendar.join(files, ["node", "log_date"], "left").join(counts, ["node", "log_date"], "left")
    return found.select(
        "node",
        "log_date",
        F.col("damaged").isNotNull().alias("present"),
        F.coalesce("damaged", F.lit(False)).alias("damaged"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
    )
