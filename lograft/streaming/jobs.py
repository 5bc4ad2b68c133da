"""Structured Streaming jobs over arriving log and text lines.

Every job reads a file stream (new files under a folder are new input), keeps
its progress in a checkpoint folder, and writes an exactly-once output, so a
stopped job resumes where it left off and a rerun adds nothing.  No watermark
is set: late lines still count on their own day or month, and the state
stays as small as the number of keys (days, months, words).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.functions import logline as L
from lograft.functions.tokens import tokens
from lograft.operators import weblog as W
from lograft.streaming import sinks

LINE_SCHEMA = "file string, line string"


def stream_parquet_lines(
    spark: SparkSession, path: str, schema: str = LINE_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of Parquet files arriving at ``path``.

    ``path`` is a folder, a glob, or one file; a single file is read through a
    pattern that matches only its own name, since the file source lists
    folders or patterns."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not any(ch in path for ch in "*?[{") and path.rstrip("/").endswith(".parquet"):
        p = path.rstrip("/")
        path = f"{p[:-1]}[{p[-1]}]"
    return reader.parquet(path)


# ------------------------------------------------------------------ alerts


def signature_alerts(lines: DataFrame, signature: str) -> DataFrame:
    """file, host, ts, request of each valid line whose request has ``signature``."""
    pre = lines.where(F.instr(F.col("line"), signature) > 0)
    log = W.valid_log(pre)
    return log.where(F.instr(F.col("request"), signature) > 0).select(
        "file", "host", L.instant(F.col("time_raw")).alias("ts"), "request"
    )


def start_signature_alerts(
    lines: DataFrame, signature: str, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Appends one alert per matching line to a Parquet table (file sink,
    exactly once through its metadata log)."""
    writer = (
        signature_alerts(lines, signature)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out_path)


# ------------------------------------------------------------ aggregations


def daily_hits_stream(lines: DataFrame) -> DataFrame:
    """Running hits per local date of valid lines."""
    return W.hits_by_day(W.valid_log(lines), clock="local")


def bot_stats_stream(lines: DataFrame) -> DataFrame:
    """Running monthly bot statistics, invalid lines in the NULL month."""
    return W.bot_stats_by_month(W.parse_access_log(lines, on_error="null"))


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running whitespace-token counts."""
    words = lines.select(F.explode(tokens(F.col("line"), "whitespace")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


DAILY_HITS_SCHEMA = "date date, hits bigint"
BOT_STATS_SCHEMA = (
    "yearmonth string, count bigint, botcount bigint, nonbotcount bigint, "
    "size bigint, botsize bigint, nonbotsize bigint"
)
WORD_COUNT_SCHEMA = "word string, n bigint"


def run_to_completion(query: StreamingQuery) -> None:
    """Waits for an available-now query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def running_aggregate(
    agg: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    return sinks.write_running_aggregate(agg, table_path, checkpoint, available_now)
