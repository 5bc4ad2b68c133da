"""Incremental batch loads that are safe to rerun or resume.

Each load is an available-now stream over a folder of input files: the stream
checkpoint is the ledger of loaded files, so a rerun reads only files that
arrived since, and a load stopped midway resumes with the batch it had not
committed.  Outputs are exactly once: a file sink with its metadata log, or
versioned Parquet merges (see ``streaming.sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.functions import logline as L
from lograft.operators import weblog as W
from lograft.streaming import sinks

# --------------------------------------------------------------- log ingest

INGEST_COLUMNS = ("file", "host", "ts", "local_date", "request", "url", "status", "size", "referrer", "agent")
INGEST_SCHEMA = (
    "file string, host string, ts timestamp, request string, url string, status int, size bigint, "
    "referrer string, agent string, line string, kind string, local_date date"
)
# Files that a load writes for one kind and date at most.
FILES_PER_DATE = 4


def typed_log_rows(lines: DataFrame) -> DataFrame:
    """Every line as a row of the ingested log: valid lines typed, with
    ``kind = 'valid'``; others keep file and raw line with ``kind = 'quarantine'``."""
    parsed = W.parse_access_log(lines, on_error="null")
    t = F.col("time_raw")
    return parsed.select(
        "file",
        "host",
        L.instant(t).alias("ts"),
        L.local_date(t).alias("local_date"),
        "request",
        "url",
        "status",
        "size",
        "referrer",
        "agent",
        F.when(~F.col("is_valid"), F.col("line")).alias("line"),
        F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("kind"),
    )


def start_log_ingest(lines: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Loads arriving log lines into ``table_root``, partitioned by kind and
    local date.  One parse per line; valid rows and quarantined lines go to
    the same exactly-once file sink.

    Rows of a date meet in a few tasks before the write, so the number of
    files follows the dates loaded and not dates times tasks."""
    share = F.pmod(F.xxhash64("file", "host", "ts", "request", "line"), F.lit(FILES_PER_DATE))
    writer = (
        typed_log_rows(lines)
        .repartition("kind", "local_date", share)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("kind", "local_date")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_root)


def ingested_log(spark: SparkSession, table_root: str) -> DataFrame:
    """The typed log table (committed files only, via the sink's log)."""
    df = spark.read.schema(INGEST_SCHEMA).parquet(table_root)
    return df.where(F.col("kind") == "valid").select(*INGEST_COLUMNS)


def quarantined_lines(spark: SparkSession, table_root: str) -> DataFrame:
    """The invalid lines of every load, with their file."""
    df = spark.read.schema(INGEST_SCHEMA).parquet(table_root)
    return df.where(F.col("kind") == "quarantine").select("file", "line")


def loaded_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The ledger: every input file a load has taken in (from the stream's source log)."""
    log = spark.read.format("text").load(f"{checkpoint}/sources/0")
    entries = log.where(F.col("value").startswith("{"))
    return entries.select(F.get_json_object("value", "$.path").alias("path")).distinct()


# -------------------------------------------------------- daily hit table


def merge_daily_hits(previous: DataFrame | None, batch_lines: DataFrame) -> DataFrame:
    """Adds the hits of a batch of lines to the table of hits per local day."""
    new = W.hits_by_day(W.valid_log(batch_lines), clock="local")
    if previous is None:
        return new
    both = previous.unionByName(new)
    return both.groupBy("date").agg(F.sum("hits").cast("bigint").alias("hits"))


def start_daily_hits_refresh(lines: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keeps the persisted daily-hit table current with newly arrived files."""
    return (
        lines.writeStream.foreachBatch(sinks.versioned_merge(table_path, merge_daily_hits))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ------------------------------------------------- address-to-country table


def merge_country_list(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upserts supplied (ipaddr, country) rows: one row per exact address with
    its greatest non-NULL country, whatever the arrival order."""
    rows = batch.where(F.col("country").isNotNull()).select("ipaddr", "country")
    if previous is not None:
        rows = previous.select("ipaddr", "country").unionByName(rows)
    return rows.groupBy("ipaddr").agg(F.max("country").alias("country"))


def start_country_upsert(rows: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Upserts newly supplied address-to-country lists into the lookup table."""
    return (
        rows.writeStream.foreachBatch(sinks.versioned_merge(table_path, merge_country_list))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
