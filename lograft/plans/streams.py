"""Streaming and incremental jobs run to completion over the given tables.

Each function starts the job on a fresh run folder under the shared root (its
output table and checkpoint live there), lets it take in everything
available, and returns the output table as written.  Starting the same job
again with the same folders resumes from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lograft.plans.common import VALID_LOG_SQL, run_folder
from lograft.plans.forensics import DEFAULT_SIGNATURE
from lograft.plans.text import WORD_COUNT_WHITESPACE_SQL
from lograft.plans.weblog import BOT_STATS_BY_MONTH_SQL, DAILY_HITS_SQL
from lograft.streaming import incremental as I
from lograft.streaming import jobs as J
from lograft.streaming import sinks


def _stream(spark: SparkSession, base_dir: str, name: str, schema: str = J.LINE_SCHEMA) -> DataFrame:
    return J.stream_parquet_lines(spark, f"{base_dir.rstrip('/')}/{name}.parquet", schema)


def stream_signature_alerts(spark: SparkSession, base_dir: str, sig: str = DEFAULT_SIGNATURE) -> DataFrame:
    """One alert per log line carrying ``sig``, appended exactly once."""
    run = run_folder(spark, "stream_signature_alerts")
    J.run_to_completion(
        J.start_signature_alerts(_stream(spark, base_dir, "access_log"), sig, f"{run}/alerts", f"{run}/checkpoint")
    )
    return spark.read.parquet(f"{run}/alerts").select("file", "host", "ts", "request")


def stream_daily_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per local day, maintained by a checkpointed streaming aggregation."""
    run = run_folder(spark, "stream_daily_hits")
    agg = J.daily_hits_stream(_stream(spark, base_dir, "access_log"))
    J.run_to_completion(J.running_aggregate(agg, f"{run}/table", f"{run}/checkpoint"))
    return sinks.read_running_aggregate(spark, f"{run}/table", ["date"], J.DAILY_HITS_SCHEMA)


def stream_bot_stats_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly bot statistics, maintained by a checkpointed streaming aggregation."""
    run = run_folder(spark, "stream_bot_stats_by_month")
    agg = J.bot_stats_stream(_stream(spark, base_dir, "access_log"))
    J.run_to_completion(J.running_aggregate(agg, f"{run}/table", f"{run}/checkpoint"))
    return sinks.read_running_aggregate(spark, f"{run}/table", ["yearmonth"], J.BOT_STATS_SCHEMA)


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running whitespace-token counts over streamed book lines."""
    run = run_folder(spark, "stream_word_count")
    agg = J.word_count_stream(_stream(spark, base_dir, "book_lines"))
    J.run_to_completion(J.running_aggregate(agg, f"{run}/table", f"{run}/checkpoint"))
    return sinks.read_running_aggregate(spark, f"{run}/table", ["word"], J.WORD_COUNT_SCHEMA)


def ingest_access_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the log into a table partitioned by local date, quarantining
    invalid lines; returns the loaded valid rows."""
    run = run_folder(spark, "ingest_access_logs")
    J.run_to_completion(I.start_log_ingest(_stream(spark, base_dir, "access_log"), f"{run}/table", f"{run}/checkpoint"))
    return I.ingested_log(spark, f"{run}/table")


def refresh_daily_hits_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the hits of newly arrived log files into the persisted daily table."""
    run = run_folder(spark, "refresh_daily_hits_table")
    J.run_to_completion(
        I.start_daily_hits_refresh(_stream(spark, base_dir, "access_log"), f"{run}/table", f"{run}/checkpoint")
    )
    return sinks.read_latest_version(spark, f"{run}/table", f"{run}/checkpoint", J.DAILY_HITS_SCHEMA)


def ip_country_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts the supplied address-to-country rows into the lookup table."""
    run = run_folder(spark, "ip_country_dimension")
    rows = _stream(spark, base_dir, "ip_country", "ipaddr string, country string")
    J.run_to_completion(I.start_country_upsert(rows, f"{run}/table", f"{run}/checkpoint"))
    return sinks.read_latest_version(spark, f"{run}/table", f"{run}/checkpoint", "ipaddr string, country string")


# What each job's output table holds once every input has arrived.
STREAM_DAILY_HITS_SQL = DAILY_HITS_SQL
STREAM_BOT_STATS_BY_MONTH_SQL = BOT_STATS_BY_MONTH_SQL
STREAM_WORD_COUNT_SQL = WORD_COUNT_WHITESPACE_SQL
REFRESH_DAILY_HITS_TABLE_SQL = DAILY_HITS_SQL

STREAM_SIGNATURE_ALERTS_SQL = f"""WITH {VALID_LOG_SQL}
SELECT file, host, ts, request FROM valid WHERE strpos(request, 'CHAR(') > 0"""

INGEST_ACCESS_LOGS_SQL = f"""WITH {VALID_LOG_SQL}
SELECT file, host, ts, local_date, request, url, status, size, referrer, agent FROM valid"""

IP_COUNTRY_DIMENSION_SQL = """SELECT ipaddr, max(country) AS country FROM ip_country
WHERE country IS NOT NULL GROUP BY 1"""
