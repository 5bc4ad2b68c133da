"""Reports over a folder of raw daily logs, ``NODE/access.log-YYYYMMDD.gz``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lograft.functions.logline import LOG_FIELDS, LOG_PATTERN
from lograft.operators.logfiles import audit_log_folder
from lograft.plans.common import run_folder
from lograft.sources.logfiles import list_log_files
from lograft.sources.tables import external_text_table, regex_table, sink_tsv, stage_table
from lograft.sources.text import stream_with_filename
from lograft.streaming.jobs import run_to_completion
from lograft.streaming.scans import ALERTS, start_scan_alerts


def log_folder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, damaged and misfiled daily logs under ``folder``: one row for each
    node and day.  The audit is kept as a table, with damaged files marked, and
    the files whose names don't fit as a list beside it."""
    run = run_folder(spark, "log_folder_audit")
    sink_tsv(list_log_files(spark, folder).where("log_date is null").select("path", "bytes"), f"{run}/other_files")
    return stage_table(audit_log_folder(spark, folder), f"{run}/audit").drop("damaged")


def stream_scan_alerts(spark: SparkSession, folder: str, files_per_batch: int = 200) -> DataFrame:
    """Takes in the daily logs that have arrived under ``folder`` and returns the
    alerts on hosts that scan for missing pages.  The last days' alerts follow
    once later logs show that no earlier line is missing."""
    run = run_folder(spark, "stream_scan_alerts")
    lines = stream_with_filename(spark, folder, max_files_per_trigger=files_per_batch)
    run_to_completion(start_scan_alerts(lines, f"{run}/alerts", f"{run}/checkpoint"))
    return spark.read.schema(ALERTS).parquet(f"{run}/alerts")


def traffic_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """status, hits, bytes: answers of each kind, asked in SQL over the raw log
    files under ``folder``, which aren't loaded first."""
    lines = external_text_table(spark, "raw_log_lines", folder)
    fields = regex_table(lines, LOG_PATTERN.removeprefix("(?s)"), LOG_FIELDS)
    fields.createOrReplaceTempView("raw_log")
    return spark.sql(
        """SELECT CAST(status AS INT) AS status, count(*) AS hits, coalesce(sum(try_cast(size AS BIGINT)), 0) AS bytes
        FROM raw_log WHERE status IS NOT NULL GROUP BY 1"""
    )
