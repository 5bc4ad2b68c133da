"""Attack forensics over access logs: literal signature searches, injection
candidates, and what the sending hosts did otherwise.

A request that contains a literal also makes its raw line contain it, so the
cheap substring test runs on raw lines before the regular-expression parse;
only the few matching lines are parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.functions import logline as L
from lograft.operators.weblog import valid_log

SQLI_KEYWORDS = ("select", "from")


def grep_lines(lines: DataFrame, needle: str) -> DataFrame:
    """Raw lines containing the literal ``needle`` (case-sensitive), unparsed."""
    return lines.where(F.instr(F.col("line"), needle) > 0)


def has_all(text: Column, keywords: tuple[str, ...]) -> Column:
    low = F.lower(text)
    cond = F.lit(True)
    for k in keywords:
        cond = cond & low.contains(k)
    return cond


def signature_hits(lines: DataFrame, signature: str) -> DataFrame:
    """host, ts, time_raw, request of valid lines whose request contains the
    literal ``signature``; one row per line, repeats kept."""
    log = valid_log(grep_lines(lines, signature))
    return log.where(F.instr(F.col("request"), signature) > 0).select(
        "file", "host", L.instant(F.col("time_raw")).alias("ts"), "time_raw", "request"
    )


def signature_sources(lines: DataFrame, signature: str) -> DataFrame:
    """Distinct hosts that sent ``signature``, with hits and time span."""
    return (
        signature_hits(lines, signature)
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def attacker_other_requests(lines: DataFrame, signature: str) -> DataFrame:
    """For hosts that sent ``signature``, the number of their other requests.

    One aggregation per host counts both kinds of line at once (partial on the
    map side), so no join of the full log against the sources is needed and
    a busy host never arrives at a reducer as raw rows."""
    log = valid_log(lines)
    hit = F.instr(F.col("request"), signature) > 0
    per_host = log.groupBy("host").agg(
        F.count_if(hit).alias("_sig"), F.count_if(~hit).alias("other_requests")
    )
    return per_host.where((F.col("_sig") > 0) & (F.col("other_requests") > 0)).select(
        "host", "other_requests"
    )


def sqli_candidates(lines: DataFrame, keywords: tuple[str, ...] = SQLI_KEYWORDS) -> DataFrame:
    """Valid lines whose lower-cased request contains every keyword."""
    pre = lines.where(has_all(F.col("line"), keywords))
    log = valid_log(pre)
    return log.where(has_all(F.col("request"), keywords)).select(
        "file", "host", L.instant(F.col("time_raw")).alias("ts"), "time_raw", "request", "agent"
    )
