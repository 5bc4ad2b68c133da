"""Alerts on hosts that try out missing pages, from daily logs as they arrive.

A host scans at the instant of a miss if its misses of the time before, up to
then, have enough different urls.  It is reported when it begins to: when it has
not scanned for as long.  Whether it has can only be told once no earlier line
can arrive any more, so each host's misses are kept until the watermark has
passed them, and a timer wakes the host up then.  Hosts share timers and state in
groups, since handing a group to Python takes far longer than judging a host."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lograft.functions import logline as L
from lograft.operators.weblog import valid_log
from lograft.sources.logfiles import log_date

# Functions that run in Python workers are shipped by value, so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines of a day arrive in the files of that day and the next, in clocks up to 18
# hours ahead of or behind UTC; in UTC, none comes later than this after another.
LATEST = "4 days"
STATE = "host array<string>, at array<long>, url array<string>, judged long, scanner array<string>, scanned array<long>"
# Fixed, since the groups of a running job can't change.
HOST_GROUPS = 256
ALERTS = "host string, ts timestamp, urls long"


def misses(lines: DataFrame) -> DataFrame:
    """host, ts, url of the requests for missing pages in ``file, line`` rows of
    daily logs.  Lines written neither on the file's day nor on the day before
    are left out, so that one wrong clock doesn't end the wait for all others."""
    late = F.date_diff(log_date(F.col("file")), L.local_date(F.col("time_raw")))
    # Few lines can be misses; the others needn't be parsed.
    log = valid_log(lines.where(F.instr("line", "404 ") > 0)).where((F.col("status") == 404) & F.col("verb").isNotNull() & late.isin(0, 1))
    return log.select("host", L.instant(F.col("time_raw")).alias("ts"), "url").where("ts is not null")


def judge(
    found: list[tuple[int, str]], judged: int, until: int, scanned: int | None, urls: int, seconds: int
) -> tuple[list[tuple[int, int]], int | None]:
    """Alerts, as instant and number of urls, at the instants from ``judged`` up
    to before ``until``, and the last instant at which the host scanned.

    ``found`` are its sorted misses, ``scanned`` when it did so before."""
    alerts, window, first, i = [], Counter(), 0, 0
    while i < len(found) and found[i][0] < until:
        now = found[i][0]
        while i < len(found) and found[i][0] == now:
            window[found[i][1]] += 1
            i += 1
        while found[first][0] < now - seconds:
            url = found[first][1]
            window[url] -= 1
            if not window[url]:
                del window[url]
            first += 1
        if now >= judged and len(window) >= urls:
            if scanned is None or now - scanned > seconds:
                alerts.append((now, len(window)))
            scanned = now
    return alerts, scanned


def scan_alerts(lines: DataFrame, urls: int = 3, hours: int = 24) -> DataFrame:
    """host, ts, urls: an alert at each instant at which a host begins to scan,
    with the different urls it missed in the ``hours`` up to then.

    ``lines`` is a stream of ``file, line`` rows of daily logs, in the order of
    their days.  A host is forgotten when its misses are too old to count."""
    seconds = hours * 3600

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        host, at, url, judged, scanner, scanned = state.get if state.exists else ([], [], [], 0, [], [])
        found, before = set(zip(host, at, url)), dict(zip(scanner, scanned))
        for batch in batches:
            found.update(zip(batch["host"].tolist(), batch["at"].tolist(), batch["url"].tolist()))
        until = state.getCurrentWatermarkMs() // 1000
        alerts, kept, scans, wake = [], [], {}, []
        for name, rows in groupby(sorted(found), lambda miss: miss[0]):
            own = [(t, u) for _, t, u in rows]
            new, last = judge(own, judged, until, before.get(name), urls, seconds)
            alerts += [(name, t, n) for t, n in new]
            own = [miss for miss in own if miss[0] >= until - seconds]
            if own:
                # The last scan is among the misses kept, or else too old to matter.
                kept += [(name, t, u) for t, u in own]
                if last is not None:
                    scans[name] = last
                wake.append(next((t for t, _ in own if t >= until), own[-1][0] + seconds))
        if kept:
            state.update((*map(list, zip(*kept)), max(judged, until), list(scans), list(scans.values())))
            state.setTimeoutTimestamp((min(wake) + 1) * 1000)
        elif state.exists:
            state.remove()
        if alerts:
            names, instants, counts = zip(*alerts)
            yield pd.DataFrame({"host": names, "ts": pd.to_datetime(instants, unit="s", utc=True), "urls": counts})

    watched = misses(lines).withWatermark("ts", LATEST).select("host", "ts", F.unix_seconds("ts").alias("at"), "url")
    watched = watched.withColumn("group", F.pmod(F.xxhash64("host"), F.lit(HOST_GROUPS)))
    return watched.groupBy("group").applyInPandasWithState(watch, ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_scan_alerts(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, urls: int = 3, hours: int = 24) -> StreamingQuery:
    """Appends alerts to a Parquet table, each exactly once.  A stopped job
    resumes from ``checkpoint``, its hosts' misses included.

    A new job divides its state into as many parts as the cluster runs tasks at
    once: each part costs a Python task per batch, even if it is empty."""
    writer = scan_alerts(lines, urls, hours).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    spark = lines.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    # A stream keeps the settings of its start.
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start(out_path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
