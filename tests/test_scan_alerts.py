"""Alerts on scanning hosts while daily logs arrive.  All lines are made up."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random

from lograft.sources.text import stream_with_filename
from lograft.streaming.jobs import run_to_completion
from lograft.streaming.scans import ALERTS, HOST_GROUPS, judge, start_scan_alerts

UTC = dt.timezone.utc
START = dt.datetime(2012, 3, 1, tzinfo=UTC)


def by_definition(found, urls, seconds):
    """Every instant compared with every miss."""
    seen = {t: len({u for s, u in found if t - seconds <= s <= t}) for t, _ in found}
    scans = sorted(t for t, n in seen.items() if n >= urls)
    return [(t, seen[t]) for t in scans if not any(t - seconds <= s < t for s in scans)]


def test_judging_in_steps_agrees_with_the_definition():
    rng = random.Random(2)
    for _ in range(300):
        found = sorted({(rng.randrange(60), rng.choice("abcde")) for _ in range(rng.randrange(25))})
        alerts, scanned, judged = [], None, 0
        for until in (*sorted(rng.sample(range(60), 3)), 100):
            kept = [m for m in found if m[0] >= judged - 10]
            new, scanned = judge(kept, judged, until, scanned, 3, 10)
            alerts, judged = alerts + new, until
        assert alerts == by_definition(found, 3, 10)


def test_alerts_arrive_once_over_stops_and_idle_hosts_are_forgotten(spark, tmp_path):
    rng = random.Random(3)
    hits, files = set(), {}
    for _ in range(400):
        host, url, second = rng.choice("abcdef"), f"/{rng.randrange(6)}", rng.randrange(12 * 86400)
        if host != "f" or second < 86400:
            hits.add((host, second, url))
    for host, second, url in sorted(hits) + sorted(hits)[:50]:
        at = START + dt.timedelta(seconds=second)
        line = f'{host} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 404 1 "-" "x"'
        # Some lines are in the file of the day after.
        files.setdefault(at.date() + dt.timedelta(days=rng.random() < 0.1), []).append(line)
    files[START.date()] += ['a - - [01/Mar/2031:00:00:00 +0000] "GET /far HTTP/1.1" 404 1 "-" "x"', "damaged"]
    files[START.date() + dt.timedelta(days=20)] = ['end - - [21/Mar/2012:00:00:00 +0000] "GET / HTTP/1.1" 404 1 "-" "x"']
    inbox = f"{tmp_path}/in"
    os.makedirs(f"{inbox}/n")

    def take_in(days):
        for day in days:
            with gzip.open(f"{inbox}/n/access.log-{day:%Y%m%d}.gz", "wt") as f:
                f.write("\n".join(files[day]) + "\n")
            os.utime(f.name, (1e9 + day.toordinal() * 60,) * 2)
        lines = stream_with_filename(spark, inbox, max_files_per_trigger=2)
        query = start_scan_alerts(lines, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
        run_to_completion(query)
        return query.lastProgress

    days = sorted(files)
    take_in(days[:5])
    take_in([])
    progress = take_in(days[5:])
    seconds = {h: sorted((s, u) for g, s, u in hits if g == h) for h in "abcdef"}
    want = {(h, START + dt.timedelta(seconds=t), n) for h in seconds for t, n in by_definition(seconds[h], 3, 86400)}
    rows = spark.read.schema(ALERTS).parquet(f"{tmp_path}/alerts").selectExpr("host", "unix_seconds(ts) AS t", "urls").collect()
    found = [(r.host, dt.datetime.fromtimestamp(r.t, UTC), r.urls) for r in rows]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 5
    assert progress.stateOperators[0].numRowsTotal == 1  # the host of the last file


def test_state_grows_neither_with_the_hosts_nor_with_shuffle_partitions(spark, tmp_path):
    line = '{} - - [01/Mar/2012:10:00:0{} +0000] "GET /{} HTTP/1.1" 404 1 "-" "x"\n'
    os.makedirs(f"{tmp_path}/in/n")
    with gzip.open(f"{tmp_path}/in/n/access.log-20120301.gz", "wt") as f:
        f.writelines(line.format(f"host{h}", n, n) for h in range(2000) for n in range(2))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = start_scan_alerts(stream_with_filename(spark, f"{tmp_path}/in"), f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    run_to_completion(query)
    state = query.recentProgress[0].stateOperators[0]
    assert state.numRowsTotal <= HOST_GROUPS
    assert state.numShufflePartitions == spark.sparkContext.defaultParallelism
