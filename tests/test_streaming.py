"""Streaming and incremental jobs: results equal the batch reports, new
files are taken in on the next run, and a rerun never counts a line twice."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lograft.operators import text as T
from lograft.operators import weblog as W
from lograft.streaming import incremental as I
from lograft.streaming import jobs as J
from lograft.streaming import sinks


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def log_halves(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/access_log.parquet")
    first = lines.where(F.col("file") < "logs/node001")
    second = lines.where(F.col("file") >= "logs/node001")
    return lines, first, second


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _arrive(df, folder):
    # New input arrives as new Parquet files in the watched folder.
    df.write.mode("append").parquet(folder)


def test_daily_hits_stream_resumes_without_double_counting(spark, log_halves):
    lines, first, second = log_halves
    root = _scratch()
    inbox, table, ck = f"{root}/in", f"{root}/table", f"{root}/ck"
    _arrive(first, inbox)

    def run():
        agg = J.daily_hits_stream(J.stream_parquet_lines(spark, inbox, max_files_per_trigger=1))
        J.run_to_completion(J.running_aggregate(agg, table, ck))
        return sinks.read_running_aggregate(spark, table, ["date"], J.DAILY_HITS_SCHEMA)

    assert _rows(run(), ["date", "hits"]) == _rows(W.hits_by_day(W.valid_log(first)), ["date", "hits"])
    _arrive(second, inbox)
    want = _rows(W.hits_by_day(W.valid_log(lines)), ["date", "hits"])
    assert _rows(run(), ["date", "hits"]) == want
    assert _rows(run(), ["date", "hits"]) == want


def test_bot_stats_and_word_count_streams(spark, sf_small, log_halves):
    lines, first, second = log_halves
    root = _scratch()
    _arrive(first, f"{root}/in")
    _arrive(second, f"{root}/in")
    agg = J.bot_stats_stream(J.stream_parquet_lines(spark, f"{root}/in", max_files_per_trigger=1))
    J.run_to_completion(J.running_aggregate(agg, f"{root}/t", f"{root}/ck"))
    got = sinks.read_running_aggregate(spark, f"{root}/t", ["yearmonth"], J.BOT_STATS_SCHEMA)
    cols = ["yearmonth", "count", "botcount", "nonbotcount", "size", "botsize", "nonbotsize"]
    assert _rows(got, cols) == _rows(W.bot_stats_by_month(W.parse_access_log(lines)), cols)

    books = spark.read.parquet(f"{sf_small}/book_lines.parquet")
    _arrive(books, f"{root}/books")
    agg = J.word_count_stream(J.stream_parquet_lines(spark, f"{root}/books"))
    J.run_to_completion(J.running_aggregate(agg, f"{root}/w", f"{root}/wck"))
    got = sinks.read_running_aggregate(spark, f"{root}/w", ["word"], J.WORD_COUNT_SCHEMA)
    assert _rows(got, ["word", "n"]) == _rows(T.word_count(books, "whitespace"), ["word", "n"])


def test_alerts_exactly_once(spark, log_halves):
    lines, first, second = log_halves
    root = _scratch()
    # Made-up attack lines, so that both halves carry alerts.
    fake = spark.createDataFrame(
        [("logs/x/a.gz", '9.9.9.9 - - [01/Mar/2012:10:00:02 -0800] "GET /q?x=CHAR(1) HTTP/1.0" 200 9 "-" "a"')] * 2,
        "file string, line string",
    )
    _arrive(first.unionByName(fake), f"{root}/in")
    run = lambda: J.run_to_completion(J.start_signature_alerts(J.stream_parquet_lines(spark, f"{root}/in"), "CHAR(", f"{root}/out", f"{root}/ck"))
    run()
    _arrive(second, f"{root}/in")
    run()
    run()
    got = spark.read.parquet(f"{root}/out")
    want = J.signature_alerts(lines.unionByName(fake), "CHAR(")
    assert _rows(got, ["file", "host", "ts", "request"]) == _rows(want, ["file", "host", "ts", "request"])


def test_ingest_is_idempotent_and_quarantines(spark, log_halves):
    lines, first, second = log_halves
    root = _scratch()
    _arrive(first, f"{root}/in")
    start = lambda: J.run_to_completion(I.start_log_ingest(J.stream_parquet_lines(spark, f"{root}/in"), f"{root}/t", f"{root}/ck"))
    start()
    _arrive(second, f"{root}/in")
    start()
    start()
    got = I.ingested_log(spark, f"{root}/t")
    parsed = W.parse_access_log(lines)
    assert got.count() == parsed.where("is_valid").count()
    assert I.quarantined_lines(spark, f"{root}/t").count() == parsed.where(~F.col("is_valid")).count()
    assert I.loaded_files(spark, f"{root}/ck").count() >= 2
    assert set(r.local_date for r in got.select("local_date").distinct().collect()) == set(
        r.date for r in W.hits_by_day(W.valid_log(lines)).collect()
    )


def test_daily_table_refresh_merges_batches(spark, log_halves):
    lines, first, second = log_halves
    root = _scratch()
    _arrive(first, f"{root}/in")
    go = lambda: J.run_to_completion(I.start_daily_hits_refresh(J.stream_parquet_lines(spark, f"{root}/in", max_files_per_trigger=1), f"{root}/t", f"{root}/ck"))
    go()
    _arrive(second, f"{root}/in")
    go()
    go()
    got = sinks.read_latest_version(spark, f"{root}/t", f"{root}/ck", J.DAILY_HITS_SCHEMA)
    assert _rows(got, ["date", "hits"]) == _rows(W.hits_by_day(W.valid_log(lines)), ["date", "hits"])


def test_country_upsert_is_order_independent(spark):
    root = _scratch()
    a = spark.createDataFrame([("1.1.1.1", "B"), ("2.2.2.2", None)], "ipaddr string, country string")
    b = spark.createDataFrame([("1.1.1.1", "A"), ("2.2.2.2", "Z"), ("3.3.3.3", "C")], "ipaddr string, country string")
    for order, name in (((a, b), "ab"), ((b, a), "ba")):
        for part in order:
            _arrive(part, f"{root}/{name}/in")
            src = J.stream_parquet_lines(spark, f"{root}/{name}/in", "ipaddr string, country string")
            J.run_to_completion(I.start_country_upsert(src, f"{root}/{name}/t", f"{root}/{name}/ck"))
    got = [sorted(tuple(r) for r in sinks.read_latest_version(spark, f"{root}/{n}/t", f"{root}/{n}/ck", "ipaddr string, country string").collect()) for n in ("ab", "ba")]
    assert got[0] == got[1] == [("1.1.1.1", "B"), ("2.2.2.2", "Z"), ("3.3.3.3", "C")]


def test_ingest_reads_gzip_log_folders(spark):
    import gzip
    import os

    root = _scratch()
    # Made-up log files: one plain, one gzip, in nested node folders.
    good = '1.2.3.4 - - [01/Mar/2012:10:00:02 -0800] "GET /wiki/A HTTP/1.0" 200 9 "-" "a"'
    os.makedirs(f"{root}/logs/node000")
    os.makedirs(f"{root}/logs/node001")
    with open(f"{root}/logs/node000/access.log-20120301", "w") as f:
        f.write(good + "\ntruncated line\n")
    with gzip.open(f"{root}/logs/node001/access.log-20120302.gz", "wt") as f:
        f.write(good.replace("01/Mar", "02/Mar") + "\n" + good + "\n")
    from lograft.sources.text import stream_with_filename

    go = lambda: J.run_to_completion(I.start_log_ingest(stream_with_filename(spark, f"{root}/logs"), f"{root}/t", f"{root}/ck"))
    go()
    go()
    got = I.ingested_log(spark, f"{root}/t")
    assert got.count() == 3
    assert sorted(str(r.local_date) for r in got.collect()) == ["2012-03-01", "2012-03-01", "2012-03-02"]
    bad = I.quarantined_lines(spark, f"{root}/t").collect()
    assert [r.line for r in bad] == ["truncated line"] and bad[0].file.endswith("access.log-20120301")
