"""Hand-made access-log lines: parsing, both clocks, page names, agent
flags, error policies and the monthly bot table."""

from __future__ import annotations

import datetime as dt

import pytest

from lograft.operators import forensics as X
from lograft.operators import weblog as W

# Made-up log lines for the test; line 1 ends in a space as real logs do.
LINES = [
    '192.0.2.1 - - [31/Dec/2012:17:00:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 512 "-" "Mozilla/5.0 (Windows NT 6.1)" ',
    '198.51.100.77 site7 - [01/Mar/2012:06:45:12 +0530] "POST /cart/add HTTP/2" 503 - "" "robotic fetch; MacOS, linux"',
    '192.0.2.3 - - [01/Mar/2012:10:00:00 -0800] "-" 408 0 "-" "-"',
    'fe80::42 - - [01/Mar/2012:23:10:44 +0000] "HEAD /x/index.php?title=Hilfe:Index&action=raw HTTP/1.1" 304 7 "https://ref.example/" "IndexBot"',
    '192.0.2.4 - - [01/Mar/2012:10:00:02 -0800] "GET /q?id=1+union+select+a+from+t HTTP/1.0" 200 9 "-" "DemoSpider"',
    "not a log line",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([("f.log", line) for line in LINES], "file string, line string")


def test_fields_and_flags(lines):
    log = W.with_page_and_agent(W.with_time_columns(W.parse_access_log(lines)))
    rows = {r.line: r for r in log.collect()}
    r1, r2, r3, r4, r5, r6 = (rows[x] for x in LINES)
    assert (r1.date, r1.utc_month, r1.size, r1.wikipage, r1.bot, r1.os) == (
        dt.date(2012, 12, 31), "2013-01", 512, "Main_Page", False, "windows")
    assert r1.datetime == "2012-12-31T17:00:00-08:00" and r1.time == "17:00:00"
    assert (r2.identity, r2.referrer, r2.size, r2.wikipage, r2.bot, r2.os) == ("site7", "", None, None, True, "mac")
    assert (r3.url, r3.verb, r3.protocol, r3.size, r3.os) == ("", None, None, 0, "")
    assert (r4.host, r4.wikipage, r4.bot, r4.status) == ("fe80::42", "Hilfe:Index", True, 304)
    assert r5.wikipage is None and r5.bot is False
    assert r6.is_valid is False and r6.host is None and r6.date is None and r6.file == "f.log"


def test_error_policies(lines):
    assert W.parse_access_log(lines, "null").count() == 6
    assert W.parse_access_log(lines, "drop").count() == 5
    with pytest.raises(Exception):
        W.parse_access_log(lines, "fail").collect()


def test_monthly_bot_table(lines):
    got = {r.yearmonth: tuple(r)[1:] for r in W.bot_stats_by_month(W.parse_access_log(lines)).collect()}
    assert got == {
        None: (1, 0, 1, None, 0, None),
        "2012-03": (4, 2, 2, 16, 7, 9),
        # No bot line in the month: nothing is summed, so botsize is NULL.
        "2013-01": (1, 0, 1, 512, None, 512),
    }


def test_clocks_disagree_and_ignore_session_zone(spark, lines):
    log = W.valid_log(lines)
    local = {r.date: r.hits for r in W.hits_by_day(log, "local").collect()}
    utc = {r.date: r.hits for r in W.hits_by_day(log, "utc").collect()}
    assert local[dt.date(2012, 12, 31)] == 1 and dt.date(2012, 12, 31) not in utc
    assert utc[dt.date(2013, 1, 1)] == 1
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert {r.date: r.hits for r in W.hits_by_day(log, "utc").collect()} == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sqli_candidates_only_line_five(lines):
    hits = X.sqli_candidates(lines).collect()
    assert [h.host for h in hits] == ["192.0.2.4"]


def test_escaped_quotes_long_urls_and_separator_char(spark):
    # Made-up lines: an escaped quote in the agent, a 30,000-character URL,
    # a request holding the parser's internal separator character, and a
    # corrupt record.
    long_url = "/wiki/" + "x" * 30000
    rows = [
        '1.2.3.4 - - [01/Mar/2012:10:00:02 -0800] "GET /a HTTP/1.0" 200 9 "-" "say \\"hi\\""',
        f'1.2.3.4 - - [01/Mar/2012:10:00:02 -0800] "GET {long_url} HTTP/1.0" 200 9 "-" "a"',
        '1.2.3.4 - - [01/Mar/2012:10:00:02 -0800] "GET /￿ HTTP/1.0" 200 9 "-" "a"',
        "corrupt record \x00\x1f",
    ]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = W.parse_access_log(df).collect()
    assert [g.is_valid for g in got] == [True, True, True, False]
    assert got[0].agent == 'say \\"hi\\"'
    assert got[1].url == long_url
    assert got[2].url == "/￿"


def test_parse_runs_the_pattern_once(spark, lines):
    plan = W.hits_by_day(W.valid_log(lines))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") == 1
