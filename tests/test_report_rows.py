"""Reports over a few made-up log lines, with the rows their rules call for."""

from __future__ import annotations

import duckdb
import pytest

from conftest import spark_rows, sql_rows
from lograft.operators import weblog as W
from lograft.plans import forensics, geo, weblog

# file, host, time, request, size, agent; all made up for the test.
ROWS = [
    ("a", "10.0.0.1", "01/Jun/2012:10:00:00 +0000", "GET /wiki/Main_Page HTTP/1.1", "5", "Lynx/2.8"),
    ("a", "10.0.0.1", "01/Jun/2012:10:30:00 +0000", "GET /wiki/Help HTTP/1.1", "-", "Lynx/2.8"),
    ("a", "10.0.0.1", "01/Jun/2012:11:00:01 +0000", "GET /x?q=CHAR(65) HTTP/1.1", "5", "Lynx/2.8"),
    ("b", "10.0.0.2", "01/Jun/2012:11:30:00 +0200", "GET /index.php?title=Main_Page&a=1 HTTP/1.1", "5", "somebot/1"),
    ("b", "10.0.0.2", "01/Jun/2012:08:00:00 -0200", "-", "0", "Mozilla Windows"),
    ("b", "name", "31/Feb/2012:08:00:00 +0000", "GET /wiki/Main_Page HTTP/1.1", "1", "-"),
]
LINES = [(f, f'{h} - - [{t}] "{r}" 200 {s} "-" "{a}"') for f, h, t, r, s, a in ROWS] + [("b", "damaged"), ("c", "")]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    tables = {
        "access_log": ("file string, line string", LINES),
        "ip_country": ("ipaddr string, country string", [("10.0.0.1", "Bland"), ("10.0.0.1", "Aland"), ("name", None)]),
        "ip_blocks": ("network string, geoname_id bigint", [("10.0.0.0/31", 1), ("10.0.0.2/32", 2)]),
        "geo_locations": ("geoname_id bigint, country_name string", [(1, "Aland"), (2, "Bland")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_quality_counts(spark, base):
    got = dict(rows(weblog.log_quality_counts(spark, base), "name", "n"))
    assert got == {"lines": 8, "valid": 6, "invalid": 2, "missing_size": 1, "no_url": 1}


def test_first_page_hits_go_by_instant(spark, base):
    # 11:30 at +0200 is 9:30, before 10:00; a date that doesn't exist comes last.
    want = [(1, ROWS[3][2]), (2, ROWS[0][2]), (3, ROWS[5][2])]
    assert rows(weblog.first_page_hits(spark, base), "rank", "datetime") == want
    assert rows(geo.first_geolocated_page_hits(spark, base), "rank", "datetime", "country") == [(1, ROWS[0][2], "Bland")]


def test_time_bounds_go_by_instant(spark, base):
    got = {r[0]: r[1:] for r in rows(weblog.log_time_bounds_by_file(spark, base), "file", "first_text", "last_text")}
    assert got == {"a": (ROWS[0][2], ROWS[2][2]), "b": (ROWS[3][2], ROWS[4][2])}


def test_unclassified_agents(spark, base):
    # '-' is too short, and Windows is recognised.
    assert sorted(rows(weblog.unclassified_agents(spark, base), "bot", "agent", "hits")) == [(False, "Lynx/2.8", 3), (True, "somebot/1", 1)]


def test_signatures_and_their_senders(spark, base):
    assert rows(forensics.signature_sources(spark, base), "host", "hits") == [("10.0.0.1", 1)]
    assert [r[1] for r in rows(forensics.attacker_other_requests(spark, base), "*")] == [2]


def test_top_hosts_are_located_by_block(spark, base):
    got = sorted(rows(geo.top_hosts_with_country(spark, base), "host", "hits", "country"))
    assert got == [("10.0.0.1", 3, "Aland"), ("10.0.0.2", 2, "Bland")]


def test_visits_end_after_more_than_half_an_hour(spark, base):
    got = sorted(rows(weblog.visits(spark, base), "host", "hits", "pages", "entry_page", "exit_page"), key=repr)
    assert got == [
        ("10.0.0.1", 1, 0, None, None),
        ("10.0.0.1", 2, 2, "Main_Page", "Help"),
        ("10.0.0.2", 2, 1, "Main_Page", "Main_Page"),
    ]
    assert sorted(rows(weblog.session_counts_by_host(spark, base), "host", "hits", "visits")) == [("10.0.0.1", 3, 2), ("10.0.0.2", 2, 1)]
    assert sorted(rows(weblog.pages_per_visit(spark, base), "pages", "visits")) == [(0, 1), (1, 1), (2, 1)]


def test_days_that_do_not_exist_have_no_hits(spark, base):
    assert [r[1] for r in rows(weblog.daily_hits(spark, base), "date", "hits")] == [5]


def test_ways_to_a_page(spark, base, tmp_path):
    line = '10.0.0.1 - - [01/Jun/2012:10:00:00 +0000] "GET /wiki/B HTTP/1.1" 200 5 "{}" "x"'
    sites = ["HTTPS://Wiki.Example.org/wiki/A&x", "http://wiki.example.org/", "http://wiki.example.org.evil/wiki/A", "-", ""]
    log = [("f", line.format(s)) for s in sites]
    spark.createDataFrame(log, "file string, line string").write.parquet(f"{tmp_path}/access_log.parquet")
    got = sorted(map(repr, rows(weblog.clickstream(spark, str(tmp_path)), "source", "from_page", "page", "hits")))
    assert got == sorted(map(repr, [("internal", "A", "B", 1), ("internal", None, "B", 1), ("external", None, "B", 1), ("none", None, "B", 2)]))


def test_a_trace_keeps_who_is_who_and_tells_nobody(spark, base):
    trace = weblog.anonymous_trace(spark, base)
    got = rows(trace, "visitor", "object", "status", "size")
    hits = sorted(sum(r[0] == v for r in got) for v in {r[0] for r in got})
    assert hits == [2, 3] and len({r[1] for r in got}) == 5 and sorted(r[3] or -1 for r in got) == [-1, -1, 5, 5, 5]
    assert not {r[0] for r in got} & {r[0] for r in rows(weblog.anonymous_trace(spark, base), "visitor")}


def test_secret_of_a_trace_stands_in_no_plan(spark):
    line = '192.0.2.1 - - [01/Mar/2012:10:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "x"'
    log = W.valid_log(spark.createDataFrame([(line,)], "line string"))
    trace = W.anonymous_trace(log, b"made up for the test")
    assert trace.count() == 1
    plan = trace._jdf.queryExecution().toString()
    assert "made up" not in plan and b"made up".hex() not in plan.lower()


def test_hits_at_one_instant_after_a_gap_are_one_visit(spark, tmp_path):
    hit = lambda time, page: (f'192.0.2.1 - - [01/Mar/2012:{time} +0000] "GET /wiki/{page} HTTP/1.1" 200 1 "-" "x"',)
    rows = [hit("10:00:00", "A"), hit("11:00:00", "C"), hit("11:00:00", "B"), hit("11:00:00", "B")]
    lines = spark.createDataFrame([("logs/n/a", *r) for r in rows], "file string, line string")
    lines.write.parquet(f"{tmp_path}/access_log.parquet")
    found = weblog.visits(spark, str(tmp_path))
    assert sorted((r.hits, r.entry_page, r.exit_page) for r in found.collect()) == [(1, "A", "A"), (3, "B", "C")]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW access_log AS SELECT * FROM '{tmp_path}/access_log.parquet/*.parquet'")
    assert spark_rows(found) == sql_rows(con, weblog.VISITS_SQL)
