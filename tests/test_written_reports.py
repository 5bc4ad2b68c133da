"""Reports over small tables made here: texts that files could garble, address
blocks that change or are missing, very large amounts, and raw log folders."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from lograft.plans import geo, records, streams, text, weblog
from lograft.sources.tables import read_tsv, regex_table, release_view, sink_tsv, sql_over, stage_table
from lograft.streaming import sinks

# Made-up log lines for the test.
HIT = '{host} - - [{time}] "GET {url} HTTP/1.1" 200 10 "-" "agent"'


def hit(host="10.1.2.3", time="05/Jun/2012:10:00:00 +0000", url="/wiki/Main_Page"):
    return HIT.format(host=host, time=time, url=url)


@pytest.fixture()
def base(spark, tmp_path):
    """Writes small tables into a folder and returns the folder."""

    def write(**tables) -> str:
        for name, (schema, rows) in tables.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


LINES = "file string, line string"
BLOCKS = "network string, geoname_id bigint"
PLACES = "geoname_id bigint, country_name string"


def lines(*texts):
    return LINES, [("f", t) for t in texts]


def test_months_stay_apart(spark, base):
    folder = base(article_lines=lines("1\ta\t2008-05-01", "2\ta\t 2008-05-01", "3\ta\t", "4\ta\t\\N", "5\ta\t \r", "6"))
    got = [tuple(r) for r in records.articles_by_month(spark, folder).collect()]
    assert got == [("", 1), (" \r", 1), (" 2008-05", 1), ("2008-05", 1), ("\\N", 1)]


def test_words_and_urls_stay_as_they_are(spark, base):
    folder = base(book_lines=lines("end\r", "end", "end", "\\N"), access_log=lines(hit(url="\\N"), hit(url="\t/x"), hit(url="/x"), hit(url="/x")))
    assert [tuple(r) for r in text.top_words_delimiters(spark, folder).collect()] == [(1, "end", 2), (2, "end\r", 1), (3, "\\N", 1)]
    assert [tuple(r) for r in weblog.top_urls(spark, folder).collect()] == [(1, "/x", 2), (2, "\\N", 1), (3, "\t/x", 1)]


def test_countries_stay_apart_and_follow_the_blocks(spark, base):
    log = lines(hit("10.1.2.3"), hit("10.1.2.3"), hit("10.2.0.1"), hit("no-address"))
    places = (PLACES, [(1, "France"), (2, " France"), (3, "")])
    folder = base(access_log=log, geo_locations=places, ip_blocks=(BLOCKS, [("10.1.0.0/16", 1), ("10.2.0.0/16", 2)]))
    assert [tuple(r) for r in geo.hits_by_country_cidr(spark, folder).collect()] == [("France", 2), (" France", 1)]
    base(ip_blocks=(BLOCKS, [("10.0.0.0/8", 3)]))
    spark.catalog.refreshByPath(folder)
    assert [tuple(r) for r in geo.hits_by_country_cidr(spark, folder).collect()] == [("", 3)]
    assert {tuple(r) for r in geo.bot_share_by_country(spark, folder).collect()} == {("", 3, 0), (None, 1, 0)}
    base(ip_blocks=(BLOCKS, [("10.0.0.300/8", 3)]))
    spark.catalog.refreshByPath(folder)
    assert geo.hits_by_country_cidr(spark, folder).collect() == geo.geolocate_hosts(spark, folder).collect() == []
    assert [r.country for r in geo.hits_with_block_country(spark, folder).collect()] == [None] * 4


def test_page_hits_by_country_and_top_countries(spark, base):
    listed = ("ipaddr string, country string", [("10.1.2.3", " France"), ("10.2.0.1", "France"), ("10.2.0.2", "\\N")])
    folder = base(access_log=lines(hit("10.1.2.3"), hit("10.2.0.1"), hit("10.2.0.1"), hit("10.2.0.2")), ip_country=listed)
    assert [tuple(r) for r in geo.page_hits_by_country(spark, folder).collect()] == [(" France", 1), ("France", 2), ("\\N", 1)]
    assert [tuple(r) for r in geo.top_countries_for_page(spark, folder).collect()] == [(1, "France", 2), (2, "\\N", 1), (3, " France", 1)]


def pay(name, title, salary, gross="$1.00"):
    return f'"{name}",{title},1,AGENCY,1/1/2015,{salary},{gross}'


def test_text_files_give_every_text_back(spark, tmp_path):
    texts = ["", None, " a ", "\\N", "\\\\N", "a\tb\nc\rd", "\\t", "\\\\t\\", "\\\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, v string")
    sink_tsv(df, f"{tmp_path}/t")
    assert [r.v for r in read_tsv(spark, f"{tmp_path}/t", "k int, v string").orderBy("k").collect()] == texts


def test_staged_tables_without_rows_read_back(spark, tmp_path):
    df = spark.createDataFrame([], "k int, v string")
    staged = stage_table(df, f"{tmp_path}/t", partition_by=["v"])
    assert staged.collect() == [] and staged.dtypes == df.dtypes


def test_a_damaged_result_table_is_an_error(spark, tmp_path):
    assert sinks.read_running_aggregate(spark, f"{tmp_path}/none", ["k"], "k int, n int").collect() == []
    os.makedirs(f"{tmp_path}/bad/batch_id=0")
    with open(f"{tmp_path}/bad/batch_id=0/part-0.parquet", "w") as f:
        f.write("no table")
    with pytest.raises(Exception):
        sinks.read_running_aggregate(spark, f"{tmp_path}/bad", ["k"], "k int, n int").collect()


def test_reports_read_raw_log_folders(spark, base, tmp_path):
    days = [f"0{d}/Jun/2012:23:30:00 -0800" for d in (1, 1, 2, 3)]
    want = weblog.daily_hits(spark, base(access_log=lines(*[hit(time=t) for t in days]))).collect()
    os.makedirs(f"{tmp_path}/raw/access_log/node1")
    with gzip.open(f"{tmp_path}/raw/access_log/node1/a.gz", "wt") as f:
        f.write("".join(hit(time=t) + "\n" for t in days[:3]))
    with open(f"{tmp_path}/raw/access_log/b.log", "w") as f:
        f.write(hit(time=days[3]) + "\n")
    assert weblog.daily_hits(spark, f"{tmp_path}/raw").collect() == want
    assert [tuple(r) for r in want] == [(dt.date(2012, 6, 1), 2), (dt.date(2012, 6, 2), 1), (dt.date(2012, 6, 3), 1)]


def test_ingest_loads_rows_into_few_files(spark, base):
    log = [hit(f"10.0.0.{i % 250}", f"0{1 + i % 2}/Jun/2012:10:00:00 +0000", f"/{i}") for i in range(400)]
    df = streams.ingest_access_logs(spark, base(access_log=lines(*log, "damaged")))
    assert sorted(r.url for r in df.collect()) == sorted(f"/{i}" for i in range(400))
    assert len(df.inputFiles()) <= 2 * 4 + 1
    empty = streams.ingest_access_logs(spark, base(access_log=lines("damaged")))
    assert empty.collect() == [] and dict(empty.dtypes)["local_date"] == "date"


def test_cached_subsets_can_be_released(spark):
    assert sql_over(spark.range(3).toDF("k"), "some_rows", "SELECT count(*) AS n FROM some_rows").first().n == 3
    release_view(spark, "some_rows")
    assert not spark.catalog.tableExists("some_rows")


def test_regex_tables_keep_groups_that_are_empty(spark):
    df = spark.createDataFrame([("x a=1 y",), ("b=",), ("none",)], "line string")
    assert [tuple(r)[:2] for r in regex_table(df, r"(\w)=(\d*)", ["k", "v"]).collect()] == [("a", "1"), ("b", ""), (None, None)]
