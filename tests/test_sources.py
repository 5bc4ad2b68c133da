"""Round trips through the readers and writers, in fresh scratch folders."""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from lograft.sources import tables as S
from lograft.sources import text as X


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_text_lines_gzip_and_nested_folders(spark):
    root = _scratch()
    os.makedirs(f"{root}/a/b")
    with open(f"{root}/a/one.txt", "w") as f:
        f.write("x y\nz\n")
    with gzip.open(f"{root}/a/b/two.log.gz", "wt") as f:
        f.write("g1\ng2\ng3\n")
    df = X.scan_with_filename(spark, root, recursive=True)
    got = sorted((os.path.basename(r.file), r.line) for r in df.collect())
    assert got == [("one.txt", "x y"), ("one.txt", "z"), ("two.log.gz", "g1"), ("two.log.gz", "g2"), ("two.log.gz", "g3")]
    assert X.scan_text_lines(spark, f"{root}/a/one.txt").count() == 2


def test_tsv_round_trip_keeps_null_apart_from_empty(spark):
    path = f"{_scratch()}/report"
    df = spark.createDataFrame([(1, ""), (2, None), (3, "a\tb")], "k int, v string")
    S.sink_single_file(df, path, "k")
    back = S.read_tsv(spark, path, "k int, v string").orderBy("k").collect()
    assert [(r.k, r.v) for r in back][:2] == [(1, ""), (2, None)]
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1


def test_keyed_json_round_trip(spark):
    path = f"{_scratch()}/top"
    df = spark.createDataFrame([(5, "1.2.3.4"), (3, 'q"uote')], "hits bigint, host string")
    S.sink_keyed_json(df, path, F.lit("Top"), ["hits", "host"])
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ['"Top"\t[3,"q\\"uote"]', '"Top"\t[5,"1.2.3.4"]']
    back = S.read_keyed_json(spark, path).select(
        F.get_json_object("value_json", "$[1]").alias("host"), F.get_json_object("value_json", "$[0]").cast("bigint").alias("hits")
    )
    assert sorted(tuple(r) for r in back.collect()) == [("1.2.3.4", 5), ('q"uote', 3)]


def test_regex_table_and_delimited(spark):
    lines = spark.createDataFrame([("a=1",), ("b=x",), ("junk",)], "line string")
    t = S.regex_table(lines, r"^(\w)=(\w)$", ["k", "v"], ["string", "int"]).collect()
    assert [(r.k, r.v) for r in t] == [("a", 1), ("b", None), (None, None)]
    root = _scratch()
    with open(f"{root}/d.tsv", "w") as f:
        f.write('1\t"q\n2\tz\n')
    d = S.scan_delimited(spark, f"{root}/d.tsv", "\t", "k int, v string").orderBy("k").collect()
    assert [(r.k, r.v) for r in d] == [(1, '"q'), (2, "z")]


def test_stage_table_and_views(spark):
    root = _scratch()
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    staged = S.stage_table(df, f"{root}/t", partition_by=["v"])
    assert sorted(tuple(r) for r in staged.select("k", "v").collect()) == [(1, "a"), (2, "b")]
    S.external_parquet_table(spark, "staged_view", f"{root}/t")
    assert S.sql_over(spark.table("staged_view"), "sv", "SELECT count(*) AS n FROM sv", cache=False).first().n == 2


def test_union_keeps_repeats(spark):
    a = spark.createDataFrame([("f", "x"), ("f", "x")], "file string, line string")
    b = spark.createDataFrame([("g", "x")], "file string, line string")
    assert X.union_line_sources(a, b).count() == 3


def test_quoted_csv_and_text_table(spark):
    root = _scratch()
    with open(f"{root}/pay.csv", "w") as f:
        # Made-up payroll rows for the test.
        f.write('Name,Title,Pay\n"Doe, Jane", CLERK ,12\n"Roe, ""R""",  AIDE,7\n')
    df = S.scan_csv(spark, f"{root}/pay.csv", "Name string, Title string, Pay int")
    assert sorted(tuple(r) for r in df.collect()) == [("Doe, Jane", "CLERK", 12), ('Roe, "R"', "AIDE", 7)]
    os.makedirs(f"{root}/logs/a")
    with open(f"{root}/logs/a/x.log", "w") as f:
        f.write("one\ntwo\n")
    t = S.external_text_table(spark, "raw_text_lines", f"{root}/logs")
    assert sorted(r.line for r in spark.sql("SELECT line FROM raw_text_lines").collect()) == ["one", "two"]
    assert t.columns == ["file", "line"]


def test_size_check_before_a_broadcast(spark):
    from lograft.session import text_bytes

    rows = spark.range(10)  # ten rows like {"id":0}, eight bytes each
    assert text_bytes(rows) == 80 and text_bytes(rows.limit(0)) == 0
