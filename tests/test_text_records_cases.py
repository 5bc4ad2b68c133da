"""Hand-made cases for tokenizers, corpus size, keyed sums, payroll means,
joins with defaults, co-groups and rankings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lograft.functions.tokens import MODES, tokens
from lograft.operators import records as R
from lograft.operators import relational as Rel
from lograft.operators import text as T

LINE = "The café,  42 (the) end."

EXPECTED_TOKENS = {
    "whitespace": ["The", "café,", "42", "(the)", "end."],
    "ascii_lower": ["the", "caf", "", "the", "end"],
    "no_punct": ["the", "caf", "42", "the", "end"],
    "letters": ["The", "café", "", "", "the", "end"],
    "letters_lower": ["the", "café", "", "", "the", "end"],
    "delimiters": ["The", "café", "42", "the", "end."],
}


@pytest.mark.parametrize("mode", MODES)
def test_tokenizer_modes(spark, mode):
    df = spark.createDataFrame([(LINE,)], "line string")
    assert df.select(tokens(F.col("line"), mode)).first()[0] == EXPECTED_TOKENS[mode]


def test_text_stats_counts_bytes(spark):
    df = spark.createDataFrame([(LINE,)], "line string")
    assert tuple(T.text_stats(df).first()) == (1, 5, 25)


def test_empty_line_gives_one_empty_letter_word(spark):
    df = spark.createDataFrame([("",), ("  ",)], "line string")
    got = {r.word: r.n for r in T.word_count(df, "letters").collect()}
    assert got == {"": 4}
    assert T.word_count(df, "whitespace").count() == 0


def test_top_words_tie_goes_to_greater_word(spark):
    df = spark.createDataFrame([("a a b b c",)], "line string")
    assert [(r.rank, r.word, r.n) for r in T.top_words(df, "whitespace", 1).collect()] == [(1, "b", 2)]


def test_frequent_words_threshold_on_totals(spark):
    # Four rows of one word each: partial counts are below the threshold.
    df = spark.createDataFrame([("Zed.",), ("zed",), ("zed!",), ("ZED",), ("tha tha tha tha",)], "line string").repartition(4)
    assert {r.word: r.n for r in T.frequent_words(df, ["tha"], 3).collect()} == {"zed": 4}


def test_sums_and_odd_squares(spark):
    df = spark.createDataFrame([("a", 1), ("a", -3), ("a", 2), ("b", 4), ("c", None)], "label string, value bigint")
    assert {r.label: r.total for r in Rel.sum_of_squares(df, "label", "value").collect()} == {
        "a": Decimal(14), "b": Decimal(16), "c": None}
    assert {r.label: r.total for r in Rel.sum_of_odd_squares(df, "label", "value").collect()} == {"a": Decimal(10)}
    assert {r.label: r.total for r in Rel.sum_of_odd_squares(df, "label", "value", keep_empty=True).collect()} == {
        "a": Decimal(10), "b": Decimal(0), "c": Decimal(0)}


def test_squares_beyond_64_bits(spark):
    big = 3_500_000_000
    df = spark.createDataFrame([("x", big), ("x", -big)], "label string, value bigint")
    assert Rel.sum_of_squares(df, "label", "value").first().total == Decimal(2 * big * big)


def test_sorted_values_numeric_order(spark):
    df = spark.createDataFrame([("k", 10), ("k", -5), ("k", 9), ("k", 3), ("k", 3), ("e", None)], "label string, value bigint")
    got = {r.label: r["values"] for r in Rel.sorted_values_by_key(df, "label", "value").collect()}
    assert got == {"k": [-5, 3, 3, 9, 10], "e": []}


def test_left_join_default_and_unmatched(spark):
    lines = ["1, k1, red", "2, k9, blue", "k1, One", "k2, Two", "k1, Uno"]
    df = spark.createDataFrame([("e.txt", x) for x in lines], "file string, line string")
    got = sorted(tuple(r) for r in R.observations_with_names(df).collect())
    assert got == [("1", "k1", "Uno", "red"), ("2", "k9", "n/a", "blue")]
    assert [r.obs_id for r in R.unmatched_observations(df).collect()] == ["2"]


def test_roster_cogroup(spark):
    lines = [
        "Schools,1,North,CA", "Schools,2,South,TX", "Names,10,Bo,1", "Names,11,Al,1", "Names,12,Cy,3",
        "Teachers,9,Zed,1", "Schools,1,Abbey,NV",
    ]
    df = spark.createDataFrame([(R.SCHOOLS_FILE, x) for x in lines], "file string, line string")
    t = R.roster_tables(df)
    got = {r.school_id: (r.name, r.state, r.students) for r in R.cogroup_roster(t["schools"], t["names"]).collect()}
    assert got == {1: ("North", "CA", ["Al", "Bo"]), 2: ("South", "TX", []), 3: (None, None, ["Cy"])}
    kinds = [r.kind for r in R.split_roster_records(df).collect()]
    assert kinds.count("reject") == 1


def test_article_months(spark):
    lines = ["1\tA\t2008-05-28T07:42:08Z\t10", "2\tB\t20080528\t5", "3\tC\t\t1", "4"]
    df = spark.createDataFrame([("a.tsv", x) for x in lines], "file string, line string")
    assert {r.month: r.n for r in R.records_by_month(R.article_months(df)).collect()} == {"2008-05": 1, "20080528": 1, "": 1}


def test_filter_tokens_whole_match_and_stop_words(spark):
    words = spark.createDataFrame([("hat",), ("that",), ("h",), ("h x",), ("the",)], "word string")
    got = sorted(r.word for r in T.filter_tokens(words, ["hat"], "h.*").collect())
    assert got == ["h", "h x"]


def test_split_mixed_records_by_rules(spark):
    df = spark.createDataFrame([("T,a",), ("T,b,c",), ("U,x",), ("",)], "line string")
    parts = F.size(F.split(F.col("line"), ","))
    tagged, tables = Rel.split_mixed_records(df, {"two": parts == 2, "three": parts == 3})
    assert {k: v.count() for k, v in tables.items()} == {"two": 2, "three": 1, "reject": 1}
    assert tagged.count() == 4


def test_small_relational_helpers(spark):
    nums = spark.createDataFrame([(-3,), (-2,), (0,), (7,)], "n bigint")
    assert sorted(r.n for r in Rel.keep_parity(nums, "n", odd=True).collect()) == [-3, 7]
    assert sorted(r.n for r in Rel.keep_parity(nums, "n", odd=False).collect()) == [-2, 0]
    got = Rel.sum_count_by_key(spark.createDataFrame([("s", 2), ("s", None), ("t", 5)], "k string, v bigint"), "k", "v", "total", "n")
    assert sorted(tuple(r) for r in got.collect()) == [("s", 2, 2), ("t", 5, 1)]
