"""Job titles merged where they are only spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.functions import records as R
from lograft.operators.graph import connected
from lograft.session import run_folder
from lograft.sources.tables import stage_table

# Shorter words, such as the grades I and II, must be equal.
LEAST_LETTERS = 5


def may_vary(word: Column) -> Column:
    return (F.length(word) >= LEAST_LETTERS) & ~word.rlike("[0-9]")


def alike_words(words: DataFrame) -> DataFrame:
    """u, v of the different ``word`` pairs that one inserted, deleted or replaced
    character turns into each other, in both orders.

    Two such words have a common form: one of them, or both with one character
    deleted.  So only words that meet under a form are compared, not all pairs."""
    shorter = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substr("word", i + 1)))
    forms = words.where(may_vary(F.col("word"))).distinct().select("word", F.explode(F.array_distinct(F.array_append(shorter, F.col("word")))).alias("form"))
    met = forms.withColumnRenamed("word", "u").join(forms.withColumnRenamed("word", "v"), "form").where("u <> v").select("u", "v").distinct()
    return met.where(F.levenshtein("u", "v", 1) == 1)


def alike_titles(titles: DataFrame) -> DataFrame:
    """a, b of the ``title`` pairs, words parted by single spaces, that have
    equally many words and at each place equal or alike ones."""
    words = titles.select("title", F.split("title", " ").alias("words"))
    placed = words.select("title", "words", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    pairs = alike_words(placed.select("word"))
    side = lambda name, word: placed.select("length", "place", F.col("word").alias(word), F.col("title").alias(name), F.col("words").alias(f"{name}_words"))
    met = side("a", "u").join(pairs, "u").join(side("b", "v"), ["length", "place", "v"]).where("a < b")
    same = lambda x, y: (x == y) | (may_vary(x) & may_vary(y) & (F.levenshtein(x, y) == 1))
    return met.where(F.forall(F.zip_with("a_words", "b_words", same), lambda x: x)).select("a", "b").distinct()


def merged_titles(records: DataFrame, folder: str) -> DataFrame:
    """spelling, records, n, total, merged: each title as written with its
    records, salaried records and their whole dollars, and the title that it is
    merged into, the most frequent one of those linked by a chain of alike ones."""
    salary = F.col("annual_salary").cast("bigint")
    spelled = records.groupBy(F.col("job_title").alias("spelling")).agg(F.count("*").alias("records"), F.count(salary).alias("n"), F.sum(salary).alias("total"))
    upper = F.upper("spelling")
    spelled = stage_table(spelled.withColumns({"upper": upper, "title": F.regexp_replace(upper, " +", " ")}), f"{folder}/spellings")
    labels = connected(alike_titles(spelled.select("title").distinct()), f"{folder}/labels")
    grouped = spelled.join(labels, spelled["title"] == labels["node"], "left").withColumn("label", F.coalesce("label", "title"))
    by_upper = grouped.groupBy("label", "upper").agg(F.sum("records").alias("records"))
    names = by_upper.groupBy("label").agg(F.max_by("upper", F.struct("records", "upper")).alias("merged"))
    return grouped.join(names, "label").select("spelling", "records", "n", "total", "merged")


def pay_by_merged_title(records: DataFrame) -> DataFrame:
    """job_title, spellings, records, n, avg_salary: the mean salary in whole
    dollars per merged title.  The spellings of each are kept as a table for
    review."""
    folder = run_folder(records.sparkSession, "merged_titles")
    spelled = stage_table(merged_titles(records, folder), f"{folder}/merged")
    sums = spelled.groupBy(F.col("merged").alias("job_title")).agg(
        F.count("*").alias("spellings"), F.sum("records").alias("records"), F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    return sums.select("job_title", "spellings", "records", "n", F.when(F.col("n") > 0, R.floor_div(F.col("total"), F.col("n"))).alias("avg_salary"))
