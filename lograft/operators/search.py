"""Full-text search from an inverted index with positions.

The index is two tables: ``texts`` numbers the texts, and ``postings`` lists for
each word the texts that hold it, with its places there.  Postings lie in folders
by a hash of the word and are sorted by it, so a search reads only the parts of
its own words, however many texts there are."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}0-9]+"
BUCKETS = 32
# Files in which the postings of one bucket are written side by side.
SPREAD = 4
TEXTS = "id long, file string, line string"
POSTINGS = "word string, id long, places array<int>, bucket int"


def words(text: Column) -> Column:
    """The longest runs of letters and digits of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(lines: DataFrame, folder: str) -> None:
    """Indexes the ``file, line`` rows of ``lines`` under ``folder``; each row is
    a text of its own.  A frequent word's postings are dealt out by text."""
    spark = lines.sparkSession
    lines.select(F.monotonically_increasing_id().alias("id"), "file", "line").write.parquet(f"{folder}/texts")
    texts = spark.read.schema(TEXTS).parquet(f"{folder}/texts")
    held = texts.select("id", F.posexplode(words(F.col("line"))).alias("place", "word"))
    postings = held.groupBy("word", "id").agg(F.array_sort(F.collect_list("place")).alias("places")).withColumn("bucket", _bucket(F.col("word")))
    dealt = postings.repartition("bucket", F.pmod("id", F.lit(SPREAD))).sortWithinPartitions("bucket", "word", "id")
    dealt.write.partitionBy("bucket").parquet(f"{folder}/postings")


def read_postings(spark: SparkSession, folder: str, terms: Iterable[str]) -> DataFrame:
    """word, id, places of the given words, from their buckets alone."""
    terms = sorted(set(terms))
    known = spark.createDataFrame([(t,) for t in terms], "word string").select(_bucket(F.col("word"))).distinct().collect()
    postings = spark.read.schema(POSTINGS).parquet(f"{folder}/postings")
    return postings.where(F.col("bucket").isin([r[0] for r in known]) & F.col("word").isin(terms)).drop("bucket")


def search(spark: SparkSession, folder: str, phrases: Iterable[str] = (), any_words: Iterable[str] = ()) -> DataFrame:
    """search, file, line, score of the texts that match each search, best first.

    A text matches one of ``phrases`` if it holds its words directly after one
    another, and one of ``any_words`` if it holds at least one of its words.  The
    score adds up, over the different words of a search, how often the text holds
    the word times the logarithm of texts per text that holds it."""
    asked = [(s, exact) for searches, exact in ((phrases, True), (any_words, False)) for s in searches]
    split = spark.createDataFrame(asked, "search string, exact boolean").withColumn("words", words(F.col("search")))
    asked = [(r.search, r.exact, len(r.words), place, word) for r in split.collect() for place, word in enumerate(r.words)]
    terms = spark.createDataFrame(asked, "search string, exact boolean, length int, place int, word string")
    postings = read_postings(spark, folder, [a[-1] for a in asked])
    texts = spark.read.schema(TEXTS).parquet(f"{folder}/texts")
    rarity = postings.groupBy("word").agg(F.log(F.lit(texts.count()) / F.count("*")).alias("rarity"))

    # A few words per search, so both sides of these joins that are sent to all
    # tasks are small.
    held = postings.join(F.broadcast(terms), "word")
    starts = held.where("exact").select("search", "id", "length", F.explode(F.transform("places", lambda p: p - F.col("place"))).alias("start"))
    in_order = starts.groupBy("search", "id", "length", "start").agg(F.count("*").alias("n")).where("n = length")
    matches = in_order.select("search", "id", F.lit(True).alias("exact")).union(held.where("NOT exact").select("search", "id", "exact")).distinct()
    once = postings.join(F.broadcast(terms.select("search", "exact", "word").distinct()), "word").join(F.broadcast(rarity), "word")
    scores = once.groupBy("search", "exact", "id").agg(F.sum(F.size("places") * F.col("rarity")).alias("score"))
    best = matches.join(scores, ["search", "exact", "id"]).join(texts, "id").select("search", "file", "line", "score")
    return best.orderBy("search", F.desc("score"), "file", "line")
