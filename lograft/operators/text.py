"""Word counts, rankings and corpus size over text lines.

Tokens are produced by ``explode`` of a tokenizer array and counted with a
``groupBy``; Spark's partial aggregation combines counts on the map side, so
even the most frequent word reaches its reducer as one row per task."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.functions.tokens import tokens, whitespace_count
from lograft.operators.relational import top_k
from lograft.session import run_folder
from lograft.sources.tables import stage_table


def tokenize(lines: DataFrame, mode: str, lower: bool = False) -> DataFrame:
    """One row per token of each line under ``mode`` (see ``functions.tokens``)."""
    return lines.select(F.explode(tokens(F.col("line"), mode, lower)).alias("word"))


def word_count(lines: DataFrame, mode: str, keep_empty: bool = True, lower: bool = False) -> DataFrame:
    """word, n for every token; ``keep_empty`` keeps the empty word."""
    words = tokenize(lines, mode, lower)
    if not keep_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(
    lines: DataFrame,
    mode: str,
    k: int,
    keep_empty: bool = True,
    lower: bool = False,
    pattern: str | None = None,
) -> DataFrame:
    """rank, word, n of the ``k`` most frequent words, ties to the greater word.
    ``pattern`` keeps only words that match it as a whole."""
    words = tokenize(lines, mode, lower)
    if not keep_empty:
        words = words.where(F.col("word") != "")
    if pattern is not None:
        words = filter_tokens(words, pattern=pattern)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", "word", k)


def filter_tokens(words: DataFrame, stopwords: Iterable[str] = (), pattern: str | None = None) -> DataFrame:
    """Drops stop words and keeps words that match ``pattern`` as a whole."""
    stop = list(stopwords)
    if stop:
        words = words.where(~F.col("word").isin(stop))
    if pattern is not None:
        words = words.where(F.col("word").rlike(f"(?s)^(?:{pattern})$"))
    return words


def frequent_words(lines: DataFrame, stopwords: Iterable[str], above: int = 3) -> DataFrame:
    """Non-stop words (punctuation and non-ASCII removed, lower-cased) whose
    total count is strictly greater than ``above``."""
    words = filter_tokens(tokenize(lines, "no_punct"), stopwords)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > above)


def text_stats(lines: DataFrame) -> DataFrame:
    """lines, whitespace-separated words, and UTF-8 bytes without line ends."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(whitespace_count(F.col("line"))), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("bigint").alias("chars"),
    )


def distinctive_words(lines: DataFrame, folder: str) -> DataFrame:
    """file, word, n, volumes, weight: how much each lower-cased word sets its
    file apart, as its count times the logarithm of files per file that has it.

    The counts are kept as a table under ``folder``, since they are used for
    the files per word and for the number of files as well."""
    words = lines.select("file", F.explode(tokens(F.lower("line"), "letters")).alias("word")).where(F.col("word") != "")
    counts = stage_table(words.groupBy("file", "word").agg(F.count("*").alias("n")), f"{folder}/counts")
    files = counts.select("file").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("volumes"))
    weight = F.col("n") * F.log(F.lit(files) / F.col("volumes"))
    return counts.join(spread, "word").select("file", "word", "n", "volumes", weight.alias("weight"))


def word_pairs(lines: DataFrame) -> DataFrame:
    """first_word, second_word of neighbouring lower-cased words of letters, in
    the order of each line.  Pieces without letters don't separate words."""
    words = F.filter(tokens(F.col("line"), "letters_lower"), lambda w: w != "")
    split = lines.select(words.alias("w")).where(F.size("w") > 1)
    pairs = F.transform(F.slice("w", F.lit(1), F.size("w") - 1), lambda w, i: F.struct(w.alias("first_word"), F.get("w", i + 1).alias("second_word")))
    return split.select(F.inline(pairs))


def fixed_phrases(lines: DataFrame, above: int = 3, least_score: float = 10.83) -> DataFrame:
    """first_word, second_word, n, score: word pairs that stand together more
    often than their words' frequencies explain.

    The score is Dunning's log-likelihood ratio of the pair's contingency table;
    10.83 leaves one pair in a thousand to chance.  Pairs are counted once and
    kept as a table, from which the words' own counts are summed."""
    folder = run_folder(lines.sparkSession, "fixed_phrases")
    counted = stage_table(word_pairs(lines).groupBy("first_word", "second_word").agg(F.count("*").alias("n")), f"{folder}/pairs")
    total = counted.select(F.sum("n")).first()[0] or 0
    firsts = counted.groupBy("first_word").agg(F.sum("n").alias("a"))
    seconds = counted.groupBy("second_word").agg(F.sum("n").alias("b"))
    n, a, b, every = F.col("n"), F.col("a"), F.col("b"), F.lit(total).cast("double")

    def part(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * every / (row.cast("double") * column))).otherwise(0.0)

    score = 2 * (part(n, a, b) + part(a - n, a, every - b) + part(b - n, every - a, b) + part(every - a - b + n, every - a, every - b))
    found = counted.where(n > above).join(firsts, "first_word").join(seconds, "second_word")
    return found.where(n * every > a * b.cast("double")).select("first_word", "second_word", "n", score.alias("score")).where(F.col("score") > least_score)
