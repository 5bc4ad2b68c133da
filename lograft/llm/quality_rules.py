"""A learned quality score made of readable rules.

Shallow decision trees over text statistics propose conjunctions such as "few
symbols and short words"; a logistic regression with an L1 penalty keeps the
few that matter and gives each a weight.  What is left is an ordinary Spark
column, so scoring a corpus is one pass of built-in expressions."""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.session import read_table, run_folder
from lograft.sources.text import spread_lines

THRESHOLD = 0.3
Condition = tuple[int, str, float]
Rule = tuple[Condition, ...]
Rules = list[tuple[Rule, float]]


def text_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``_stats``, an array of statistics of each whole text; a
    NULL text has those of an empty one."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    parts = {
        "chars": F.char_length(text).cast("double"),
        "letters": F.char_length(F.regexp_replace(text, r"[^\p{L}]+", "")).cast("double"),
        "capitals": count(r"\p{Lu}"),
        "digits": count(r"\p{Nd}"),
        "spaces": count(r"\s"),
        "stops": count(r"[.,;:?](?=\s|$)"),
        "words": F.filter(F.split(text, r"\s+"), lambda w: w != ""),
        "lines": F.filter(F.split(text, "\n"), lambda w: w != ""),
    }
    part = lambda name: F.col("_parts")[name]
    size = lambda name: F.size(part(name)).cast("double")
    share = lambda a, b: a / F.greatest(b, F.lit(1.0))
    stats = [
        F.log1p(part("chars")),
        share(part("letters"), part("chars")),
        share(part("capitals"), part("letters")),
        share(part("digits"), part("chars")),
        share(part("chars") - part("letters") - part("digits") - part("spaces") - part("stops"), part("chars")),
        share(part("stops"), size("words")),
        share(part("chars"), size("words")),
        share(F.size(F.array_distinct(part("words"))).cast("double"), size("words")),
        share(F.size(F.array_distinct(part("lines"))).cast("double"), size("lines")),
    ]
    return (
        df.withColumn("_parts", F.struct(*[c.alias(n) for n, c in parts.items()]))
        .withColumn("_stats", F.array(*stats))
        .drop("_parts")
    )


def holds(rule: Rule, stats: Column) -> Column:
    """1.0 where all conditions of ``rule`` hold, else 0.0."""
    met = F.lit(True)
    for index, sign, value in rule:
        met &= stats[index] <= value if sign == "<=" else stats[index] > value
    return met.cast("double")


def tree_rules(description: str) -> set[Rule]:
    """The path to every node of a forest, from Spark's description of it."""
    rules: set[Rule] = set()
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        indent = len(line) - len(line.lstrip())
        path = [(depth, c) for depth, c in path if depth < indent]
        if m := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path.append((indent, (int(m[1]), m[2], float(m[3]))))
            rules.add(tuple(sorted({c for _, c in path})))
    return rules


def fit_rules(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> tuple[Rules, float]:
    """Weighted rules and intercept, learned from ``_stats`` and ``label`` (0
    or 1).  With one label only, or none, there are no rules and the intercept
    stands for that label, or for even odds."""
    labels = {r.label for r in examples.select("label").distinct().collect()}
    if len(labels) < 2:
        return [], {0: -5.0, 1: 5.0}.get(next(iter(labels), None), 0.0)
    width = len(examples.select("_stats").first()[0])
    columns = [F.col("_stats")[i].alias(f"s{i}") for i in range(width)]
    assembled = VectorAssembler(inputCols=[f"s{i}" for i in range(width)], outputCol="features").transform(
        examples.select("label", *columns)
    )
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(assembled)
    rules = sorted(tree_rules(forest.toDebugString))
    fired = examples.select("label", array_to_vector(F.array(*[holds(r, F.col("_stats")) for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(fired)
    return [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w], float(lasso.intercept)


def score_column(rules: Rules, intercept: float, stats: Column) -> Column:
    """The rules compiled into one column: a score from 0 to 1."""
    total = F.lit(intercept)
    for rule, weight in rules:
        total += holds(rule, stats) * weight
    return 1 / (1 + F.exp(-total))


def score_quality(
    df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_examples: int = 20_000,
) -> DataFrame:
    """``df`` with ``_score``, in place of a column of that name: how likely its
    text is of quality 1 by ``labels`` (``doc_id, quality``).

    Learning uses ``most_examples`` labelled rows at most, picked by a hash of
    their id; scoring covers every row and sees the text alone.  NULL labels
    and ids are left out of learning; NULL and empty texts are scored like any
    other.  Equal texts have equal scores, repeated rows each keep theirs, and
    where no or only one quality is labelled all scores are equal."""
    spark = df.sparkSession
    picked = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(most_examples)
    )
    folder = run_folder(spark, "quality_rules")
    known = df.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"))
    # Bounded by most_examples, so the corpus isn't shuffled for it.
    text_statistics(known.join(F.broadcast(picked), "_id"), "_text").select("label", "_stats").write.parquet(folder)
    examples = spark.read.parquet(folder).coalesce(4).persist()
    rules, intercept = fit_rules(examples)
    examples.unpersist()
    # The caller's columns travel in one, so none can clash with those made here.
    columns = [F.col(f"`{c}`") for c in df.columns if c != "_score"]
    packed = df.select(F.struct(*columns).alias("_row"), F.col(f"`{text_col}`").alias("_text"))
    return text_statistics(packed, "_text").select("_row.*", score_column(rules, intercept, F.col("_stats")).alias("_score"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, kept from learning to measure the score."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth."""
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(spread_lines(read_table(spark, base_dir, "documents").select("doc_id", "text")), labels)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("_score").alias("score"),
        (F.col("_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
