"""Learned rules separate held-out texts and hold for odd ones."""

import math
import operator
import random

import pytest
from pyspark.sql import functions as F

from lograft.llm.quality_rules import document_quality, fit_rules, score_column, score_quality, text_statistics, tree_rules


def test_reads_the_paths_of_a_tree():
    described = """Model
  Tree 0 (weight 1.0):
    If (feature 2 <= 0.5)
     If (feature 0 <= 3.0)
      Predict: 1.0
     Else (feature 0 > 3.0)
      Predict: 0.0
    Else (feature 2 > 0.5)
     Predict: 0.0
"""
    assert tree_rules(described) == {
        ((2, "<=", 0.5),),
        ((0, "<=", 3.0), (2, "<=", 0.5)),
        ((0, ">", 3.0), (2, "<=", 0.5)),
        ((2, ">", 0.5),),
    }


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(3)
    plain = lambda: " ".join(pick.choice(["the", "cat", "sat", "on", "a", "mat.", "Then"]) for _ in range(pick.randint(3, 80)))
    junk = lambda: " ".join(pick.choice(["BUY!!!", "$$$", "NOW###", "cat***"]) for _ in range(pick.randint(3, 80)))
    rows = [(i, plain() if i % 3 else junk(), int(i % 3 > 0), "x") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, _stats string").drop("_stats")


def test_tells_held_out_texts_apart(corpus):
    scored = score_quality(corpus, corpus.where("doc_id % 4 > 0")).where("doc_id % 4 = 0").collect()
    assert all(0 <= r._score <= 1 for r in scored)
    assert sum((r._score >= 0.5) == r.quality for r in scored) >= 0.97 * len(scored)


def test_odd_rows_and_labels(spark, corpus):
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "\n\n"), (3, "x" * 200_000)], "doc_id long, text string")
    scores = score_quality(odd.unionByName(corpus.select("doc_id", "text")), corpus).where("doc_id is null or doc_id < 4").collect()
    assert all(0 <= r._score <= 1 for r in scores)
    good_only = corpus.where("quality = 1")
    assert score_quality(odd, good_only.limit(0)).select("_score").distinct().collect()[0][0] == 0.5
    assert score_quality(odd.limit(0), good_only).collect() == []


def test_one_label_gives_no_rules(corpus):
    ones = text_statistics(corpus.where("quality = 1").withColumnRenamed("quality", "label"))
    assert fit_rules(ones) == ([], 5.0)


def test_accuracy_on_held_out_documents(spark):
    import os

    base = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    held = document_quality(spark, base).where("held_out").join(labels, "doc_id").where("quality is not null")
    right = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right >= 0.95


def test_scores_agree_with_the_rules_applied_one_by_one(corpus):
    stats = text_statistics(corpus.withColumnRenamed("quality", "label")).select("label", "_stats")
    rules, intercept = fit_rules(stats)
    assert rules
    signs = {"<=": operator.le, ">": operator.gt}
    for r in stats.select("_stats", score_column(rules, intercept, F.col("_stats")).alias("score")).collect():
        fired = [weight for rule, weight in rules if all(signs[sign](r._stats[feature], bound) for feature, sign, bound in rule)]
        assert r.score == pytest.approx(1 / (1 + math.exp(-intercept - sum(fired))))


def test_columns_named_like_internal_ones_stay(spark, corpus):
    named = corpus.select("doc_id", "text", F.lit("a").alias("_stats"), F.lit("b").alias("_parts"), F.lit("c").alias("_row"), F.lit("d").alias("_text"))
    rows = score_quality(named, corpus).collect()
    assert {tuple(r)[2:6] for r in rows} == {tuple("abcd")} and all(0 <= r._score <= 1 for r in rows)
