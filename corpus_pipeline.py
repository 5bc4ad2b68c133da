"""From raw documents to token files for training, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last writes them as token ids.  ``run`` keeps
the result of every stage as a table, so a job that stops can be looked into
and no stage computes the ones before it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.decontamination import drop_contaminated
from lograft.llm.near_duplicates import drop_near_duplicates
from lograft.llm.quality_rules import THRESHOLD, score_quality
from lograft.llm.source_mixing import mix_sources
from lograft.llm.texts import tokenizer_path
from lograft.llm.token_files import read_token_digests, write_token_files
from lograft.session import read_table, run_folder

END_ID = 2


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the learned quality rules don't reject."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return score_quality(packed, read_table(spark, base_dir, "labels")).where(F.col("_score") >= THRESHOLD).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of nearly equal ones."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: once per epoch."""
    mixed = mix_sources(docs.select("doc_id", "text", "source", F.struct("*").alias("row")), weights=(3, 1, 2))
    return mixed.select(F.explode(F.array_repeat("row", F.col("_copies"))).alias("row")).select("row.*")


def write_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as token-id files, and what a reader finds in them."""
    folder = run_folder(spark, "corpus_ids")
    write_token_files(docs, tokenizer_path("word_bpe_49k.json"), END_ID, folder)
    return read_token_digests(spark, folder)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("MinHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", write_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` under ``base_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, base_dir)
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{number}")
    return docs
