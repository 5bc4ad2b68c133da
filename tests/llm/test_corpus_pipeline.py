"""The stages hand documents on whole and end in token files."""

from pyspark.sql import functions as F

import corpus_pipeline
from lograft.llm.decontamination import benchmark_overlap
from lograft.llm.near_duplicates import near_duplicates
from lograft.llm.quality_rules import THRESHOLD, score_quality
from lograft.llm.source_mixing import mix_sources


def test_stages_keep_rows_as_they_are(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, before = docs.columns, {tuple(r) for r in docs.collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, sf_small)
        assert kept.columns == columns, name
        kept.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        rows = [tuple(r) for r in docs.collect()]
        assert rows and set(rows) <= before, name
        before = set(rows)
    _, last = corpus_pipeline.STAGES[-1]
    assert sorted(r.doc_id for r in last(spark, docs, sf_small).collect()) == sorted(r[0] for r in rows)


def test_each_stage_drops_what_its_operator_finds(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumns({"_score": F.lit("s"), "row": F.lit("r")})
    good, single, clean, mixed = (stage for _, stage in corpus_pipeline.STAGES[:-1])
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    labels, benchmark = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("labels", "benchmark"))
    assert ids(good(spark, docs, sf_small)) == ids(score_quality(docs.select("doc_id", "text"), labels).where(F.col("_score") >= THRESHOLD))
    assert ids(single(spark, docs, sf_small)) == ids(near_duplicates(docs).where("_first"))
    hit = ids(benchmark_overlap(spark, sf_small).where("contaminated"))
    assert hit and ids(clean(spark, docs, sf_small)) == sorted(set(ids(docs)) - set(hit))
    copies = mix_sources(docs, (3, 1, 2)).select("doc_id", "_copies").collect()
    assert ids(mixed(spark, docs, sf_small)) == sorted(r.doc_id for r in copies for _ in range(r._copies))
    for stage in (good, single, clean, mixed):
        assert {(r._score, r.row) for r in stage(spark, docs, sf_small).collect()} == {("s", "r")}


def test_run_goes_through_odd_rows(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir).orderBy("start").collect()
    assert found and all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
