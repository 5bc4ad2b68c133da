"""Exactly-once outputs for Structured Streaming jobs kept in plain Parquet.

Two shapes cover every job here:

* **Running aggregates** (``update`` output mode): each micro-batch's changed
  rows are written to ``{table}/batch_id=N`` with overwrite.  A re-executed
  batch rewrites the same folder, so a restart never double counts; the
  current table is the latest row per key.
* **Versioned merges** (``foreachBatch``): version N is computed from version
  N-1 and the rows of batch N only, so re-running batch N after a failure
  rewrites the same version.  The current table is the newest complete
  version.

Progress (which input files were read) lives in the stream checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.session import path_exists


def write_running_aggregate(
    agg: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts a streaming aggregation writing changed rows per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = agg.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_running_aggregate(
    spark: SparkSession, table_path: str, keys: Sequence[str], schema: str
) -> DataFrame:
    """The current value of every key: its row from the latest batch."""
    if not path_exists(spark, table_path):  # no batch written yet
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, batch_id bigint").parquet(table_path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def versioned_merge(
    table_path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing version N = merge(version N-1, batch N)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = None
        if batch_id > 0:
            previous = spark.read.parquet(f"{table_path}/version={batch_id - 1}")
        merge(previous, batch).write.mode("overwrite").parquet(f"{table_path}/version={batch_id}")

    return write_batch


def read_latest_version(spark: SparkSession, table_path: str, checkpoint: str, schema: str) -> DataFrame:
    """The newest version committed by the stream (read from its commit log)."""
    commits = spark.read.format("text").load(f"{checkpoint}/commits") if path_exists(spark, f"{checkpoint}/commits") else None
    last = None
    if commits is not None:
        ids = commits.select(F.input_file_name().alias("f")).distinct().collect()
        numbers = [int(r.f.rstrip("/").rsplit("/", 1)[-1]) for r in ids if r.f.rstrip("/").rsplit("/", 1)[-1].isdigit()]
        last = max(numbers) if numbers else None
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_path}/version={last}")
