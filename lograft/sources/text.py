"""Readers for raw line files: plain or gzip text, single files, directories,
globs or whole directory trees, on any Hadoop file system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """One row per line (``line``), line ends removed.  Gzip files are
    decompressed by their extension; ``recursive`` walks directory trees."""
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(list(paths) if not isinstance(paths, str) else paths)
    return df.withColumnRenamed("value", "line")


def scan_with_filename(
    spark: SparkSession, paths: str | Sequence[str], recursive: bool = False
) -> DataFrame:
    """``file, line`` rows: each line with the path of the file it came from."""
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(list(paths) if not isinstance(paths, str) else paths)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def stream_with_filename(
    spark: SparkSession, path: str, recursive: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming ``file, line`` rows from text files arriving under ``path``."""
    reader = spark.readStream.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def union_line_sources(*sources: DataFrame) -> DataFrame:
    """Concatenates ``file, line`` inputs, keeping every repeat."""
    out = sources[0].select("file", "line")
    for other in sources[1:]:
        out = out.unionByName(other.select("file", "line"))
    return out


def spread_lines(lines: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads raw lines over the cluster before CPU-heavy parsing when the
    scan yields fewer partitions than the cluster runs tasks at once.

    A single gzip file or a Parquet file with one row group is read by one
    task; parsing it there leaves every other core idle.  A round-robin
    repartition costs one shuffle of the raw text and is skipped when the
    scan is already split finely, as a large input is."""
    spark = lines.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= target:
        return lines
    return lines.repartition(target)
