"""Folders of daily logs, ``NODE/access.log-YYYYMMDD.gz``: which files there are,
which are damaged, and their lines."""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions that run in Python workers are shipped by value, so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node and day in the path of a daily log.
LOG_FILE = r"(?:^|/)([^/]+)/access\.log-(\d{8})\.gz$"


def log_node(path: Column) -> Column:
    """The folder of a daily log; '' for other files."""
    return F.regexp_extract(path, LOG_FILE, 1)


def log_date(path: Column) -> Column:
    """The day of a daily log; NULL for other files and for days that don't exist."""
    return F.try_to_date(F.regexp_extract(path, LOG_FILE, 2), "yyyyMMdd")


def list_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, bytes, node, log_date of every file at any depth under ``folder``.
    ``log_date`` is NULL where the name is not that of a daily log."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    day = log_date(F.col("path"))
    return files.select("path", F.col("length").alias("bytes"), F.when(day.isNotNull(), log_node(F.col("path"))).alias("node"), day.alias("log_date"))


def scan_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file, line of all files under ``folder``.  Of a damaged gzip file the lines
    before the damage are read; the others aren't affected."""
    reader = spark.read.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n").option("ignoreCorruptFiles", "true")
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def is_whole_gzip(content: bytes, step: int = 1 << 20) -> bool:
    """Whether ``content`` is one gzip member or several, each complete and
    agreeing with its checksum."""
    view, at = memoryview(content), 0
    while at < len(view):
        member = zlib.decompressobj(31)
        try:
            while not member.eof and at < len(view):
                rest = view[at : at + step]
                while rest and not member.eof:
                    # Output comes in pieces, so memory doesn't grow with it.
                    member.decompress(rest, step)
                    rest = member.unconsumed_tail
                at += step
        except zlib.error:
            return False
        if not member.eof:
            return False
        at = min(at, len(view)) - len(member.unused_data)
    return len(view) > 0


def damaged_files(spark: SparkSession, folder: str) -> DataFrame:
    """path of the gzip files under ``folder`` that are cut off or corrupt.  A
    task holds the compressed bytes of one file at a time."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(folder)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [is_whole_gzip(content.as_buffer()) for content in batch.column("content")]
            yield batch.select(["path"]).filter(pa.array([not w for w in whole], pa.bool_()))

    return files.select("path", "content").mapInArrow(check, "path string")
