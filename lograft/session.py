"""Session-level helpers: where jobs write, how raw tables are read, and the
size check that guards every broadcast."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size up to which a dimension table may be sent to every task.
DEFAULT_BROADCAST_BYTES = 200_000_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged tables, reports, file ledgers and stream checkpoints live under it,
    so every executor and a restarted job see the same files.  Falls back to
    the directory set with ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/lograft/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists.  Any other trouble with it, such as a missing
    permission, is raised when it is read."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def text_bytes(df: DataFrame) -> int:
    """Size of the rows of ``df`` written as text: the check before a table is
    broadcast by choice and not by Spark's own."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
