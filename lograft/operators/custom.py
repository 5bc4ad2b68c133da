"""Hooks that apply a caller's Python function to a table.

These are the slow path, for record formats and folds that built-in
expressions cannot state; every other operator in the package is built-in
Spark.  All three keep data in Arrow batches between the JVM and Python.

* ``derive_with_udf``  - a vectorised pandas UDF adds one column.
* ``expand_with_udtf`` - a Python table function turns each row into zero or
                         more rows (joined laterally to its input row).
* ``reduce_groups``    - a fold per key, optionally in order and in two levels:
                         the caller's ``fold`` runs per stretch of a key's rows
                         and ``merge`` combines the results per key, so no task
                         has to hold a whole hot key.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Functions defined here run in Python workers; ship them by value so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def derive_with_udf(
    df: DataFrame,
    fn: Callable[..., pd.Series],
    return_type: DataType | str,
    inputs: Sequence[str],
    name: str,
) -> DataFrame:
    """Adds column ``name`` = ``fn(*input series)``, evaluated batch by batch."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in inputs]))


def expand_with_udtf(
    df: DataFrame,
    generator: type,
    return_type: StructType | str,
    inputs: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows produced by ``generator`` (a class with ``eval(*inputs)`` yielding
    tuples) for every input row, next to the ``keep`` columns of that row."""
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    fn_name, view = f"expand_{tag}", f"rows_{tag}"
    table_fn = F.udtf(generator, returnType=return_type, useArrow=True)
    spark.udtf.register(fn_name, table_fn)
    df.createOrReplaceTempView(view)
    kept = ", ".join(f"r.`{c}`" for c in keep)
    args = ", ".join(f"r.`{c}`" for c in inputs)
    select = f"{kept}, g.*" if kept else "g.*"
    return spark.sql(f"SELECT {select} FROM {view} r, LATERAL {fn_name}({args}) g")


def _complete_groups(batches, keys: list[str]):
    """Re-cuts a stream of pandas batches, sorted by ``keys``, so that each
    yielded frame holds whole groups: a group cut by a batch boundary is
    carried into the next batch."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf[keys].iloc[-1]
        same = pdf[keys].eq(last) | (pdf[keys].isna() & last.isna())
        tail = same.all(axis=1)
        # Rows of the last group sit at the end, since the batch is sorted.
        carry = pdf[tail]
        done = pdf[~tail]
        if len(done):
            yield done
    if carry is not None and len(carry):
        yield carry


def _fold_each(frames, keys: list[str], fn):
    """Applies ``fn`` to every group; ``fn`` returns a frame, or a dict for a
    single row (cheaper: the frame is then built once per batch)."""
    for pdf in frames:
        rows, frames_out = [], []
        for _, g in pdf.groupby(keys, sort=False, dropna=False):
            out = fn(g)
            (rows.append(out) if isinstance(out, dict) else frames_out.append(out))
        if rows:
            frames_out.append(pd.DataFrame.from_records(rows))
        if frames_out:
            yield pd.concat(frames_out, ignore_index=True)


def _schema_text(schema: StructType | str) -> str:
    if isinstance(schema, str):
        return schema
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    fold: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    order_by: Sequence[str] = (),
    merge: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Folds each key's rows with ``fold`` (one group's pandas frame in; a
    frame of ``schema`` out, or a dict for one row), rows sorted by ``order_by``.

    Rows are partitioned by key, sorted within partitions, and handed to
    Python in Arrow batches holding many whole groups, so the cost per group
    is one pandas call, not one Spark round trip.

    With ``merge``, partitions are ranges of key and order that hold about as
    many rows each, so the rows of a busy key, however they are spread over
    time, fall to several tasks.  ``fold`` then sees one stretch of a key at a
    time, and ``merge`` gets the results of a key's stretches in order and
    returns the final row(s)."""
    keys, order, text = list(keys), list(order_by), _schema_text(schema)

    def folded(rows: DataFrame, sort: list[str], by: list[str], fn: Callable, schema_text: str) -> DataFrame:
        return rows.sortWithinPartitions(*sort).mapInPandas(lambda it: _fold_each(_complete_groups(it, by), by, fn), schema_text)

    if merge is None:
        return folded(df.repartition(*keys), keys + order, keys, fold, text)

    def fold_stretch(pdf: pd.DataFrame):
        stretch = TaskContext.get().partitionId()
        out = fold(pdf)
        return {**out, "_stretch": stretch} if isinstance(out, dict) else out.assign(_stretch=stretch)

    partial = folded(df.repartitionByRange(*keys, *order), keys + order, keys, fold_stretch, f"{text}, _stretch int")
    return folded(partial.repartition(*keys), [*keys, "_stretch"], keys, lambda pdf: merge(pdf.drop(columns=["_stretch"])), text)
