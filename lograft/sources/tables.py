"""Writers and structured readers: tab-separated reports, single ordered
report files, keyed JSON lines, staged Parquet tables, tables registered
over raw folders, and typed readers for CSV, delimited and regex-shaped text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# ----------------------------------------------------------------- writers

# Characters that would end a field or line are written as a backslash and a
# letter, and a backslash as two, so NULL can be \\N and every text reads back.
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _tsv_lines(df: DataFrame) -> DataFrame:
    def field(name: str) -> Column:
        text = F.replace(F.col(f"`{name}`").cast("string"), F.lit("\\"), F.lit("\\\\"))
        for char, shown in _ESCAPES.items():
            text = F.replace(text, F.lit(char), F.lit(shown))
        return F.coalesce(text, F.lit("\\N"))

    return df.select(F.concat_ws("\t", *[field(c) for c in df.columns]).alias("value"))


def sink_tsv(df: DataFrame, path: str) -> None:
    """Replaces ``path`` with tab-separated part files, one per partition."""
    _tsv_lines(df).write.mode("overwrite").text(path)


def sink_single_file(df: DataFrame, path: str, *order: Column | str) -> None:
    """Writes a small report as one ordered tab-separated file.

    Only for reports whose size is bounded (a top-k or a per-day table): the
    rows are brought into one partition and sorted there."""
    one = df.coalesce(1)
    if order:
        one = one.sortWithinPartitions(*order)
    sink_tsv(one, path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reads tab-separated files written by the sinks above."""
    fields = spark.createDataFrame([], schema).schema.fields
    raw = F.split(F.col("value"), "\t", -1)

    def text(i: int) -> Column:
        def plain(piece: Column) -> Column:
            for char, shown in _ESCAPES.items():
                piece = F.replace(piece, F.lit(shown), F.lit(char))
            return piece

        # Between escaped backslashes every backslash begins another escape.
        unescaped = F.array_join(F.transform(F.split(F.get(raw, i), r"\\\\", -1), plain), "\\")
        return F.when(F.get(raw, i) != "\\N", unescaped)

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*[text(i).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])


def save_report(df: DataFrame, folder: str, *order: Column | str) -> DataFrame:
    """Computes a small report once, keeps it as a table under ``folder`` and
    writes it beside that as one tab-separated file in ``order``.  Returns the
    rows of the table in that order."""
    staged = stage_table(df, f"{folder}/table")
    sink_single_file(staged, f"{folder}/report", *order)
    return staged.orderBy(*order)


def to_keyed_json(key: Column, values: Sequence[Column]) -> Column:
    """``json(key) TAB json([values...])`` text; a single value is written bare.

    Members are cast to variant so that arrays of mixed types serialise."""
    key_json = F.to_json(key.cast("variant"))
    if len(values) == 1:
        value_json = F.to_json(values[0].cast("variant"))
    else:
        value_json = F.to_json(F.array(*[v.cast("variant") for v in values]))
    return F.concat_ws("\t", key_json, value_json)


def sink_keyed_json(df: DataFrame, path: str, key: Column | str, values: Sequence[Column | str]) -> None:
    """Writes lines of JSON key, tab, JSON value (or array of values)."""
    k = F.col(key) if isinstance(key, str) else key
    vs = [F.col(v) if isinstance(v, str) else v for v in values]
    df.select(to_keyed_json(k, vs).alias("value")).write.mode("overwrite").text(path)


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Reads keyed JSON lines back as ``key_json, value_json`` text columns;
    callers pick members with ``get_json_object`` / ``from_json``."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return raw.select(F.get(parts, 0).alias("key_json"), F.get(parts, 1).alias("value_json"))


def stage_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrites a Parquet staging table at ``path`` and returns a DataFrame
    reading it, so later reports start from the typed table, not the raw text.
    It is read with the schema of ``df``, which a table without rows lacks."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[F.col(f"`{c}`") for c in df.columns])


# ----------------------------------------------------------------- readers


def external_text_table(spark: SparkSession, name: str, location: str, recursive: bool = True) -> DataFrame:
    """Registers (or replaces) view ``name`` over the text files under
    ``location`` without copying them; column ``line``."""
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(location).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    df.createOrReplaceTempView(name)
    return spark.table(name)


def external_parquet_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Registers (or replaces) view ``name`` over Parquet files at ``location``."""
    spark.read.parquet(location).createOrReplaceTempView(name)
    return spark.table(name)


def sql_over(df: DataFrame, name: str, query: str, cache: bool = True) -> DataFrame:
    """Caches ``df`` (optionally), registers it as ``name`` and runs ``query``.
    ``release_view`` ends the caching."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def release_view(spark: SparkSession, name: str) -> None:
    """Frees the memory of a table cached by ``sql_over`` and drops its name."""
    spark.catalog.uncacheTable(name)
    spark.catalog.dropTempView(name)


def scan_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str, header: bool = True) -> DataFrame:
    """Quoted CSV with an explicit schema; string fields are trimmed."""
    df = spark.read.schema(schema).option("header", str(header).lower()).option("escape", '"').csv(paths)
    return df.select(
        *[F.trim(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields]
    )


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str, schema: StructType | str) -> DataFrame:
    """Unquoted fields split on ``sep`` and cast to ``schema``."""
    return spark.read.schema(schema).option("sep", sep).option("quote", "").csv(paths)


def regex_table(lines: DataFrame, pattern: str, names: Sequence[str], types: Sequence[str] | None = None) -> DataFrame:
    """Capture groups of ``pattern`` as named, typed columns; a line that does
    not match gives NULLs (its ``line`` is kept)."""
    # Groups are joined by a character that no text holds, so that the pattern
    # runs once per line; a line that doesn't match comes back as it was.
    mark = "\uffff"
    joined = F.regexp_replace("line", f"(?s)^.*?(?:{pattern}).*$", mark + mark.join(f"${i}" for i in range(1, len(names) + 1)))
    packed = lines.select("line", F.explode(F.array(F.split(joined, mark))).alias("_parts"))
    cols = []
    for i, name in enumerate(names, start=1):
        value = F.get("_parts", i)
        cols.append((value.try_cast(types[i - 1]) if types else value).alias(name))
    return packed.select(*cols, "line")
