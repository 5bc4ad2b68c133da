"""General table operators: ranked top-k, keyed sums, joins with defaults,
co-groups, quality tallies and per-key sorted values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties to the greater ``key``
    in byte order, numbered 1..k in ``rank_col`` (first column).

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k merged in
    one place, so only k rows per partition travel."""
    order = [F.col(measure).desc(), F.col(key).desc()]
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def keep_parity(df: DataFrame, column: str, odd: bool = True) -> DataFrame:
    """Rows whose integer ``column`` is odd (or even); negatives follow the
    mathematical rule (-3 is odd)."""
    return df.where(F.pmod(F.col(column), 2) == (1 if odd else 0))


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Exact sum of integer values per key, as decimal(38,0) so it never overflows."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("decimal(38,0)")).alias(out))


def _square(value: Column) -> Column:
    v = value.cast("decimal(38,0)")
    return v * v


def sum_of_squares(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Exact sum of value*value per key (decimal, no 64-bit overflow)."""
    return df.groupBy(key).agg(F.sum(_square(F.col(value))).cast("decimal(38,0)").alias(out))


def sum_of_odd_squares(
    df: DataFrame, key: str, value: str, keep_empty: bool = False, out: str = "total"
) -> DataFrame:
    """Exact sum of squares of odd values per key.  Keys without an odd value
    vanish, or get 0 with ``keep_empty``."""
    v = F.col(value)
    odd = F.pmod(v, 2) == 1
    if keep_empty:
        total = F.coalesce(F.sum(F.when(odd, _square(v))), F.lit(0))
        return df.groupBy(key).agg(total.cast("decimal(38,0)").alias(out))
    return sum_of_squares(keep_parity(df, value, odd=True), key, value, out)


def sum_count_by_key(df: DataFrame, key: str, value: str, total: str, count: str) -> DataFrame:
    """Sum of ``value`` and number of rows per key."""
    return df.groupBy(key).agg(
        F.sum(value).alias(total), F.count(F.lit(1)).alias(count)
    )


def sorted_values_by_key(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """Each key's non-NULL values in ascending order, repeats kept; [] if none.

    Rows are first reduced to (key, value, count) with a partial aggregation,
    so the shuffle carries distinct values only; the full array is expanded
    from the sorted counts at the end."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    collected = counts.groupBy(key).agg(
        F.array_sort(
            F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
        ).alias("_vc")
    )
    expanded = F.flatten(F.transform(F.col("_vc"), lambda s: F.array_repeat(s["v"], s["n"].cast("int"))))
    return collected.select(key, F.coalesce(expanded, F.array().cast("array<bigint>")).alias(out))


def dedupe_greatest(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key, keeping the greatest ``value`` in byte order."""
    return df.groupBy(key).agg(F.max(value).alias(value))


def join_left_default(
    facts: DataFrame, dim: DataFrame, key: str, name: str, default: str = "n/a"
) -> DataFrame:
    """Left outer join to a dimension reduced to one name per key (the greatest);
    a missing name becomes ``default``; unreferenced dimension rows vanish."""
    names = dedupe_greatest(dim.where(F.col(key).isNotNull()), key, name)
    joined = facts.join(names, on=key, how="left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(default)))


def join_unmatched(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Facts whose key has no dimension row (anti join)."""
    return facts.join(dim.select(key).where(F.col(key).isNotNull()), on=key, how="left_anti")


def quality_counts(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row per named predicate with the number of rows satisfying it,
    computed in a single pass (0 when none)."""
    aggs = [F.count_if(pred).alias(name) for name, pred in checks.items()]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) as (name, n)").select(
        "name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def split_mixed_records(
    lines: DataFrame, rules: Mapping[str, Column], reject: str = "reject"
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Tags each row with the first rule it satisfies (tag, field count or
    file name tests, say), and returns the tagged table plus one DataFrame per
    kind, the unmatched rows under ``reject``.  One pass computes the tag;
    each kind is a filter of it."""
    kind = F.lit(reject)
    for name, predicate in reversed(list(rules.items())):
        kind = F.when(predicate, F.lit(name)).otherwise(kind)
    tagged = lines.withColumn("kind", kind)
    tables = {name: tagged.where(F.col("kind") == name) for name in [*rules, reject]}
    return tagged, tables
