"""Reports that use the caller-function hooks, approximate aggregates, and
ad hoc SQL over a cached log subset."""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import logline as L
from lograft.operators import custom as C
from lograft.operators import sketches as K
from lograft.operators import weblog as W
from lograft.plans.common import VALID_LOG_SQL, run_folder, table
from lograft.sources.tables import sql_over, stage_table

# Functions defined here run in Python workers; ship them by value so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- sketches


def approx_distinct_hosts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct hosts per local day (mergeable HLL sketches)."""
    log = W.valid_log(table(spark, base_dir, "access_log"))
    hosts = K.approx_distinct(log, L.local_date(F.col("time_raw")).alias("date"), "host", "hosts")
    return hosts.where(F.col("date").isNotNull())


# Exact distinct hosts per day: the figure the estimates are held against.
EXACT_DISTINCT_HOSTS_BY_DAY_SQL = f"""WITH {VALID_LOG_SQL}
SELECT local_date AS date, count(DISTINCT host) AS hosts FROM valid WHERE local_date IS NOT NULL GROUP BY 1"""


def approx_top_hosts(spark: SparkSession, base_dir: str, fraction: float = 0.01) -> DataFrame:
    """Hosts sending at least ``fraction`` of valid hits, with their hits."""
    log = W.valid_log(table(spark, base_dir, "access_log"))
    path = f"{run_folder(spark, 'approx_top_hosts')}/host_counts"
    return K.heavy_hitters(log.select("host"), "host", fraction, stage_path=path)


APPROX_TOP_HOSTS_SQL = f"""WITH {VALID_LOG_SQL},
c AS (SELECT host, count(*) AS hits FROM valid GROUP BY 1)
SELECT host, hits FROM c WHERE hits >= 0.01 * (SELECT sum(hits) FROM c)"""


# ------------------------------------------------------------ caller hooks


def url_extension(url: pd.Series) -> pd.Series:
    """Lower-cased file extension of a URL path ('' when there is none)."""
    path = url.fillna("").str.split("?", n=1).str[0]
    last = path.str.rsplit("/", n=1).str[-1]
    ext = last.str.extract(r"\.([A-Za-z0-9]{1,8})$", expand=False)
    return ext.fillna("").str.lower()


def derive_with_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid hits with a column computed by a pandas function: the extension
    of the requested file, for static-asset reports."""
    log = W.valid_log(table(spark, base_dir, "access_log")).select(
        "host", L.instant(F.col("time_raw")).alias("ts"), "url"
    )
    return C.derive_with_udf(log, url_extension, "string", ["url"], "url_ext")


class AdjacentWords:
    """Table function: each pair of neighbouring whitespace tokens of a line,
    with the position of the first."""

    def eval(self, line: str):
        words = re.findall(r"\S+", line or "", re.ASCII)
        for i in range(len(words) - 1):
            yield i, words[i], words[i + 1]


def expand_with_udtf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of adjacent words of the book lines, one row per pair,
    produced by a Python table function."""
    books = table(spark, base_dir, "book_lines")
    return C.expand_with_udtf(
        books, AdjacentWords, "position int, word string, next_word string", ["line"], keep=["file"]
    )


EXPAND_WITH_UDTF_SQL = """WITH w AS (SELECT file, regexp_extract_all(line, '\\S+') AS ws FROM book_lines)
SELECT file, CAST(i - 1 AS INTEGER) AS position, ws[i] AS word, ws[i + 1] AS next_word
FROM (SELECT file, ws, unnest(range(1, len(ws))) AS i FROM w)"""

DERIVE_WITH_UDF_SQL = f"""WITH {VALID_LOG_SQL}
SELECT host, ts, url,
       lower(regexp_extract(string_split(split_part(url, '?', 1), '/')[-1], '\\.([A-Za-z0-9]{{1,8}})$', 1)) AS url_ext
FROM valid"""


VISIT_SCHEMA = "host string, hits bigint, first_s bigint, last_s bigint, longest_gap_s bigint"


def _fold_visits(pdf: pd.DataFrame) -> dict:
    t = pdf["t"].to_numpy()
    return {
        "host": pdf["host"].iat[0],
        "hits": len(t),
        "first_s": int(t[0]),
        "last_s": int(t[-1]),
        "longest_gap_s": int((t[1:] - t[:-1]).max()) if len(t) > 1 else 0,
    }


def _merge_visits(pdf: pd.DataFrame) -> dict:
    first = pdf["first_s"].to_numpy()
    last = pdf["last_s"].to_numpy()
    between = (first[1:] - last[:-1]).max() if len(first) > 1 else 0
    return {
        "host": pdf["host"].iat[0],
        "hits": int(pdf["hits"].sum()),
        "first_s": int(first.min()),
        "last_s": int(last.max()),
        "longest_gap_s": int(max(pdf["longest_gap_s"].max(), between)),
    }


def reduce_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host, an ordered fold over its hits: count, first and last instant
    and the longest quiet gap.

    The (host, second) table is staged once, since dealing it out by ranges
    looks at it twice."""
    hits = W.valid_log(table(spark, base_dir, "access_log")).select(
        "host", F.unix_seconds(L.instant(F.col("time_raw"))).alias("t")
    ).where(F.col("t").isNotNull())
    staged = stage_table(hits, f"{run_folder(spark, 'reduce_groups')}/hits")
    folded = C.reduce_groups(staged, ["host"], _fold_visits, VISIT_SCHEMA, order_by=["t"], merge=_merge_visits)
    return folded.select(
        "host",
        "hits",
        F.timestamp_seconds("first_s").alias("first_ts"),
        F.timestamp_seconds("last_s").alias("last_ts"),
        "longest_gap_s",
    )


# Per-host visit figures stated in SQL.
REDUCE_GROUPS_SQL = f"""WITH {VALID_LOG_SQL},
t AS (SELECT host, epoch(ts) AS s FROM valid),
g AS (SELECT host, s - lag(s) OVER (PARTITION BY host ORDER BY s) AS gap, s FROM t)
SELECT host, count(*) AS hits, make_timestamp(CAST(min(s) AS BIGINT) * 1000000) AS first_ts,
       make_timestamp(CAST(max(s) AS BIGINT) * 1000000) AS last_ts,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_s
FROM g GROUP BY 1"""


# ------------------------------------------------------------- SQL on logs


def sql_over_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caches the parsed wiki-page requests as ``wiki_requests`` and answers a
    question in SQL over them: hits, bytes and bot share per status code."""
    log = W.with_page_and_agent(W.valid_log(table(spark, base_dir, "access_log")))
    wiki = log.where(F.col("wikipage").isNotNull()).select("host", "status", "size", "wikipage", "bot")
    return sql_over(
        wiki,
        "wiki_requests",
        """SELECT status, count(*) AS hits, sum(size) AS bytes,
                  count_if(bot) AS bot_hits, count(DISTINCT wikipage) AS pages
           FROM wiki_requests GROUP BY status""",
    )


SQL_OVER_LOGS_SQL = f"""WITH {VALID_LOG_SQL}
SELECT status, count(*) AS hits, sum(size) AS bytes, count(*) FILTER (WHERE bot) AS bot_hits,
       count(DISTINCT wikipage) AS pages
FROM valid WHERE wikipage IS NOT NULL GROUP BY status"""
