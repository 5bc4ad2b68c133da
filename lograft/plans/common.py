"""Shared pieces of the named reports: table access, run folders, and the
reference SQL that types access-log lines, used to check the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lograft.functions.logline import MONTHS
from lograft.session import path_exists, read_table, run_folder
from lograft.sources.text import scan_with_filename, spread_lines

__all__ = ["table", "run_folder", "VALID_LOG_SQL", "PARSED_LOG_SQL", "ACCESS_LOG_RE"]


# Raw line tables: parsing them is CPU-heavy, so their rows are spread over
# the cluster when the scan alone would not use it.
LINE_TABLES = ("access_log", "book_lines", "payroll_lines", "article_lines", "roster_lines", "element_lines")


def table(spark: SparkSession, base_dir: str, name: str, parsed: bool = True) -> DataFrame:
    """The table ``name`` under ``base_dir``.  A line table may also be a folder
    ``{base_dir}/{name}`` of plain or gzip text files, at any depth; its rows are
    spread over the cluster unless they won't be ``parsed``."""
    if name not in LINE_TABLES:
        return read_table(spark, base_dir, name)
    folder = f"{base_dir.rstrip('/')}/{name}"
    if not path_exists(spark, f"{folder}.parquet") and path_exists(spark, folder):
        lines = scan_with_filename(spark, folder, recursive=True)
    else:
        lines = read_table(spark, base_dir, name)
    return spread_lines(lines) if parsed else lines


# The combined-log pattern in RE2 syntax (no possessive quantifiers).
ACCESS_LOG_RE = (
    r"(?s)^(\S+) (\S+) (\S+) \[(\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    r'"((?:[^"\\]|\\.)*)" (\d+) (\d+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"(.*)$'
)

_RE_SQL = ACCESS_LOG_RE.replace("'", "''")

# Every access-log line with its fields (NULL when the line is not valid);
# ts is the instant as a UTC timestamp without zone.
PARSED_LOG_SQL = f"""
parsed_raw AS (
  SELECT file, line,
         regexp_full_match(line, '{_RE_SQL}') AS is_valid,
         regexp_extract(line, '{_RE_SQL}',
           ['host','identity','user','time_raw','request','status','size','referrer','agent']) AS p
  FROM access_log
),
parsed AS (
  SELECT file, line, is_valid,
         CASE WHEN is_valid THEN p.host END AS host,
         CASE WHEN is_valid THEN p.identity END AS identity,
         CASE WHEN is_valid THEN p."user" END AS "user",
         CASE WHEN is_valid THEN p.time_raw END AS time_raw,
         CASE WHEN is_valid THEN p.request END AS request,
         CASE WHEN is_valid AND len(string_split(p.request, ' ')) >= 3
              THEN string_split(p.request, ' ')[1] END AS verb,
         CASE WHEN is_valid THEN CASE WHEN len(string_split(p.request, ' ')) >= 3
              THEN string_split(p.request, ' ')[2] ELSE '' END END AS url,
         CASE WHEN is_valid AND len(string_split(p.request, ' ')) >= 3
              THEN string_split(p.request, ' ')[3] END AS protocol,
         CASE WHEN is_valid THEN TRY_CAST(p.status AS INTEGER) END AS status,
         CASE WHEN is_valid AND p.size <> '-' THEN TRY_CAST(p.size AS BIGINT) END AS size,
         CASE WHEN is_valid THEN p.referrer END AS referrer,
         CASE WHEN is_valid THEN p.agent END AS agent,
         CASE WHEN is_valid THEN timezone('UTC', strptime(p.time_raw, '%d/%b/%Y:%H:%M:%S %z')) END AS ts,
         CASE WHEN is_valid THEN CAST(strptime(substr(p.time_raw, 1, 11), '%d/%b/%Y') AS DATE) END AS local_date
  FROM parsed_raw
)"""

# Valid lines only, with the wiki page of the url.
VALID_LOG_SQL = (
    PARSED_LOG_SQL
    + """,
valid AS (
  SELECT *,
         CASE WHEN strpos(url, 'index.php?title=') > 0
                THEN split_part(split_part(substr(url, strpos(url, 'index.php?title=') + 16), '&', 1), ' ', 1)
              WHEN strpos(url, '/wiki/') > 0
                THEN split_part(split_part(substr(url, strpos(url, '/wiki/') + 6), '&', 1), ' ', 1)
         END AS wikipage,
         contains(lower(agent), 'bot') AS bot,
         CASE WHEN contains(lower(agent), 'windows') THEN 'windows'
              WHEN contains(lower(agent), 'mac') THEN 'mac'
              WHEN contains(lower(agent), 'linux') THEN 'linux' ELSE '' END AS os
  FROM parsed WHERE is_valid
)"""
)
