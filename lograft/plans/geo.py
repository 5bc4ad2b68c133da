"""Geolocation reports: address blocks and locations, longest-prefix lookup of
log hosts, and exact-address joins to the supplied country list.

Tables: ``access_log``, ``ip_blocks``, ``geo_locations``, ``ip_country``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import logline as L
from lograft.operators import geo as G
from lograft.operators import weblog as W
from lograft.operators.relational import top_k
from lograft.plans.common import VALID_LOG_SQL, run_folder, table
from lograft.sources.tables import read_keyed_json, save_report, sink_keyed_json, stage_table


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.valid_log(table(spark, base_dir, "access_log"))


def _blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "ip_blocks")


def _locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "geo_locations")


def _locate(df: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    return G.locate(df, _blocks(spark, base_dir), _locations(spark, base_dir))


def _per_country(log: DataFrame, spark: SparkSession, base_dir: str, **counts: Column) -> DataFrame:
    """Sums per country (NULL included) of aggregates taken per host first, so
    that each host is located once however many hits it has."""
    per_host = log.groupBy("host").agg(*[c.alias(n) for n, c in counts.items()])
    sums = [F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in counts]
    return _locate(per_host, spark, base_dir).groupBy("country").agg(*sums)


def _countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.country_list(table(spark, base_dir, "ip_country"))


# SQL pieces: valid blocks with their location, and each host's narrowest block.
BLOCKS_SQL = """
blk_raw AS (
  SELECT trim(network, ' ') AS network, geoname_id FROM ip_blocks
),
blk AS (
  SELECT network, geoname_id,
         CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216
       + CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536
       + CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256
       + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) AS ip,
         CAST(split_part(network, '/', 2) AS INTEGER) AS prefix_len
  FROM blk_raw
  WHERE regexp_full_match(network, '\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}/\\d{1,2}')
    AND CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) <= 255
    AND CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) <= 255
    AND CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) <= 255
    AND CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) <= 255
    AND CAST(split_part(network, '/', 2) AS INTEGER) <= 32
),
blocks AS (
  SELECT b.network, b.prefix_len, b.geoname_id,
         (b.ip // CAST(pow(2, 32 - b.prefix_len) AS BIGINT)) * CAST(pow(2, 32 - b.prefix_len) AS BIGINT) AS ip_start,
         (b.ip // CAST(pow(2, 32 - b.prefix_len) AS BIGINT)) * CAST(pow(2, 32 - b.prefix_len) AS BIGINT)
           + CAST(pow(2, 32 - b.prefix_len) AS BIGINT) - 1 AS ip_end,
         l.country_name AS country
  FROM blk b LEFT JOIN geo_locations l ON b.geoname_id = l.geoname_id
)"""

HOST_BLOCK_SQL = """
hosts AS (
  SELECT DISTINCT host,
         CAST(split_part(host, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(host, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(host, '.', 3) AS BIGINT) * 256 + CAST(split_part(host, '.', 4) AS BIGINT) AS ip
  FROM valid
  WHERE regexp_full_match(host, '\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}')
    AND CAST(split_part(host, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(host, '.', 2) AS BIGINT) <= 255
    AND CAST(split_part(host, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(host, '.', 4) AS BIGINT) <= 255
),
host_win AS (
  SELECT h.host, arg_max({'n': b.network, 'c': b.country}, b.prefix_len) AS w
  FROM hosts h JOIN blocks b ON h.ip BETWEEN b.ip_start AND b.ip_end
  GROUP BY h.host
),
host_block AS (SELECT host, w.n AS network, w.c AS country FROM host_win)"""


# ------------------------------------------------------------------ blocks


def normalize_ip_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid CIDR blocks with a location, as numeric ranges."""
    return G.normalize_ip_blocks(_blocks(spark, base_dir))


NORMALIZE_IP_BLOCKS_SQL = f"""WITH {BLOCKS_SQL.strip()}
SELECT network, prefix_len, ip_start, ip_end, geoname_id FROM blocks WHERE geoname_id IS NOT NULL"""


def blocks_with_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each block labelled with its location's country name."""
    return G.blocks_with_countries(_blocks(spark, base_dir), _locations(spark, base_dir))


BLOCKS_WITH_COUNTRIES_SQL = """SELECT b.network, b.geoname_id, l.country_name AS country
FROM ip_blocks b JOIN geo_locations l ON b.geoname_id = l.geoname_id"""


# --------------------------------------------------------- longest prefix


def geolocate_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country of each distinct valid host by its narrowest containing block."""
    return G.geolocate_hosts(_valid(spark, base_dir), _blocks(spark, base_dir), _locations(spark, base_dir))


GEOLOCATE_HOSTS_SQL = f"""WITH {VALID_LOG_SQL}, {BLOCKS_SQL.strip()}, {HOST_BLOCK_SQL.strip()}
SELECT host, network, country FROM host_block"""


def hits_with_block_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid hit with the country of its address block (NULL if none)."""
    hits = _valid(spark, base_dir).select("host", L.instant(F.col("time_raw")).alias("ts"), "url")
    located = _locate(hits, spark, base_dir)
    return located.select("host", "ts", "url", "country")


HITS_WITH_BLOCK_COUNTRY_SQL = f"""WITH {VALID_LOG_SQL}, {BLOCKS_SQL.strip()}, {HOST_BLOCK_SQL.strip()}
SELECT v.host, v.ts, v.url, hb.country FROM valid v LEFT JOIN host_block hb ON v.host = hb.host"""


def hits_by_country_cidr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid hits per country located through address blocks, written as a
    report in descending country order."""
    counts = _per_country(_valid(spark, base_dir), spark, base_dir, hits=F.count("*"))
    located = counts.where(F.col("country").isNotNull())
    return save_report(located, run_folder(spark, "hits_by_country_cidr"), F.col("country").desc())


HITS_BY_COUNTRY_CIDR_SQL = f"""WITH {VALID_LOG_SQL}, {BLOCKS_SQL.strip()}, {HOST_BLOCK_SQL.strip()}
SELECT hb.country, count(*) AS hits FROM valid v JOIN host_block hb ON v.host = hb.host
WHERE hb.country IS NOT NULL GROUP BY 1 ORDER BY 1 DESC"""


def bot_share_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per located country (NULL included): hits and bot hits."""
    bots = F.count_if(L.is_bot(F.col("agent")))
    return _per_country(_valid(spark, base_dir), spark, base_dir, hits=F.count("*"), bot_hits=bots)


BOT_SHARE_BY_COUNTRY_SQL = f"""WITH {VALID_LOG_SQL}, {BLOCKS_SQL.strip()}, {HOST_BLOCK_SQL.strip()}
SELECT hb.country, count(*) AS hits, count(*) FILTER (WHERE v.bot) AS bot_hits
FROM valid v LEFT JOIN host_block hb ON v.host = hb.host GROUP BY 1"""


def attack_sources_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries of SQL-injection-like requests: distinct sources and hits."""
    from lograft.operators.forensics import sqli_candidates

    attacks = sqli_candidates(table(spark, base_dir, "access_log"))
    # One row per host goes into the sums, so the hosts are distinct.
    return _per_country(attacks, spark, base_dir, sources=F.max(F.lit(1)), hits=F.count("*"))


ATTACK_SOURCES_BY_COUNTRY_SQL = f"""WITH {VALID_LOG_SQL}, {BLOCKS_SQL.strip()}, {HOST_BLOCK_SQL.strip()}
SELECT hb.country, count(DISTINCT v.host) AS sources, count(*) AS hits
FROM valid v LEFT JOIN host_block hb ON v.host = hb.host
WHERE contains(lower(v.request), 'select') AND contains(lower(v.request), 'from') GROUP BY 1"""


def top_hosts_with_country(spark: SparkSession, base_dir: str, k: int = 1000) -> DataFrame:
    """Countries of the busiest hosts: the top list is written as keyed JSON
    lines (``"Top" TAB [hits, host]``), read back, and geolocated."""
    best = top_k(W.host_hits(_valid(spark, base_dir)), "hits", "host", k)
    path = f"{run_folder(spark, 'top_hosts_with_country')}/top_hosts"
    sink_keyed_json(best, path, F.lit("Top"), ["hits", "host"])
    back = read_keyed_json(spark, path).select(
        F.get_json_object("value_json", "$[1]").alias("host"),
        F.get_json_object("value_json", "$[0]").cast("bigint").alias("hits"),
    )
    located = _locate(back, spark, base_dir)
    return located.where(F.col("country").isNotNull()).select("host", "hits", "country")


TOP_HOSTS_WITH_COUNTRY_SQL = f"""WITH {VALID_LOG_SQL}, {BLOCKS_SQL.strip()}, {HOST_BLOCK_SQL.strip()},
c AS (SELECT host, count(*) AS hits FROM valid GROUP BY 1 ORDER BY hits DESC, host DESC LIMIT 1000)
SELECT c.host, c.hits, hb.country FROM c JOIN host_block hb ON c.host = hb.host
WHERE hb.country IS NOT NULL"""


# --------------------------------------------------- exact-address country


COUNTRY_LIST_SQL = """
clist AS (SELECT ipaddr, max(country) AS country FROM ip_country WHERE country IS NOT NULL GROUP BY 1)"""


def hits_with_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid hits whose host is in the supplied country list, with its country."""
    hits = _valid(spark, base_dir).select("host", L.instant(F.col("time_raw")).alias("ts"), "url")
    return G.join_country(hits, _countries(spark, base_dir)).select("host", "ts", "url", "country")


HITS_WITH_COUNTRY_SQL = f"""WITH {VALID_LOG_SQL}, {COUNTRY_LIST_SQL.strip()}
SELECT v.host, v.ts, v.url, c.country FROM valid v JOIN clist c ON v.host = c.ipaddr"""


def hits_without_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid hits whose host is missing from the country list."""
    hits = _valid(spark, base_dir).select("host", L.instant(F.col("time_raw")).alias("ts"), "url")
    return G.join_country(hits, _countries(spark, base_dir), how="left_anti")


HITS_WITHOUT_COUNTRY_SQL = f"""WITH {VALID_LOG_SQL}, {COUNTRY_LIST_SQL.strip()}
SELECT v.host, v.ts, v.url FROM valid v WHERE v.host NOT IN (SELECT ipaddr FROM clist)"""


def _page_country_counts(spark: SparkSession, base_dir: str, page: str) -> DataFrame:
    # Hits per host first (partial aggregation), then one join row per host.
    per_host = W.page_filter(_valid(spark, base_dir), page).groupBy("host").agg(
        F.count(F.lit(1)).alias("hits")
    )
    joined = G.join_country(per_host, _countries(spark, base_dir))
    return joined.groupBy("country").agg(F.sum("hits").cast("bigint").alias("hits"))


def page_hits_by_country(spark: SparkSession, base_dir: str, page: str = "Main_Page") -> DataFrame:
    """Hits on ``page`` per listed country, written in country order."""
    return save_report(_page_country_counts(spark, base_dir, page), run_folder(spark, "page_hits_by_country"), "country")


PAGE_HITS_BY_COUNTRY_SQL = f"""WITH {VALID_LOG_SQL}, {COUNTRY_LIST_SQL.strip()}
SELECT c.country, count(*) AS hits FROM valid v JOIN clist c ON v.host = c.ipaddr
WHERE v.wikipage = 'Main_Page' GROUP BY 1 ORDER BY 1"""


def top_countries_for_page(spark: SparkSession, base_dir: str, page: str = "Main_Page", k: int = 10) -> DataFrame:
    """The ``k`` countries with most hits on ``page``, written as keyed JSON lines."""
    run = run_folder(spark, "top_countries_for_page")
    best = stage_table(top_k(_page_country_counts(spark, base_dir, page), "hits", "country", k), f"{run}/table")
    sink_keyed_json(best.coalesce(1).sortWithinPartitions("rank"), f"{run}/report", F.col("country"), ["hits"])
    return best


TOP_COUNTRIES_FOR_PAGE_SQL = f"""WITH {VALID_LOG_SQL}, {COUNTRY_LIST_SQL.strip()},
c AS (SELECT c.country, count(*) AS hits FROM valid v JOIN clist c ON v.host = c.ipaddr
      WHERE v.wikipage = 'Main_Page' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, country DESC) AS INTEGER) AS rank, country, hits
FROM c ORDER BY hits DESC, country DESC LIMIT 10"""


def first_geolocated_page_hits(
    spark: SparkSession, base_dir: str, page: str = "Main_Page", n: int = 50
) -> DataFrame:
    """The earliest ``n`` hits on ``page`` whose host has a listed country;
    the lookup comes before the limit."""
    hits = W.page_filter(_valid(spark, base_dir), page)
    joined = G.join_country(hits, _countries(spark, base_dir))
    first = W.first_hits(joined, n, extra_order=("country",))
    return first.select("rank", "ts", F.col("time_raw").alias("datetime"), "country", "line")


FIRST_GEOLOCATED_PAGE_HITS_SQL = f"""WITH {VALID_LOG_SQL}, {COUNTRY_LIST_SQL.strip()}
SELECT CAST(row_number() OVER (ORDER BY v.ts, c.country, v.line) AS INTEGER) AS rank,
       v.ts, v.time_raw AS datetime, c.country, v.line
FROM valid v JOIN clist c ON v.host = c.ipaddr
WHERE v.wikipage = 'Main_Page' ORDER BY v.ts, c.country, v.line LIMIT 50"""


def bytes_by_country_cidr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits and bytes served per country located through address blocks
    (NULL country for hosts no block locates); '-' sizes add nothing."""
    return _per_country(_valid(spark, base_dir), spark, base_dir, hits=F.count("*"), bytes=F.sum("size"))


BYTES_BY_COUNTRY_CIDR_SQL = f"""WITH {VALID_LOG_SQL}, {BLOCKS_SQL.strip()}, {HOST_BLOCK_SQL.strip()}
SELECT hb.country, count(*) AS hits, CAST(coalesce(sum(v.size), 0) AS BIGINT) AS bytes
FROM valid v LEFT JOIN host_block hb ON v.host = hb.host GROUP BY 1"""


def country_range_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address blocks flattened into country ranges that don't overlap, each
    with the addresses and hits it sends, for range lookups and blocking rules."""
    ranges = G.country_ranges(_blocks(spark, base_dir), _locations(spark, base_dir))
    staged = stage_table(ranges, f"{run_folder(spark, 'country_range_traffic')}/ranges")
    return G.range_traffic(_valid(spark, base_dir), staged).select("ip_start", "ip_end", "country", "addresses", "hits")
