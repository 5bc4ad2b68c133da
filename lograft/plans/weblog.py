"""Traffic reports over the raw access log table ``access_log(file, line)``.

Each function takes ``(spark, base_dir)``, reads ``{base_dir}/access_log.parquet``
and returns the report.  Reports that must be written go to a fresh folder
under the shared checkpoint root and are returned as read back from there.
The ``*_SQL`` constants state each report in SQL over the same tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import logline as L
from lograft.operators import weblog as W
from lograft.operators.relational import top_k
from lograft.plans.common import PARSED_LOG_SQL, VALID_LOG_SQL, run_folder, table
from lograft.sources.tables import external_parquet_table, save_report, stage_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "access_log")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.valid_log(_lines(spark, base_dir))


# ---------------------------------------------------------------- parsing


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line as typed fields; unparsable lines flagged with NULL fields."""
    return W.parse_access_log(_lines(spark, base_dir), on_error="null")


PARSE_ACCESS_LOG_SQL = f"""WITH {PARSED_LOG_SQL}
SELECT file, host, identity, "user", time_raw, request, verb, url, protocol,
       status, size, referrer, agent, line, is_valid FROM parsed"""


def enriched_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines with both clocks, wiki page, bot and OS flags, staged as a
    Parquet table for later reports."""
    enriched = W.enrich(_valid(spark, base_dir))
    return stage_table(enriched, f"{run_folder(spark, 'enriched_access_log')}/table")


ENRICHED_ACCESS_LOG_SQL = f"""WITH {VALID_LOG_SQL}
SELECT host, ts,
       strftime(local_date, '%Y-%m-%d') || 'T' || substr(time_raw, 13, 8) || substr(time_raw, 22, 3)
         || ':' || substr(time_raw, 25, 2) AS datetime,
       local_date AS date, substr(time_raw, 13, 8) AS time,
       strftime(ts, '%Y-%m') AS utc_month,
       url, wikipage, status, size, agent, bot, os
FROM valid"""


def log_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """lines, valid, invalid, missing_size, no_url."""
    from lograft.operators.relational import quality_counts

    parsed = W.parse_access_log(_lines(spark, base_dir), on_error="null")
    valid = F.col("is_valid")
    size_dash = F.col("is_valid") & F.col("size").isNull()
    return quality_counts(
        parsed,
        {
            "lines": F.lit(True),
            "valid": valid,
            "invalid": ~valid,
            "missing_size": size_dash,
            "no_url": valid & F.col("verb").isNull(),
        },
    )


LOG_QUALITY_COUNTS_SQL = f"""WITH {PARSED_LOG_SQL}
SELECT 'lines' AS name, count(*) AS n FROM parsed
UNION ALL SELECT 'valid', count(*) FILTER (WHERE is_valid) FROM parsed
UNION ALL SELECT 'invalid', count(*) FILTER (WHERE NOT is_valid) FROM parsed
UNION ALL SELECT 'missing_size', count(*) FILTER (WHERE is_valid AND size IS NULL) FROM parsed
UNION ALL SELECT 'no_url', count(*) FILTER (WHERE is_valid AND verb IS NULL) FROM parsed"""


# ------------------------------------------------------------ daily counts


def daily_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per local day, written as one tab-separated file ordered by date."""
    counts = W.hits_by_day(_valid(spark, base_dir), clock="local")
    return save_report(counts, run_folder(spark, "daily_hits"), "date")


DAILY_HITS_SQL = f"""WITH {VALID_LOG_SQL}
SELECT local_date AS date, count(*) AS hits FROM valid GROUP BY 1"""


def daily_hits_no_special(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per local day without requests for 'Special:' pages."""
    return W.hits_by_day(W.exclude_url_text(_valid(spark, base_dir), "Special:"), clock="local")


DAILY_HITS_NO_SPECIAL_SQL = f"""WITH {VALID_LOG_SQL}
SELECT local_date AS date, count(*) AS hits FROM valid
WHERE strpos(url, 'Special:') = 0 GROUP BY 1"""


def daily_hits_utc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per UTC calendar day of the instant."""
    return W.hits_by_day(_valid(spark, base_dir), clock="utc")


DAILY_HITS_UTC_SQL = f"""WITH {VALID_LOG_SQL}
SELECT CAST(ts AS DATE) AS date, count(*) AS hits FROM valid GROUP BY 1"""


# ------------------------------------------------------------- page reports


def page_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per wiki page."""
    return W.page_hits(_valid(spark, base_dir))


PAGE_HITS_SQL = f"""WITH {VALID_LOG_SQL}
SELECT wikipage, count(*) AS hits FROM valid WHERE wikipage IS NOT NULL GROUP BY 1"""


def top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most requested wiki pages."""
    return top_k(W.page_hits(_valid(spark, base_dir)), "hits", "wikipage", 10)


TOP_PAGES_SQL = f"""WITH {VALID_LOG_SQL},
c AS (SELECT wikipage, count(*) AS hits FROM valid WHERE wikipage IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, wikipage DESC) AS INTEGER) AS rank, wikipage, hits
FROM c ORDER BY hits DESC, wikipage DESC LIMIT 10"""


def top_pages_in_year(spark: SparkSession, base_dir: str, year: int = 2012) -> DataFrame:
    """The twenty most requested wiki pages among hits of one local year."""
    return top_k(W.page_hits(W.in_local_year(_valid(spark, base_dir), year)), "hits", "wikipage", 20)


TOP_PAGES_IN_YEAR_SQL = f"""WITH {VALID_LOG_SQL},
c AS (SELECT wikipage, count(*) AS hits FROM valid
      WHERE wikipage IS NOT NULL AND year(local_date) = 2012 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, wikipage DESC) AS INTEGER) AS rank, wikipage, hits
FROM c ORDER BY hits DESC, wikipage DESC LIMIT 20"""


def top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most requested raw URLs, written as one ordered TSV file."""
    best = top_k(W.url_hits(_valid(spark, base_dir)), "hits", "url", 20)
    return save_report(best, run_folder(spark, "top_urls"), "rank")


TOP_URLS_SQL = f"""WITH {VALID_LOG_SQL},
c AS (SELECT url, count(*) AS hits FROM valid GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, url DESC) AS INTEGER) AS rank, url, hits
FROM c ORDER BY hits DESC, url DESC LIMIT 20"""


def top_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest 1,000 hosts by valid hits."""
    return top_k(W.host_hits(_valid(spark, base_dir)), "hits", "host", 1000)


TOP_HOSTS_SQL = f"""WITH {VALID_LOG_SQL},
c AS (SELECT host, count(*) AS hits FROM valid GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, host DESC) AS INTEGER) AS rank, host, hits
FROM c ORDER BY hits DESC, host DESC LIMIT 1000"""


def log_time_bounds_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest instant (and its text) of each file's valid lines."""
    return W.time_bounds_by_file(_valid(spark, base_dir))


LOG_TIME_BOUNDS_BY_FILE_SQL = f"""WITH {VALID_LOG_SQL}
SELECT file, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(time_raw, ts) AS first_text, arg_max(time_raw, ts) AS last_text
FROM valid GROUP BY file"""


# ------------------------------------------------------------ agents & bots


def bot_stats_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly bot and non-bot hits and bytes, with a NULL-month row for
    unparsable lines.  Registers a view over the raw log without copying,
    stages the typed bot table, writes the statistics table and returns it
    ordered by month."""
    run = run_folder(spark, "bot_stats_by_month")
    raw = external_parquet_table(spark, "access_log_raw", f"{base_dir.rstrip('/')}/access_log.parquet")
    staged = stage_table(W.stage_bot_columns(W.parse_access_log(raw, on_error="null")), f"{run}/bot_logs")
    stats = stage_table(W.monthly_bot_totals(staged), f"{run}/bot_stats")
    return stats.orderBy(F.col("yearmonth").asc_nulls_first())


BOT_STATS_BY_MONTH_SQL = f"""WITH {PARSED_LOG_SQL},
b AS (SELECT CASE WHEN is_valid THEN strftime(ts, '%Y-%m') END AS yearmonth,
             size, contains(lower(agent), 'bot') AS bot FROM parsed)
SELECT yearmonth, count(*) AS count,
       CAST(sum(CASE WHEN bot THEN 1 ELSE 0 END) AS BIGINT) AS botcount,
       CAST(sum(CASE WHEN bot THEN 0 ELSE 1 END) AS BIGINT) AS nonbotcount,
       CAST(sum(size) AS BIGINT) AS size,
       CAST(sum(CASE WHEN bot THEN size WHEN bot IS NULL THEN 0 END) AS BIGINT) AS botsize,
       CAST(sum(CASE WHEN bot THEN NULL ELSE size END) AS BIGINT) AS nonbotsize
FROM b GROUP BY 1"""


def os_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per recognised OS; the classified agent table is staged for reuse."""
    agents = stage_table(
        W.classify_agents(_valid(spark, base_dir)), f"{run_folder(spark, 'os_hit_counts')}/agents"
    )
    return W.os_hits(agents)


OS_HIT_COUNTS_SQL = f"""WITH {VALID_LOG_SQL}
SELECT os, count(*) AS hits FROM valid WHERE os <> '' GROUP BY 1"""


def unclassified_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For bots and non-bots, the first five short agents with no recognised OS."""
    return W.unclassified_agents(W.classify_agents(_valid(spark, base_dir)))


UNCLASSIFIED_AGENTS_SQL = f"""WITH {VALID_LOG_SQL},
c AS (SELECT bot, agent, count(*) AS hits FROM valid
      WHERE os = '' AND length(agent) BETWEEN 6 AND 14 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY bot ORDER BY agent) AS rn FROM c)
SELECT bot, agent, hits FROM r WHERE rn <= 5"""


def first_page_hits(spark: SparkSession, base_dir: str, page: str = "Main_Page", n: int = 50) -> DataFrame:
    """The earliest ``n`` hits on ``page`` by true instant, then raw line."""
    first = W.first_hits(W.page_filter(_valid(spark, base_dir), page), n)
    return first.select("rank", "ts", F.col("time_raw").alias("datetime"), "line")


FIRST_PAGE_HITS_SQL = f"""WITH {VALID_LOG_SQL}
SELECT CAST(row_number() OVER (ORDER BY ts, line) AS INTEGER) AS rank, ts, time_raw AS datetime, line
FROM valid WHERE wikipage = 'Main_Page' ORDER BY ts, line LIMIT 50"""


# ------------------------------------------------------- further reports


def status_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per local day and status class (2xx ... 5xx), for error-rate
    dashboards."""
    log = _valid(spark, base_dir)
    klass = F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx"))
    days = log.groupBy(L.local_date(F.col("time_raw")).alias("date"), klass.alias("status_class")).agg(F.count(F.lit(1)).alias("hits"))
    return days.where(F.col("date").isNotNull())


STATUS_BY_DAY_SQL = f"""WITH {VALID_LOG_SQL}
SELECT local_date AS date, CAST(status // 100 AS VARCHAR) || 'xx' AS status_class, count(*) AS hits
FROM valid WHERE local_date IS NOT NULL GROUP BY 1, 2"""


def top_referrer_hosts(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` host names that refer most hits (from http(s) referrers)."""
    log = _valid(spark, base_dir)
    ref_host = F.regexp_extract(F.col("referrer"), r"^https?://([^/:?#]+)", 1)
    counts = (
        log.select(F.lower(ref_host).alias("referrer_host"))
        .where(F.col("referrer_host") != "")
        .groupBy("referrer_host")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return top_k(counts, "hits", "referrer_host", k)


TOP_REFERRER_HOSTS_SQL = f"""WITH {VALID_LOG_SQL},
c AS (SELECT lower(regexp_extract(referrer, '^https?://([^/:?#]+)', 1)) AS referrer_host, count(*) AS hits
      FROM valid GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, referrer_host DESC) AS INTEGER) AS rank, referrer_host, hits
FROM c WHERE referrer_host <> '' ORDER BY hits DESC, referrer_host DESC LIMIT 20"""


def hits_by_local_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per hour of the day in the line's own clock (0-23), for capacity
    planning."""
    hour = F.substring(F.col("time_raw"), 13, 2).cast("int")
    return _valid(spark, base_dir).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("hits"))


HITS_BY_LOCAL_HOUR_SQL = f"""WITH {VALID_LOG_SQL}
SELECT CAST(substr(time_raw, 13, 2) AS INTEGER) AS hour, count(*) AS hits FROM valid GROUP BY 1"""


def error_share_by_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wiki page: hits, client (4xx) and server (5xx) errors and their
    share, to find broken pages, which are often rarely visited."""
    log = W.with_page_and_agent(_valid(spark, base_dir)).where(F.col("wikipage").isNotNull())
    agg = log.groupBy("wikipage").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )
    share = ((F.col("client_errors") + F.col("server_errors")) / F.col("hits")).alias("error_share")
    return agg.select("wikipage", "hits", "client_errors", "server_errors", share)


ERROR_SHARE_BY_PAGE_SQL = f"""WITH {VALID_LOG_SQL},
a AS (SELECT wikipage, count(*) AS hits,
             count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
             count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
      FROM valid WHERE wikipage IS NOT NULL GROUP BY 1)
SELECT wikipage, hits, client_errors, server_errors, (client_errors + server_errors) / hits AS error_share
FROM a"""


def visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's visits with their length, pages viewed, entry and exit page;
    staged as a table for visit reports."""
    return stage_table(W.visits(_valid(spark, base_dir)), f"{run_folder(spark, 'visits')}/table")


VISITS_CTE_SQL = f"""{VALID_LOG_SQL},
gaps AS (SELECT host, ts, wikipage,
                CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY host ORDER BY ts)) <= 1800 THEN 0 ELSE 1 END AS new
         FROM valid WHERE ts IS NOT NULL),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY host ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS visit FROM gaps),
visits AS (SELECT host, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits, count(wikipage) AS pages,
                  min({{'t': ts, 'p': wikipage}}) FILTER (WHERE wikipage IS NOT NULL) AS entry,
                  max({{'t': ts, 'p': wikipage}}) FILTER (WHERE wikipage IS NOT NULL) AS exit
           FROM numbered GROUP BY host, visit)"""

VISITS_SQL = f"""WITH {VISITS_CTE_SQL}
SELECT host, start_ts, end_ts, hits, pages, entry.p AS entry_page, exit.p AS exit_page FROM visits"""


def session_counts_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: hits and visits, a visit ending after 30 minutes without a hit."""
    return W.visits(_valid(spark, base_dir)).groupBy("host").agg(F.sum("hits").alias("hits"), F.count("*").alias("visits"))


SESSION_COUNTS_BY_HOST_SQL = f"""WITH {VISITS_CTE_SQL}
SELECT host, CAST(sum(hits) AS BIGINT) AS hits, count(*) AS visits FROM visits GROUP BY 1"""


def pages_per_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many visits viewed no wiki page, one, two and so on, to see how
    deeply visitors read."""
    return W.visits(_valid(spark, base_dir)).groupBy("pages").agg(F.count("*").alias("visits"))


PAGES_PER_VISIT_SQL = f"""WITH {VISITS_CTE_SQL}
SELECT pages, count(*) AS visits FROM visits GROUP BY 1"""


def clickstream(spark: SparkSession, base_dir: str, site: str = "wiki.example.org") -> DataFrame:
    """How readers reach each wiki page: from which other page of ``site``, from
    another site or directly, to see which links are used."""
    return W.clickstream(_valid(spark, base_dir), site)


CLICKSTREAM_SQL = f"""WITH {VALID_LOG_SQL},
s AS (SELECT wikipage AS page, referrer,
             CASE WHEN referrer IN ('', '-') THEN 'none'
                  WHEN regexp_matches(referrer, '^https?://wiki[.]example[.]org/', 'i') THEN 'internal' ELSE 'external' END AS source
      FROM valid WHERE wikipage IS NOT NULL)
SELECT source,
       CASE WHEN source <> 'internal' THEN NULL
            WHEN strpos(referrer, 'index.php?title=') > 0
              THEN split_part(split_part(substr(referrer, strpos(referrer, 'index.php?title=') + 16), '&', 1), ' ', 1)
            WHEN strpos(referrer, '/wiki/') > 0
              THEN split_part(split_part(substr(referrer, strpos(referrer, '/wiki/') + 6), '&', 1), ' ', 1) END AS from_page,
       page, count(*) AS hits
FROM s GROUP BY ALL"""


def article_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wiki articles matched with the hits on their pages, to find articles
    nobody reads and requested pages that have no article."""
    fields = F.split(F.col("line"), "\t", -1)
    titled = table(spark, base_dir, "article_lines").where(F.size(fields) >= 2)
    articles = titled.groupBy(F.get(fields, 1).alias("page")).agg(F.count_distinct(F.get(fields, 0)).alias("articles"))
    viewed = _valid(spark, base_dir).select(L.wikipage(F.col("url")).alias("page"), "host").where(F.col("page").isNotNull())
    per_host = viewed.groupBy("page", "host").agg(F.count("*").alias("hits"))
    traffic = per_host.groupBy("page").agg(F.sum("hits").alias("hits"), F.count("*").alias("hosts"))
    return articles.join(traffic, "page", "full").na.fill(0, ["articles", "hits", "hosts"])


ARTICLE_TRAFFIC_SQL = f"""WITH {VALID_LOG_SQL},
a AS (SELECT string_split(line, '\t')[2] AS page, count(DISTINCT string_split(line, '\t')[1]) AS articles
      FROM article_lines WHERE len(string_split(line, '\t')) >= 2 GROUP BY 1),
t AS (SELECT wikipage AS page, count(*) AS hits, count(DISTINCT host) AS hosts FROM valid WHERE wikipage IS NOT NULL GROUP BY 1)
SELECT coalesce(a.page, t.page) AS page, coalesce(articles, 0) AS articles, coalesce(hits, 0) AS hits, coalesce(hosts, 0) AS hosts
FROM a FULL JOIN t ON a.page = t.page"""


def anonymous_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """The access log as a trace for research and load tests that doesn't reveal
    who visited or what they requested.  Each call draws a secret of its own and
    forgets it, so stand-ins of two traces can't be matched."""
    return W.anonymous_trace(_valid(spark, base_dir), secrets.token_bytes(32))
