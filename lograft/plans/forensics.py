"""Forensic reports over the raw access log: literal signature searches,
SQL-injection candidates and the other traffic of attacking hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lograft.operators import forensics as X
from lograft.operators import weblog as W
from lograft.operators.attacks import attack_steps as steps_of_attacks
from lograft.plans.common import VALID_LOG_SQL, table

# The literal attack signature the reports look for.
DEFAULT_SIGNATURE = "CHAR("


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "access_log")


def grep_log_lines(spark: SparkSession, base_dir: str, needle: str = DEFAULT_SIGNATURE) -> DataFrame:
    """Raw lines containing ``needle``, before any parsing."""
    return X.grep_lines(_lines(spark, base_dir), needle).select("file", "line")


GREP_LOG_LINES_SQL = "SELECT file, line FROM access_log WHERE strpos(line, 'CHAR(') > 0"


def signature_hits(spark: SparkSession, base_dir: str, sig: str = DEFAULT_SIGNATURE) -> DataFrame:
    """When and from where requests carrying ``sig`` arrived, in time order."""
    return X.signature_hits(_lines(spark, base_dir), sig).select("host", "ts", "time_raw", "request").orderBy("ts")


SIGNATURE_HITS_SQL = f"""WITH {VALID_LOG_SQL}
SELECT host, ts, time_raw, request FROM valid WHERE strpos(request, 'CHAR(') > 0 ORDER BY ts"""


def signature_sources(spark: SparkSession, base_dir: str, sig: str = DEFAULT_SIGNATURE) -> DataFrame:
    """Distinct hosts that sent ``sig``, with hits and time span."""
    return X.signature_sources(_lines(spark, base_dir), sig)


SIGNATURE_SOURCES_SQL = f"""WITH {VALID_LOG_SQL}
SELECT host, count(*) AS hits, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid WHERE strpos(request, 'CHAR(') > 0 GROUP BY 1"""


def attacker_other_requests(spark: SparkSession, base_dir: str, sig: str = DEFAULT_SIGNATURE) -> DataFrame:
    """For each host that sent ``sig``, the number of its other requests."""
    return X.attacker_other_requests(_lines(spark, base_dir), sig)


ATTACKER_OTHER_REQUESTS_SQL = f"""WITH {VALID_LOG_SQL},
src AS (SELECT DISTINCT host FROM valid WHERE strpos(request, 'CHAR(') > 0)
SELECT v.host, count(*) AS other_requests FROM valid v JOIN src ON v.host = src.host
WHERE strpos(v.request, 'CHAR(') = 0 GROUP BY 1"""


def sqli_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests containing both 'select' and 'from', in any case."""
    return X.sqli_candidates(_lines(spark, base_dir)).select("host", "ts", "request")


SQLI_CANDIDATES_SQL = f"""WITH {VALID_LOG_SQL}
SELECT host, ts, request FROM valid
WHERE contains(lower(request), 'select') AND contains(lower(request), 'from')"""


def attack_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """What attacking hosts request, and in which order, more often than others
    do, to recognise attacks early."""
    return steps_of_attacks(W.valid_log(_lines(spark, base_dir)))


ATTACK_STEPS_SQL = f"""WITH {VALID_LOG_SQL},
h AS (SELECT host, epoch(ts) AS t, CASE WHEN verb IS NOT NULL THEN split_part(url, '?', 1) END AS path,
             contains(lower(request), 'select') AND contains(lower(request), 'from') AS attack FROM valid WHERE ts IS NOT NULL),
w AS (SELECT host, bool_or(attack) AS attacker FROM h GROUP BY 1),
a AS (SELECT count(*) FILTER (WHERE attacker) AS attackers, count(*) FILTER (WHERE NOT attacker) AS others FROM w),
v AS (SELECT host, attacker, path, min(t) AS first, max(t) AS last FROM h JOIN w USING (host) WHERE path IS NOT NULL GROUP BY ALL),
k AS (SELECT path FROM v, a GROUP BY path, a.attackers HAVING count(*) FILTER (WHERE attacker) * 2 > a.attackers),
p AS (SELECT v.host, v.attacker, v.path AS step1, h.path AS step2, min(h.t) AS t
      FROM v JOIN h ON h.host = v.host AND h.t > v.first WHERE v.path IN (FROM k) AND h.path IN (FROM k) GROUP BY ALL),
s AS (SELECT path AS step1, NULL AS step2, NULL AS step3, attacker FROM v WHERE path IN (FROM k)
      UNION ALL SELECT step1, step2, NULL, attacker FROM p
      UNION ALL SELECT step1, step2, v.path, p.attacker FROM p JOIN v ON v.host = p.host AND v.last > p.t WHERE v.path IN (FROM k)),
c AS (SELECT step1, step2, step3, count(*) FILTER (WHERE attacker) AS attackers, count(*) FILTER (WHERE NOT attacker) AS others FROM s GROUP BY ALL)
SELECT c.* FROM c, a WHERE c.attackers * 2 > a.attackers AND c.attackers * greatest(a.others, 1) > c.others * a.attackers"""
