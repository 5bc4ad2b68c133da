"""Reports over small delimited record tables: article dumps, school rosters,
element observations and labelled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lograft.operators import records as R
from lograft.operators import relational as Rel
from lograft.plans.common import run_folder, table
from lograft.sources.tables import save_report, scan_delimited, stage_table

# ---------------------------------------------------------------- articles


def articles_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles per creation month, written as one report in month order; the
    number of bad records is written next to it."""
    lines = table(spark, base_dir, "article_lines")
    bad = Observation()
    months = R.article_months(lines).observe(bad, F.count_if("bad").alias("bad_records"))
    run = run_folder(spark, "articles_by_month")
    report = save_report(R.records_by_month(months), run, "month")
    # Counted on the way of the same pass over the lines.
    stage_table(spark.createDataFrame([(bad.get["bad_records"],)], "bad_records bigint"), f"{run}/bad_records")
    return report


ARTICLES_BY_MONTH_SQL = """WITH f AS (SELECT string_split(line, '\t') AS f FROM article_lines)
SELECT CASE WHEN len(string_split(f[3], '-')) >= 3
            THEN string_split(f[3], '-')[1] || '-' || string_split(f[3], '-')[2] ELSE f[3] END AS month,
       count(*) AS n
FROM f WHERE len(f) >= 3 GROUP BY 1 ORDER BY 1"""


# ----------------------------------------------------------------- rosters


def split_roster_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each roster line tagged schools, names, sizes or reject; writes one
    table per kind and the rejects apart."""
    lines = table(spark, base_dir, "roster_lines")
    kinds = R.split_roster_records(lines)
    staged = stage_table(kinds, f"{run_folder(spark, 'split_roster_records')}/by_kind", partition_by=("kind",))
    return staged.select("file", "line", "kind")


SPLIT_ROSTER_RECORDS_SQL = """SELECT file, line,
  CASE WHEN (file = 'roster/schools_and_names.csv' OR ends_with(file, '/roster/schools_and_names.csv'))
            AND len(string_split(line, ',')) = 4 AND string_split(line, ',')[1] = 'Schools' THEN 'schools'
       WHEN (file = 'roster/schools_and_names.csv' OR ends_with(file, '/roster/schools_and_names.csv'))
            AND len(string_split(line, ',')) = 4 AND string_split(line, ',')[1] = 'Names' THEN 'names'
       WHEN (file = 'roster/school_sizes.tsv' OR ends_with(file, '/roster/school_sizes.tsv'))
            AND len(string_split(line, '\t')) = 4 AND regexp_full_match(string_split(line, '\t')[1], '\\d+') THEN 'sizes'
       ELSE 'reject' END AS kind
FROM roster_lines"""


def school_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each school with its sorted students, schools without students and
    students at unknown schools included."""
    t = R.roster_tables(table(spark, base_dir, "roster_lines"))
    return R.cogroup_roster(t["schools"], t["names"])


SCHOOL_ROSTER_SQL = """WITH k AS (
  SELECT list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f FROM roster_lines
  WHERE (file = 'roster/schools_and_names.csv' OR ends_with(file, '/roster/schools_and_names.csv'))
    AND len(string_split(line, ',')) = 4),
s AS (SELECT TRY_CAST(f[2] AS BIGINT) AS school_id, arg_max({'n': f[3], 's': f[4]}, f[3]) AS w
      FROM k WHERE f[1] = 'Schools' GROUP BY 1),
st AS (SELECT TRY_CAST(f[4] AS BIGINT) AS school_id, list_sort(list(f[3])) AS students
       FROM k WHERE f[1] = 'Names' GROUP BY 1)
SELECT coalesce(s.school_id, st.school_id) AS school_id, s.w.n AS name, s.w.s AS state,
       coalesce(st.students, []) AS students
FROM s FULL OUTER JOIN st ON s.school_id = st.school_id"""


def students_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total students and number of schools per state from the size list."""
    return R.students_by_state(table(spark, base_dir, "roster_lines"))


STUDENTS_BY_STATE_SQL = """WITH k AS (
  SELECT string_split(line, '\t') AS f FROM roster_lines
  WHERE (file = 'roster/school_sizes.tsv' OR ends_with(file, '/roster/school_sizes.tsv'))
    AND len(string_split(line, '\t')) = 4)
SELECT f[3] AS state, CAST(sum(CASE WHEN regexp_full_match(trim(f[4]), '[+-]?\\d+') THEN CAST(trim(f[4]) AS BIGINT) END) AS BIGINT) AS students,
       count(*) AS schools
FROM k GROUP BY 1"""


# ---------------------------------------------------------------- elements


def observations_with_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation with its element's name, 'n/a' when unknown."""
    return R.observations_with_names(table(spark, base_dir, "element_lines"))


ELEMENT_RECORDS_SQL = """
parts AS (SELECT string_split(line, ', ') AS f FROM element_lines),
names AS (SELECT f[1] AS element_id, max(f[2]) AS name FROM parts WHERE len(f) = 2 GROUP BY 1),
obs AS (SELECT f[1] AS obs_id, f[2] AS element_id, f[3] AS colour FROM parts WHERE len(f) = 3)"""

OBSERVATIONS_WITH_NAMES_SQL = f"""WITH {ELEMENT_RECORDS_SQL.strip()}
SELECT o.obs_id, o.element_id, coalesce(n.name, 'n/a') AS name, o.colour
FROM obs o LEFT JOIN names n ON o.element_id = n.element_id"""


def unmatched_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations whose element has no name record."""
    return R.unmatched_observations(table(spark, base_dir, "element_lines"))


UNMATCHED_OBSERVATIONS_SQL = f"""WITH {ELEMENT_RECORDS_SQL.strip()}
SELECT o.obs_id, o.element_id, o.colour FROM obs o
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.element_id = o.element_id)"""


# ---------------------------------------------------------------- readings


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "readings")


def sum_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sum of values per label."""
    return Rel.sum_by_key(_readings(spark, base_dir), "label", "value")


SUM_BY_KEY_SQL = """SELECT label, CAST(sum(CAST(value AS HUGEINT)) AS DECIMAL(38,0)) AS total FROM readings GROUP BY 1"""


def sum_of_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sum of squared values per label."""
    return Rel.sum_of_squares(_readings(spark, base_dir), "label", "value")


SUM_OF_SQUARES_SQL = """SELECT label, CAST(sum(CAST(value AS HUGEINT) * CAST(value AS HUGEINT)) AS DECIMAL(38,0)) AS total
FROM readings GROUP BY 1"""


def sum_of_odd_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sum of squares of odd values; labels without one vanish."""
    return Rel.sum_of_odd_squares(_readings(spark, base_dir), "label", "value")


SUM_OF_ODD_SQUARES_SQL = """SELECT label, CAST(sum(CAST(value AS HUGEINT) * CAST(value AS HUGEINT)) AS DECIMAL(38,0)) AS total
FROM readings WHERE value % 2 <> 0 GROUP BY 1"""


def sum_of_odd_squares_all_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sum of squares of odd values for every label (0 when none)."""
    return Rel.sum_of_odd_squares(_readings(spark, base_dir), "label", "value", keep_empty=True)


SUM_OF_ODD_SQUARES_ALL_LABELS_SQL = """SELECT label,
  CAST(coalesce(sum(CASE WHEN value % 2 <> 0 THEN CAST(value AS HUGEINT) * CAST(value AS HUGEINT) END), 0) AS DECIMAL(38,0)) AS total
FROM readings GROUP BY 1"""


def sorted_values_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each label's non-NULL values in ascending order."""
    return Rel.sorted_values_by_key(_readings(spark, base_dir), "label", "value")


SORTED_VALUES_BY_KEY_SQL = """SELECT label, coalesce(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), []) AS values
FROM readings GROUP BY 1"""


def colours_by_element(spark: SparkSession, folder: str) -> DataFrame:
    """name, colour, observations: how often each element was seen in each
    colour, from the files ``names.txt`` and ``observations.txt`` in ``folder``.
    An element with several names counts under the greatest."""
    named = scan_delimited(spark, f"{folder}/names.txt", ", ", "element_id string, name string")
    seen = scan_delimited(spark, f"{folder}/observations.txt", ", ", "obs_id string, element_id string, colour string")
    names = named.groupBy("element_id").agg(F.max("name").alias("name"))
    colour = F.lower(F.trim("colour")).alias("colour")
    return seen.where("colour is not null").join(names, "element_id").groupBy("name", colour).agg(F.count("*").alias("observations"))
