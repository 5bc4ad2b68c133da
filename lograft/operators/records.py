"""Small delimited record files: article dumps, school rosters, element
observations.  Each reader splits raw lines itself, so ragged and mixed
inputs are typed exactly as written and bad rows can be counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.functions.records import whole_number
from lograft.operators.relational import join_left_default, join_unmatched, split_mixed_records, sum_count_by_key

# ---------------------------------------------------------------- articles


def article_months(lines: DataFrame) -> DataFrame:
    """month and a bad-record flag per dump line: month is the third tab field
    up to its second '-' (taken whole when it has fewer)."""
    f = F.split(F.col("line"), "\t", -1)
    ok = F.size(f) >= 3
    return lines.select(
        F.when(ok, F.substring_index(F.get(f, 2), "-", 2)).alias("month"), (~ok).alias("bad")
    )


def records_by_month(months: DataFrame) -> DataFrame:
    """month, n over the well-formed lines of ``article_months``."""
    return months.where(~F.col("bad")).groupBy("month").agg(F.count(F.lit(1)).alias("n"))


# ----------------------------------------------------------------- rosters

SCHOOLS_FILE = "roster/schools_and_names.csv"
SIZES_FILE = "roster/school_sizes.tsv"


def _file_is(name: str):
    # Files may be given with a leading folder; compare the trailing path.
    path = F.col("file")
    return (path == name) | path.endswith("/" + name)


def split_roster_records(lines: DataFrame) -> DataFrame:
    """file, line, kind: 'schools', 'names', 'sizes' or 'reject'."""
    comma = F.split(F.col("line"), ",", -1)
    tab = F.split(F.col("line"), "\t", -1)
    in_csv = _file_is(SCHOOLS_FILE)
    in_tsv = _file_is(SIZES_FILE)
    rules = {
        "schools": in_csv & (F.size(comma) == 4) & (F.get(comma, 0) == "Schools"),
        "names": in_csv & (F.size(comma) == 4) & (F.get(comma, 0) == "Names"),
        "sizes": in_tsv & (F.size(tab) == 4) & F.get(tab, 0).rlike(r"^\d+$"),
    }
    return split_mixed_records(lines, rules)[0].select("file", "line", "kind")


def roster_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Typed tables per record kind, plus the rejects."""
    kinds = split_roster_records(lines)
    comma = F.transform(F.split(F.col("line"), ",", -1), lambda f: F.trim(f))
    tab = F.split(F.col("line"), "\t", -1)
    schools = kinds.where(F.col("kind") == "schools").select(
        whole_number(F.get(comma, 1)).alias("school_id"),
        F.get(comma, 2).alias("name"),
        F.get(comma, 3).alias("state"),
    )
    students = kinds.where(F.col("kind") == "names").select(
        whole_number(F.get(comma, 1)).alias("name_id"),
        F.get(comma, 2).alias("name"),
        whole_number(F.get(comma, 3)).alias("school_id"),
    )
    sizes = kinds.where(F.col("kind") == "sizes").select(
        whole_number(F.get(tab, 0)).alias("school_id"),
        F.get(tab, 1).alias("name"),
        F.get(tab, 2).alias("state"),
        whole_number(F.trim(F.get(tab, 3))).alias("students"),
    )
    rejects = kinds.where(F.col("kind") == "reject").select("file", "line")
    return {"schools": schools, "names": students, "sizes": sizes, "reject": rejects}


def cogroup_roster(schools: DataFrame, students: DataFrame) -> DataFrame:
    """school_id, name, state, students[]: a full outer co-group.  A school
    listed twice keeps its greatest name (with that line's state); students are
    sorted in byte order, duplicates kept; [] when none."""
    one_school = schools.groupBy("school_id").agg(
        F.max_by(F.struct("name", "state"), "name").alias("s")
    ).select("school_id", "s.name", "s.state")
    roster = students.groupBy("school_id").agg(F.sort_array(F.collect_list("name")).alias("students"))
    joined = one_school.join(roster, "school_id", "full")
    return joined.select(
        "school_id", "name", "state", F.coalesce("students", F.array().cast("array<string>")).alias("students")
    )


def students_by_state(sizes_lines: DataFrame) -> DataFrame:
    """state, students (sum, blanks skipped), schools (rows) from the size list."""
    tab = F.split(F.col("line"), "\t", -1)
    rows = sizes_lines.where(_file_is(SIZES_FILE) & (F.size(tab) == 4)).select(
        F.get(tab, 2).alias("state"), whole_number(F.trim(F.get(tab, 3))).alias("students")
    )
    return sum_count_by_key(rows, "state", "students", total="students", count="schools")


# ---------------------------------------------------------------- elements


def element_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(names, observations) from lines split on ', ': two fields are a name
    record, three an observation; other counts are ignored."""
    f = F.split(F.col("line"), ", ", -1)
    n = F.size(f)
    names = lines.where(n == 2).select(F.get(f, 0).alias("element_id"), F.get(f, 1).alias("name"))
    obs = lines.where(n == 3).select(
        F.get(f, 0).alias("obs_id"), F.get(f, 1).alias("element_id"), F.get(f, 2).alias("colour")
    )
    return names, obs


def observations_with_names(lines: DataFrame, default: str = "n/a") -> DataFrame:
    """Each observation with its element's name (one per id, the greatest),
    ``default`` when the element has no name record."""
    names, obs = element_records(lines)
    joined = join_left_default(obs, names, "element_id", "name", default)
    return joined.select("obs_id", "element_id", "name", "colour")


def unmatched_observations(lines: DataFrame) -> DataFrame:
    """Observations whose element_id appears in no name record."""
    names, obs = element_records(lines)
    return join_unmatched(obs, names, "element_id").select("obs_id", "element_id", "colour")
