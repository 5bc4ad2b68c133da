"""Credentials inside texts, with the number of others that publish them.

A pattern alone can't tell a live credential from the example that every
manual prints.  Ownership can: the example turns up in many repositories of many
owners, the live one where it leaked and in a few copies of that page.  The scan
hashes every candidate value and counts over the whole corpus how many owners
and repositories hold each hash.  Every find is reported with both counts, and
they decide whether it is copied or specific to those who hold it."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.texts import map_texts
from lograft.session import read_table, run_folder

KINDS = ("assign", "access", "hex", "mixed")
MIXED = KINDS.index("mixed")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A string of 20 or more characters that mixes digits, upper and lower case.
MIXED_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
CASES = (re.compile("[0-9]"), re.compile("[A-Z]"), re.compile("[a-z]"))


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and value of every candidate, in the order of the text."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    found.sort()
    starts, reach = [f[0] for f in found], list(accumulate((f[2] for f in found), max))
    for m in MIXED_STRING.finditer(text):
        earlier = bisect_left(starts, m.end())
        if all(c.search(m[0]) for c in CASES) and not (earlier and reach[earlier - 1] > m.start()):
            found.append((m.start(), MIXED, m.end(), m[0]))
    return sorted(found)


def scan_row(text: str) -> tuple:
    found = candidates(text)
    base = [f for f in found if f[1] != MIXED]
    listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in base)
    counts = [sum(f[1] == kind for f in base) for kind in range(MIXED)]
    starts, kinds, ends, values = zip(*found) if found else ((),) * 4
    hashes = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "big", signed=True) for v in values]
    return *counts, hashlib.sha256(listed.encode()).hexdigest(), starts, kinds, ends, hashes


def scan_secrets(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repo_col: str = "doc_id",
    max_owners: int = 2,
    max_repos: int = 5,
    max_repos_of_few: int = 100,
) -> DataFrame:
    """Candidate credentials of every text.

    Returns ``id_col``; ``n_assign``, ``n_access`` and ``n_hex``, the finds of
    each pattern; ``base_sha256``, a digest of their spans; ``spans``, these
    and long mixed strings as ``kind:start:end`` in code points, by start,
    joined by commas; ``owners`` and ``repos``, in the same order, how many
    owners and repositories hold the value of each span; ``n_specific`` and
    ``n_copied``, how many spans hold a specific value and a copied one.

    A value is copied when more than ``max_owners`` owners hold it in more than
    ``max_repos`` repositories, or fewer owners in more than
    ``max_repos_of_few``.  Equal texts count once, for the lowest owner, so a
    mirror of a leaking page adds nothing.

    NULL texts are empty; NULL owners count as one owner, and NULL
    repositories as one repository; repeated rows are scanned each for itself.
    The scan is kept as a table, so texts are read once."""
    spark = df.sparkSession
    fields = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string"}
    arrays = {"starts": "array<int>", "kinds": "array<int>", "ends": "array<int>", "hashes": "array<long>"}
    keyed = df.select(
        F.col(f"`{id_col}`").alias("_id"),
        F.coalesce(F.col(f"`{owner_col}`").cast("string"), F.lit("")).alias("_owner"),
        F.coalesce(F.col(f"`{repo_col}`").cast("string"), F.lit("")).alias("_repo"),
        F.md5(F.col(f"`{text_col}`")).alias("_digest"),
        F.col(f"`{text_col}`").alias("_text"),
    )
    folder = run_folder(spark, "secret_scan")
    scanned = map_texts(keyed, ["_id", "_owner", "_repo", "_digest"], "_text", lambda: scan_row, fields | arrays)
    scanned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)

    found = rows.where(F.size("hashes") > 0).select(
        "_row", "_owner", "_repo", "_digest", F.inline(F.arrays_zip("starts", "kinds", "ends", "hashes"))
    )
    holders = (
        found.groupBy("hashes", "_digest")
        .agg(F.min(F.struct("_owner", "_repo")).alias("holder"))
        .select("hashes", "holder.*")
        .distinct()
        .groupBy("hashes", "_owner")
        .agg(F.count("*").alias("repos"))
        .groupBy("hashes")
        .agg(F.count("*").alias("owners"), F.sum("repos").alias("repos"))
    )
    copied = F.col("repos") > F.when(F.col("owners") > max_owners, max_repos).otherwise(max_repos_of_few)
    spans = (
        found.join(holders, "hashes")
        .groupBy("_row")
        .agg(
            F.array_sort(F.collect_list(F.struct("starts", "kinds", "ends", "owners", "repos"))).alias("found"),
            F.count_if(~copied).alias("n_specific"),
            F.count_if(copied).alias("n_copied"),
        )
    )
    names = F.array(*[F.lit(k) for k in KINDS])
    as_text = F.transform("found", lambda s: F.concat_ws(":", F.get(names, s["kinds"]), s["starts"], s["ends"]))
    return rows.join(spans, "_row", "left").select(
        F.col("_id").alias(id_col),
        *fields,
        F.concat_ws(",", as_text).alias("spans"),
        *[F.concat_ws(",", F.col(f"found.{c}").cast("array<string>")).alias(c) for c in ("owners", "repos")],
        F.coalesce("n_specific", F.lit(0)).alias("n_specific"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document; a document's source is its owner and each
    document a repository of its own."""
    return scan_secrets(read_table(spark, base_dir, "documents"))
