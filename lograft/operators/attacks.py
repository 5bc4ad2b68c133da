"""What attacking hosts request, in which order, that other hosts don't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.functions import logline as L
from lograft.operators.forensics import SQLI_KEYWORDS, has_all
from lograft.session import run_folder
from lograft.sources.tables import stage_table

HITS_PER_TASK = 50_000


def attack_steps(log: DataFrame, keywords: tuple[str, ...] = SQLI_KEYWORDS) -> DataFrame:
    """step1, step2, step3, attackers, others: sequences of one to three paths
    that more than half of the attackers requested in this order, at increasing
    instants, and a smaller share of the other hosts.  Attackers are hosts with a
    request that contains all ``keywords``.

    A sequence is only as frequent as the ones within it, so longer ones are made
    from those already found.  A host is represented by few instants, however
    many hits it has: the first and last of each path, and the first hit of each
    path after the first of each other."""
    folder = run_folder(log.sparkSession, "attack_steps")
    path = F.when(F.col("verb").isNotNull(), F.substring_index("url", "?", 1))
    hits = log.select("host", path.alias("path"), F.unix_seconds(L.instant(F.col("time_raw"))).alias("t"), has_all(F.col("request"), keywords).alias("attack"))
    hits = stage_table(hits.where("t is not null").groupBy("host", "path", "t").agg(F.max("attack").alias("attack")), f"{folder}/hits")
    hosts = stage_table(hits.groupBy("host").agg(F.max("attack").alias("attacker")), f"{folder}/hosts")
    attackers, others = hosts.select(F.count_if("attacker"), F.count_if(~F.col("attacker"))).first()

    def frequent(having: DataFrame, steps: list[str]) -> DataFrame:
        counts = having.groupBy(*steps).agg(F.count_if("attacker").alias("attackers"), F.count_if(~F.col("attacker")).alias("others"))
        return stage_table(counts.where(F.col("attackers") * 2 > attackers), f"{folder}/{len(steps)}")

    visited = hits.where("path is not null").groupBy("host", "path").agg(F.min("t").alias("first"), F.max("t").alias("last")).join(hosts, "host")
    one = frequent(visited.withColumnRenamed("path", "step1"), ["step1"])
    kept = one.select(F.col("step1").alias("path"))
    visited = stage_table(visited.join(kept, "path"), f"{folder}/visited")

    # Each hit comes after the first hits of so many paths; of equally many, the
    # earliest hit is enough.
    firsts = visited.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("first", "path"))).alias("firsts"))
    # A hit follows many paths, so what a task makes of its hits is far larger than
    # they are: more hits are dealt to more tasks.
    parts = max(log.sparkSession.sparkContext.defaultParallelism, hits.count() // HITS_PER_TASK)
    placed = hits.join(kept, "path").repartition(parts, "host").join(firsts, "host").withColumn("after", F.size(F.filter("firsts", lambda f: f["first"] < F.col("t"))))
    # The lists of first hits join again later, so as not to travel with each hit.
    earliest = placed.where("after > 0").groupBy("host", "path", "after").agg(F.min("t").alias("t")).join(firsts, "host")
    before = earliest.select("host", "t", F.col("path").alias("step2"), F.explode(F.slice("firsts", F.lit(1), F.col("after"))["path"]).alias("step1"))
    follows = before.groupBy("host", "step1", "step2").agg(F.min("t").alias("t")).join(hosts, "host")
    follows = stage_table(follows, f"{folder}/follows")
    two = frequent(follows, ["step1", "step2"])

    pairs = two.select("step1", "step2")
    lasts = visited.select("host", F.col("path").alias("step3"), "last")
    three = follows.join(pairs, ["step1", "step2"]).join(lasts, "host").where("last > t")
    three = three.join(pairs.toDF("step2", "step3"), ["step2", "step3"]).join(pairs.toDF("step1", "step3"), ["step1", "step3"])
    three = frequent(three, ["step1", "step2", "step3"])
    found = one.unionByName(two, allowMissingColumns=True).unionByName(three, allowMissingColumns=True)
    less = F.col("attackers") * F.lit(max(others, 1)) > F.col("others") * F.lit(attackers)
    return found.where(less).select("step1", "step2", "step3", "attackers", "others")
