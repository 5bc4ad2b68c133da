"""Bots that don't say so, found by how they behave.

Only some bots declare themselves in their user agent; the other hosts are a mix
of people and hidden bots.  A model that tells declared bots from all others by
behaviour alone therefore scores bots too low, by the share of bots that declare
themselves.  That share is its mean score on declared bots it has not learned
from, and dividing by it gives the chance that a host is a bot (Elkan and Noto,
2008)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.functions import logline as L
from lograft.session import run_folder
from lograft.sources.tables import stage_table

# Files that browsers fetch along with a page.
ASSET = r"(?i)\.(css|gif|ico|jpe?g|js|png|svg|woff)(\?|$)"
BEHAVIOUR = ("pace", "burst", "hours", "breadth", "assets", "errors", "heads", "no_referrer", "robots")


def host_behaviour(log: DataFrame) -> DataFrame:
    """host, hits, declared and how it behaves: ``pace`` and ``burst`` (logarithm
    of its mean and most hits in an hour with any), ``hours`` (share of the hours
    of the day in which it is active), ``breadth`` (different urls per hit),
    and the shares of hits for files that go with a page, with client errors, by
    HEAD, without a referrer, and for robots.txt.

    ``declared`` is the share of its hits whose agent says bot.  Hits are summed
    per host and hour first; different urls are counted in sketches that merge."""
    at = F.unix_seconds(L.instant(F.col("time_raw")))
    share = lambda condition: F.sum(F.coalesce(condition, F.lit(False)).cast("long"))
    hourly = log.groupBy("host", F.floor(at / 3600).alias("hour")).agg(
        F.count("*").alias("hits"),
        F.hll_sketch_agg("url").alias("urls"),
        share(L.is_bot(F.col("agent"))).alias("declared"),
        share(F.col("url").rlike(ASSET)).alias("assets"),
        share(F.col("status").between(400, 499)).alias("errors"),
        share(F.col("verb") == "HEAD").alias("heads"),
        share(F.col("referrer").isin("", "-")).alias("no_referrer"),
        share(F.col("url").startswith("/robots.txt")).alias("robots"),
    )
    shares = ("declared", "assets", "errors", "heads", "no_referrer", "robots")
    return hourly.where("hour is not null").groupBy("host").agg(
        F.sum("hits").alias("hits"),
        F.log1p(F.avg("hits")).alias("pace"),
        F.log1p(F.max("hits")).alias("burst"),
        (F.size(F.collect_set(F.pmod("hour", F.lit(24)))) / 24).alias("hours"),
        F.least(F.hll_sketch_estimate(F.hll_union_agg("urls")) / F.sum("hits"), F.lit(1.0)).alias("breadth"),
        *[(F.sum(c) / F.sum("hits")).alias(c) for c in shares],
    )


def undeclared_bots(log: DataFrame, least_declared: float = 0.5, folds: int = 5) -> DataFrame:
    """host, hits, score and the columns of ``BEHAVIOUR`` of the hosts that don't
    declare themselves, with the chance that each is a bot.

    A host declares itself if at least ``least_declared`` of its hits do.  One
    host in ``folds`` is left out of training to correct the scores.  Where no
    host left out or no host trained on is a declared bot, or all are, there is
    nothing to learn from, and scores are NULL."""
    hosts = host_behaviour(log)
    scored = score_hosts(hosts.withColumn("bot", F.col("declared") >= least_declared), folds)
    return scored.where("NOT bot").select("host", "hits", "score", *BEHAVIOUR)


def score_hosts(hosts: DataFrame, folds: int = 5) -> DataFrame:
    """``hosts`` with ``held_out`` and ``score``, from the columns of
    ``BEHAVIOUR`` and from ``bot``, which marks the known ones."""
    held_out = F.pmod(F.xxhash64("host"), F.lit(folds)) == 0
    hosts = stage_table(hosts.withColumn("held_out", held_out), f"{run_folder(hosts.sparkSession, 'undeclared_bots')}/hosts")
    counts = hosts.groupBy("held_out", "bot").count().collect()
    groups = {(r.held_out, r.bot) for r in counts}
    if not {(False, True), (False, False), (True, True)} <= groups:
        return hosts.withColumn("score", F.lit(None).cast("double"))
    features = VectorAssembler(inputCols=list(BEHAVIOUR), outputCol="features")
    rows = features.transform(hosts.withColumn("label", F.col("bot").cast("double")))
    model = LogisticRegression(maxIter=50, regParam=1e-3).fit(rows.where("NOT held_out").coalesce(len(counts) * 4))
    # The weights as a column: a fitted model holds on to its session, which not
    # every session lets tasks be sent with.
    total = F.lit(float(model.intercept))
    for name, weight in zip(BEHAVIOUR, model.coefficients):
        total += F.col(name) * float(weight)
    plain = hosts.withColumn("p", 1 / (1 + F.exp(-total)))
    declare = plain.where("held_out AND bot").select(F.avg("p")).first()[0]
    return plain.withColumn("score", F.least(F.col("p") / F.lit(declare), F.lit(1.0))).select(*hosts.columns, "score")
