"""Access-log operators: parsing into a typed table, time and agent columns,
and the traffic reports built on them.

The parsed table has the columns

    file, host, identity, user, time_raw, request, verb, url, protocol,
    status, size, referrer, agent, line, is_valid

Every report is a DataFrame transformation; aggregations are partial on the
map side, so a hot host or page never reaches a single reducer as raw rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lograft.functions import logline as L
from lograft.operators.relational import top_k

PARSED_COLUMNS = (
    "file",
    "host",
    "identity",
    "user",
    "time_raw",
    "request",
    "verb",
    "url",
    "protocol",
    "status",
    "size",
    "referrer",
    "agent",
    "line",
    "is_valid",
)


def parse_access_log(lines: DataFrame, on_error: str = "null") -> DataFrame:
    """Types raw ``(file, line)`` rows as combined-format log records.

    ``on_error`` decides what happens to lines that do not parse:
    ``'null'`` keeps them with NULL fields and ``is_valid = false``,
    ``'drop'`` leaves them out, ``'fail'`` raises an error.  A ``file`` column
    is optional; it is NULL when absent.
    """
    if on_error not in ("null", "drop", "fail"):
        raise ValueError("on_error must be 'null', 'drop' or 'fail'")
    src = lines if "file" in lines.columns else lines.withColumn("file", F.lit(None).cast("string"))
    # The parse sits in a one-element explode so that a later filter on
    # is_valid cannot be pushed beneath it and re-run the regular expression.
    packed = src.select("file", "line", F.explode(F.array(L.log_parts(F.col("line")))).alias("_parts"))
    valid = L.parts_valid(F.col("_parts"))
    packed = packed.withColumn("is_valid", valid)
    if on_error == "drop":
        packed = packed.where("is_valid")
    elif on_error == "fail":
        packed = packed.where(
            F.when(F.col("is_valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("unparsable access-log line: "), F.col("line")))
            )
        )

    def field(name: str) -> Column:
        return F.when(F.col("is_valid"), L.part(F.col("_parts"), name))

    request = field("request")
    verb, url, protocol = L.request_fields(request)
    size = field("size")
    return packed.select(
        "file",
        field("host").alias("host"),
        field("identity").alias("identity"),
        field("user").alias("user"),
        field("time_raw").alias("time_raw"),
        request.alias("request"),
        verb.alias("verb"),
        url.alias("url"),
        protocol.alias("protocol"),
        field("status").try_cast("int").alias("status"),
        F.when(size != "-", size.try_cast("bigint")).alias("size"),
        field("referrer").alias("referrer"),
        field("agent").alias("agent"),
        "line",
        "is_valid",
    )


def valid_log(lines: DataFrame) -> DataFrame:
    """Parsed valid lines only."""
    return parse_access_log(lines, on_error="drop")


def with_time_columns(log: DataFrame) -> DataFrame:
    """Adds ts (instant), datetime (ISO text in the line's own offset), date and
    time (local), utc_date and utc_month.  None depends on the session time zone."""
    t = F.col("time_raw")
    return log.withColumns(
        {
            "ts": L.instant(t),
            "datetime": L.iso_datetime(t),
            "date": L.local_date(t),
            "time": L.local_time(t),
        }
    ).withColumns({"utc_date": L.utc_date(F.col("ts")), "utc_month": L.utc_month(F.col("ts"))})


def with_page_and_agent(log: DataFrame) -> DataFrame:
    """Adds wikipage, bot and os."""
    return log.withColumns(
        {
            "wikipage": L.wikipage(F.col("url")),
            "bot": L.is_bot(F.col("agent")),
            "os": L.agent_os(F.col("agent")),
        }
    )


def enrich(log: DataFrame) -> DataFrame:
    """The reusable enriched log: both clocks, wiki page, bot and OS flags."""
    return with_page_and_agent(with_time_columns(log)).select(
        "host",
        "ts",
        "datetime",
        "date",
        "time",
        "utc_month",
        "url",
        "wikipage",
        "status",
        "size",
        "agent",
        "bot",
        "os",
    )


def hits_by_day(log: DataFrame, clock: str = "local") -> DataFrame:
    """Hits per calendar day of valid lines: ``local`` is the date written in
    the line, ``utc`` the UTC date of the instant.  Lines with a date that
    doesn't exist, such as 31 February, belong to no day and are left out."""
    if clock == "local":
        day = L.local_date(F.col("time_raw"))
    elif clock == "utc":
        day = L.utc_date(L.instant(F.col("time_raw")))
    else:
        raise ValueError("clock must be 'local' or 'utc'")
    return log.groupBy(day.alias("date")).agg(F.count(F.lit(1)).alias("hits")).where(F.col("date").isNotNull())


def visits(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """host, start_ts, end_ts, hits, pages, entry_page, exit_page: the hits of
    each host grouped into visits, a new one starting more than ``gap_seconds``
    after the hit before.  Lines without an existing date and time are left
    out; of page hits at one instant, the least counts as entry and the
    greatest as exit, in byte order.

    No visit ends within a slice of time as long as the gap, so hits are summed
    per host and slice first, and only these sums of a host meet, however many
    hits it has."""
    page = L.wikipage(F.col("url"))
    hits = log.select("host", F.unix_seconds(L.instant(F.col("time_raw"))).alias("t"), page.alias("page")).where("t is not null")
    view = F.when(F.col("page").isNotNull(), F.struct("t", "page"))
    slices = hits.groupBy("host", F.floor(F.col("t") / gap_seconds).alias("slice")).agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.count("*").alias("hits"),
        F.count("page").alias("pages"),
        F.min(view).alias("entry"),
        F.max(view).alias("exit"),
    )
    in_time = Window.partitionBy("host").orderBy("slice")
    same = F.coalesce(F.col("first") - F.lag("last").over(in_time) <= gap_seconds, F.lit(False))
    numbered = slices.withColumn("new", (~same).cast("int")).withColumn("visit", F.sum("new").over(in_time))
    return (
        numbered.groupBy("host", "visit")
        .agg(
            F.timestamp_seconds(F.min("first")).alias("start_ts"),
            F.timestamp_seconds(F.max("last")).alias("end_ts"),
            F.sum("hits").alias("hits"),
            F.sum("pages").alias("pages"),
            F.min("entry")["page"].alias("entry_page"),
            F.max("exit")["page"].alias("exit_page"),
        )
        .drop("visit")
    )


def clickstream(log: DataFrame, site: str) -> DataFrame:
    """source, from_page, page, hits: how readers reached each wiki page.  The
    source is ``internal`` for referrers on ``site``, with the page they name;
    ``none`` for an empty referrer or '-'; else ``external``."""
    referrer = F.col("referrer")
    inside = F.lower(referrer).startswith(f"http://{site}/".lower()) | F.lower(referrer).startswith(f"https://{site}/".lower())
    source = F.when(referrer.isin("", "-"), "none").when(inside, "internal").otherwise("external")
    steps = log.select(
        source.alias("source"),
        F.when(inside, L.wikipage(referrer)).alias("from_page"),
        L.wikipage(F.col("url")).alias("page"),
    )
    return steps.where(F.col("page").isNotNull()).groupBy("source", "from_page", "page").agg(F.count("*").alias("hits"))


def anonymous_trace(log: DataFrame, secret: bytes) -> DataFrame:
    """visitor, object, ts, status, size: the log with a stand-in for each host
    and url.  Equal texts have equal stand-ins; since these are digests keyed
    by ``secret`` (up to 64 bytes), trying out all addresses reveals none
    without it.  Lines without an existing date and time are left out.

    Tasks get the secret as a broadcast value, so it stands in no query plan,
    and no event log or ``explain`` gives it away."""
    key = log.sparkSession.sparkContext.broadcast(secret)

    def stand_ins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def replaced(texts: pa.Array, kind: bytes) -> pa.Array:
            known = texts.dictionary_encode()
            digests = [hashlib.blake2b(t.encode(), digest_size=32, key=key.value, person=kind).hexdigest() for t in known.dictionary.to_pylist()]
            return pa.array(digests, pa.string()).take(known.indices)

        for batch in batches:
            columns = [replaced(batch.column(0), b"host"), replaced(batch.column(1), b"url"), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, names=["visitor", "object", "ts", "status", "size"])

    rows = log.select("host", "url", L.instant(F.col("time_raw")).alias("ts"), "status", "size").where(F.col("ts").isNotNull())
    return rows.mapInArrow(stand_ins, "visitor string, object string, ts timestamp, status int, size long")


def exclude_url_text(log: DataFrame, text: str) -> DataFrame:
    """Drops lines whose url contains ``text`` (case-sensitive)."""
    return log.where(~F.col("url").contains(text))


def page_hits(log: DataFrame) -> DataFrame:
    """Hits per wiki page; lines without a page are left out."""
    page = L.wikipage(F.col("url"))
    return (
        log.select(page.alias("wikipage"))
        .where(F.col("wikipage").isNotNull())
        .groupBy("wikipage")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def in_local_year(log: DataFrame, year: int) -> DataFrame:
    """Lines whose local date falls in ``year``; the year is read from the text,
    so the filter needs no date parsing."""
    return log.where(F.substring(F.col("time_raw"), 8, 4) == F.lit(f"{year:04d}"))


def url_hits(log: DataFrame) -> DataFrame:
    """Hits per exact url ('' for requests with fewer than three fields)."""
    return log.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def host_hits(log: DataFrame) -> DataFrame:
    """Hits per exact host text."""
    return log.groupBy("host").agg(F.count(F.lit(1)).alias("hits"))


def time_bounds_by_file(log: DataFrame) -> DataFrame:
    """Earliest and latest instant of each file's valid lines, with the time
    text of those lines."""
    ts = L.instant(F.col("time_raw"))
    return (
        log.select("file", ts.alias("ts"), "time_raw")
        .groupBy("file")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min_by("time_raw", "ts").alias("first_text"),
            F.max_by("time_raw", "ts").alias("last_text"),
        )
    )


def bot_stats_by_month(parsed: DataFrame) -> DataFrame:
    """Monthly hits and bytes split into bot and non-bot traffic.

    ``parsed`` keeps invalid lines (``on_error='null'``): they form the
    NULL-month row, count as non-bots, have NULL size and add 0 to botsize.
    """
    staged = stage_bot_columns(parsed)
    return monthly_bot_totals(staged)


def stage_bot_columns(parsed: DataFrame) -> DataFrame:
    """The typed staging table of the monthly bot report: month, size, agent, bot."""
    ts = L.instant(F.col("time_raw"))
    return parsed.select(
        L.utc_month(ts).alias("yearmonth"),
        ts.alias("ts"),
        "size",
        "agent",
        L.is_bot(F.col("agent")).alias("bot"),
    )


def monthly_bot_totals(staged: DataFrame) -> DataFrame:
    bot = F.col("bot")
    size = F.col("size")
    return staged.groupBy("yearmonth").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.when(bot, 1).otherwise(0)).cast("bigint").alias("botcount"),
        F.sum(F.when(bot, 0).otherwise(1)).cast("bigint").alias("nonbotcount"),
        F.sum(size).alias("size"),
        F.sum(F.when(bot, size).when(bot.isNull(), F.lit(0))).alias("botsize"),
        F.sum(F.when(bot, F.lit(None)).otherwise(size)).cast("bigint").alias("nonbotsize"),
    )


def classify_agents(log: DataFrame) -> DataFrame:
    """host, agent, bot and os of valid lines: the staged agent table."""
    return log.select(
        "host", "agent", L.is_bot(F.col("agent")).alias("bot"), L.agent_os(F.col("agent")).alias("os")
    )


def os_hits(agents: DataFrame) -> DataFrame:
    """Hits per recognised operating system."""
    return agents.where(F.col("os") != "").groupBy("os").agg(F.count(F.lit(1)).alias("hits"))


def unclassified_agents(agents: DataFrame, n: int = 5, min_len: int = 6, max_len: int = 14) -> DataFrame:
    """For bots and non-bots, the ``n`` smallest agents (byte order) that have no
    recognised OS and a length of ``min_len`` to ``max_len`` characters."""
    counted = (
        agents.where((F.col("os") == "") & F.length("agent").between(min_len, max_len))
        .groupBy("bot", "agent")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    w = Window.partitionBy("bot").orderBy("agent")
    return counted.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def page_filter(log: DataFrame, page: str) -> DataFrame:
    """Lines whose wiki page equals ``page`` exactly."""
    return log.where(L.wikipage(F.col("url")) == F.lit(page))


def first_hits(log: DataFrame, n: int, extra_order: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` earliest lines by instant, then ``extra_order``, then raw line;
    rank 1 is the earliest."""
    ts = L.instant(F.col("time_raw"))
    with_ts = log.withColumn("ts", ts)
    order = [F.col("ts").asc_nulls_last(), *[F.col(c).asc() for c in extra_order], F.col("line").asc()]
    first = with_ts.orderBy(*order).limit(n)
    return first.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


__all__ = [
    "parse_access_log",
    "valid_log",
    "with_time_columns",
    "with_page_and_agent",
    "enrich",
    "hits_by_day",
    "visits",
    "clickstream",
    "anonymous_trace",
    "exclude_url_text",
    "page_hits",
    "in_local_year",
    "url_hits",
    "host_hits",
    "time_bounds_by_file",
    "bot_stats_by_month",
    "stage_bot_columns",
    "monthly_bot_totals",
    "classify_agents",
    "os_hits",
    "unclassified_agents",
    "page_filter",
    "first_hits",
    "top_k",
]
