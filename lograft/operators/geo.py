"""IP geolocation: CIDR blocks as numeric ranges, longest-prefix lookup of
addresses, and exact-address country lists.

Longest-prefix lookup as one range join
---------------------------------------
Blocks nest, and the narrowest one that holds an address decides.  So the block
table is flattened once into ranges that don't overlap, each with its narrowest
block: between two points where any block begins or ends, that is the same for
all addresses.  A range is listed under every bucket of 2^16 addresses that it
touches, and an address is looked up in its own bucket.

When the ranges are within the broadcast bound, that is one hash join on the map
side: the fact rows are never shuffled, and a hot address costs nothing extra.
Above the bound the distinct addresses are looked up with a shuffle, and the hits
join back to them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lograft.functions import ipv4
from lograft.session import DEFAULT_BROADCAST_BYTES, run_folder, text_bytes
from lograft.sources.tables import stage_table


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks whose trimmed network is a valid a.b.c.d/len (len 0-32), with
    network (trimmed), prefix_len, ip_start, ip_end and geoname_id (possibly NULL)."""
    net = F.trim(F.col("network"))
    prefix_len = ipv4.cidr_prefix_len(net)
    start = ipv4.cidr_start(net)
    typed = blocks.select(
        net.alias("network"),
        prefix_len.alias("prefix_len"),
        start.alias("ip_start"),
        F.col("geoname_id"),
    ).where(F.col("prefix_len").isNotNull() & F.col("ip_start").isNotNull())
    return typed.select(
        "network",
        "prefix_len",
        "ip_start",
        ipv4.cidr_end(F.col("ip_start"), F.col("prefix_len")).alias("ip_end"),
        "geoname_id",
    )


def normalize_ip_blocks(blocks: DataFrame) -> DataFrame:
    """Valid blocks that have a location id, as numeric ranges; nested blocks kept."""
    return parse_blocks(blocks).where(F.col("geoname_id").isNotNull())


def blocks_with_countries(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join of blocks to locations on geoname_id: network as stored and
    the location's country name ('' for continent-level locations)."""
    loc = locations.select("geoname_id", F.col("country_name").alias("country"))
    return (
        blocks.where(F.col("geoname_id").isNotNull())
        .join(loc, "geoname_id")
        .select("network", "geoname_id", "country")
    )


def flat_ranges(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """ip_start, ip_end, network, geoname_id, country: all addresses in some
    block, as ranges that don't overlap, with the narrowest block of each.  Of
    several blocks with the same addresses the greatest location id decides;
    ``country`` is NULL for a NULL or unknown one.

    Ranges are cut at every 2^24 addresses as well, which spreads the work."""
    parsed = parse_blocks(blocks)
    edges = parsed.select(F.explode(F.array("ip_start", F.col("ip_end") + 1)).alias("ip_start")).where(F.col("ip_start") < 2**32)
    cuts = edges.union(parsed.sparkSession.range(256).select(F.shiftleft("id", 24).alias("ip_start"))).distinct()
    in_order = Window.partitionBy(F.shiftright("ip_start", 24)).orderBy("ip_start")
    last = F.coalesce(F.lead("ip_start").over(in_order), F.shiftleft(F.shiftright("ip_start", 24) + 1, 24)) - 1

    keyed = parsed.select("prefix_len", ipv4.prefix_key(F.col("ip_start"), F.col("prefix_len")).alias("key"), "network", "geoname_id")
    rank = F.struct(F.col("geoname_id").isNotNull(), "geoname_id", "network")
    keyed = keyed.groupBy("prefix_len", "key").agg(F.max_by(F.struct("network", "geoname_id"), rank).alias("block"))
    stretches = cuts.withColumn("ip_end", last)
    around = stretches.select("*", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("prefix_len"))
    around = around.withColumn("key", ipv4.prefix_key(F.col("ip_start"), F.col("prefix_len")))
    narrowest = around.join(keyed, ["prefix_len", "key"]).groupBy("ip_start", "ip_end").agg(F.max_by("block", "prefix_len").alias("block"))
    countries = locations.select("geoname_id", F.col("country_name").alias("country"))
    return narrowest.select("ip_start", "ip_end", "block.*").join(countries, "geoname_id", "left").select("ip_start", "ip_end", "network", "geoname_id", "country")


BUCKET_BITS = 16


def _in_buckets(ranges: DataFrame, bits: int) -> DataFrame:
    """``ranges`` with ``_bucket``, once for each one that they touch."""
    buckets = F.sequence(F.shiftright("ip_start", 32 - bits), F.shiftright("ip_end", 32 - bits))
    return ranges.select(F.explode(buckets).alias("_bucket"), "*")


# Flattened block tables of this process: where each is and its size as text.
_prepared: dict[tuple, tuple[str, int]] = {}


def _files_of(table: DataFrame) -> tuple | None:
    """What ``table`` reads: its plan, and path, size and time of its files; None
    where it isn't read from files."""
    if not table.inputFiles():
        return None
    try:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect()
    except AnalysisException:  # made from files, but no longer their rows
        return None
    return table.semanticHash(), *sorted(map(tuple, files))


def prepare_ranges(blocks: DataFrame, locations: DataFrame) -> tuple[DataFrame, int]:
    """The flattened blocks in buckets, kept as a table, and its size in bytes.

    Later lookups of the same session use that table again, as long as the files
    of ``blocks`` and ``locations`` have not changed."""
    spark = blocks.sparkSession
    files = _files_of(blocks), _files_of(locations)
    key = (spark.sparkContext.applicationId, *files)
    if None in files or key not in _prepared:
        path = f"{run_folder(spark, 'block_ranges')}/table"
        table = stage_table(_in_buckets(flat_ranges(blocks, locations), BUCKET_BITS), path)
        size = text_bytes(table)
        if None in files:
            return table, size
        _prepared[key] = path, size
    path, size = _prepared[key]
    fields = "_bucket long, ip_start long, ip_end long, network string, geoname_id long, country string"
    return spark.read.schema(fields).parquet(path), size


def _join_buckets(df: DataFrame, by_bucket: DataFrame, host_col: str, bits: int, how: str) -> DataFrame:
    probe = df.withColumn("_ip", ipv4.ipv4_to_long(F.col(host_col)))
    inside = F.col("_ip").between(F.col("_start"), F.col("_end"))
    return probe.join(by_bucket, (F.shiftright("_ip", 32 - bits) == F.col("_bucket")) & inside, how).drop("_ip", "_bucket", "_start", "_end")


def locate(
    df: DataFrame,
    blocks: DataFrame,
    locations: DataFrame,
    host_col: str = "host",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Adds ``network``, ``geoname_id``, ``country`` and ``located`` to each row
    of ``df`` by the narrowest block containing its IPv4 ``host_col``.

    ``located`` is true when some block contains the address; ``country`` is
    NULL when none does, when the host is not IPv4, or when the winning block's
    location is NULL or unknown.  Every row of ``df`` is kept once."""
    table, size = prepare_ranges(blocks, locations)
    found = F.struct("network", "geoname_id", "country").alias("_block")
    table = table.select("_bucket", F.col("ip_start").alias("_start"), F.col("ip_end").alias("_end"), found)
    if size <= max_broadcast_bytes:
        out = _join_buckets(df, F.broadcast(table), host_col, BUCKET_BITS, "left")
    else:
        hosts = df.select(F.col(host_col).alias("_host")).distinct()
        out = df.join(_join_buckets(hosts, table, "_host", BUCKET_BITS, "inner"), F.col(host_col) == F.col("_host"), "left")
    return out.select(*df.columns, "_block.*", F.col("_block").isNotNull().alias("located"))


def geolocate_hosts(hosts: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """host, network, country for each distinct host inside some block."""
    distinct = hosts.select("host").distinct()
    return locate(distinct, blocks, locations).where("located").select("host", "network", "country")


def country_list(ip_country: DataFrame) -> DataFrame:
    """The supplied address-to-country list reduced to one row per exact
    ipaddr text, keeping its greatest non-NULL country."""
    return (
        ip_country.where(F.col("country").isNotNull())
        .groupBy("ipaddr")
        .agg(F.max("country").alias("country"))
    )


def join_country(log: DataFrame, countries: DataFrame, how: str = "inner") -> DataFrame:
    """Joins log rows to the one-row-per-address country list by exact host.

    Spark broadcasts a small list; for a large one it shuffles, and adaptive
    execution splits the partitions of hot hosts."""
    side = countries.withColumnRenamed("ipaddr", "_ipaddr")
    cond = F.col("host") == F.col("_ipaddr")
    if how == "left_anti":
        return log.join(side, cond, "left_anti")
    return log.join(side, cond, how).drop("_ipaddr")


def join_ip_range(
    df: DataFrame,
    ranges: DataFrame,
    host_col: str = "host",
    bucket_bits: int = BUCKET_BITS,
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Range join of addresses to non-overlapping ``[ip_start, ip_end]`` ranges
    (any other columns of ``ranges`` are carried along).

    Each range is listed under every ``2^(32 - bucket_bits)``-address bucket it
    touches, so the table grows by at most the number of buckets; an address
    probes its own bucket with an equi-join and ``between`` keeps the range
    that contains it.  The bucketed table is broadcast when within the bound,
    otherwise the join shuffles on the bucket."""
    extra = [c for c in ranges.columns if c not in ("ip_start", "ip_end")]
    by_bucket = _in_buckets(ranges, bucket_bits).select("_bucket", F.col("ip_start").alias("_start"), F.col("ip_end").alias("_end"), *extra)
    if text_bytes(by_bucket) <= max_broadcast_bytes:
        by_bucket = F.broadcast(by_bucket)
    return _join_buckets(df, by_bucket, host_col, bucket_bits, how)


def country_ranges(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """ip_start, ip_end, country: nested blocks flattened into the longest runs
    of consecutive addresses with one country.  Addresses without a country
    are in no range, and ranges never overlap."""
    table, _ = prepare_ranges(blocks, locations)
    located = table.where("country is not null").select("ip_start", "ip_end", "country").distinct()
    same = Window.partitionBy("country").orderBy("ip_start")
    joined = located.withColumn("new", F.coalesce(F.lag("ip_end").over(same) + 1 != F.col("ip_start"), F.lit(True)).cast("int"))
    return (
        joined.withColumn("run", F.sum("new").over(same))
        .groupBy("country", "run")
        .agg(F.min("ip_start").alias("ip_start"), F.max("ip_end").alias("ip_end"))
        .select("ip_start", "ip_end", "country")
    )


def range_traffic(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` with the distinct ``addresses`` and ``hits`` of the log hosts
    in each, 0 without traffic."""
    ip = ipv4.ipv4_to_long(F.col("host"))
    per_address = log.groupBy(ip.alias("ip")).agg(F.count("*").alias("hits")).where(F.col("ip").isNotNull())
    hosts = per_address.select(ipv4.long_to_ipv4(F.col("ip")).alias("host"), "hits")
    placed = join_ip_range(hosts, ranges.withColumn("range", F.col("ip_start")).select("ip_start", "ip_end", "range"), how="inner")
    sums = placed.groupBy(F.col("range").alias("ip_start")).agg(F.count("*").alias("addresses"), F.sum("hits").alias("hits"))
    return ranges.join(sums, "ip_start", "left").na.fill(0, ["addresses", "hits"])
