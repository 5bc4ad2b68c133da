"""Nested blocks, misses and invalid input for the address lookups, and the
shape of their plans."""

from __future__ import annotations

from lograft.operators import geo as G

# Made-up blocks: B nests inside A; C covers everything with a NULL location.
BLOCKS = [
    ("10.0.0.0/8", 1),
    ("10.1.0.0/16", 2),
    (" 172.16.0.0/12", 3),
    ("10.1.2.300/16", 4),
    ("172.16.0/12", 5),
    ("/33", 6),
    ("::ffff:0:0/96", 7),
    ("", 8),
]
LOCATIONS = [(1, "Aland"), (2, "Bland"), (3, ""), (9, "Unused")]
HOSTS = ["10.1.0.0", "10.1.255.255", "10.2.0.0", "11.0.0.1", "10.1.2.300", "2001:db8::1", "172.16.5.5", "host.example"]


def _frames(spark):
    blocks = spark.createDataFrame(BLOCKS, "network string, geoname_id bigint")
    loc = spark.createDataFrame(LOCATIONS, "geoname_id bigint, country_name string")
    hosts = spark.createDataFrame([(h,) for h in HOSTS], "host string")
    return blocks, loc, hosts


def test_longest_prefix_wins(spark):
    blocks, loc, hosts = _frames(spark)
    got = {r.host: (r.network, r.country, r.located) for r in G.locate(hosts, blocks, loc).collect()}
    assert got["10.1.0.0"] == ("10.1.0.0/16", "Bland", True)
    assert got["10.1.255.255"] == ("10.1.0.0/16", "Bland", True)
    assert got["10.2.0.0"] == ("10.0.0.0/8", "Aland", True)
    assert got["172.16.5.5"] == ("172.16.0.0/12", "", True)
    for miss in ("11.0.0.1", "10.1.2.300", "2001:db8::1", "host.example"):
        assert got[miss] == (None, None, False)


def test_unknown_location_is_null_but_located(spark):
    blocks = spark.createDataFrame([("10.0.0.0/8", 1), ("10.1.0.0/16", 42)], "network string, geoname_id bigint")
    loc = spark.createDataFrame([(1, "Aland")], "geoname_id bigint, country_name string")
    hosts = spark.createDataFrame([("10.1.1.1",)], "host string")
    r = G.locate(hosts, blocks, loc).first()
    assert (r.network, r.country, r.located) == ("10.1.0.0/16", None, True)


def test_zero_length_prefix_matches_everything(spark):
    blocks = spark.createDataFrame([("0.0.0.0/0", 1)], "network string, geoname_id bigint")
    loc = spark.createDataFrame([(1, "World")], "geoname_id bigint, country_name string")
    hosts = spark.createDataFrame([("255.255.255.255",), ("0.0.0.0",)], "host string")
    assert {r.country for r in G.locate(hosts, blocks, loc).collect()} == {"World"}


def test_normalized_ranges(spark):
    blocks, _, _ = _frames(spark)
    got = {r.network: (r.prefix_len, r.ip_start, r.ip_end) for r in G.normalize_ip_blocks(blocks).collect()}
    assert got == {
        "10.0.0.0/8": (8, 167772160, 184549375),
        "10.1.0.0/16": (16, 167837696, 167903231),
        "172.16.0.0/12": (12, 2886729728, 2887778303),
    }


def test_range_join_agrees_with_prefix_lookup_on_disjoint_blocks(spark):
    blocks = spark.createDataFrame([("10.1.0.0/16", 2), ("10.3.0.0/16", 1)], "network string, geoname_id bigint")
    loc = spark.createDataFrame(LOCATIONS, "geoname_id bigint, country_name string")
    _, _, hosts = _frames(spark)
    ranges = G.normalize_ip_blocks(blocks).select("ip_start", "ip_end", "network")
    by_range = {r.host: r.network for r in G.join_ip_range(hosts, ranges).collect()}
    by_prefix = {r.host: r.network for r in G.locate(hosts, blocks, loc).collect()}
    assert by_range == by_prefix
    assert by_range["10.1.255.255"] == "10.1.0.0/16" and by_range["10.2.0.0"] is None


def test_lookups_plan_as_hash_joins(spark):
    blocks, loc, hosts = _frames(spark)
    for df in (G.locate(hosts, blocks, loc), G.join_ip_range(hosts, G.normalize_ip_blocks(blocks).select("ip_start", "ip_end"))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
        assert "BroadcastHashJoin" in plan


def test_large_block_table_falls_back_to_shuffle(spark):
    blocks, loc, hosts = _frames(spark)
    small = {r.host: r.network for r in G.locate(hosts, blocks, loc).collect()}
    big = G.locate(hosts, blocks, loc, max_broadcast_bytes=1)
    assert {r.host: r.network for r in big.collect()} == small


def test_country_list_keeps_greatest(spark):
    rows = [("1.1.1.1", "B"), ("1.1.1.1", "A"), ("1.1.1.1", None), ("2.2.2.2", None), ("3.3.3.3 ", "C")]
    got = {r.ipaddr: r.country for r in G.country_list(spark.createDataFrame(rows, "ipaddr string, country string")).collect()}
    assert got == {"1.1.1.1": "B", "3.3.3.3 ": "C"}


def test_country_ranges_agree_with_locating_every_edge(spark):
    # Made-up blocks: nested, touching, equal, without a country, and the whole range's end.
    nets = [("10.0.0.0/8", 1), ("10.1.0.0/16", 2), ("10.1.2.0/24", None), ("11.0.0.0/8", 1), ("12.0.0.0/9", 1), ("12.0.0.0/9", 2)]
    nets += [("12.128.0.0/9", 2), ("13.0.0.0/30", 42), ("255.0.0.0/8", 3), ("64.0.0.0/4", 1)]
    blocks = spark.createDataFrame(nets, "network string, geoname_id bigint")
    loc = spark.createDataFrame(LOCATIONS, "geoname_id bigint, country_name string")
    ranges = sorted(tuple(r) for r in G.country_ranges(blocks, loc).collect())
    quad = lambda ip: ".".join(str(ip >> s & 255) for s in (24, 16, 8, 0))
    assert [(quad(a), quad(b), c) for a, b, c in ranges] == [
        ("10.0.0.0", "10.0.255.255", "Aland"),
        ("10.1.0.0", "10.1.1.255", "Bland"),
        ("10.1.3.0", "10.1.255.255", "Bland"),
        ("10.2.0.0", "11.255.255.255", "Aland"),
        ("12.0.0.0", "12.255.255.255", "Bland"),
        ("64.0.0.0", "79.255.255.255", "Aland"),
        ("255.0.0.0", "255.255.255.255", ""),
    ]
    log = spark.createDataFrame([("10.1.0.9",), ("10.1.0.9",), ("010.1.0.09",), ("10.1.1.9",), ("10.1.2.9",), ("name",)], "host string")
    got = {r.ip_start: (r.addresses, r.hits) for r in G.range_traffic(log, G.country_ranges(blocks, loc)).collect()}
    assert got.pop((10 << 24) + (1 << 16)) == (2, 4)
    assert len(got) == 6 and set(got.values()) == {(0, 0)}


def test_prepared_blocks_are_used_until_their_files_change(spark, tmp_path):
    hosts = spark.createDataFrame([("10.1.1.1",)], "host string")
    loc = spark.createDataFrame(LOCATIONS, "geoname_id bigint, country_name string")
    loc.write.parquet(f"{tmp_path}/loc")

    def country(network, geoname_id, where="true"):
        if network:
            spark.createDataFrame([(network, geoname_id)], "network string, geoname_id bigint").write.mode("overwrite").parquet(f"{tmp_path}/blocks")
        before = len(G._prepared)
        found = G.locate(hosts, spark.read.parquet(f"{tmp_path}/blocks").where(where), spark.read.parquet(f"{tmp_path}/loc")).first().country
        return found, len(G._prepared) - before

    assert country("10.0.0.0/8", 1) == ("Aland", 1)
    assert country(None, None) == ("Aland", 0)
    assert country("10.0.0.0/8", 2) == ("Bland", 1)
    assert country(None, None, "geoname_id = 9") == (None, 1)
