"""Geo range lookup and agent classification, checked against brute force on small tables."""

from __future__ import annotations

import random

import pytest
from builders import GEO_SCHEMA, geo_df, line, lines_df, rules_df
from pyspark.sql import functions as F

from logtide.functions import ip_number
from logtide.operators import agents, events, geo, validate


def _located(spark, ips, geo_table, **kw):
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(ips)], "id int, ip_number bigint")
    out = geo.enrich_geo(rows, geo_table, **kw).orderBy("id")
    return [(r["found"], r["city"], r["country"]) for r in out.collect()]


def test_ip_number_range_checks_octets(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("255.255.255.255",), ("999.1.1.1",), ("1.2.3",), (None,)], "t string")
    got = [r[0] for r in df.select(ip_number(F.col("t"))).collect()]
    assert got == [16909060, 4294967295, None, None, None]


def test_range_ends_are_inclusive(spark):
    g = geo_df(spark)
    got = _located(spark, [16909056, 16909311, 16909312, 16909055, None], g)
    assert got == [(True, "Alpha", "Aland"), (True, "Alpha", "Aland"), (False, None, None), (False, None, None),
                   (False, None, None)]


def test_found_range_keeps_its_own_nulls(spark):
    got = _located(spark, [167772161], geo_df(spark))
    assert got == [(True, None, "Tenland")]


def test_shuffle_path_matches_broadcast_path(spark):
    g = geo_df(spark)
    ips = [16909056, 16909100, 167772160, 184549375, 5, None, 184549376]
    assert _located(spark, ips, g) == _located(spark, ips, g, broadcast_max_rows=0)


def _brute_force(ranges, ip):
    best = None
    for r in ranges:
        if r[0] <= ip <= r[1] and (best is None or r[0] > best[0]):
            best = r
    return None if best is None else best[4]


def test_overlapping_ranges_largest_start_wins(spark):
    rnd = random.Random(7)
    base = 3 << 16
    ranges = []
    for k in range(40):
        s = base + rnd.randrange(0, 3 << 16)
        e = s + rnd.randrange(0, 70000)
        ranges.append((s, e, 0.0, 0.0, f"c{k}", "x"))
    ranges.append((base + 10, base + 5, 0.0, 0.0, "inverted", "x"))
    g = spark.createDataFrame(ranges, GEO_SCHEMA)
    probes = [base + rnd.randrange(0, 5 << 16) for _ in range(400)] + [r[0] for r in ranges] + [r[1] for r in ranges]
    got = [c for (_, c, _) in _located(spark, probes, g)]
    want = [_brute_force([r for r in ranges if r[0] <= r[1]], p) for p in probes]
    assert got == want


def test_validation_flags_each_problem_once_in_order(spark):
    rows = [
        (100, 50, None, None, None, None),  # inverted
        (-5, 10, None, None, None, None),  # out of range
        (1000, 2000, None, None, None, None),  # overlaps the next
        (1500, 2500, None, None, None, None),
        (3000, 4000, None, None, None, None),  # clean
        (5000, 5000, None, None, None, None),  # clean, a single address
        (4294967000, 4294967296, None, None, None, None),  # out of range
        (1 << 17, 1 << 20, None, None, None, None),  # spans several /16 buckets
        (1 << 18, (1 << 18) + 10, None, None, None, None),  # inside the previous one, in a later bucket
    ]
    g = spark.createDataFrame(rows, GEO_SCHEMA)
    got = {(r["ip_start"], r["problem"]) for r in geo.geo_ranges_validation(g).collect()}
    assert got == {
        (100, "inverted"),
        (-5, "out_of_range"),
        (1000, "overlap"),
        (1500, "overlap"),
        (4294967000, "out_of_range"),
        (1 << 17, "overlap"),
        (1 << 18, "overlap"),
    }


def _classified(spark, agents_list):
    rules = agents.load_rules(rules_df(spark))
    df = spark.createDataFrame([(a,) for a in agents_list], "agent string")
    out = agents.classify_agents(df, rules).collect()
    return {r["agent"]: (r["browser_family"], r["os_family"], r["mobile"]) for r in out}


AGENTS = [
    "Mozilla/5.0 (Linux; Android 10) Chrome/114.0 Mobile Safari/537.36",
    "Mozilla/5.0 (Windows NT 6.1) Chrome/37.0",
    "Mozilla/5.0 (iPad; CPU OS 8_0) Safari",
    "Mozilla/5.0 (iPhone; CPU iPhone OS 8_0) Safari",
    "Googlebot/2.1",
    "SomeBOT",
    "",
    "curl/8.4.0",
]


def test_lowest_priority_match_wins_and_unmatched_is_other(spark):
    got = _classified(spark, AGENTS)
    assert got[AGENTS[0]] == ("Chrome Mobile", "Android", True)
    assert got[AGENTS[1]] == ("Chrome", "Windows 7", False)
    assert got[AGENTS[2]] == ("Other", "Other", False)
    assert got[AGENTS[3]] == ("Other", "Other", True)
    assert got["Googlebot/2.1"][0] == "Robot"
    assert got["SomeBOT"][0] == "Robot"  # the pattern carries its own case flag
    assert got[""] == ("Other", "Other", False)


def test_a_rule_table_over_the_limit_is_refused(spark):
    with pytest.raises(ValueError, match="more than 7 rules"):
        agents.load_rules(rules_df(spark), max_rules=7)
    assert agents.load_rules(rules_df(spark), max_rules=8).ordered["mobile"]


def test_copies_of_a_rule_count_once(spark):
    doubled = rules_df(spark).unionByName(rules_df(spark))
    rules = agents.load_rules(doubled)
    assert len(rules.ordered["browser"]) == 4


def test_enrichment_never_changes_the_row_count(spark, sf001):
    from logtide.sources.tables import read_table

    valid = validate.filter_valid_rows(read_table(spark, sf001, "access_lines"))
    rules = agents.load_rules(read_table(spark, sf001, "agent_rules"))
    enriched = events.enrich_lines(valid, read_table(spark, sf001, "geo_ranges"), rules)
    assert enriched.count() == valid.count()
    assert enriched.select("source_file", "line_no").distinct().count() == valid.count()


def test_event_record_from_literal_lines(spark):
    values = [line(ip="9.9.9.9, 1.2.3.4"), line(ip="1.2.3.4, 9.9.9.9"), line(ip="-")]
    valid = validate.filter_valid_rows(lines_df(spark, values))
    rec = events.build_event_record(valid, geo_df(spark), agents.load_rules(rules_df(spark))).orderBy("line_no")
    rows = rec.collect()
    assert rows[0]["city"] == "Alpha"  # the last address decides
    assert rows[1]["country"] is None  # even when an earlier one would match
    assert rows[2]["latitude"] is None
    assert rows[0]["browser_family"] == "Chrome" and rows[0]["os_family"] == "Windows 7"


def test_geo_profile_finds_overlaps_across_bucket_edges(spark):
    def profile(rows):
        return geo.geo_profile(spark.createDataFrame([(s, e, None, None, None, None) for s, e in rows], GEO_SCHEMA))

    clean = profile([(0, 10), (11, 70000), (70001, 70001), (200000, 200010)])
    assert not clean.has_overlap
    assert clean.bucket_rows == 1 + 2 + 1 + 1
    # A long range from bucket 0 reaches into the range that starts in bucket 2.
    assert profile([(0, 140000), (131072, 131100)]).has_overlap
    # Nested: the inner range starts after a range that does not touch it.
    assert profile([(0, 100), (10, 20), (30, 40)]).has_overlap
    # Equal starts after clipping to IPv4.
    assert profile([(-5, 3), (-2, 1)]).has_overlap
    assert not profile([(5, 3), (4, 6)]).has_overlap
