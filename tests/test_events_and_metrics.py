"""Parsing the event collection, the JSON output shape and the seven metrics."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from builders import EVENT_JSON_SCHEMA, geo_df, line, lines_df, rules_df

from logtide.operators import agents, audience, events, metrics, sessions, validate
from logtide.plans import collection
from logtide.sources import events as event_source

# Made-up events; the user ids are short stand-ins.
EV = [
    {"url": "https://H1/P1", "user_id": "u1", "timestamp": 100.0, "mobile": True, "browser_family": "Chrome"},
    {"url": "https://H1/P2", "user_id": "u1", "timestamp": 200.0, "mobile": True, "browser_family": "Chrome"},
    {"url": "https://H2/P3/x", "user_id": "u2", "timestamp": 300, "mobile": False, "browser_family": "Firefox"},
    {"url": "https://H3/P4/", "user_id": "u3", "timestamp": 400.9, "mobile": "Not available",
     "browser_family": "Not available"},
]


def _json(e):
    return json.dumps(
        {
            "url": e["url"],
            "user_id": e["user_id"],
            "timestamp": e["timestamp"],
            "location": {"latitude": "Not available", "longitude": "Not available", "city": "Not available",
                         "country": "Not available"},
            "user_agent": {"mobile": e["mobile"], "string": "a", "os_family": "Not available",
                           "browser_family": e["browser_family"]},
        }
    )


@pytest.fixture()
def ev(spark):
    rows = [("f-100", _json(e)) for e in EV]
    return event_source.scan_events_json(spark.createDataFrame(rows, EVENT_JSON_SCHEMA))


def test_parsing_rules(spark):
    rows = [
        ("f", '{"url":"u","user_id":"a","timestamp":1709330831.0,"location":{"latitude":1.5,"longitude":"2.5",'
              '"city":null,"country":"C\'te"},"user_agent":{"mobile":"true","string":"s\\u00e9","os_family":5,'
              '"browser_family":"B"}}'),
        ("f", '{"url":"u","timestamp":"17"}'),
        ("f", '{"url":"u","timestamp":17}'),
        ("f", "[1, 2]"),
        ("f", ""),
        ("f", '{"url":"u","timest'),
    ]
    parsed = event_source.scan_events_json(spark.createDataFrame(rows, EVENT_JSON_SCHEMA)).collect()
    assert len(parsed) == 2
    first = [r for r in parsed if r["timestamp"] == 1709330831][0]
    assert first["latitude"] == 1.5 and first["longitude"] is None  # a number written as text is not a number
    assert first["city"] is None and first["country"] == "C'te"
    assert first["mobile"] is None and first["os_family"] is None  # wrong JSON types become null
    assert first["agent"] == "sé" and first["browser_family"] == "B"


def test_strip_apostrophes_changes_only_apostrophes(spark):
    df = spark.createDataFrame([("f", "Isle d'Ombra ’ \"q\"")], EVENT_JSON_SCHEMA)
    from pyspark.sql import functions as F

    got = df.select(event_source.strip_apostrophes(F.col("value"))).first()[0]
    assert got == "Isle dOmbra ’ \"q\""


def test_range_is_inclusive_and_optional(ev):
    assert metrics.filter_time_range(ev, 100, 300).count() == 3
    assert metrics.filter_time_range(ev, None, 100).count() == 1
    assert metrics.filter_time_range(ev, 400, None).count() == 1  # 400.9 drops its fraction
    with pytest.raises(ValueError):
        metrics.filter_time_range(ev, 5, 4)


def test_counts(ev):
    assert metrics.users_distinct(ev).first()["n_users"] == 3
    assert metrics.users_seen_once(ev).first()["n_users"] == 2
    # A user with two events, one of them in range, is seen once in that range.
    assert metrics.users_seen_once(ev, 150, 500).first()["n_users"] == 3
    assert metrics.domains_distinct(ev).first()["n_domains"] == 3  # H1, P3, P4
    assert metrics.domains_seen_once(ev).first()["n_domains"] == 2
    assert metrics.users_distinct(ev, 1000, 2000).first()["n_users"] == 0
    assert metrics.users_seen_once(ev, 1000, 2000).first()["n_users"] == 0


def test_shares(ev):
    got = {r["browser_family"]: (r["n_events"], r["pct"]) for r in metrics.browser_share(ev).collect()}
    assert got == {"Chrome": (2, 50.0), "Firefox": (1, 25.0), "Not available": (1, 25.0)}
    assert metrics.browser_share(ev, 1000, 2000).count() == 0
    dev = metrics.device_share(ev).first()
    assert (dev["mobile"], dev["not_mobile"]) == (50.0, 25.0)  # the unknown counts in the total only
    empty = metrics.device_share(ev, 1000, 2000).first()
    assert (empty["mobile"], empty["not_mobile"]) == (None, None)
    only_mobile = metrics.device_share(ev, 100, 200).first()
    assert (only_mobile["mobile"], only_mobile["not_mobile"]) == (100.0, 0.0)


def test_all_metrics_agree_with_single_metrics(ev):
    rows = metrics.all_metrics(ev).collect()
    by = {(r["metric"], r["label"]): r["value"] for r in rows}
    assert by[("users_distinct", None)] == 3
    assert by[("users_seen_once", None)] == 2
    assert by[("domains_seen_once", None)] == 2
    assert by[("browser_share", "Chrome")] == 50.0
    assert by[("device_share", "mobile")] == 50.0
    empty = {(r["metric"], r["label"]): r["value"] for r in metrics.all_metrics(ev, 1000, 2000).collect()}
    assert empty[("users_distinct", None)] == 0 and empty[("device_share", "mobile")] is None


def test_daily_metrics_match_one_day_ranges(spark, sf0001):
    from logtide.sources.tables import read_table

    ev = event_source.scan_events_json(read_table(spark, sf0001, "event_json"))
    daily = metrics.daily_metrics(ev).orderBy("day").collect()
    for row in daily[:5]:
        start = (row["day"].toordinal() - 719163) * 86400
        end = start + 86399
        assert row["users_distinct"] == metrics.users_distinct(ev, start, end).first()[0]
        assert row["users_seen_once"] == metrics.users_seen_once(ev, start, end).first()[0]
        assert row["domains_seen_once"] == metrics.domains_seen_once(ev, start, end).first()[0]
        dev = metrics.device_share(ev, start, end).first()
        assert row["mobile_pct"] == pytest.approx(dev["mobile"])


def test_approximate_counts_stay_within_five_percent(spark, sf001):
    from logtide.sources.tables import read_table

    ev = event_source.scan_events_json(read_table(spark, sf001, "event_json"))
    exact = metrics.users_distinct(ev).first()[0]
    est = metrics.users_distinct_approx(ev).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    d_exact = metrics.domains_distinct(ev).first()[0]
    d_est = metrics.domains_distinct_approx(ev).first()[0]
    assert abs(d_est - d_exact) <= 0.05 * d_exact
    assert metrics.users_distinct_approx(ev, 1, 2).first()[0] == 0
    days = metrics.daily_users_distinct_approx(ev).collect()
    assert all(r["n_users_est"] <= r["n_events"] for r in days)


def test_event_json_round_trip(spark):
    values = [line(ip="1.2.3.4"), line(ip="10.0.0.1"), line(ip="-")]
    valid = validate.filter_valid_rows(lines_df(spark, values))
    enriched = events.enrich_lines(valid, geo_df(spark), agents.load_rules(rules_df(spark)))
    out = events.event_to_json(enriched).orderBy("line_no").collect()
    docs = [json.loads(r["json"]) for r in out]
    assert docs[0]["location"] == {"latitude": 10.5, "longitude": 20.25, "city": "Alpha", "country": "Aland"}
    assert docs[1]["location"]["city"] is None  # a found range with no city writes JSON null
    assert docs[2]["location"] == {k: "Not available" for k in ("latitude", "longitude", "city", "country")}
    assert docs[0]["timestamp"] == 1709632800
    assert set(docs[0]["user_agent"]) == {"mobile", "string", "os_family", "browser_family"}
    back = event_source.parse_event_lines(
        spark.createDataFrame([("f", r["json"]) for r in out], EVENT_JSON_SCHEMA)
    ).collect()
    assert [b["timestamp"] for b in back] == [1709632800] * 3
    assert back[0]["city"] == "Alpha" and back[2]["latitude"] is None


def test_fill_not_available(spark):
    values = [line(ip="1.2.3.4"), line(ip="-")]
    valid = validate.filter_valid_rows(lines_df(spark, values))
    enriched = events.enrich_lines(valid, geo_df(spark), agents.load_rules(rules_df(spark)))
    rows = events.fill_not_available(enriched).orderBy("line_no").collect()
    assert (rows[0]["latitude_text"], rows[0]["longitude_text"]) == ("10.5", "20.25")
    assert rows[1]["city"] == "Not available" and rows[1]["latitude_text"] == "Not available"


def test_the_last_value_of_a_repeated_key_counts(spark):
    # Made-up lines: a key repeated at the top and in a nested object, then the same cut off and followed by more text.
    whole = '{"timestamp":1,"timestamp":2.0,"url":"u","location":{"city":"a","city":"b"},"user_agent":{"mobile":true}}'
    lines = spark.createDataFrame([("f", whole), ("f", whole[:-1]), ("f", whole + "{}"), ("f", whole + "," + whole)], EVENT_JSON_SCHEMA)
    assert [(r.timestamp, r.url, r.city, r.mobile) for r in event_source.scan_events_json(lines).collect()] == [(2, "u", "b", True)]


def test_a_time_beyond_the_calendar_has_no_day(spark, tmp_path):
    times = [1709596800, 1709596800000000, -(2**62)]  # the second one is in microseconds
    rows = [("f", f'{{"timestamp":{t},"user_id":"u{i}"}}') for i, t in enumerate(times)]
    events = event_source.scan_events_json(spark.createDataFrame(rows, EVENT_JSON_SCHEMA))
    day = dt.date(2024, 3, 5)
    assert {r.day: r.n_events for r in metrics.daily_metrics(events).collect()} == {day: 1, None: 2}
    assert {r.day: r.n_events for r in metrics.daily_users_distinct_approx(events).collect()} == {day: 1, None: 2}
    assert [tuple(r) for r in metrics.user_retention(events).collect()] == [(day, day, 1, 1)]
    path = str(tmp_path / "by-day")
    collection.write_events_by_day(events, path)
    for start, end, n in ((None, None, 3), (0, None, 2), (None, times[0], 2), (times[1], None, 1)):
        assert collection.read_events_by_day(spark, path, start, end).count() == n


@pytest.mark.parametrize("gap", [1, 1800, 100_000])
def test_sessions_equal_a_plain_walk_over_each_user(spark, gap):
    pick = random.Random(gap)  # made-up events of a few users, some at equal times and some days apart
    rows = []
    for user in ("a", "A", "", None):
        t = -5000
        for _ in range(150):
            t += pick.choice((0, 1, 2, gap, gap + 1, 3599, 90_000))
            rows += [(user, t, pick.choice((None, "https://h1/p", "https://h2/p", "x")))] * pick.choice((1, 1, 2))
    want = []
    for user in ("a", "A", ""):
        last = None
        for _, t, url in sorted((r for r in rows if r[0] == user), key=lambda r: r[1]):
            if last is None or t - last > gap:
                want.append([user, t, t, 0, set()])
            last = want[-1][2] = t
            want[-1][3] += 1
            want[-1][4] |= {url[-4:-2]} if url and "/" in url else set()
    found = sessions.user_sessions(spark.createDataFrame(rows, "user_id string, timestamp long, url string"), gap)
    assert sorted(map(tuple, found.collect())) == sorted((*w[:4], len(w[4])) for w in want)


def test_pieces_of_visits_are_not_sent_to_every_executor(spark):
    rows = [("a", 0, "https://h1/p"), ("a", 9000, None), ("b", 5, "https://h1/p")]
    found = sessions.user_sessions(spark.createDataFrame(rows, "user_id string, timestamp long, url string"))
    assert len(found.collect()) == 3
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_user_of_nearly_every_domain_is_not_paired_in_vain(spark, monkeypatch):
    monkeypatch.setattr(audience, "SLICE", 10)
    # user 9 is the last one of all 1,000 domains, user 1 visits two of them
    rows = [(9, n, 9) for n in range(1000)] + [(1, 3, 9), (1, 4, 9)]
    one, other = audience._sides(spark.createDataFrame(rows, "user long, number long, last_user long"))
    assert sorted(r.one for r in one.collect()) == [3, 4]
    assert sorted((r.user, r.other) for r in other.collect()) == [(1, 3), (1, 4)]
