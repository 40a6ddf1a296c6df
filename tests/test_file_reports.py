"""Reports on landing files, state, event files and stored events; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import AGENT_CHROME, EVENT_JSON_SCHEMA, LINE_SCHEMA, LISTING_SCHEMA, STATE_SCHEMA, geo_df, h, line, rules_df

from logtide.operators import agents, events, files, metrics, validate
from logtide.plans import collection, state
from logtide.sources import landing
from logtide.sources.events import prune_by_stamp, scan_events_json, stamp_pruning_loss

UTC = dt.timezone.utc
A, B, COPY, NOTE = "b/2024/03/05/a-1.gz", "b/2024/03/06/a-1.gz", "b/2024/03/05/z-9.gz", "b/2024/03/05/note.txt"
DAY = 86400


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


@pytest.fixture()
def listing(spark):
    return spark.createDataFrame([(A, at(100), 1), (B, at(200.5), 1), (COPY, at(150), 1), (NOTE, at(900), 1)], LISTING_SCHEMA)


@pytest.fixture()
def saved(spark):
    rows = [(1, at(0), 500.0, [], []), (2, at(0), 150.0, ["x"], ["y.gz"]), (2, at(0), 150.0, ["z"], [])]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lines_of_listed_gzip_logs(spark, listing):
    lines = spark.createDataFrame([(A, 1, "x\r\r"), (A, 2, ""), (NOTE, 1, "n"), ("b/unlisted.gz", 1, "u"), (B, 1, "x")], LINE_SCHEMA)
    for broadcast in (True, False):
        assert rows(landing.scan_gzip_logs(listing, lines, broadcast)) == [(A, 1, "x\r"), (A, 2, ""), (B, 1, "x")]


def test_mark_decides_which_files_are_new(listing, saved):
    mark = state.current_mark(saved)
    assert mark == 150.0
    assert [r.path for r in state.files_since_mark(listing, mark).collect()] == [B]  # a file at the mark is not new
    assert state.files_since_mark(listing, 200.25).count() == 1  # fractions count
    assert rows(state.high_water_mark(listing, mark)) == [(150.0, 900.0)]
    assert rows(state.high_water_mark(listing, 1000.0)) == [(1000.0, 1000.0)]
    assert rows(state.high_water_mark(listing.limit(0), mark)) == [(150.0, 150.0)]


def test_paths_and_shared_names(spark, listing):
    short = spark.createDataFrame([("05/a.gz", at(1), 1), ("a.gz", at(1), 1)], LISTING_SCHEMA)
    found = {r[0]: tuple(r[1:]) for r in landing.source_path_partitions(listing.union(short)).collect()}
    assert found[A] == ("2024", "03", "05", "a-1.gz")
    assert found["05/a.gz"] == (None, None, "05", "a.gz") and found["a.gz"] == (None, None, None, "a.gz")
    assert rows(landing.duplicate_base_names(listing)) == [("a-1.gz", 2, [A, B])]


def test_stamps_prune_files_and_lose_late_events(spark):
    names = [("f-99.gz", 150), ("f-98", 150), ("f-98", 150), ("f-201", 201), ("f-202", 100), ("plain", 200)]
    ev = spark.createDataFrame([(n, f'{{"timestamp":{t}}}') for n, t in names], EVENT_JSON_SCHEMA)
    assert rows(prune_by_stamp(ev.where("file_name <> 'plain'"), 100, 200)) == [("f-201", 201), ("f-99.gz", 99)]
    assert prune_by_stamp(ev.where("file_name = 'plain'"), 100, 200).first().stamp is None
    assert rows(stamp_pruning_loss(ev, 100, 200)) == [(5, 3)]
    assert rows(stamp_pruning_loss(ev, None, 150)) == [(4, 1)]


def test_late_lines_and_coverage(spark):
    found = [line(), line(date="2024-03-04", ip="9.9.9.9"), line(date="2024-03-06", agent="curl"), line(date="2024-03-06"), "broken"]
    lines = spark.createDataFrame([(A, i, v) for i, v in enumerate(found)] + [(B, 1, "broken")], LINE_SCHEMA)
    valid = validate.filter_valid_rows(lines)
    assert rows(files.late_lines_by_file(valid)) == [(A, 4, 1, 2)]
    enriched = events.enrich_lines(valid, geo_df(spark), agents.load_rules(rules_df(spark)))
    assert rows(files.enrichment_coverage(enriched)) == [(A, 4, 3, 1, 0)]


def test_uploads_with_the_same_lines_are_found(spark, listing):
    content = [line(), line(time="11:00:00"), "broken"]
    lines = [(f, i, v) for f in (A, COPY, NOTE) for i, v in enumerate(content)]
    other = [(B, i, v) for i, v in enumerate([content[1], content[0], content[2]])]  # same lines in another order
    parsed = validate.parse_lines(spark.createDataFrame(lines + other, LINE_SCHEMA))
    assert rows(files.repeated_uploads(listing, parsed)) == [(COPY, A, 3, 2)]
    assert files.repeated_uploads(listing, parsed.where("reason IS NOT NULL")).count() == 0


def stored_events(spark, items):
    lines = [(f, f'{{"url":"u","user_id":"{u}","timestamp":{t},"user_agent":{{"string":"{a}","mobile":true}}}}') for f, u, t, a in items]
    return scan_events_json(spark.createDataFrame(lines, EVENT_JSON_SCHEMA))


def test_users_who_come_back(spark):
    ev = stored_events(spark, [("f", "a", 5, ""), ("f", "a", 6, ""), ("f", "a", 2 * DAY, ""), ("f", "b", 7, ""), ("f", "c", 2 * DAY, "")])
    day = [dt.date(1970, 1, 1), dt.date(1970, 1, 3)]
    assert rows(metrics.user_retention(ev)) == [(day[0], day[0], 2, 2), (day[0], day[1], 1, 2), (day[1], day[1], 1, 1)]


def test_events_stored_by_day_answer_every_range(spark, tmp_path):
    ev = stored_events(spark, [("f", "a", t, "") for t in (-1, 0, 5, 5, DAY - 1, DAY, 3 * DAY)])
    path = str(tmp_path / "days")
    for _ in range(2):
        collection.write_events_by_day(ev, path)
    for start, end in ((None, None), (0, DAY - 1), (5, None), (None, -1), (DAY, 9 * DAY)):
        found = collection.read_events_by_day(spark, path, start, end)
        assert rows(found.select("timestamp")) == rows(metrics.filter_time_range(ev, start, end).select("timestamp"))
    assert "PartitionFilters: [isnotnull(day" in found._jdf.queryExecution().toString()
    collection.write_events_by_day(ev.limit(0), str(tmp_path / "none"))


def test_current_rules_replace_stored_agent_details(spark, tmp_path):
    ev = stored_events(spark, [("d/f 1%", "a", 1, AGENT_CHROME), ("g", "b", 2, ""), ("g", "c", 3, "Not available")])
    new = agents.refresh_agent_details(ev, agents.load_rules(rules_df(spark)))
    found = {r.user_id: (r.browser_family, r.os_family, r.mobile, r.changed) for r in new.collect()}
    assert found == {"a": ("Chrome", "Windows 7", False, True), "b": ("Other", "Other", False, True), "c": (None, None, True, False)}
    collection.write_event_lines(new, str(tmp_path / "lines"))
    again = scan_events_json(spark.read.text(str(tmp_path / "lines")).select("file_name", "value"))
    assert rows(again.drop("latitude", "longitude", "city", "country").fillna("-")) == rows(
        new.drop("changed", "latitude", "longitude", "city", "country").fillna("-")
    )


def test_daily_estimates_stay_near_the_exact_count(spark):
    ev = spark.range(60_000).selectExpr(f"id % 20 * {DAY} AS timestamp", f"concat('{h('u')}', id % (500 + id % 20 * 100)) AS user_id")
    exact = metrics.daily_metrics(ev.selectExpr("*", "'http://a/b' AS url", "true AS mobile"))
    both = exact.join(metrics.daily_users_distinct_approx(ev).drop("n_events"), "day").collect()
    close = [abs(r.n_users_est - r.users_distinct) <= 0.05 * r.users_distinct for r in both]
    assert len(both) == 20 and sum(close) >= 19
