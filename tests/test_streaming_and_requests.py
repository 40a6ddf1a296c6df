"""Streaming monitors and ingest against their batch forms, and the request-answering plan."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

from builders import EVENT_JSON_SCHEMA, LISTING_SCHEMA, geo_df, h, line, lines_df, rules_df
from pyspark.sql import functions as F

from logtide import jobs
from logtide.operators import metrics, validate
from logtide.plans.ingest import read_published, read_published_table
from logtide.plans.ledger import latest_ledger, read_ledger
from logtide.plans.store import IngestStore
from logtide.plans.requests import answer_range_requests
from logtide.session import new_work_dir
from logtide.sources import events as event_source
from logtide.sources.tables import read_table
from logtide.streaming import monitors
from logtide.streaming.ingest_stream import run_ingest_stream
from logtide.streaming.runner import EVENT_LINE_SCHEMA, LINE_SCHEMA, table_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_monitors_equal_batch_and_survive_restart(spark, sf0001):
    # Copy the inputs into two batches of files so the stream sees more than one micro-batch.
    src = tempfile.mkdtemp(prefix="logtide-stream-")
    ej = read_table(spark, sf0001, "event_json")
    early = F.col("file_name") < "s3a://events-bucket-example/processed/edge00000-1710"
    ej.where(early).write.parquet(os.path.join(src, "part1"))
    ej.where(~early).write.parquet(os.path.join(src, "part2"))
    root = new_work_dir(spark, "t-stream")

    def stream():
        return spark.readStream.schema(EVENT_LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)

    out = monitors.run_users_distinct(stream(), root)
    got = monitors.read_users_distinct(spark, out).first()
    events = event_source.scan_events_json(ej)
    assert got["n_users"] == metrics.users_distinct(events).first()[0]
    assert got["n_events"] == events.count()
    # Starting again from the saved progress changes nothing.
    out = monitors.run_users_distinct(stream(), root)
    assert monitors.read_users_distinct(spark, out).first() == got

    out = monitors.run_browser_share(stream(), root)
    assert _rows(monitors.read_browser_share(spark, out)) == _rows(metrics.browser_share(events))


def test_reject_monitor_equals_batch_counts(spark, sf0001):
    root = new_work_dir(spark, "t-rejects")
    out = monitors.run_reject_monitor(table_stream(spark, sf0001, "access_lines", LINE_SCHEMA), root)
    batch = validate.line_status_counts(read_table(spark, sf0001, "access_lines"))
    assert _rows(monitors.read_reject_monitor(spark, out)) == _rows(batch)


def test_stream_ingest_equals_backfill(spark, sf0001):
    streamed = _rows(jobs.ingest_stream_available_now(spark, sf0001))
    backfill = _rows(jobs.ingest_backfill_all(spark, sf0001))
    assert streamed == backfill


def test_a_file_split_over_batches_keeps_all_events(spark):
    # Made-up landing lines: one file in two parts, which arrive in two batches, and one that is empty.
    path, empty = (f"s3a://landing/data/2024/03/05/{name}-1709596800.gz" for name in ("edge", "none"))
    folder = tempfile.mkdtemp(prefix="logtide-parts-")
    for part in (["junk", line(user=h("a"))], [line(user=h("b")), line(user=h("c"))], ["junk"]):
        lines_df(spark, part, path).coalesce(1).write.mode("append").parquet(folder)
    listing = spark.createDataFrame([(path, None, 1), (empty, None, 1)], LISTING_SCHEMA)
    store = IngestStore(new_work_dir(spark, "t-split"))
    for _ in range(2):  # starting again adds nothing
        stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)
        run_ingest_stream(spark, stream, listing, geo_df(spark), rules_df(spark), store)
        assert {r["user_id"] for r in read_published_table(spark, store).collect()} == {h("a"), h("b"), h("c")}
        found = {r["source_file"]: (r["n_lines"], r["n_valid"], r["status"]) for r in latest_ledger(read_ledger(spark, store)).collect()}
        assert found == {path: (5, 3, "processed"), empty: (0, 0, "failed")}
    assert read_published(spark, store, listing).count() == 3
    assert read_ledger(spark, store).count() == 2  # no news, no new rows


def _events(spark):
    # Made-up events: four users on three domains, over t = 10..60.
    rows = []
    for i, (user, host, t, mobile) in enumerate(
        [("a", "H1", 10, True), ("a", "H1", 20, True), ("b", "H2", 30, False), ("c", "H1", 40, None),
         ("b", "H2", 50, False), ("d", "H3", 60, True)]
    ):
        m = "true" if mobile else ("false" if mobile is False else '"Not available"')
        rows.append(
            ("f", f'{{"url":"https://{host}/p{i}","user_id":"{user}","timestamp":{t},'
                  f'"user_agent":{{"mobile":{m},"browser_family":"B{i % 2}","os_family":"O"}}}}')
        )
    return event_source.scan_events_json(spark.createDataFrame(rows, EVENT_JSON_SCHEMA))


def test_requests_match_one_query_per_request(spark):
    ev = _events(spark)
    reqs = [
        (1, "/users/total/", "10", "30"),
        (2, "/users/unique/", " 20 ", None),
        (3, "/domains/unique/", None, "45"),
        (4, "/domains/total/", "+15", "15"),
        (5, "/stats/browser/", "10", "60"),
        (6, "/stats/os/", "100", "200"),
        (7, "/stats/device/", "30", "40"),
        (8, "/stats/device/", "70", "80"),
        (9, "/users/total", "1", "2"),
        (10, "/users/total/", "5", "4"),
        (11, "/users/total/", "2024-03-05", None),
        (12, "/users/total/", "1.0", None),
        (13, "/users/unique/", None, None),
    ]
    df = spark.createDataFrame(reqs, "request_id bigint, route string, start_date string, end_date string")
    got = {}
    for r in answer_range_requests(df, ev).collect():
        got.setdefault(r["request_id"], {})[r["label"]] = (r["status"], r["value"])

    assert got[1] == {"n_users": ("ok", float(metrics.users_distinct(ev, 10, 30).first()[0]))}
    assert got[2] == {"n_users": ("ok", float(metrics.users_seen_once(ev, 20, None).first()[0]))}
    assert got[3] == {"n_domains": ("ok", float(metrics.domains_seen_once(ev, None, 45).first()[0]))}
    assert got[4] == {"n_domains": ("ok", 0.0)}
    want5 = {r["browser_family"]: ("ok", r["pct"]) for r in metrics.browser_share(ev, 10, 60).collect()}
    assert got[5] == want5
    assert got[6] == {None: ("ok", None)}
    dev = metrics.device_share(ev, 30, 40).first()
    assert got[7] == {"mobile": ("ok", dev["mobile"]), "not_mobile": ("ok", dev["not_mobile"])}
    assert got[8] == {"mobile": ("ok", None), "not_mobile": ("ok", None)}
    assert got[9] == {None: ("bad_route", None)}
    assert got[10] == {None: ("bad_bounds", None)}
    assert got[11] == {None: ("bad_bounds", None)}
    assert got[12] == {None: ("bad_bounds", None)}
    assert got[13] == {"n_users": ("ok", float(metrics.users_seen_once(ev).first()[0]))}


def test_counts_of_random_ranges_match_a_plain_count(spark):
    # Made-up events: few users over few instants, so that keys recur within and across segments.
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 60), rnd.choice("abcdefgh"), rnd.choice([None, "H1", "H2", "H3"])) for _ in range(70)]
    events = spark.createDataFrame(rows, "timestamp long, user_id string, host string").selectExpr(
        "timestamp", "user_id", "concat('https://', host, '/p') url", "'B' browser_family", "'O' os_family", "true mobile"
    )
    routes = {"/users/total/": (1, False), "/users/unique/": (1, True), "/domains/total/": (2, False), "/domains/unique/": (2, True)}
    asked, want = [], {}
    for i in range(240):
        lo, hi = sorted((rnd.randint(-5, 65), rnd.randint(-5, 65)))
        route = rnd.choice(list(routes))
        column, once = routes[route]
        seen = Counter(r[column] for r in rows if lo <= r[0] <= hi and r[column] is not None)
        want[i] = float(sum(n == 1 for n in seen.values()) if once else len(seen))
        asked.append((i, route, str(lo), str(hi)))
    requests = spark.createDataFrame(asked, "request_id long, route string, start_date string, end_date string")
    got = {r["request_id"]: r["value"] for r in answer_range_requests(requests, events).collect()}
    assert got == want


def test_requests_without_events_and_events_without_requests(spark):
    requests = spark.createDataFrame(
        [(i, route, None, None) for i, route in enumerate(["/users/unique/", "/stats/os/", "/stats/device/"])],
        "request_id long, route string, start_date string, end_date string",
    )
    none = answer_range_requests(requests, _events(spark).limit(0))
    assert _rows(none.select("request_id", "label", "value")) == [
        (0, "n_users", 0.0), (1, None, None), (2, "mobile", None), (2, "not_mobile", None)
    ]
    assert answer_range_requests(requests.limit(0), _events(spark)).count() == 0
