"""The incremental ingest on a small landing zone that the tests build.

Paths, names and lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json
import os
import tempfile
from dataclasses import replace

import pytest
from builders import LISTING_SCHEMA, STATE_SCHEMA, geo_df, h, line, rules_df
from pyspark.sql import functions as F

from logtide import jobs
from logtide.plans.ingest import (
    IngestInputs,
    read_published,
    read_published_table,
    read_quarantine,
    record_ledger,
    run_ingest,
    write_events,
)
from logtide.plans.ledger import latest_ledger, read_ledger, read_state, replayed_attempts
from logtide.plans.state import latest_ingest_state
from logtide.plans.store import IngestStore, published_lines
from logtide.session import new_work_dir
from logtide.sources.landing import read_gzip_lines, read_landing_listing

ROOT = "s3a://landing/data/2024/03"
A = f"{ROOT}/05/edge-1709596800.gz"
B = f"{ROOT}/05/bad-1709596800.gz"
C = f"{ROOT}/06/edge-1709683200.gz"
E = f"{ROOT}/06/empty-1709683200.gz"
A2 = f"{ROOT}/07/edge-1709596800.gz"  # same base name as A, another folder
MARKER = f"{ROOT}/06/edge.done"


def ts(day, hour=3):
    return dt.datetime(2024, 3, day, hour, 0, 0)


def landing(spark, extra_lines=(), extra_files=()):
    good = [line(user=h(f"u{i}"), ip=f"1.2.3.{i}") for i in range(4)]
    lines = [(A, i + 1, v) for i, v in enumerate(good)]
    lines += [(B, 1, "junk"), (B, 2, line(date="2024/03/05"))]
    lines += [(C, 1, line(ip="-")), (C, 2, line(date="2024-02-30")), (C, 3, line(user=h("c")))]
    lines += list(extra_lines)
    listing = [
        (A, ts(6), 100),
        (B, ts(6), 100),
        (C, ts(7), 100),
        (E, ts(7), 20),
        (MARKER, ts(8), 0),
        *extra_files,
    ]
    state = [(1, ts(5), dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc).timestamp(), ["old"], ["gone.gz"])]
    return IngestInputs(
        lines=spark.createDataFrame(lines, "source_file string, line_no bigint, value string"),
        listing=spark.createDataFrame(listing, LISTING_SCHEMA),
        state=spark.createDataFrame(state, STATE_SCHEMA),
        geo=geo_df(spark),
        rules=rules_df(spark),
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def published_counts(spark, store, listing):
    rows = read_published(spark, store, listing).groupBy("source_file").count().collect()
    return {r["source_file"]: r["count"] for r in rows}


def saved_state(spark, store):
    """(mark, processed names, failed names) of the store's latest run."""
    rows = latest_ingest_state(read_state(spark, store)).collect()
    marks = {r["mark"] for r in rows}
    assert len(marks) == 1
    return (
        marks.pop(),
        sorted(r["base_name"] for r in rows if r["processed"]),
        sorted(r["base_name"] for r in rows if r["failed"]),
    )


def ledger(spark, store):
    return {r["source_file"]: r for r in latest_ledger(read_ledger(spark, store)).collect()}


def test_incremental_run_publishes_valid_files_and_records_all(spark):
    inputs = landing(spark)
    store = IngestStore(new_work_dir(spark, "t-ingest"))
    run = run_ingest(spark, inputs, store)
    assert run.run_id == 2
    assert published_counts(spark, store, inputs.listing) == {A: 4, C: 2}
    led = ledger(spark, store)
    assert {k: v["final_status"] for k, v in led.items()} == {A: "processed", B: "failed", C: "processed", E: "failed"}
    assert (led[C]["n_lines"], led[C]["n_valid"], led[C]["n_poison"]) == (3, 2, 1)
    assert led[E]["n_lines"] == 0

    mark, processed, failed = saved_state(spark, store)
    assert mark == ts(8).replace(tzinfo=dt.timezone.utc).timestamp()
    assert processed == ["edge-1709596800", "edge-1709683200", "old"]
    assert failed == ["bad-1709596800.gz", "empty-1709683200.gz", "gone.gz"]

    # The gzip JSON output is one folder per source file.
    day = os.path.join(store.events, "year=2024", "month=03", "day=05", "source_name=edge-1709596800.gz")
    (file,) = glob.glob(os.path.join(day, "path_hash=*", "*.gz"))
    with gzip.open(file, "rt") as fh:
        doc = json.loads(fh.readline())
    assert set(doc) == {"url", "user_id", "timestamp", "location", "user_agent"}

    # A second run selects only the still-failed names and publishes nothing new.
    again = run_ingest(spark, inputs, store)
    assert again.run_id == 3 and again.selected == 2
    assert published_counts(spark, store, inputs.listing) == {A: 4, C: 2}


def test_strict_mode_fails_files_with_poison_lines(spark):
    inputs = landing(spark)
    store = IngestStore(new_work_dir(spark, "t-strict"))
    run_ingest(spark, inputs, store, strict=True)
    assert published_counts(spark, store, inputs.listing) == {A: 4}
    assert ledger(spark, store)[C]["final_status"] == "failed"


def test_nothing_new_leaves_state_unchanged(spark):
    inputs = landing(spark)
    late = IngestInputs(
        lines=inputs.lines,
        listing=inputs.listing.where(F.col("path") == A),
        state=spark.createDataFrame([(9, ts(20), 2e9, ["x"], [])], STATE_SCHEMA),
        geo=inputs.geo,
        rules=inputs.rules,
    )
    store = IngestStore(new_work_dir(spark, "t-nothing"))
    run = run_ingest(spark, late, store)
    assert run.selected == 0
    assert not os.path.exists(store.state)


@pytest.mark.parametrize("stop", ["part of the files", "all events", "ledger"])
def test_restart_after_stop_equals_one_run(spark, stop):
    inputs = landing(spark)
    clean = IngestStore(new_work_dir(spark, "t-clean"))
    run_ingest(spark, inputs, clean)
    want = read_published(spark, clean, inputs.listing).collect()

    store = IngestStore(new_work_dir(spark, "t-restart"))
    part = inputs.listing.where(F.col("path") == A) if stop == "part of the files" else inputs.listing
    written = write_events(spark, replace(inputs, listing=part), store)
    if stop == "ledger":
        record_ledger(spark, store, written)
    assert not os.path.exists(store.state)
    run_ingest(spark, inputs, store)
    got = read_published(spark, store, inputs.listing).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert {k: v["final_status"] for k, v in ledger(spark, store).items()} == {
        k: v["final_status"] for k, v in ledger(spark, clean).items()
    }
    # Rejected lines are kept once, from the attempt that completed.
    assert _rows(read_quarantine(spark, store)) == _rows(read_quarantine(spark, clean))


def test_retry_clears_a_name_that_now_succeeds(spark):
    inputs = landing(spark)
    store = IngestStore(new_work_dir(spark, "t-retry"))
    run_ingest(spark, inputs, store)
    fixed = IngestInputs(
        lines=inputs.lines.unionByName(spark.createDataFrame([(B, 3, line(user=h("late")))], inputs.lines.schema)),
        listing=inputs.listing,
        state=inputs.state,
        geo=inputs.geo,
        rules=inputs.rules,
    )
    run_ingest(spark, fixed, store, mode="retry")
    assert ledger(spark, store)[B]["final_status"] == "processed"
    _, processed, failed = saved_state(spark, store)
    assert "bad-1709596800.gz" not in failed
    assert "bad-1709596800" in processed
    assert published_counts(spark, store, inputs.listing)[B] == 1


def test_same_base_name_in_two_folders_is_two_files(spark):
    inputs = landing(spark, extra_lines=[(A2, 1, "junk")], extra_files=[(A2, ts(8), 10)])
    store = IngestStore(new_work_dir(spark, "t-dup"))
    run_ingest(spark, inputs, store, mode="backfill")
    counts = published_counts(spark, store, inputs.listing)
    assert counts[A] == 4 and A2 not in counts
    assert ledger(spark, store)[A2]["final_status"] == "failed"


def test_rewriting_one_file_replaces_only_its_output(spark):
    inputs = landing(spark)
    store = IngestStore(new_work_dir(spark, "t-rewrite"))
    run_ingest(spark, inputs, store, mode="backfill")
    shorter = IngestInputs(
        lines=inputs.lines.where(~((F.col("source_file") == A) & (F.col("line_no") > 1))),
        listing=inputs.listing.where(F.col("path") == A),
        state=inputs.state,
        geo=inputs.geo,
        rules=inputs.rules,
    )
    run_ingest(spark, shorter, store, mode="backfill")
    assert published_counts(spark, store, inputs.listing) == {A: 1, C: 2}


def test_events_of_a_file_that_fails_later_are_withheld(spark):
    inputs = landing(spark)
    store = IngestStore(new_work_dir(spark, "t-fails-later"))
    run_ingest(spark, inputs, store, mode="backfill")
    assert published_counts(spark, store, inputs.listing) == {A: 4, C: 2}
    run_ingest(spark, inputs, store, mode="backfill", strict=True)
    assert published_counts(spark, store, inputs.listing) == {A: 4}
    assert {r["source_file"] for r in read_published_table(spark, store).collect()} == {A}
    run_ingest(spark, inputs, store, mode="backfill")
    assert published_counts(spark, store, inputs.listing) == {A: 4, C: 2}


def test_metrics_of_published_events(spark):
    inputs = landing(spark)
    folder = _tables(inputs)
    # Only the file without poison lines is published: four users who saw one page each, on one domain.
    assert {(r["metric"], r["label"]): r["value"] for r in jobs.published_event_metrics(spark, folder).collect()} == {
        ("users_distinct", None): 4.0,
        ("users_seen_once", None): 4.0,
        ("domains_distinct", None): 1.0,
        ("domains_seen_once", None): 0.0,
        ("browser_share", "Chrome"): 100.0,
        ("os_share", "Windows 7"): 100.0,
        ("device_share", "mobile"): 0.0,
        ("device_share", "not_mobile"): 100.0,
    }


def test_real_gzip_files_round_trip(spark):
    root = tempfile.mkdtemp(prefix="logtide-landing-")
    paths = {}
    for day, n in (("05", 3), ("06", 2)):
        folder = os.path.join(root, "data", "2024", "03", day)
        os.makedirs(folder)
        path = os.path.join(folder, f"edge-17096{day}.gz")
        with gzip.open(path, "wt") as fh:
            for i in range(n):
                fh.write(line(user=h(f"{day}{i}")) + "\r\n")
        paths[day] = path
    open(os.path.join(root, "data", "2024", "03", "05", "edge.gz.tmp"), "w").close()
    with gzip.open(os.path.join(root, "data", "2024", "03", "06", "empty-0.gz"), "wt"):
        pass

    listing = read_landing_listing(spark, root)
    lines = read_gzip_lines(spark, os.path.join(root, "data", "*", "*", "*", "*.gz"), number_lines=True)
    assert sorted(r["line_no"] for r in lines.where(F.col("source_file").endswith("-1709605.gz")).collect()) == [1, 2, 3]
    assert lines.where(F.col("value").endswith("\r")).count() == 0

    state = spark.createDataFrame([(1, ts(1), 0.0, [], [])], STATE_SCHEMA)
    inputs = IngestInputs(lines=lines, listing=listing, state=state, geo=geo_df(spark), rules=rules_df(spark))
    store = IngestStore(new_work_dir(spark, "t-gzip"))
    run_ingest(spark, inputs, store)
    counts = published_counts(spark, store, listing)
    assert sorted(counts.values()) == [2, 3]
    statuses = {os.path.basename(k): v["final_status"] for k, v in ledger(spark, store).items()}
    assert statuses["empty-0.gz"] == "failed" and "edge.gz.tmp" not in statuses


def test_parquet_copy_answers_like_the_json_and_prunes(spark):
    from logtide.operators import metrics
    from logtide.plans.ingest import read_event_table

    inputs = landing(spark)
    store = IngestStore(new_work_dir(spark, "t-table"))
    run_ingest(spark, inputs, store, mode="backfill")
    table = read_event_table(spark, store)
    assert _rows(read_published_table(spark, store)) == _rows(read_published(spark, store, inputs.listing))
    published = read_published(spark, store, inputs.listing).withColumnRenamed("user_agent", "agent")
    for fn in (metrics.users_distinct, metrics.users_seen_once, metrics.browser_share, metrics.device_share):
        assert _rows(fn(table)) == _rows(fn(published))
    ranged = metrics.users_distinct(table, 1709596800, 1709683199)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,1709596800)" in plan
    assert "ReadSchema: struct<source_file:string,user_id:string,timestamp:bigint>" in plan


def test_a_run_without_lines_opens_only_new_and_failed_files(spark, tmp_path):
    day = tmp_path / "2024" / "03" / "05 {a}%20é+"
    day.mkdir(parents=True)
    for name, content in {"new-1.gz": [line(), line(user=h("b"))], "empty-1.gz": [], "failed-1.gz": [line()]}.items():
        with gzip.open(day / name, "wt") as f:
            f.writelines(x + "\n" for x in content)
    (day / "old-1.gz").write_text("not gzip, so reading it would fail")
    for name, seconds in {"new-1.gz": 300, "empty-1.gz": 300, "failed-1.gz": 50, "old-1.gz": 50}.items():
        os.utime(day / name, (seconds, seconds))
    state = spark.createDataFrame([(1, ts(5), 100.0, ["old-1"], ["failed-1.gz"])], STATE_SCHEMA)
    inputs = IngestInputs(None, read_landing_listing(spark, str(tmp_path)), state, geo_df(spark), rules_df(spark))
    store = IngestStore(new_work_dir(spark, "new-only"))
    assert run_ingest(spark, inputs, store).selected == 3
    statuses = {os.path.basename(k): (v["n_lines"], v["final_status"]) for k, v in ledger(spark, store).items()}
    assert statuses == {"new-1.gz": (2, "processed"), "empty-1.gz": (0, "failed"), "failed-1.gz": (1, "processed")}


def _tables(inputs):
    """The job's inputs as a folder of tables."""
    folder = tempfile.mkdtemp(prefix="logtide-tables-")
    tables = {"access_lines": inputs.lines, "landing_files": inputs.listing, "ingest_state": inputs.state,
              "geo_ranges": inputs.geo, "agent_rules": inputs.rules}
    for name, table in tables.items():
        table.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("listed", ["only failing files", "no files", "no gzip files"])
def test_a_run_that_publishes_nothing_gives_no_rows(spark, listed):
    inputs = landing(spark)
    wanted = {"only failing files": F.col("path").isin(B, E), "no files": F.lit(False), "no gzip files": F.col("path") == MARKER}
    folder = _tables(replace(inputs, listing=inputs.listing.where(wanted[listed])))
    for job in (jobs.incremental_ingest, jobs.incremental_ingest_strict, jobs.ingest_backfill_all, jobs.sink_events_json_gzip,
                jobs.ingest_restart_after_stop, jobs.retry_failed_files, jobs.ingest_stream_available_now):
        assert job(spark, folder).count() == 0, job.__name__
    counts = {r["metric"]: r["value"] for r in jobs.published_event_metrics(spark, folder).collect()}
    assert counts == {"users_distinct": 0, "users_seen_once": 0, "domains_distinct": 0, "domains_seen_once": 0, "device_share": None}


@pytest.mark.parametrize("runs", [1, 2])
def test_equal_paths_in_two_buckets_have_an_output_each(spark, runs):
    other = A.replace("s3a://landing", "s3a://other")
    inputs = landing(spark, extra_lines=[(other, 1, line(user=h("z")))], extra_files=[(other, ts(6), 10)])
    store = IngestStore(new_work_dir(spark, "t-buckets"))
    for k in range(runs):
        listing = inputs.listing if runs == 1 else inputs.listing.where(F.col("path") == (A, other)[k])
        run_ingest(spark, replace(inputs, listing=listing), store, mode="backfill")
    want = {A: 4, other: 1} | ({C: 2} if runs == 1 else {})
    assert published_counts(spark, store, inputs.listing) == want
    assert {r["source_file"]: r["count"] for r in read_published_table(spark, store).groupBy("source_file").count().collect()} == want
    assert published_lines(spark, store).count() == sum(want.values())


def test_a_run_saves_only_what_it_changes(spark):
    inputs = landing(spark)
    store = IngestStore(new_work_dir(spark, "t-changes"))
    for _ in range(3):  # the second and third run try the two failed files again, to no avail
        run_ingest(spark, inputs, store)
    log = spark.read.parquet(store.state).where("base_name IS NOT NULL").groupBy("run_id").count()
    assert {r["run_id"]: r["count"] for r in log.collect()} == {1: 2, 2: 4}
    assert saved_state(spark, store)[2] == ["bad-1709596800.gz", "empty-1709683200.gz", "gone.gz"]
    assert not glob.glob(os.path.join(store.root, "stage", "*", "*", "*"))


def test_replayed_runs_take_each_file_at_the_first_mark_that_covers_it(spark):
    marks = [(2, 100.0), (3, 50.0), (5, 300000.5), (7, 300000.5), (8, 900000.0)]  # run 3 was saved with an older mark
    state = spark.createDataFrame([(r, None, m, [], []) for r, m in marks], STATE_SCHEMA)
    times = {"old": -7.0, "first": 100.0, "second": 100.5, "edge": 300000.5, "later": 300001.0, "new": 900000.1}
    files = [(f"{n}.gz", dt.datetime.fromtimestamp(t, dt.timezone.utc), 1) for n, t in times.items()]
    listing = spark.createDataFrame(files, LISTING_SCHEMA)
    want = {"old": 2, "first": 2, "second": 5, "edge": 5, "later": 8, "new": 9}
    for status, later in (("processed", []), ("failed", [2, 3, 5, 7, 8, 9])):
        ledger_rows = spark.createDataFrame(
            [(f"{n}.gz", 0, 0, 0, 0, status, status) for n in times],
            "source_file string, modified_at bigint, n_lines bigint, n_valid bigint, n_poison bigint, status string, strict_status string",
        )
        got = {}
        for r in replayed_attempts(ledger_rows, listing, state).collect():
            got.setdefault(r["source_file"][:-3], []).append(r["run_id"])
        assert {n: sorted(r) for n, r in got.items()} == {n: [r, *(x for x in later if x > r)] for n, r in want.items()}
    assert {r["run_id"] for r in replayed_attempts(ledger_rows, listing, state.limit(0)).collect()} == {1}


def test_only_a_line_feed_ends_a_line(spark, tmp_path):
    with gzip.open(tmp_path / "edge-1.gz", "wb") as f:
        f.write(b"one\rpart\r\ntwo\n")
    assert sorted(r["value"] for r in read_gzip_lines(spark, str(tmp_path)).collect()) == ["one\rpart", "two"]
