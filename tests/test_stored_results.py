"""Domains with shared visitors, daily metrics kept up to date, and erased users, on small built inputs."""

from __future__ import annotations

import glob
import gzip
import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest

from logtide.operators import audience, metrics
from logtide.plans.daily_store import update_daily_metrics
from logtide.plans.erasure import erase_users, lines_naming

DAY = 86400


@pytest.mark.parametrize("slice_size", [1, 1000])
def test_audience_overlap_equals_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(audience, "SLICE", slice_size)
    rng = random.Random(4)
    visits = {(f"u{rng.randrange(12)}", f"d{int(rng.random() ** 2 * 15)}") for _ in range(70)}
    visits |= {("crawler", f"d{i}") for i in range(20)} | {("bot", f"d{i}") for i in range(5, 20)}
    visits |= {("", "d1"), ("", ""), ("u1", ""), ("U1", "D1"), (None, "d1"), (None, "d2")}
    rows = [(u, f"http://{d}/p") for u, d in visits] * 2 + [("u1", None), ("u2", "no-domain")]
    users = defaultdict(set)
    for u, d in visits:
        if u is not None:
            users[d].add(u)
    want = []
    for a, b in itertools.combinations(sorted(users), 2):
        both, either = len(users[a] & users[b]), len(users[a] | users[b])
        if both >= 2:
            want.append((a, b, both, len(users[a]), len(users[b]), both / either))
    found = audience.domain_audience_overlap(spark.createDataFrame(rows, "user_id string, url string")).collect()
    assert sorted(map(tuple, found)) == want and len(want) > 100


def test_runs_added_one_by_one_at_once_or_again_give_the_same_days(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        (run, f"u{rng.randrange(9)}", f"http://d{rng.randrange(6)}/p", max(0, run - rng.randrange(3)) * DAY + rng.randrange(DAY), rng.random() < 0.4)
        for run in (1, 2, 4, 5)
        for _ in range(12)
    ]
    events = spark.createDataFrame(rows, "run_id bigint, user_id string, url string, timestamp bigint, mobile boolean").cache()
    want = set()
    for run in (1, 2, 4, 5):
        days = {r[3] // DAY for r in rows if r[0] == run}
        known = metrics.daily_metrics(events.where(f"run_id <= {run}")).collect()
        want |= {(run, *r) for r in known if (r["day"] - min(k["day"] for k in known)).days + min(r[3] // DAY for r in rows if r[0] <= run) in days}

    def add(runs, name):
        return set(map(tuple, update_daily_metrics(events.where(events.run_id.isin(runs)), runs, str(tmp_path / name)).collect()))

    assert add([1, 2, 3, 4, 5], "at-once") == want
    for run in (1, 2, 3, 4):
        add([run], "one-by-one")
    assert add([5], "one-by-one") == want
    part = events.where("run_id = 2").limit(3)  # a run that was cut short at first
    update_daily_metrics(part, [2], str(tmp_path / "one-by-one"))
    assert add([2], "one-by-one") == want
    assert add([], "nothing") == set()


def test_erased_users_leave_every_line_that_names_them(spark, tmp_path):
    lines = [  # made-up ids
        ("a/1.gz", 1, "x\tu1\tk"), ("a/1.gz", 2, "keep u12"), ("a/1.gz", 3, ""), ("a/1.gz", 4, '{"user":"u1"'), ("a/1.gz", 5, "U1 u1x _u2_"),
        ("a/1.gz", 6, "keep\r"), ("a/1.gz", 7, "keep u12"), ("b/1.gz", 1, "u1"), ("b/1.gz", 2, "u1"), ("c.gz", 1, "éu3 other"), ("d.gz", 1, "nobody"),
    ]
    table = spark.createDataFrame(lines, "file string, line_no bigint, value string")
    users = spark.createDataFrame([("u1",), ("u2",), ("u3",), ("longer0",)], "user_id string")
    found = erase_users(table, users, str(tmp_path / "out"))
    assert Counter(map(tuple, found.collect())) == Counter([("a/1.gz", 4, 3), ("b/1.gz", 0, 2), ("c.gz", 0, 1), ("d.gz", 1, 0)])
    parts = sorted(glob.glob(str(tmp_path / "out" / "file=*" / "*.gz")))
    assert len({os.path.dirname(p) for p in parts}) == 1
    assert b"".join(gzip.open(p).read() for p in parts) == b"keep u12\n\nkeep\r\nkeep u12\n"
    nobody = erase_users(table, users.limit(0), str(tmp_path / "none")).collect()
    assert len(nobody) == 4 and not any(r["n_removed"] for r in nobody)
    with pytest.raises(ValueError, match="letters and digits"):
        erase_users(table, spark.createDataFrame([("u-1",)], "user_id string"), str(tmp_path / "bad"))


def test_lines_to_erase_are_known_by_short_digests(spark):
    lines = [("f", "x\tann7\ty"), ("f", "x\tann7\ty"), ("g", "ann7"), ("g", "ann77 Ann7"), ("g", None)]
    users = spark.createDataFrame([("ann7",), ("bob",)], "user_id string")
    found = lines_naming(spark.createDataFrame(lines, "file string, value string"), users).collect()
    want = {("f", b"x\tann7\ty"), ("g", b"ann7")}
    assert sorted((r.file, bytes(r.digest)) for r in found) == sorted((f, hashlib.sha256(v).digest()[:16]) for f, v in want)
