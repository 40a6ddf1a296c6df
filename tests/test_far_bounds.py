"""Requests whose bounds lie far outside the calendar; all rows are made up for the test."""

from __future__ import annotations

from logtide.plans.requests import answer_range_requests


def test_one_far_off_bound_stops_no_answer(spark):
    bounds = [("0", "1709596800000000"), ("150", "9223372036854775807"), ("-9223372036854775808", "150"), ("100", "200")]
    requests = spark.createDataFrame(
        [(i, "/users/unique/", a, b) for i, (a, b) in enumerate(bounds)],
        "request_id long, route string, start_date string, end_date string",
    )
    events = spark.createDataFrame(
        [(100, "u1"), (200, "u2"), (5_000_000_000_000, "u3")], "timestamp long, user_id string"
    ).selectExpr("timestamp", "user_id", "'http://h/p' url", "'b' browser_family", "'o' os_family", "true mobile")
    found = {r.request_id: (r.status, float(r.value)) for r in answer_range_requests(requests, events).collect()}
    assert found == {0: ("ok", 3.0), 1: ("ok", 2.0), 2: ("ok", 1.0), 3: ("ok", 2.0)}
