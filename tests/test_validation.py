"""Line splitting, field checks, timestamps and reject reasons on small literal lines."""

from __future__ import annotations

import pytest
from builders import HOST, PATH, USER, line, lines_df

from logtide.operators import validate


def reasons(spark, values):
    parsed = validate.parse_lines(lines_df(spark, values)).orderBy("line_no")
    return [r["reason"] for r in parsed.select("reason").collect()]


def test_a_plain_line_is_valid(spark):
    assert reasons(spark, [line()]) == [None]


@pytest.mark.parametrize(
    "value, expected",
    [
        (line(user=USER + "x"), None),  # a 41-character id passes and is kept whole
        (line(extra=("seventh",)), None),
        (line(agent=""), None),
        (line(agent='say "hi"'), None),
        ("", "too_few_fields"),
        (line(date="2024/03/05"), "bad_date"),
        (line(date="2024-03-05junk"), "bad_timestamp"),
        (line(time="100000"), "bad_time"),
        (line(user=USER[:39]), "bad_user_id"),
        (line(user="ü" + USER[1:]), "bad_user_id"),
        (line(url=f"ftp://{HOST}/{PATH}"), "bad_url"),
        (line(url=f"http://{HOST}//{PATH}"), "bad_url"),
        (line(url=f"HTTP://{HOST}/{PATH}"), "bad_url"),
        (line(url=f"http://{HOST.upper()}/{PATH}?q=1"), None),
        (line(ip="-"), None),
        (line(ip="999.1.1.1"), None),
        (line(ip="1. 2.3.4"), None),
        (line(ip="1.2.3.4, 5.6.7.8"), None),
        (line(ip=""), "bad_ip"),
        (line(ip=" - "), "bad_ip"),
        (line(ip="1.2.3.4,"), "bad_ip"),
        (line(ip="::1"), "bad_ip"),
        (line(ip="unknown"), "bad_ip"),
        (line(time="24:00:00"), "bad_timestamp"),
        (line(time="23:59:60"), "bad_timestamp"),
        (line(time="17:01:01Z"), "bad_timestamp"),
        (line(time="17:01:01 "), "bad_timestamp"),
        (line(date="2024-02-30"), "bad_timestamp"),
        (line(date="0000-03-05"), "bad_timestamp"),
        (line(agent=None), "missing_user_agent"),
        ("\t".join(["2024-03-05", "10:00:00", USER, "x"]), "too_few_fields"),
    ],
)
def test_reject_reasons(spark, value, expected):
    assert reasons(spark, [value]) == [expected]


def test_reason_order_first_failing_rule_wins(spark):
    # Bad date and bad IP together: the date is tested first.
    assert reasons(spark, [line(date="2024/03/05", ip="nope")]) == ["bad_date"]
    # Five fields and an impossible time: the timestamp is tested first.
    assert reasons(spark, [line(date="2024-02-30", agent=None)]) == ["bad_timestamp"]


def test_trailing_carriage_return_is_removed_once(spark):
    df = validate.split_log_fields(lines_df(spark, [line(agent="ua\r"), line(agent="ua\r\r")]))
    got = [r["user_agent"] for r in df.orderBy("line_no").collect()]
    assert got == ["ua", "ua\r"]


def test_split_keeps_empty_pieces_and_counts_fields(spark):
    df = validate.split_log_fields(lines_df(spark, ["", "a\t\tb", line(extra=("x", "y"))])).orderBy("line_no")
    rows = df.collect()
    assert [r["n_fields"] for r in rows] == [1, 3, 8]
    assert rows[1]["time"] == "" and rows[1]["user_id"] == "b" and rows[1]["url"] is None
    assert rows[2]["user_agent"] == line().split("\t")[5]


def test_timestamp_is_utc_epoch_whatever_the_session_zone(spark):
    values = [line(date="2014-10-12", time="17:01:01")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = validate.filter_valid_rows(lines_df(spark, values)).first()["timestamp"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ts == 1413133261


def test_zone_parameter_shifts_the_epoch(spark):
    values = [line(date="2024-03-01", time="10:00:00")]
    utc = validate.filter_valid_rows(lines_df(spark, values)).first()["timestamp"]
    paris = validate.filter_valid_rows(lines_df(spark, values), zone="Europe/Paris").first()["timestamp"]
    assert utc - paris == 3600


def test_valid_plus_rejected_is_all_lines(spark, sf001):
    from logtide.sources.tables import read_table

    lines = read_table(spark, sf001, "access_lines")
    n_valid = validate.filter_valid_rows(lines).count()
    n_rejected = validate.reject_quarantine(lines).count()
    assert n_valid + n_rejected == lines.count()
    counts = {r["reason"]: r["n_lines"] for r in validate.line_status_counts(lines).collect()}
    assert counts["valid"] == n_valid
    assert sum(counts.values()) == lines.count()


def test_repeated_lines_stay_repeated(spark):
    df = validate.filter_valid_rows(lines_df(spark, [line(), line()]))
    assert df.count() == 2
