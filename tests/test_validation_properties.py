"""Reject reasons of generated lines whose every field is known to be right or wrong.

The lines are made up for the test: valid fields mixed with damaged ones.
"""

from __future__ import annotations

from builders import HOST, PATH, USER, lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logtide.operators import validate

# Every value with its verdict: "ok", "bad", or "unreal" for the right shape without being a real date or time.
DATES = {
    "2024-03-05": "ok", "2024-02-29": "ok", "9999-12-31": "ok", "2024-02-30": "unreal", "2023-02-29": "unreal", "0000-01-01": "unreal",
    "2024-03-05x": "unreal", "2024/03/05": "bad", "2024-3-05": "bad", "": "bad",
}
TIMES = {
    "10:00:00": "ok", "23:59:59": "ok", "00:00:00": "ok", "24:00:00": "unreal", "23:60:00": "unreal", "23:59:60": "unreal",
    "10:00:00Z": "unreal", "10:00:00 ": "unreal", "100000": "bad", "1:00:00": "bad",
}
USERS = {USER: "ok", USER + "Z": "ok", USER.upper(): "ok", USER[:39]: "bad", "é" + USER[1:]: "bad", "-" * 40: "bad"}
URLS = {
    f"http://{HOST}/{PATH}": "ok", f"https://{HOST}/{PATH}/x?q=1": "ok", f"https://{HOST.upper()}/{PATH}": "ok",
    f"ftp://{HOST}/{PATH}": "bad", f"http://{HOST[:39]}/{PATH}": "bad", f"HTTP://{HOST}/{PATH}": "bad", f"http://{HOST}//{PATH}": "bad",
}
IPS = {
    "1.2.3.4": "ok", "-": "ok", "1. 2.3.4": "ok", "9.9.9.9, 1.2.3.4": "ok", "999.1.1.1": "ok", " - ": "bad", "": "bad",
    "1.2.3.4,": "bad", "::1": "bad", "unknown": "bad", "1.2.3": "bad", "1.2.3.4.5": "bad", "1,2": "bad",
}
AGENTS = ["Mozilla/5.0", "", 'a "quoted" agent', None]


def expected_reason(parts) -> str | None:
    """The first wrong field of a line; an unreal time counts after all fields, a missing agent last."""
    date, time, user, url, ip, agent, extra, _ = parts
    fields = {"date": DATES[date], "time": TIMES[time], "user_id": USERS[user], "url": URLS[url], "ip": IPS[ip]}
    for name, verdict in fields.items():
        if verdict == "bad":
            return f"bad_{name}"
    if "unreal" in fields.values():
        return "bad_timestamp"
    return "missing_user_agent" if agent is None and not extra else None


line_parts = st.tuples(
    *(st.sampled_from(list(values)) for values in (DATES, TIMES, USERS, URLS, IPS, AGENTS)), st.booleans(), st.booleans()
)


def render(parts) -> str:
    date, time, user, url, ip, agent, extra, crlf = parts
    fields = [date, time, user, url, ip] + ([] if agent is None else [agent]) + (["seventh"] if extra else [])
    return "\t".join(fields) + ("\r" if crlf else "")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_parts, min_size=50, max_size=200))
def test_reasons_match_the_rules(spark, parts):
    values = [render(p) for p in parts]
    parsed = validate.parse_lines(lines_df(spark, values)).select("line_no", "reason").collect()
    got = [r["reason"] for r in sorted(parsed, key=lambda r: r["line_no"])]
    assert got == [expected_reason(p) for p in parts]
