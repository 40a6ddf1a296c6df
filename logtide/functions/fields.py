"""Column expressions for raw access-log lines.

Every function here returns a ``Column`` built only from Spark's built-in
functions, so it runs inside whole-stage code generation and never calls
Python per row.  The shapes below are the accepted forms of the six
tab-separated fields of an access-log line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field shapes.  Each check anchors at the start of the field only, so
# trailing text passes; the IP item pattern must match a whole item.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_SHAPE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}"
USER_ID_SHAPE = r"^[A-Za-z0-9]{40}"
URL_SHAPE = r"^https?://[A-Za-z0-9]{40}/[A-Za-z0-9]{40}"
IP_ITEM_SHAPE = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# The text of a line's date and time, read as one wall-clock time; nothing
# may follow the seconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
EXACT_TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Order in which a line's reject reason is decided; the first that applies wins.
REJECT_REASONS = (
    "too_few_fields",
    "bad_date",
    "bad_time",
    "bad_user_id",
    "bad_url",
    "bad_ip",
    "bad_timestamp",
    "missing_user_agent",
)
POISON_REASONS = ("bad_timestamp", "missing_user_agent")

# Epoch seconds of the first and last second of the years 1 to 9999.
CALENDAR = (-62135596800, 253402300799)

FIELD_NAMES = ("date", "time", "user_id", "url", "ip", "user_agent")


def strip_trailing_cr(value: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def split_fields(line: Column) -> Column:
    """Split a line on every tab, keeping empty pieces (an empty line gives one piece)."""
    return F.split(line, "\t", -1)


def field(fields: Column, index: int) -> Column:
    """Piece ``index`` (0-based) of a split line, or null when the line is shorter."""
    return F.get(fields, index)


def _shape(c: Column, pattern: str) -> Column:
    return F.coalesce(c.rlike(pattern), F.lit(False))


def date_shape_ok(date: Column) -> Column:
    return _shape(date, DATE_SHAPE)


def time_shape_ok(time: Column) -> Column:
    return _shape(time, TIME_SHAPE)


def user_id_ok(user_id: Column) -> Column:
    return _shape(user_id, USER_ID_SHAPE)


def url_ok(url: Column) -> Column:
    return _shape(url, URL_SHAPE)


def ip_items(ip: Column) -> Column:
    """The IP list with every space deleted, split on commas."""
    return F.split(F.replace(ip, F.lit(" "), F.lit("")), ",", -1)


def ip_list_ok(ip: Column) -> Column:
    """True for exactly '-' or a comma list whose every item is a dotted quad.

    Octets are not range-checked here; an octet above 255 only makes the
    address unknown to the geo lookup.
    """
    quads = F.forall(ip_items(ip), lambda item: item.rlike(IP_ITEM_SHAPE))
    return F.coalesce((ip == F.lit("-")) | quads, F.lit(False))


def event_timestamp(date: Column, time: Column, zone: str = "UTC") -> Column:
    """Epoch seconds of ``date time`` read in ``zone``; null unless it is a real time.

    The zone is part of the parsed text, so the result does not depend on the
    session time zone.  Anything after the seconds, hour 24, second 60,
    February 30 and year 0000 all give null.
    """
    wall = F.concat_ws(" ", date, time)
    exact = wall.rlike(EXACT_TIMESTAMP_SHAPE) & ~date.startswith("0000")
    ts = F.try_to_timestamp(F.concat_ws(" ", wall, F.lit(zone)), F.lit(TIMESTAMP_FORMAT + " VV"))
    return F.when(exact, F.unix_seconds(ts))


def effective_ip(ip: Column) -> Column:
    """The address that decides the location: the last list item, null for '-'."""
    return F.when(ip == F.lit("-"), F.lit(None).cast("string")).otherwise(F.try_element_at(ip_items(ip), F.lit(-1)))


def ip_number(ip_text: Column) -> Column:
    """A dotted quad as an unsigned 32-bit integer, null when any octet exceeds 255."""
    octets = F.split(ip_text, r"\.", -1)
    parts = [F.try_element_at(octets, F.lit(i)).try_cast("bigint") for i in (1, 2, 3, 4)]
    in_range = F.size(octets) == 4
    for p in parts:
        in_range = in_range & p.between(0, 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(in_range, value)


def url_domain(url: Column) -> Column:
    """The second-to-last '/'-separated piece of a URL, exactly as written."""
    return F.try_element_at(F.split(url, "/", -1), F.lit(-2))


def range_condition(ts: Column, start: int | None, end: int | None) -> Column:
    """Whether ``ts`` lies in an inclusive range; a missing bound is unbounded."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start))
    if end is not None:
        cond = cond & (ts <= F.lit(end))
    return cond


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session time zone.

    Null outside the years 1 to 9999, as for a time that was written in microseconds.
    """
    in_calendar = epoch_seconds.between(F.lit(CALENDAR[0]), F.lit(CALENDAR[1]))
    return F.date_from_unix_date(F.floor(F.when(in_calendar, epoch_seconds) / F.lit(86400)).cast("int"))


def base_name(path: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def path_partitions(path: Column) -> dict[str, Column]:
    """Year, month, day and source name: the last three directories and the base name."""
    pieces = F.split(path, "/", -1)
    return {
        "year": F.try_element_at(pieces, F.lit(-4)),
        "month": F.try_element_at(pieces, F.lit(-3)),
        "day": F.try_element_at(pieces, F.lit(-2)),
        "source_name": F.try_element_at(pieces, F.lit(-1)),
    }


def epoch_seconds_double(ts: Column) -> Column:
    """A timestamp as epoch seconds with fractions kept."""
    return F.unix_micros(ts).cast("double") / F.lit(1_000_000.0)


def file_path() -> Column:
    """Path of the file a row was read from, as a listing shows it (``_metadata`` has it URL-encoded)."""
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^file:///", "file:/")
