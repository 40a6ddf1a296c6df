"""The published event collection: JSON lines, one enriched event per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import base_name
from logtide.functions.fields import file_path, range_condition

SENTINEL = "Not available"

# Variant type names of JSON numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# The parts of an event object that the columns below are read from.
_EVENT_SHAPE = (
    "array<struct<url variant, user_id variant, timestamp variant, "
    "location struct<latitude variant, longitude variant, city variant, country variant>, "
    "user_agent struct<mobile variant, string variant, os_family variant, browser_family variant>>>"
)

EVENT_COLUMNS = (
    "file_name",
    "url",
    "user_id",
    "timestamp",
    "latitude",
    "longitude",
    "city",
    "country",
    "agent",
    "browser_family",
    "os_family",
    "mobile",
)


def _at(doc: Column, path: str) -> Column:
    """The JSON value at ``path`` as a variant, or null when it is missing."""
    return F.try_variant_get(doc, path, "variant")


def _json_text(v: Column) -> Column:
    """A JSON string as text; any other JSON type gives null."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), v.cast("string"))


def _detail_text(v: Column) -> Column:
    """A location or agent text field: the sentinel text also means null."""
    text = _json_text(v)
    return F.when(text != F.lit(SENTINEL), text)


def _json_number(v: Column) -> Column:
    """A JSON number as a double; any other JSON type gives null."""
    kind = F.schema_of_variant(v)
    return F.when(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"), v.cast("double"))


def _json_bool(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == F.lit("BOOLEAN"), v.cast("boolean"))


def strip_apostrophes(value: Column) -> Column:
    """Delete every ASCII apostrophe and change nothing else."""
    return F.translate(value, "'", "")


def parse_event_lines(lines: DataFrame, value_col: str = "value", file_col: str = "file_name") -> DataFrame:
    """Typed events from JSON lines; lines that are not a whole JSON object with a numeric timestamp give no row.

    Each line is parsed once into a variant, which is null for blank, cut-off
    or otherwise malformed text; every field is then read from it with its
    JSON type checked.  The timestamp drops any fraction.  In ``location`` and
    ``user_agent`` the sentinel text, a JSON null, a missing key or a value of
    the wrong JSON type all become null.  Of a key that an object repeats, the
    last value counts.
    """
    # As the only element of an array, a document cannot be followed by other text.
    text = F.concat(F.lit("["), F.col(value_col), F.lit("]"))
    # A variant admits no repeated keys; only lines that it refuses are parsed by their shape.
    whole = F.coalesce(F.try_parse_json(text), F.to_variant_object(F.from_json(text, _EVENT_SHAPE)))
    doc = F.when(F.try_variant_get(whole, "$[1]", "variant").isNull(), F.try_variant_get(whole, "$[0]", "variant"))
    # The one-element inline keeps the filters below from being rewritten
    # into (and repeating) the parse.
    parsed = lines.select(F.col(file_col).alias("file_name"), F.inline(F.array(F.struct(doc.alias("doc")))))
    timestamp = _json_number(_at(F.col("doc"), "$.timestamp")).try_cast("bigint")
    parsed = parsed.withColumn("_ts", timestamp).where(F.col("_ts").isNotNull())
    d = F.col("doc")
    return parsed.select(
        "file_name",
        _json_text(_at(d, "$.url")).alias("url"),
        _json_text(_at(d, "$.user_id")).alias("user_id"),
        F.col("_ts").alias("timestamp"),
        _json_number(_at(d, "$.location.latitude")).alias("latitude"),
        _json_number(_at(d, "$.location.longitude")).alias("longitude"),
        _detail_text(_at(d, "$.location.city")).alias("city"),
        _detail_text(_at(d, "$.location.country")).alias("country"),
        _detail_text(_at(d, "$.user_agent.string")).alias("agent"),
        _detail_text(_at(d, "$.user_agent.browser_family")).alias("browser_family"),
        _detail_text(_at(d, "$.user_agent.os_family")).alias("os_family"),
        _json_bool(_at(d, "$.user_agent.mobile")).alias("mobile"),
    )


def scan_events_json(event_json: DataFrame, strip_quotes: bool = False) -> DataFrame:
    """Parse an ``event_json`` table (``file_name, value``) into typed events.

    ``strip_quotes`` deletes apostrophes before parsing, which is how the
    original metrics read the collection; it changes text values.
    """
    lines = event_json
    if strip_quotes:
        lines = lines.withColumn("value", strip_apostrophes(F.col("value")))
    return parse_event_lines(lines)


def read_event_files(
    spark: SparkSession, paths: list[str] | str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Read JSON-lines event files (plain or gzip) as ``file_name, value``.

    With a range, files are pruned by their name stamp as ``prune_by_stamp``
    defines it.  The test is on file metadata
    only, so Spark drops the excluded files while listing and never opens
    them; note that in-range events in a file stamped out of range are then
    missed (``stamp_pruning_loss`` measures how many).
    """
    df = spark.read.text(paths, lineSep="\n")
    if start is not None or end is not None:
        df = df.where(stamp_kept(file_stamp(F.col("_metadata.file_name")), start, end))
    return df.select(file_path().alias("file_name"), "value")


def file_stamp(file_name: Column) -> Column:
    """The integer after the last '-' of a file's base name, a '.gz' suffix removed first.

    Null when the name has no such integer.
    """
    name = F.regexp_replace(base_name(file_name), r"\.gz$", "")
    digits = F.regexp_extract(name, r"-([0-9]+)$", 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def stamp_kept(stamp: Column, start: int | None, end: int | None) -> Column:
    """Whether pruning keeps a file: it has no stamp, or one in the range widened by a second on both sides."""
    widened = range_condition(stamp, None if start is None else start - 1, None if end is None else end + 1)
    return stamp.isNull() | widened


def prune_by_stamp(event_json: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Event files kept by stamp pruning, with their stamps; a missing bound is unbounded."""
    files = event_json.select("file_name").distinct().withColumn("stamp", file_stamp(F.col("file_name")))
    return files.where(stamp_kept(F.col("stamp"), start, end))


def stamp_pruning_loss(event_json: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """In-range events that stamp pruning would miss because their file is stamped out of range.

    The stamp is a property of the file name, so it is computed per event
    row with no join.
    """
    ev = parse_event_lines(event_json).where(range_condition(F.col("timestamp"), start, end))
    lost = ~stamp_kept(file_stamp(F.col("file_name")), start, end)
    return ev.agg(F.count("*").alias("n_in_range"), F.count_if(lost).alias("n_lost"))
