"""Splitting and validating raw log lines.

``parse_lines`` adds every derived column in one projection; the public
functions select from it, and Catalyst drops whatever a caller does not use.
A line is valid when it has at least six fields, passes the five field
checks and its date and time form a real time.  Lines that pass the field
checks but fail the last two rules are *poison*: the original job failed
their whole file, which ``strict`` mode of the ingest keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import (
    FIELD_NAMES,
    POISON_REASONS,
    date_shape_ok,
    event_timestamp,
    field,
    ip_list_ok,
    split_fields,
    strip_trailing_cr,
    time_shape_ok,
    url_ok,
    user_id_ok,
)


def reject_reason(n_fields: Column, checks: dict[str, Column], timestamp: Column) -> Column:
    """The first failing rule of a line, or null for a valid line."""
    return (
        F.when(n_fields < 5, F.lit("too_few_fields"))
        .when(~checks["date_ok"], F.lit("bad_date"))
        .when(~checks["time_ok"], F.lit("bad_time"))
        .when(~checks["user_id_ok"], F.lit("bad_user_id"))
        .when(~checks["url_ok"], F.lit("bad_url"))
        .when(~checks["ip_ok"], F.lit("bad_ip"))
        .when(timestamp.isNull(), F.lit("bad_timestamp"))
        .when(n_fields == 5, F.lit("missing_user_agent"))
    )


def parse_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add fields, checks, ``timestamp`` and ``reason`` to ``source_file, line_no, value`` rows."""
    clean = strip_trailing_cr(F.col("value"))
    df = lines.withColumn("_fields", split_fields(clean))
    cols = {"n_fields": F.size("_fields").cast("int")}
    for i, name in enumerate(FIELD_NAMES):
        cols[name] = field(F.col("_fields"), i)
    df = df.withColumns(cols)
    checks = {
        "date_ok": date_shape_ok(F.col("date")),
        "time_ok": time_shape_ok(F.col("time")),
        "user_id_ok": user_id_ok(F.col("user_id")),
        "url_ok": url_ok(F.col("url")),
        "ip_ok": ip_list_ok(F.col("ip")),
    }
    df = df.withColumns(checks)
    ts = F.when(F.col("date_ok") & F.col("time_ok"), event_timestamp(F.col("date"), F.col("time"), zone))
    df = df.withColumn("timestamp", ts)
    named = {k: F.col(k) for k in checks}
    df = df.withColumn("reason", reject_reason(F.col("n_fields"), named, F.col("timestamp")))
    return df.withColumn("poison", F.coalesce(F.col("reason").isin(*POISON_REASONS), F.lit(False))).drop("_fields")


def evaluated_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` reduced to ``columns``, each evaluated once per row.

    Catalyst rewrites a filter on a derived column into the expressions that
    derive it and moves it below them, so the parse would run twice: once to
    filter and once to project.  A one-element ``inline`` keeps a later
    filter above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def split_log_fields(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).select("source_file", "line_no", "n_fields", *FIELD_NAMES)


def field_check(lines: DataFrame, check: str) -> DataFrame:
    """One of ``date_ok``, ``time_ok``, ``user_id_ok``, ``url_ok``, ``ip_ok`` per line, as ``ok``."""
    return parse_lines(lines).select("source_file", "line_no", F.col(check).alias("ok"))


def line_timestamps(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Epoch seconds of every line whose date and time have the right shape; null if not a real time."""
    cols = ["source_file", "line_no", "timestamp", "date_ok", "time_ok"]
    parsed = evaluated_once(parse_lines(lines, zone), cols)
    return parsed.where(F.col("date_ok") & F.col("time_ok")).select("source_file", "line_no", "timestamp")


VALID_COLUMNS = ["source_file", "line_no", "timestamp", "user_id", "url", "ip", "user_agent"]


def filter_valid_rows(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    parsed = evaluated_once(parse_lines(lines, zone), [*VALID_COLUMNS, "reason"])
    return parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def reject_quarantine(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every rejected line with the first rule it failed and the line unchanged."""
    parsed = evaluated_once(parse_lines(lines, zone), ["source_file", "line_no", "reason", "value"])
    return parsed.where(F.col("reason").isNotNull())


def reject_reason_counts(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Rejected lines per source file and reason (partial aggregation before the shuffle)."""
    return (
        reject_quarantine(lines, zone)
        .groupBy("source_file", "reason")
        .agg(F.count("*").alias("n_lines"))
    )


def line_status_counts(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Lines per reason, with 'valid' for kept lines; the counts sum to all lines."""
    return (
        parse_lines(lines, zone)
        .select(F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"))
        .groupBy("reason")
        .agg(F.count("*").alias("n_lines"))
    )
