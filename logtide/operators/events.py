"""Enriched events: assembly from valid lines and the published JSON shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators.agents import AgentRules, with_agent_details
from logtide.operators.geo import DEFAULT_BROADCAST_MAX_ROWS, enrich_geo, with_ip_number
from logtide.sources.events import SENTINEL

EVENT_RECORD_COLUMNS = (
    "source_file",
    "line_no",
    "url",
    "user_id",
    "timestamp",
    "latitude",
    "longitude",
    "city",
    "country",
    "user_agent",
    "browser_family",
    "os_family",
    "mobile",
)


def enrich_lines(
    valid: DataFrame,
    geo: DataFrame,
    rules: AgentRules,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Valid lines plus ``found``, the location and the agent details; one row per input row."""
    located = enrich_geo(with_ip_number(valid), geo, broadcast_max_rows=broadcast_max_rows)
    return with_agent_details(located, rules)


def build_event_record(
    valid: DataFrame,
    geo: DataFrame,
    rules: AgentRules,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The enriched event of each valid line; the raw date, time and IP are not carried."""
    return enrich_lines(valid, geo, rules, broadcast_max_rows).select(*EVENT_RECORD_COLUMNS)


def double_text(x: Column) -> Column:
    """A double as text that reads back to the same value."""
    return x.cast("string")


def fill_not_available(enriched: DataFrame) -> DataFrame:
    """Failed enrichment shown with the sentinel text instead of nulls.

    ``enriched`` needs ``found`` and the location and agent columns.  A found
    range copies its own nulls; only a failed lookup becomes the sentinel.
    """
    na = F.lit(SENTINEL)
    found = F.col("found")
    return enriched.select(
        "source_file",
        "line_no",
        F.when(found, double_text(F.col("latitude"))).otherwise(na).alias("latitude_text"),
        F.when(found, double_text(F.col("longitude"))).otherwise(na).alias("longitude_text"),
        F.when(found, F.col("city")).otherwise(na).alias("city"),
        F.when(found, F.col("country")).otherwise(na).alias("country"),
        F.coalesce(F.col("browser_family"), na).alias("browser_family"),
        F.coalesce(F.col("os_family"), na).alias("os_family"),
    )


def _value_or_sentinel(found: Column, value: Column) -> Column:
    """A JSON value that is either the typed value (null kept) or the sentinel text."""
    return F.when(found, value.cast("variant")).otherwise(F.lit(SENTINEL).cast("variant"))


def event_json_column(found: Column | None = None) -> Column:
    """The published JSON line of an event row.

    ``timestamp`` is written as a number with one decimal place, as the
    collection has always stored it.  Location fields are the sentinel when
    no range was found; a null agent family or flag is the sentinel too.
    Null fields are written, never dropped.
    """
    if found is None:
        found = F.col("found")
    ua_found = F.col("mobile").isNotNull()
    location = F.struct(
        *[_value_or_sentinel(found, F.col(c)).alias(c) for c in ("latitude", "longitude", "city", "country")]
    )
    agent = F.struct(
        _value_or_sentinel(ua_found, F.col("mobile")).alias("mobile"),
        F.col("user_agent").alias("string"),
        F.coalesce(F.col("os_family"), F.lit(SENTINEL)).alias("os_family"),
        F.coalesce(F.col("browser_family"), F.lit(SENTINEL)).alias("browser_family"),
    )
    record = F.struct(
        F.col("url"),
        F.col("user_id"),
        F.col("timestamp").cast("decimal(20,1)").alias("timestamp"),
        location.alias("location"),
        agent.alias("user_agent"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def event_to_json(enriched: DataFrame) -> DataFrame:
    return enriched.select("source_file", "line_no", event_json_column().alias("json"))
