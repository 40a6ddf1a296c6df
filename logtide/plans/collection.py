"""Rewriting the stored event collection: by event day, or with refreshed agent details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import utc_day
from logtide.operators.events import event_json_column
from logtide.operators.metrics import filter_time_range

DAY_TABLE_SCHEMA = (
    "file_name string, url string, user_id string, timestamp bigint, latitude double, longitude double, city string, "
    "country string, agent string, browser_family string, os_family string, mobile boolean, day date"
)


def write_events_by_day(events: DataFrame, path: str) -> None:
    """Store events in one folder per UTC day of their timestamp, whatever file they came from.

    Events outside the years 1 to 9999 share one folder without a day.  Days
    that are written again are replaced, so writing a collection twice adds
    nothing.  The rebalance gathers a day's events in few files and
    splits a day that is too large for one task.
    """
    dated = events.withColumn("day", utc_day(F.col("timestamp"))).hint("rebalance", F.col("day"))
    out = dated.sortWithinPartitions("day", "timestamp").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy("day").parquet(path)


def read_events_by_day(spark: SparkSession, path: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Stored events with ``start <= timestamp <= end``; only the folders of the days in the range are read."""
    events = filter_time_range(spark.read.schema(DAY_TABLE_SCHEMA).parquet(path), start, end)
    always = F.lit(True)  # events and bounds outside the calendar have no day to compare
    first, last = (F.lit(None).cast("date") if t is None else utc_day(F.lit(t)) for t in (start, end))
    day = F.col("day")
    open_ended = F.coalesce(day >= first, always) & F.coalesce(day <= last, always)
    # between two days of the calendar lie no events without a day, so that their folder is not read either
    return events.where(F.when(first.isNotNull() & last.isNotNull(), (day >= first) & (day <= last)).otherwise(open_ended))


def day_summary(events: DataFrame) -> DataFrame:
    """Events, event files and the first and last timestamp of every stored day."""
    return events.groupBy("day").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def write_event_lines(events: DataFrame, path: str) -> None:
    """Write events as gzipped JSON lines in the published shape, one folder per event file.

    Read back, every event has the same values; a location without any value
    is written as not available.
    """
    located = F.coalesce("latitude", "longitude").isNotNull() | F.coalesce("city", "country").isNotNull()
    lines = events.withColumnRenamed("agent", "user_agent").select("file_name", event_json_column(located).alias("value"))
    by_file = lines.hint("rebalance", F.col("file_name"))
    by_file.write.option("compression", "gzip").partitionBy("file_name").text(path)
