"""Running metrics kept up to date while events or landing lines stream in.

Each monitor is a stateful streaming aggregation in complete mode.  The
state store holds the per-key state (every distinct user, every family, every
reason) partitioned across tasks, and each micro-batch writes the full
current result to a table, so the table is always the answer over all input
seen so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.operators.validate import parse_lines
from logtide.sources.events import SENTINEL, parse_event_lines
from logtide.streaming.runner import overwrite_table, progress_dir, run_available_now


def run_users_distinct(events_stream: DataFrame, root: str) -> str:
    """Distinct users and all events so far; returns the folder of the one-row result.

    One query counts the events of every user (its state is one entry per
    user), so both totals always cover the same input.
    """
    per_user = parse_event_lines(events_stream).groupBy("user_id").agg(F.count("*").alias("n"))
    out = os.path.join(root, "users_distinct")
    write = overwrite_table(out)

    def write_totals(users: DataFrame, batch_id: int) -> None:
        n_events = F.coalesce(F.sum("n"), F.lit(0))
        write(users.agg(F.count("user_id").alias("n_users"), n_events.alias("n_events")), batch_id)

    run_available_now(per_user, progress_dir(root, "users"), write_totals, "complete")
    return out


def read_users_distinct(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("n_users", "n_events")


def run_browser_share(events_stream: DataFrame, root: str) -> str:
    """Events per browser family so far; the shares are computed over the current counts."""
    parsed = parse_event_lines(events_stream)
    family = F.coalesce(F.col("browser_family"), F.lit(SENTINEL)).alias("browser_family")
    counts = parsed.groupBy(family).agg(F.count("*").alias("n_events"))
    out = os.path.join(root, "browser_share")
    run_available_now(counts, progress_dir(root, "browser"), overwrite_table(out), "complete")
    return out


def read_browser_share(spark: SparkSession, out: str) -> DataFrame:
    counts = spark.read.parquet(out)
    total = F.sum("n_events").over(Window.partitionBy())
    return counts.select(
        "browser_family", F.col("n_events").cast("bigint"), (F.col("n_events") * F.lit(100.0) / total).alias("pct")
    )


def run_reject_monitor(lines_stream: DataFrame, root: str, zone: str = "UTC") -> str:
    """Lines per reject reason, and 'valid' for kept lines, so far."""
    reasons = parse_lines(lines_stream, zone).select(
        F.coalesce(F.col("reason"), F.lit("valid")).alias("reason")
    )
    counts = reasons.groupBy("reason").agg(F.count("*").alias("n_lines"))
    out = os.path.join(root, "reject_monitor")
    run_available_now(counts, progress_dir(root, "rejects"), overwrite_table(out), "complete")
    return out


def read_reject_monitor(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("reason", F.col("n_lines").cast("bigint"))
