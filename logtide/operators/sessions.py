"""Visits: each user's events cut where nothing happened for some time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import url_domain
from logtide.session import materialize

GAP = 1800  # seconds without activity that end a visit
SLICE = 3600  # seconds of a user's events that are ordered in one task, at least


def _apart(later: Column, earlier: Column, gap: int) -> Column:
    """Whether two times lie more than ``gap`` seconds apart; true without an earlier one."""
    return F.coalesce(F.try_subtract(later, earlier) > gap, F.lit(True))


def user_sessions(events: DataFrame, gap: int = GAP) -> DataFrame:
    """``user_id, started_at, ended_at, n_events, n_domains`` of every visit; events without a user do not count.

    One user may hold a large part of all events.  So each user's time is cut
    into slices, the events are ordered within a slice only, and what remains are
    pieces of visits, at most a few per slice, which are put together per user.
    """
    named = events.where(F.col("user_id").isNotNull()).select("user_id", "timestamp", url_domain(F.col("url")).alias("domain"))
    counted = named.groupBy("user_id", "timestamp", "domain").agg(F.count("*").alias("n"))
    sliced = counted.withColumn("slice", F.expr(f"timestamp div {max(gap, SLICE)}"))
    in_slice = Window.partitionBy("user_id", "slice").orderBy("timestamp")
    begins = _apart(F.col("timestamp"), F.lag("timestamp").over(in_slice), gap).cast("int")
    key = ["user_id", "slice", "piece"]
    rows = sliced.withColumn("begins", begins).withColumn("piece", F.sum("begins").over(in_slice))
    rows = rows.groupBy(*key, "domain").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.sum("n").alias("n"))
    rows = materialize(rows, "visit-pieces")

    pieces = rows.groupBy(*key).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_user = Window.partitionBy("user_id").orderBy("first")
    starts = F.when(_apart(F.col("first"), F.lag("last").over(by_user), gap), F.col("first"))
    pieces = pieces.withColumn("starts", starts).withColumn("started_at", F.max("starts").over(by_user)).select(*key, "started_at")
    # there are about as many pieces as events, too many to be sent to every executor, however small Spark takes them to be
    visited = rows.join(pieces.hint("merge"), key).groupBy("user_id", "started_at", "domain")
    return (
        visited.agg(F.max("last").alias("last"), F.sum("n").alias("n"))
        .groupBy("user_id", "started_at")
        .agg(F.max("last").alias("ended_at"), F.sum("n").alias("n_events"), F.count("domain").alias("n_domains"))
    )
