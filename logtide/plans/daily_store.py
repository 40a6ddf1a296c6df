"""Daily metrics that are kept up to date run by run, late events included.

Distinct and seen-once counts can't be added up over runs.  So every run stores how
often each user and domain occurs per day in its own files.  A later run reads these
counts for the days that it touches, never the old log lines.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.metrics import day_counts, device_pcts
from logtide.plans.store import has_outputs, save_runs

COUNT_SCHEMA = "run_id bigint, day date, user_id string, domain string, gid bigint, n bigint, n_mobile bigint, n_not_mobile bigint"
METRIC_SCHEMA = (
    "run_id bigint, day date, n_events bigint, users_distinct bigint, users_seen_once bigint, domains_distinct bigint, "
    "domains_seen_once bigint, mobile_pct double, not_mobile_pct double"
)
METRIC_COLUMNS = tuple(c.split()[0] for c in METRIC_SCHEMA.split(", "))


def update_daily_metrics(events: DataFrame, run_ids: list[int], root: str) -> DataFrame:
    """Add the events of new runs to the store in ``root``; returns all its rows, one per run and day with events of the run.

    ``events`` has the events of the runs ``run_ids`` and their ``run_id``.  A row holds the day's metrics over this
    and all lower-numbered runs.  Several runs can be added at once, with the same result as one by one.  A run that
    is added again replaces its own counts and rows and corrects those of later runs; without events it changes nothing.
    """
    spark = events.sparkSession
    counts_dir, metrics_dir = os.path.join(root, "counts"), os.path.join(root, "metrics")
    save_runs(day_counts(events, "run_id"), counts_dir)
    if run_ids and has_outputs(spark, counts_dir, "run_id"):
        stored = spark.read.schema(COUNT_SCHEMA).parquet(counts_dir)
        changed = F.col("run_id") >= min(run_ids)
        days = stored.where(changed & (F.col("gid") == 3)).select("day").distinct()
        save_runs(_running(stored.join(days, "day", "left_semi")).where(changed), metrics_dir)
    if not has_outputs(spark, metrics_dir, "run_id"):
        return spark.createDataFrame([], METRIC_SCHEMA)
    return spark.read.schema(METRIC_SCHEMA).parquet(metrics_dir).select(*METRIC_COLUMNS)


def _running(counts: DataFrame) -> DataFrame:
    """The metrics of every day after each of its runs.

    Each run changes a count of keys only by the keys that it has itself: new ones, and those that had one event before.
    """
    so_far = F.sum("n").over(Window.partitionBy("day", "gid", "user_id", "domain").orderBy("run_id"))
    rows = counts.withColumn("after", so_far).withColumn("before", F.col("after") - F.col("n"))

    def keys(gid: int, key: str) -> tuple[Column, Column]:
        own = (F.col("gid") == gid) & F.col(key).isNotNull()
        once = F.count_if(own & (F.col("after") == 1)) - F.count_if(own & (F.col("before") == 1))
        return F.count_if(own & (F.col("before") == 0)), once

    changes = dict(zip(METRIC_COLUMNS[3:7], (*keys(1, "user_id"), *keys(2, "domain")), strict=True))
    for name, column in (("n_events", "n"), ("m", "n_mobile"), ("nm", "n_not_mobile")):
        changes[name] = F.sum(F.when(F.col("gid") == 3, F.col(column)))
    by_day = Window.partitionBy("day").orderBy("run_id")
    changed = rows.groupBy("run_id", "day").agg(*[c.alias(name) for name, c in changes.items()])
    totals = changed.select("run_id", "day", *[F.sum(name).over(by_day).alias(name) for name in changes])
    mobile, not_mobile = device_pcts(F.col("m"), F.col("nm"), F.col("n_events"))
    return totals.select(*METRIC_COLUMNS[:7], mobile.alias("mobile_pct"), not_mobile.alias("not_mobile_pct"))
