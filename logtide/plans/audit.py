"""Tracing landing files through the ingest state to the event collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import base_name, epoch_seconds_double
from logtide.plans.state import current_run

FIRST_MARK = 1_000_000_000.0  # the mark before any run


def log_name(path: Column) -> Column:
    """A file's name as the state and the event collection share it: without its folders and one final '.gz'."""
    return F.regexp_replace(base_name(path), r"\.gz\z", "")


def audit_lost_logs(ledger: DataFrame, listing: DataFrame, state: DataFrame, events: DataFrame) -> DataFrame:
    """``source_file, n_valid, n_published, finding`` for every row of ``file_ledger``.

    ``finding`` is the first that applies: ``no_events`` in the log, ``published``,
    ``waiting`` for the next run, ``failed`` by the state, ``lost`` although the
    state says that it was processed, or ``skipped`` by every run.  Names are
    joined after counting, so neither a large file nor a frequent name is gathered.
    """
    run = current_run(state)
    mark = F.lit(run.agg(F.coalesce(F.max("final_date"), F.lit(FIRST_MARK))).first()[0])

    def listed(column: str) -> DataFrame:
        names = run.select(F.explode(column).alias("name")).select(log_name(F.col("name")).alias("name"))
        return names.distinct().withColumn(column, F.lit(True))

    published = events.groupBy("file_name").agg(F.count("*").alias("n"))
    published = published.groupBy(log_name(F.col("file_name")).alias("name")).agg(F.sum("n").alias("n_published"))
    logs = ledger.select("source_file", "n_valid", log_name(F.col("source_file")).alias("name"))
    logs = logs.join(listing.select(F.col("path").alias("source_file"), "modified_at"), "source_file")
    for found in (published, listed("not_processed_files"), listed("processed_files")):
        logs = logs.join(found, "name", "left")
    n_published = F.coalesce("n_published", F.lit(0))
    finding = (
        F.when(F.col("n_valid") == 0, "no_events")
        .when(n_published > 0, "published")
        .when(epoch_seconds_double(F.col("modified_at")) > mark, "waiting")
        .when(F.col("not_processed_files"), "failed")
        .when(F.col("processed_files"), "lost")
        .otherwise("skipped")
    )
    return logs.select("source_file", "n_valid", n_published.alias("n_published"), finding.alias("finding"))
