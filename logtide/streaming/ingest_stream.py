"""The ingest as a file stream: every micro-batch runs the batch ingest steps on its lines.

The lines of a source file may arrive in several micro-batches.  So each
batch publishes its events in a folder of its own below the source file's,
and records its line counts per file; a file's status follows from the sum of
its counts.  A file without any valid line has no events to withhold, so no
batch needs to know the others.  A batch that is replayed after a failure
replaces its own folders and counts only.

When the available input is processed, the store's ledger gets a row for every
listed file that is new or whose counts have changed (``record_stream_ledger``).
Files that never produce a line (empty gzip objects) never reach a batch; their
rows come from the listing and say that they failed.  A store belongs either to a
stream or to batch runs, since their folders differ.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.agents import load_rules
from logtide.operators.files import file_line_stats, file_statuses, listing_is_small
from logtide.plans.ingest import by_file, stage_lines
from logtide.plans.ledger import LEDGER_COLUMNS, latest_ledger, read_ledger
from logtide.plans.store import IngestStore, path_exists, publish, publish_table, remove_stage, save_rejected, save_runs
from logtide.session import materialize
from logtide.sources.landing import list_source_files
from logtide.streaming.runner import progress_dir, run_available_now

COUNTS_SCHEMA = "source_file string, n_lines bigint, n_valid bigint, n_poison bigint, batch bigint"
COUNTS = ("n_lines", "n_valid", "n_poison")


def run_ingest_stream(
    spark: SparkSession,
    lines_stream: DataFrame,
    listing: DataFrame,
    geo: DataFrame,
    rules: DataFrame,
    store: IngestStore,
    zone: str = "UTC",
) -> None:
    """Process all available landing lines, record their files and stop."""
    agent_rules = load_rules(rules)
    listed = list_source_files(listing).select(F.col("path").alias("source_file"))
    # One row per listed file; broadcast only when the listing is small.
    listed = F.broadcast(listed) if listing_is_small(listing) else listed

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = by_file(batch.join(listed, "source_file", "left_semi"))
        stage_dir = store.new_stage(batch_id)
        stage_lines(lines, zone, geo, agent_rules).write.parquet(stage_dir)
        staged = spark.read.parquet(stage_dir)
        events = staged.where(F.col("reason").isNull())
        publish(events, store.events, batch_id)
        publish_table(events, store.event_table, batch_id)
        save_rejected(staged, store, batch_id)
        file_line_stats(staged).write.mode("overwrite").parquet(os.path.join(_batch_counts(store), f"batch={batch_id}"))
        remove_stage(spark, stage_dir)

    run_available_now(lines_stream, progress_dir(store.root, "ingest"), handle)
    record_stream_ledger(spark, store, listing)


def _batch_counts(store: IngestStore) -> str:
    return os.path.join(store.root, "batch_counts")


def record_stream_ledger(spark: SparkSession, store: IngestStore, listing: DataFrame) -> None:
    """Save a ledger row for each listed gzip file whose lines over all batches so far are news to the ledger.

    The rows carry the number of batches as their run, so recording again
    without a new batch replaces them by the same ones.
    """
    if path_exists(spark, _batch_counts(store)):
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(_batch_counts(store))
    else:
        counts = spark.createDataFrame([], COUNTS_SCHEMA)
    run_id = (counts.agg(F.max("batch")).first()[0] or 0) + 1
    by_file = counts.groupBy("source_file").agg(*[F.sum(c).alias(c) for c in COUNTS])
    files = list_source_files(listing).select(F.col("path").alias("source_file"), F.unix_seconds("modified_at").alias("modified_at"))
    rows = file_statuses(files.join(by_file, "source_file", "left").fillna(0, COUNTS))
    rows = rows.select(F.lit(run_id).cast("bigint").alias("run_id"), *LEDGER_COLUMNS[1:-1], F.col("status").alias("final_status"))
    earlier = latest_ledger(read_ledger(spark, store).where(F.col("run_id") < run_id))
    news = rows.join(earlier, ["source_file", "modified_at", *COUNTS], "left_anti").select(*LEDGER_COLUMNS)
    save_runs(materialize(news, "stream-ledger"), store.ledger)
