"""The ingest job's stored state: a high-water mark and two lists of file names.

The state is a table of runs, ``run_id, run_at, final_date,
processed_files, not_processed_files``; a run may span several rows, which
share ``run_id`` and ``final_date`` and whose lists are unioned.  The next
run reads the rows of the largest ``run_id``.  Processed names are base
names without '.gz'; failed names keep it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import epoch_seconds_double
from logtide.sources.landing import list_source_files, with_file_facts

STATE_COLUMNS = ("run_id", "run_at", "final_date", "processed_files", "not_processed_files")


def current_run(state: DataFrame) -> DataFrame:
    """The rows of the largest ``run_id`` (the state table has one row per saved run part)."""
    latest = state.agg(F.max("run_id").alias("run_id"))
    return state.join(F.broadcast(latest), "run_id")


def current_mark(state: DataFrame) -> float | None:
    """The stored high-water mark, or None when no run was ever saved."""
    row = current_run(state).agg(F.max("final_date").alias("m")).first()
    return None if row is None else row["m"]


def latest_ingest_state(state: DataFrame) -> DataFrame:
    """One row per name in the current run's lists, flagged by which list holds it, with the mark."""
    run = current_run(state)
    # Rows of one run share final_date, so each name carries the mark along.
    processed = run.select(
        F.explode("processed_files").alias("base_name"), F.lit(True).alias("p"), F.lit(False).alias("f"), "final_date"
    )
    failed = run.select(
        F.explode("not_processed_files").alias("base_name"), F.lit(False).alias("p"), F.lit(True).alias("f"), "final_date"
    )
    return (
        processed.unionByName(failed)
        .groupBy("base_name")
        .agg(F.bool_or("p").alias("processed"), F.bool_or("f").alias("failed"), F.max("final_date").alias("mark"))
    )


def files_since_mark(listing: DataFrame, mark: float | None) -> DataFrame:
    """Gzip logs modified strictly after ``mark`` (all of them when there is no mark)."""
    gz = with_file_facts(list_source_files(listing))
    if mark is not None:
        gz = gz.where(F.col("modified_epoch") > F.lit(float(mark)))
    return gz.select("path", "modified_at")


def high_water_mark(listing: DataFrame, old_mark: float | None) -> DataFrame:
    """The next mark: the newest modification in this run's own listing, never below the old mark."""
    newest = listing.agg(F.max(epoch_seconds_double(F.col("modified_at"))).alias("newest"))
    old = F.lit(old_mark).cast("double")
    return newest.select(old.alias("old_mark"), F.greatest(old, F.col("newest")).alias("new_mark"))
