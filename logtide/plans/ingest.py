"""The incremental ingest job: landing lines in, gzipped JSON events, a ledger and new state out.

One run is one Spark plan over all of its files:

1. **Select** files from the landing listing: modified after the stored mark
   or named as failed (incremental), all of them (backfill), or only the
   failed names (retry).
2. **Stage** the parsed and enriched lines of the selected files once, as a
   written Parquet table under the store.  That cuts the lineage (a lost
   executor recomputes from the stage, not from the raw logs), runs the
   lookups once, and lets the per-file statistics and the two outputs read
   only the columns they need.
3. **Decide** each file's status from its line counts.  A file with no valid
   line fails; in strict mode a file with a poison line fails as well.
4. **Publish** the events of files that did not fail as gzipped JSON lines,
   one folder per source file, and as a Parquet copy with the same folders for
   range queries.  Dynamic partition overwrite replaces exactly the folders
   being written, so a replayed or restarted run never duplicates events.  A
   file that was published before and fails now keeps its old folder, but the
   readers below leave it out.
5. **Record**, only after the write has committed, one ledger row per
   selected file and what the run changes in the state; then drop the stage.

``write_events`` does steps 1 to 4 and ``record_run`` the last one; a run that
stops in between is simply started again.  A run whose files all fail publishes
nothing and is recorded like any other.

Rejected lines are kept with their reason and text (``read_quarantine``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.agents import AgentRules, load_rules
from logtide.operators.events import enrich_lines
from logtide.operators.files import file_line_stats, file_statuses, listing_is_small
from logtide.operators.validate import parse_lines
from logtide.plans.ledger import LEDGER_COLUMNS, CurrentState, latest_ledger, load_state, read_ledger, save_state
from logtide.plans.store import (
    FOLDER_COLUMNS,
    PUBLISHED_COLUMNS,
    IngestStore,
    path_exists,
    publish,
    publish_table,
    published_lines,
    published_table,
    rejected_lines,
    remove_stage,
    save_rejected,
    save_runs,
)
from logtide.session import materialize
from logtide.sources.events import parse_event_lines
from logtide.sources.landing import list_source_files, read_selected_logs, with_file_facts


@dataclass(frozen=True)
class IngestInputs:
    """The job's inputs as DataFrames; ``state`` seeds the store's state on its first run.

    Without ``lines`` a run reads the gzip files that it selects from the listing, and opens no others.
    """

    lines: DataFrame | None
    listing: DataFrame
    state: DataFrame
    geo: DataFrame
    rules: DataFrame


@dataclass(frozen=True)
class IngestRun:
    run_id: int
    selected: int
    ledger: DataFrame | None


@dataclass(frozen=True)
class WrittenRun:
    """A run whose events are published but which is not recorded yet."""

    run_id: int
    selected: int
    before: CurrentState
    ledger_rows: DataFrame | None = None
    stage_dir: str | None = None


def select_files(
    listing: DataFrame, names: DataFrame, mode: str, mark: float | None, broadcast: bool = True
) -> DataFrame:
    """Gzip logs the run takes, with ``base_name`` and ``modified_epoch``.

    ``names(base_name, failed)`` are the outcomes so far.  The failed ones are at
    most one per listed file; ``broadcast`` says whether the listing is small
    enough to send them to every task.
    """
    gz = with_file_facts(list_source_files(listing))
    if mode == "backfill":
        return gz
    failed = names.where("failed").select("base_name", F.lit(True).alias("_was_failed"))
    tagged = gz.join(F.broadcast(failed) if broadcast else failed, "base_name", "left")
    was_failed = F.coalesce(F.col("_was_failed"), F.lit(False))
    if mode == "retry":
        cond = was_failed
    elif mode == "incremental":
        newer = F.lit(True) if mark is None else F.col("modified_epoch") > F.lit(float(mark))
        cond = newer | was_failed
    else:
        raise ValueError(f"unknown ingest mode {mode!r}")
    return tagged.where(cond).drop("_was_failed")


def stage_lines(lines: DataFrame, zone: str, geo: DataFrame, rules: AgentRules) -> DataFrame:
    """Parsed and enriched lines, reduced to what later steps read.

    Valid lines carry their event fields and enrichment; rejected lines
    carry their reason and raw text.  Enriching here, once, lets the ledger,
    the JSON output and the Parquet copy all read the stage without
    repeating the lookups.
    """
    parsed = parse_lines(lines, zone)
    valid = F.col("reason").isNull()
    # Rejected lines have no address to look up.
    parsed = parsed.withColumn("ip", F.when(valid, F.col("ip")))
    enriched = enrich_lines(parsed, geo, rules)
    return enriched.select(
        "source_file",
        "line_no",
        "reason",
        "poison",
        "timestamp",
        "user_id",
        "url",
        "user_agent",
        "found",
        "latitude",
        "longitude",
        "city",
        "country",
        "browser_family",
        "os_family",
        "mobile",
        F.when(~valid, F.col("value")).alias("rejected_value"),
    )


def by_file(lines: DataFrame) -> DataFrame:
    """Raw lines with those of a file in one task, so that the file gets one output.

    Spark splits a file that is too large for one task.  The raw line is the
    narrowest form of the data, and parsing it then runs on every core.
    """
    return lines.select("source_file", "line_no", "value").hint("rebalance", F.col("source_file"))


def without_failed_files(spark: SparkSession, store: IngestStore, events: DataFrame) -> DataFrame:
    """``events`` without those of files that failed in their latest run, which an earlier run may have published."""
    if not path_exists(spark, store.ledger):
        return events
    failed = latest_ledger(read_ledger(spark, store)).where(F.col("final_status") == "failed").select("source_file")
    return events.join(failed, "source_file", "left_anti")


def read_published_table(spark: SparkSession, store: IngestStore) -> DataFrame:
    """The published events from the Parquet copy, in the event-record columns (empty before any run)."""
    return without_failed_files(spark, store, published_table(spark, store))


def read_event_table(spark: SparkSession, store: IngestStore) -> DataFrame:
    """The Parquet copy of the published events, in the columns of ``scan_events_json``."""
    return read_published_table(spark, store).withColumnsRenamed({"source_file": "file_name", "user_agent": "agent"})


def read_published(spark: SparkSession, store: IngestStore, listing: DataFrame) -> DataFrame:
    """Read published events back from their JSON lines, with ``source_file`` restored from the listing.

    The listing (one row per object) maps each folder back to its source path by
    the hash of that path; events of an object that is no longer listed keep the
    name of their folder.
    """
    lines = published_lines(spark, store).select("value", F.concat_ws("/", *FOLDER_COLUMNS).alias("file_name"))
    events = parse_event_lines(lines).withColumn("path_hash", F.substring_index("file_name", "/", -1))
    names = list_source_files(listing).select(F.col("path").alias("source_file"), F.md5(F.col("path").cast("binary")).alias("path_hash"))
    joined = events.join(F.broadcast(names) if listing_is_small(listing) else names, "path_hash", "left")
    named = joined.withColumn("source_file", F.coalesce("source_file", "file_name")).withColumnRenamed("agent", "user_agent")
    return without_failed_files(spark, store, named.select(*PUBLISHED_COLUMNS))


def write_events(
    spark: SparkSession,
    inputs: IngestInputs,
    store: IngestStore,
    mode: str = "incremental",
    strict: bool = False,
    zone: str = "UTC",
    columnar: bool = True,
) -> WrittenRun:
    """Select, stage and publish; nothing is recorded until ``record_run``."""
    before = load_state(spark, store, inputs.state)
    run_id = before.run_id + 1

    # Per-file tables below have one row per listed file at most; they are
    # broadcast unless the listing itself is too large to send to every task.
    small = listing_is_small(inputs.listing)
    selected = select_files(inputs.listing, before.names, mode, before.mark, broadcast=small)
    files = selected.select(F.col("path").alias("source_file"), F.unix_seconds("modified_at").alias("modified_at"))
    files = materialize(files, "selected") if not small else files
    span = files.agg(F.count("*").alias("n"), F.min("source_file").alias("first"), F.max("source_file").alias("last")).first()
    if span["n"] == 0:
        return WrittenRun(run_id, 0, before)

    rules: AgentRules = load_rules(inputs.rules)
    paths = files.select("source_file")
    if inputs.lines is None:
        sel_lines = read_selected_logs(paths)  # one task reads a whole gzip file, so its lines are together
    else:
        # Paths start with their day, so the span lets the scan skip the row groups of older files.
        near = inputs.lines.where(F.col("source_file").between(span["first"], span["last"]))
        sel_lines = by_file(near.join(F.broadcast(paths) if small else paths, "source_file", "left_semi"))
    stage_dir = store.new_stage(run_id)
    stage_lines(sel_lines, zone, inputs.geo, rules).write.parquet(stage_dir)
    staged = spark.read.parquet(stage_dir)

    # The ledger is aggregated from three narrow columns of the stage.
    counts = files.join(file_line_stats(staged), "source_file", "left").select(
        "source_file",
        "modified_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_valid", "n_poison")],
    )
    ledger_rows = file_statuses(counts).withColumn(
        "final_status", F.col("strict_status" if strict else "status")
    ).select(F.lit(run_id).cast("bigint").alias("run_id"), *LEDGER_COLUMNS[1:])

    failed = ledger_rows.where(F.col("final_status") == "failed").select("source_file")
    events = staged.where(F.col("reason").isNull())
    kept = events.join(F.broadcast(failed) if small else failed, "source_file", "left_anti")
    publish(kept, store.events)
    if columnar:
        publish_table(kept, store.event_table)
    save_rejected(staged, store, run_id)
    return WrittenRun(run_id, span["n"], before, ledger_rows, stage_dir)


def record_ledger(spark: SparkSession, store: IngestStore, run: WrittenRun) -> DataFrame:
    """Save the run's ledger rows; a run that starts again has the same id and replaces its own rows."""
    save_runs(run.ledger_rows, store.ledger)
    return read_ledger(spark, store).where(F.col("run_id") == run.run_id)


def record_run(spark: SparkSession, inputs: IngestInputs, store: IngestStore, run: WrittenRun) -> IngestRun:
    """Save the ledger and then the state, which completes the run."""
    if run.ledger_rows is None:
        return IngestRun(run_id=run.run_id, selected=0, ledger=None)
    written = record_ledger(spark, store, run)
    newest = inputs.listing.agg(F.max(F.unix_micros("modified_at")).alias("us")).first()["us"]
    marks = [m for m in (run.before.mark, None if newest is None else newest / 1_000_000.0) if m is not None]
    save_state(store, run.before, written, max(marks) if marks else None)
    remove_stage(spark, run.stage_dir)
    return IngestRun(run_id=run.run_id, selected=run.selected, ledger=written)


def run_ingest(
    spark: SparkSession,
    inputs: IngestInputs,
    store: IngestStore,
    mode: str = "incremental",
    strict: bool = False,
    zone: str = "UTC",
    columnar: bool = True,
) -> IngestRun:
    """Run one ingest; see the module docstring for the steps.

    With ``columnar`` the events are also published as a Parquet table for
    range queries (``read_event_table``).
    """
    return record_run(spark, inputs, store, write_events(spark, inputs, store, mode, strict, zone, columnar))


def read_quarantine(spark: SparkSession, store: IngestStore) -> DataFrame:
    """Rejected lines with their reason, from the latest run of each source file."""
    latest = latest_ledger(read_ledger(spark, store)).select("source_file", "run_id")
    rejected = rejected_lines(spark, store).join(latest, ["source_file", "run_id"], "left_semi")
    return rejected.select("source_file", "line_no", "reason", "value")
