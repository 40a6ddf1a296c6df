"""What happened to every landing file: ledger rows and state, saved as changes per run.

The ledger has one row per file and attempt.  The state is a log of names: a run
adds one row with its mark and one for every base name whose outcome differs from
before, so a run's state is as small as its news however long the history is.
Both are stored in one folder per run, and a run that starts again replaces its
own folder only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions import base_name, epoch_seconds_double
from logtide.plans.state import current_run
from logtide.plans.store import IngestStore, path_exists, save_runs
from logtide.sources.landing import list_source_files

LEDGER_SCHEMA = (
    "run_id bigint, source_file string, modified_at bigint, n_lines bigint, n_valid bigint, n_poison bigint, "
    "status string, strict_status string, final_status string"
)
LEDGER_COLUMNS = tuple(c.split()[0] for c in LEDGER_SCHEMA.split(", "))
NAME_LOG_SCHEMA = "run_id bigint, run_at timestamp, final_date double, base_name string, failed boolean"
SECONDS_PER_DAY = 86400


# ------------------------------------------------------------------ ledger


def read_ledger(spark: SparkSession, store: IngestStore) -> DataFrame:
    """Every ledger row of the store; none before its first run."""
    if not path_exists(spark, store.ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(store.ledger).select(*LEDGER_COLUMNS)


def latest_ledger(ledger: DataFrame) -> DataFrame:
    """The newest ledger row of every file (the latest attempt wins)."""
    latest = ledger.groupBy("source_file").agg(F.max("run_id").alias("run_id"))
    return ledger.join(latest, ["source_file", "run_id"])


def ledger_history(ledger: DataFrame) -> DataFrame:
    """Every ledger row with the number of its attempt, counted per file from 1, and whether it is the file's last."""
    by_file = Window.partitionBy("source_file")
    return ledger.select(
        "run_id",
        "source_file",
        F.row_number().over(by_file.orderBy("run_id")).alias("attempt"),
        *LEDGER_COLUMNS[2:7],
        (F.col("run_id") == F.max("run_id").over(by_file)).alias("is_latest"),
    )


def _first_attempts(listing: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The number of the run that takes each gzip file first (``source_file, first_n``), the ids of all runs by
    number (``n, run_id``), and the number of the last.

    That is the first run of ``state`` whose mark covers the file's modification, or one
    further run if none does.  Runs that raise the highest mark so far cut time into
    intervals, which are split by day, so that files find theirs by an equi-join.
    """
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = state.groupBy("run_id").agg(F.max("final_date").alias("mark"))  # one row per run from here on
    runs = runs.select(
        "run_id", "mark", F.row_number().over(Window.orderBy("run_id")).alias("n"), F.max("mark").over(so_far).alias("after")
    )
    last = runs.agg(F.max("run_id").alias("run_id"), F.max("n").alias("n"), F.min_by("mark", F.when(F.col("mark").isNotNull(), F.col("n"))).alias("low")).first()
    further, n_runs = (last["run_id"] or 0) + 1, (last["n"] or 0) + 1

    def day(seconds):
        return F.floor(seconds / SECONDS_PER_DAY).cast("bigint")

    first_day = day(F.lit(last["low"]).cast("double"))  # older files are covered by the first interval
    intervals = runs.where("after IS NULL OR mark > after").select(
        F.col("n").alias("first_n"), "mark", "after", F.explode(F.sequence(day(F.coalesce("after", "mark")), day(F.col("mark")))).alias("day")
    )
    moment = epoch_seconds_double(F.col("modified_at"))
    placed = list_source_files(listing).select(
        F.col("path").alias("source_file"), moment.alias("moment"), F.greatest(day(moment), first_day).alias("day")
    )
    covered = (F.col("moment") <= F.col("mark")) & (F.col("after").isNull() | (F.col("moment") > F.col("after")))
    covering = placed.join(intervals, "day").where(covered).select("source_file", "first_n")
    first = placed.select("source_file").join(covering, "source_file", "left").fillna(n_runs, "first_n")
    numbers = runs.select("n", "run_id").unionByName(
        listing.sparkSession.range(1).select(F.lit(n_runs).alias("n"), F.lit(further).cast("bigint").alias("run_id"))
    )
    return first, numbers, n_runs


def first_runs(listing: DataFrame, state: DataFrame) -> DataFrame:
    """``source_file, run_id``: the run of ``state``, or the one after it, that ingests each gzip file first."""
    first, numbers, _ = _first_attempts(listing, state)
    return first.join(numbers, F.col("first_n") == F.col("n")).select("source_file", "run_id")


def replayed_attempts(files: DataFrame, listing: DataFrame, state: DataFrame) -> DataFrame:
    """The ledger rows that the runs of ``state`` and one more run leave for ``files``, rows of ``file_ledger``.

    A file that fails is attempted again by every run after its first.
    """
    first, numbers, n_runs = _first_attempts(listing, state)
    started = files.join(first, "source_file")
    until = F.when(F.col("status") == "failed", F.lit(n_runs)).otherwise(F.col("first_n"))
    attempts = started.withColumn("n", F.explode(F.sequence("first_n", until))).join(numbers, "n")
    return attempts.withColumn("final_status", F.col("status")).select(*LEDGER_COLUMNS)


# ------------------------------------------------------------------- state


@dataclass(frozen=True)
class CurrentState:
    """The last saved run, its mark, and the latest outcome of every base name (``base_name, failed``)."""

    run_id: int
    mark: float | None
    names: DataFrame
    saved: bool  # whether the store has a state of its own yet


def _saved_state(spark: SparkSession, store: IngestStore) -> CurrentState:
    log = spark.read.schema(NAME_LOG_SCHEMA).parquet(store.state)
    head = log.agg(F.max("run_id").alias("run_id"), F.max_by("final_date", "run_id").alias("mark")).first()
    names = log.where("base_name IS NOT NULL").groupBy("base_name").agg(F.max_by("failed", "run_id").alias("failed"))
    return CurrentState(head["run_id"], head["mark"], names, True)


def name_outcomes(state: DataFrame) -> DataFrame:
    """``base_name, failed`` for every name in the lists of the latest run of a state table; failed wins."""
    run = current_run(state)
    done = run.select(F.explode("processed_files").alias("name"))
    done = done.select(F.concat("name", F.lit(".gz")).alias("base_name"), F.lit(False).alias("failed"))
    failed = run.select(F.explode("not_processed_files").alias("base_name"), F.lit(True).alias("failed"))
    return done.unionByName(failed).groupBy("base_name").agg(F.bool_or("failed").alias("failed"))


def load_state(spark: SparkSession, store: IngestStore, initial: DataFrame) -> CurrentState:
    """The store's state; ``initial``, a table of saved runs, stands in for it until the store's first run."""
    if path_exists(spark, store.state):
        return _saved_state(spark, store)
    head = current_run(initial).agg(F.max("run_id").alias("run_id"), F.max("final_date").alias("mark")).first()
    return CurrentState(head["run_id"] or 0, head["mark"], name_outcomes(initial), False)


def save_state(store: IngestStore, before: CurrentState, ledger: DataFrame, mark: float | None) -> None:
    """Save a run's mark and the names whose outcome its ledger rows change.

    A name that several files share has failed if any of them has.  The first run
    of a store also saves the names it started from, as changes of the run that left them.
    """

    def rows(names: DataFrame, run_id: int, final_date: float | None) -> DataFrame:
        return names.select(
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.current_timestamp().alias("run_at"),
            F.lit(final_date).cast("double").alias("final_date"),
            F.col("base_name").cast("string").alias("base_name"),
            F.col("failed").cast("boolean").alias("failed"),
        )

    now = ledger.groupBy(base_name(F.col("source_file")).alias("base_name"))
    now = now.agg(F.bool_or(F.col("final_status") == "failed").alias("failed"))
    changed = now.join(before.names.withColumnRenamed("failed", "was"), "base_name", "left").where("NOT failed <=> was")
    only_mark = ledger.sparkSession.range(1).select(F.lit(None).alias("base_name"), F.lit(None).alias("failed"))
    out = rows(changed, before.run_id + 1, mark).unionByName(rows(only_mark, before.run_id + 1, mark))
    if not before.saved:
        out = out.unionByName(rows(before.names, before.run_id, before.mark))
    save_runs(out, store.state)


def read_state(spark: SparkSession, store: IngestStore) -> DataFrame:
    """The store's current state in the columns of the state table, one name per row; it needs a saved run."""
    state = _saved_state(spark, store)
    saved_at = spark.read.schema(NAME_LOG_SCHEMA).parquet(store.state).agg(F.max("run_at")).first()[0]
    none = F.array().cast("array<string>")
    nameless = spark.createDataFrame([(None, None)], "base_name string, failed boolean")  # carries the mark if there is no name
    return state.names.unionByName(nameless).select(
        F.lit(state.run_id).cast("bigint").alias("run_id"),
        F.lit(saved_at).alias("run_at"),
        F.lit(state.mark).cast("double").alias("final_date"),
        F.when(~F.col("failed"), F.array(F.regexp_replace("base_name", r"\.gz$", ""))).otherwise(none).alias("processed_files"),
        F.when(F.col("failed"), F.array("base_name")).otherwise(none).alias("not_processed_files"),
    )
