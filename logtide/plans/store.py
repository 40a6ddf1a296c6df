"""Folders of an ingest deployment, and the events and rejected lines stored in them."""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import path_partitions
from logtide.operators.events import event_json_column

# An output is named by its source's last directories and base name.  Objects of other
# buckets or prefixes can share these, so a hash of the whole path tells the outputs apart.
FOLDER_COLUMNS = ("year", "month", "day", "source_name", "path_hash")
EVENT_SCHEMA = (
    "source_file string, url string, user_id string, timestamp bigint, latitude double, longitude double, city string, "
    "country string, user_agent string, browser_family string, os_family string, mobile boolean"
)
QUARANTINE_SCHEMA = "run_id bigint, source_file string, line_no bigint, reason string, value string"
PUBLISHED_COLUMNS = tuple(c.split()[0] for c in EVENT_SCHEMA.split(", "))


@dataclass(frozen=True)
class IngestStore:
    """Folders of one ingest deployment: published events, rejected lines, ledger, state and staging."""

    root: str

    @property
    def events(self) -> str:
        return os.path.join(self.root, "events")

    @property
    def event_table(self) -> str:
        return os.path.join(self.root, "event_table")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    @property
    def state(self) -> str:
        return os.path.join(self.root, "state")

    def new_stage(self, run_id: int) -> str:
        """A staging folder of its own for every attempt of a run (or micro-batch)."""
        return os.path.join(self.root, "stage", f"run={run_id}", f"attempt={time.time_ns()}-{uuid.uuid4().hex[:6]}")


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def has_outputs(spark: SparkSession, path: str, column: str = FOLDER_COLUMNS[0]) -> bool:
    """Whether a folder written by partitions of ``column`` has any; a run whose files all fail leaves none."""
    fs, p = _file_system(spark, path)
    return fs.exists(p) and any(s.getPath().getName().startswith(f"{column}=") for s in fs.listStatus(p))


def remove_stage(spark: SparkSession, stage_dir: str) -> None:
    """Delete a staging folder once its run is recorded; only the run that wrote it may call this."""
    fs, p = _file_system(spark, stage_dir)
    fs.delete(p, True)


def _folders(batch_id: int | None) -> dict[str, Column]:
    """Columns that name an event's output folder; a stream adds its micro-batch below the source file."""
    path = F.col("source_file")
    folders = path_partitions(path) | {"path_hash": F.md5(path.cast("binary"))}
    return folders if batch_id is None else folders | {"batch": F.lit(batch_id)}


def publish(events: DataFrame, events_dir: str, batch_id: int | None = None) -> None:
    """Write events as gzipped JSON lines, one folder per source file below its year, month and day.

    Only the folders present in ``events`` are replaced.  No shuffle is
    added: the lines of a source file are staged together, so a task
    writes few folders.
    """
    folders = _folders(batch_id)
    out = events.select(event_json_column().alias("value"), *[c.alias(n) for n, c in folders.items()])
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*folders)
        .text(events_dir)
    )


def publish_table(events: DataFrame, table_dir: str, batch_id: int | None = None) -> None:
    """Write the same events as Parquet, one folder per source file, sorted by timestamp inside it.

    Range queries on this copy read only the columns they use and skip row
    groups whose timestamp statistics lie outside the range, instead of
    parsing every JSON line.  Folders are replaced per source file exactly
    as the JSON output is.
    """
    folders = _folders(batch_id)
    out = events.select(*PUBLISHED_COLUMNS, *[c.alias(n) for n, c in folders.items()])
    (
        out.sortWithinPartitions(*folders, "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .parquet(table_dir)
    )


def save_runs(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in one folder per ``run_id``; only the folders of these runs are replaced."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)


def save_rejected(staged: DataFrame, store: IngestStore, run_id: int) -> None:
    """Keep the rejected lines of a run (or micro-batch) under its number."""
    rejected = staged.where(F.col("reason").isNotNull())
    save_runs(
        rejected.select(F.lit(run_id).alias("run_id"), "source_file", "line_no", "reason", F.col("rejected_value").alias("value")),
        store.quarantine,
    )


def rejected_lines(spark: SparkSession, store: IngestStore) -> DataFrame:
    """All rejected lines kept by the store, with the run or micro-batch that rejected them."""
    if not path_exists(spark, store.quarantine):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(store.quarantine)


def published_lines(spark: SparkSession, store: IngestStore) -> DataFrame:
    """The published JSON lines with the names of their folder, as text; none if nothing was published."""
    schema = ", ".join(f"{c} string" for c in ("value", *FOLDER_COLUMNS))
    if not has_outputs(spark, store.events):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("lineSep", "\n").text(store.events).select("value", *FOLDER_COLUMNS)


def published_table(spark: SparkSession, store: IngestStore) -> DataFrame:
    """All rows of the Parquet copy in the event-record columns; none if nothing was published."""
    if not has_outputs(spark, store.event_table):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).parquet(store.event_table).select(*PUBLISHED_COLUMNS)
