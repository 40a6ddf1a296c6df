"""The landing zone: gzip log objects and their lines.

Two ways in: a real object store or folder (``read_landing_listing`` and
``read_gzip_lines``), or tables that already hold the listing and the lines
(``landing_files`` and ``access_lines``).  Everything downstream takes
DataFrames, so both feed the same jobs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions import base_name, epoch_seconds_double, path_partitions, strip_trailing_cr
from logtide.functions.fields import file_path

LINE_COLUMNS = ("source_file", "line_no", "value")
GLOB_MARKS = re.compile(r"[{}\[\]*?\\]")  # characters that a reader would expand in a path


def read_landing_listing(spark: SparkSession, uri: str) -> DataFrame:
    """List every object under ``uri`` as ``path, modified_at, length``.

    Only file metadata is read; ``content`` is never selected, so no object
    is downloaded.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(uri)
        .select(
            F.col("path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length"),
        )
    )


def list_source_files(listing: DataFrame) -> DataFrame:
    """Gzip log objects: paths ending in '.gz' (a case-sensitive suffix test)."""
    return listing.where(F.col("path").endswith(".gz")).select("path", "modified_at", "length")


def with_file_facts(listing: DataFrame) -> DataFrame:
    """Add ``base_name`` and ``modified_epoch`` (seconds, fractions kept)."""
    return listing.withColumn("base_name", base_name(F.col("path"))).withColumn(
        "modified_epoch", epoch_seconds_double(F.col("modified_at"))
    )


def source_path_partitions(listing: DataFrame) -> DataFrame:
    """Year, month, day and source name of every listed path, as text."""
    parts = path_partitions(F.col("path"))
    return listing.select("path", *[c.alias(n) for n, c in parts.items()])


def duplicate_base_names(listing: DataFrame) -> DataFrame:
    """Base names held by two or more gzip logs in different directories.

    State that stores names only cannot tell such files apart.  The group of
    one name holds only its copies, so collecting its paths stays small.
    """
    return (
        list_source_files(listing)
        .withColumn("base_name", base_name(F.col("path")))
        .groupBy("base_name")
        .agg(F.count("*").alias("n_paths"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("n_paths") >= 2)
    )


def read_gzip_lines(spark: SparkSession, paths: list[str] | str, number_lines: bool = False) -> DataFrame:
    """Read gzip text logs as ``source_file, line_no, value``.

    Spark decompresses by file suffix; a gzip file is not splittable, so each
    file is read whole by one task.  A corrupt file fails the job rather than
    being skipped.  Only a line feed ends a line; a carriage return before it is
    removed, any other belongs to the text.  Line numbers need a per-file ordering, which costs a
    shuffle of all lines, so they are only computed when asked for; without
    them ``line_no`` is null.
    """
    lines = (
        spark.read.text(paths, lineSep="\n")
        .select(file_path().alias("source_file"), F.col("value"))
        .withColumn("value", strip_trailing_cr(F.col("value")))
    )
    if not number_lines:
        return lines.withColumn("line_no", F.lit(None).cast("bigint")).select(*LINE_COLUMNS)
    ordered = lines.withColumn("_order", F.monotonically_increasing_id())
    w = Window.partitionBy("source_file").orderBy("_order")
    return ordered.withColumn("line_no", F.row_number().over(w).cast("bigint")).select(*LINE_COLUMNS)


def read_selected_logs(selected: DataFrame) -> DataFrame:
    """Lines of the gzip logs named by ``selected.source_file``; no other file is opened.

    The driver holds the names of the selected files, as Spark does for every scan.
    """
    paths = [GLOB_MARKS.sub(r"\\\g<0>", r["source_file"]) for r in selected.select("source_file").toLocalIterator()]
    return read_gzip_lines(selected.sparkSession, paths)


def scan_gzip_logs(listing: DataFrame, lines: DataFrame, broadcast: bool = True) -> DataFrame:
    """Lines of the listed gzip logs, each tagged with its source file.

    The listing has one row per object; when the caller has checked that it
    is small (``broadcast``), the semi join broadcasts it and the line table
    is never shuffled.
    """
    gz = list_source_files(listing).select(F.col("path").alias("source_file"))
    return lines.join(F.broadcast(gz) if broadcast else gz, "source_file", "left_semi").select(
        "source_file", "line_no", strip_trailing_cr(F.col("value")).alias("value")
    )
