"""Per-file bookkeeping over parsed lines: the ledger, exclusions and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import path_partitions, utc_day
from logtide.sources.landing import list_source_files

# One listing row per landing object; above this many files the listing is
# shuffled instead of broadcast.
DEFAULT_LISTING_BROADCAST_MAX = 1_000_000


def file_line_stats(parsed: DataFrame) -> DataFrame:
    """Per source file: all lines, valid lines and poison lines of ``parse_lines`` output."""
    return parsed.groupBy("source_file").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("poison")).alias("n_poison"),
    )


def file_statuses(stats: DataFrame) -> DataFrame:
    """Add ``status`` (failed with no valid line) and ``strict_status`` (also failed on poison)."""
    failed = F.col("n_valid") == 0
    return stats.withColumn("status", F.when(failed, "failed").otherwise("processed")).withColumn(
        "strict_status", F.when(failed | (F.col("n_poison") > 0), "failed").otherwise("processed")
    )


def file_ledger(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per listed gzip file, including files with no lines.

    The per-file statistics are one row per file, so joining them to the
    listing is a join of two small tables.
    """
    gz = list_source_files(listing).select(
        F.col("path").alias("source_file"), F.unix_seconds(F.col("modified_at")).alias("modified_at")
    )
    stats = file_line_stats(parsed)
    joined = gz.join(stats, "source_file", "left").select(
        "source_file",
        "modified_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_valid", "n_poison")],
    )
    return file_statuses(joined)


def failed_files(ledger: DataFrame, strict: bool = True) -> DataFrame:
    status = "strict_status" if strict else "status"
    return ledger.where(F.col(status) == "failed").select("source_file")


def exclude_failed_files(events: DataFrame, failed: DataFrame, broadcast: bool = True) -> DataFrame:
    """Events whose source file did not fail, matched by full path.

    The failed-file list has at most one row per listed file.  Callers pass
    ``broadcast=False`` when the listing is larger than they want to send to
    every task; the anti join then shuffles on the path instead.
    """
    right = F.broadcast(failed) if broadcast else failed
    return events.join(right, "source_file", "left_anti")


def listing_is_small(listing: DataFrame, max_rows: int = DEFAULT_LISTING_BROADCAST_MAX) -> bool:
    """Whether per-file tables derived from ``listing`` may be broadcast (a count of the listing)."""
    return listing.limit(max_rows + 1).count() <= max_rows


def repeated_uploads(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Gzip files with valid lines whose numbered lines all equal those of an earlier upload, with that original.

    The original is the earliest modified file of its content, then the first
    by path.  Contents are compared by their number of lines and the sums of
    two 64-bit hashes over them, so no task gathers the lines of a file.
    """
    hashes = {"h1": F.xxhash64("line_no", "value"), "h2": F.xxhash64("value", "line_no")}
    stats = parsed.groupBy("source_file").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_events"),
        *[F.sum(h.cast("decimal(20,0)")).alias(name) for name, h in hashes.items()],
    )
    gz = list_source_files(listing).select(F.col("path").alias("source_file"), "modified_at")
    uploads = gz.join(stats.where("n_events > 0"), "source_file")
    content = ["n_lines", *hashes]
    originals = uploads.groupBy(content).agg(
        F.min(F.struct("modified_at", "source_file")).alias("original"), F.count("*").alias("n_files")
    )
    return (
        uploads.join(originals.where("n_files > 1"), content)
        .where(F.col("source_file") != F.col("original.source_file"))
        .select("source_file", F.col("original.source_file").alias("original_file"), "n_lines", "n_events")
    )


def late_lines_by_file(valid: DataFrame) -> DataFrame:
    """Per file: valid lines whose UTC event day is before or after the file's day folder."""
    parts = path_partitions(F.col("source_file"))
    file_day = F.try_to_date(F.concat_ws("-", parts["year"], parts["month"], parts["day"]), "yyyy-MM-dd")
    event_day = utc_day(F.col("timestamp"))
    return valid.groupBy("source_file").agg(
        F.count("*").alias("n_valid"),
        F.count_if(event_day < file_day).alias("n_earlier"),
        F.count_if(event_day > file_day).alias("n_later"),
    )


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Per file: valid lines, lines located, agents that fell back to 'Other', mobile lines."""
    return enriched.groupBy("source_file").agg(
        F.count("*").alias("n_valid"),
        F.count_if(F.col("found")).alias("n_located"),
        F.count_if(F.col("browser_family") == "Other").alias("n_browser_other"),
        F.count_if(F.col("mobile")).alias("n_mobile"),
    )
