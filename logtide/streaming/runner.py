"""Running Structured Streaming queries to completion over what is available.

Every query here runs with ``trigger(availableNow=True)``: it processes all
input present at start, in as many micro-batches as the source limits allow,
then stops.  Progress lives in a checkpoint folder, so starting the same
query again only processes input that arrived since.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.fields import file_path

LINE_SCHEMA = "source_file string, line_no bigint, value string"
EVENT_LINE_SCHEMA = "file_name string, value string"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``data_dir`` as they appear.

    The table ``<name>.parquet`` may be one file or a folder of part files.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    one_file = bool(files) and files[0].endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet" if one_file else "*.parquet")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(data_dir if one_file else path)


def text_stream(spark: SparkSession, uri: str, glob: str = "*.gz", max_file_age: str = "3650d") -> DataFrame:
    """Stream text files under ``uri`` as ``source_file, line_no, value`` (gzip is read by suffix).

    Lines of a stream are not numbered, so ``line_no`` is null.

    The default file-age limit is raised so that a backfill of old files is
    not ignored.
    """
    return (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFileAge", max_file_age)
        .option("lineSep", "\n")
        .load(uri)
        .select(file_path().alias("source_file"), F.lit(None).cast("bigint").alias("line_no"), "value")
    )


def run_available_now(
    df: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run ``df`` through ``on_batch`` until the available input is processed, then stop."""
    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def overwrite_table(path: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that replaces ``path`` with the batch (for complete-mode results).

    Writing the full result each time makes a replayed batch harmless.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return handle


def progress_dir(root: str, name: str) -> str:
    return os.path.join(root, "progress", name)
