"""Erasing users from stored lines, as a privacy request demands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.plans.store import has_outputs
from logtide.session import materialize

ID_LETTERS = "A-Za-z0-9"


def _digest(text: str) -> Column:
    """The first 128 bits of a text's SHA-256: it stands for the text in joins, where whole texts would be moved several times."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _id_runs(users: DataFrame) -> Column:
    """The different runs of letters and digits in ``value`` that are as long as an id of ``users(user_id)`` can be."""
    is_id = F.col("user_id").rlike(f"^[{ID_LETTERS}]+$")
    sizes = users.agg(F.min(F.length("user_id")), F.max(F.length("user_id")), F.count_if(~F.coalesce(is_id, F.lit(False)))).first()
    if sizes[2]:
        raise ValueError(f"{sizes[2]} user ids are not made of ASCII letters and digits, so no line can be searched for them")
    size = f"{{{sizes[0] or 1},{sizes[1] or 1}}}"
    runs = F.regexp_extract_all("value", F.lit(f"(?<![{ID_LETTERS}])[{ID_LETTERS}]{size}(?![{ID_LETTERS}])"), F.lit(0))
    return F.array_distinct(runs)


def _naming(lines: DataFrame, users: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``lines``, once for each user of ``users(user_id)`` that a line names."""
    words = lines.select(*columns, F.explode(_id_runs(users)).alias("word")).withColumn("word", _digest("word"))
    return words.join(users.select(_digest("user_id").alias("word")), "word", "left_semi").drop("word")


def lines_naming(lines: DataFrame, users: DataFrame) -> DataFrame:
    """``file, digest`` of the different lines of ``lines(file, value)`` that name a user of ``users(user_id)``.

    A line names a user if a whole run of ASCII letters and digits in it equals the id, wherever it stands and
    whether or not the line can be parsed.
    """
    return _naming(lines, users, "file", _digest("value").alias("digest")).distinct()


def erase_users(lines: DataFrame, users: DataFrame, path: str) -> DataFrame:
    """Write the files of ``lines(file, line_no, value)`` that name a user anew, without these lines.

    Returns ``file, n_kept, n_removed`` for every file, counted from what was written.  Below ``path`` each
    rewritten file has a folder of gzipped text whose parts, in order of their names, keep the order of
    ``line_no``; all other lines stay as they are and as often as they were.  Files without removed lines are not
    written, and files that lose all lines have no folder.  Raises ``RuntimeError`` if a written line still names a user.
    """
    spark = lines.sparkSession
    named = materialize(lines_naming(lines, users), "lines-to-erase")
    touched = named.select("file").distinct()
    kept = lines.join(touched, "file", "left_semi").withColumn("digest", _digest("value"))
    kept = kept.join(named, ["file", "digest"], "left_anti").select("file", "line_no", "value")
    # by ranges, so that a large file is written by several tasks and still in order
    ordered = kept.repartitionByRange("file", "line_no").sortWithinPartitions("file", "line_no").drop("line_no")
    ordered.write.option("compression", "gzip").partitionBy("file").text(path)
    if has_outputs(spark, path, "file"):
        written = spark.read.schema("value string, file string").option("lineSep", "\n").text(path)
    else:
        written = spark.createDataFrame([], "value string, file string")
    if not _naming(written, users).isEmpty():
        raise RuntimeError(f"lines in {path} still name an erased user")
    counts = lines.groupBy("file").agg(F.count("*").alias("n"))
    left = touched.join(written.groupBy("file").agg(F.count("*").alias("n_left")), "file", "left").fillna(0, "n_left")
    n_kept = F.coalesce("n_left", "n")
    return counts.join(left, "file", "left").select("file", n_kept.alias("n_kept"), (F.col("n") - n_kept).alias("n_removed"))
