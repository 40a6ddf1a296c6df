"""From raw documents to training batches: filter, de-duplicate, decontaminate, pack.

Each stage takes the session, the documents kept so far and the folder of
tables, and returns the documents it keeps with their columns unchanged; the
last one returns the packed batches.  Every stage's result is written before the
next one reads it.

Defined results: documents without text or letters go at the second stage at the
latest; every row is a document of its own, whether its id is missing, repeated
or shared with another text; of near-duplicates the one with the smallest id stays,
one without an id only if none has any; empty tables pass through.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import jobs, language, near_duplicates, packing, phrase_index, quality
from logtide.session import materialize, new_work_dir
from logtide.sources.tables import table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: every document with a number of its own, written once so that it keeps this number."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def _where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], added: tuple[str, ...], wanted: Column) -> DataFrame:
    """Documents whose ``added`` columns of ``judge`` are as ``wanted``; columns of their own with these names are set aside."""
    aside = {c: f"own {c}" for c in docs.columns if c in added}
    found = judge(docs.withColumnsRenamed(aside)).where(wanted)
    return found.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier learned from ``labels`` takes for good ones."""
    model = quality.fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return _where(docs, lambda d: quality.score(d, model), ("quality_score",), F.col("quality_score") >= 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read as one of the known languages."""
    model = language.fit(docs)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= 0.5)
    return _where(docs, lambda d: language.identify(d, model), ("lang_pred", "lang_score"), known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate class."""
    rows = _numbered(docs)
    name = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("name"), "row")
    found = near_duplicates.duplicate_classes(rows.select(name.alias("doc_id"), F.col("doc.text").alias("text")))
    return rows.join(found.where("NOT kept").select("doc_id.row"), "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    rows = _numbered(docs)
    path = new_work_dir(spark, "phrase-index")
    phrase_index.write_index(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")), path)
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = phrase_index.find_items(phrase_index.read_index(spark, path), items)
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The batch and slot of every piece of the remaining documents."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("language identification", drop_unknown_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus-stage")
    return docs
