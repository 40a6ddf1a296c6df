"""Ready-to-run corpus jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import (
    fingerprints,
    host_trust,
    language,
    main_text,
    merkle_log,
    near_duplicates,
    packing,
    perplexity,
    phrase_index,
    quality,
    token_store,
    whitening,
)
from logtide.llm.sampling import held_out
from logtide.session import new_work_dir
from logtide.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page: ``page_id, url, text, n_chars``."""
    return main_text.extract_pages(_table(spark, data_dir, "pages"))


def packed_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as packed token ids, read them back and report each document's place and checksum."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, data_dir, "documents"), path, _tokenizer(tokenizer), END_ID)
    return token_store.document_tokens(token_store.read_tokens(spark, path))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a classifier learned from the labels: ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, _table(spark, data_dir, "labels"))
    return quality.score(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return language.identify(docs.drop("lang"), language.fit(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def perplexity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, perplexity and verdict of every document; ``kept`` is false for rejected ones."""
    return perplexity.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "perplexity", "perplexity_low", "perplexity_high", "word_perplexity", "pair_gain", "pair_gain_low",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of a benchmark item, and which items these are."""
    path = new_work_dir(spark, "phrase-index")
    phrase_index.write_index(_table(spark, data_dir, "documents"), path)
    found = phrase_index.find_items(phrase_index.read_index(spark, path), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, class_id, class_size, kept``."""
    return near_duplicates.duplicate_classes(_table(spark, data_dir, "documents"))


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the rules or by its host's trust."""
    return host_trust.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def packed_batches(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The batch and slot of every piece of every document, with the least padding."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer(tokenizer))


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, proof and check of every document; a third of them are checked with their capital letters made small."""
    docs = _table(spark, data_dir, "documents")
    recorded = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*recorded[:-1], F.translate("text", string.ascii_uppercase, string.ascii_lowercase)]
    is_changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return merkle_log.verify(docs, merkle_log.row_digest(recorded), F.when(is_changed, merkle_log.row_digest(changed)))


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component of similar documents it belongs to."""
    return fingerprints.fingerprint_components(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the strongest components of the whole table, each scaled to variance one."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
