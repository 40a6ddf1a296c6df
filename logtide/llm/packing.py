"""Packing documents into training batches with the least padding.

Documents longer than a sequence are cut into pieces.  Dynamic programming over
the histogram of all piece lengths finds the bucket lengths that need the
fewest padding tokens in total; every piece is padded to the shortest bucket that
holds it, and each bucket is filled into batches of one token budget.

Defined results: a null or empty text is a piece of its end token; repeated rows
are packed as often as they stand there; documents without id come first; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.encoding import encoder
from logtide.session import materialize

SEQUENCE = 4096  # tokens of the longest sequence
BUCKETS = 12
BATCH_TOKENS = 65_536  # of a batch, padding included


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text, its end token included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            sizes = [len(encode.encode(t.as_py())) // 4 + 1 for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])
        encode.forget()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {id_type}, n_tokens bigint")


def best_buckets(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """At most ``n_buckets`` lengths that hold all pieces with the fewest padding tokens.

    ``cost[j]`` is the least padding of the ``j`` shortest lengths with the
    buckets allowed so far; each round allows one more.
    """
    if not len(lengths):
        return []
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    number = np.append(0, np.cumsum(counts))
    tokens = np.append(0, np.cumsum(counts * lengths))
    n = len(lengths)
    cost = np.append(0, lengths * number[1:] - tokens[1:])
    cuts = [np.zeros(n + 1, np.int64)]
    for _ in range(min(n_buckets, n) - 1):
        after, cut = cost.copy(), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            padding = cost[:j] + lengths[j - 1] * (number[j] - number[:j]) - (tokens[j] - tokens[:j])
            cut[j] = padding.argmin()
            after[j] = padding[cut[j]]
        cost = after
        cuts.append(cut)
    chosen, j = [], n
    for cut in reversed(cuts):
        if j:
            chosen.append(int(lengths[j - 1]))
            j = cut[j]
    return chosen[::-1]


def pack(
    sizes: DataFrame, sequence: int = SEQUENCE, n_buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Place every piece of ``sizes(doc_id, n_tokens)`` in a batch.

    One row per piece: ``doc_id, piece, start, length, bucket_length, batch,
    slot``; ``start`` is the piece's first token in its document, ``batch`` counts
    within the bucket.  Only the histogram, at most ``sequence`` rows, reaches the
    driver.  Pieces are numbered within hashed slices of a bucket, whose sizes
    say where each slice begins, so no bucket has to fit into one task.
    """
    last = F.greatest(F.ceil(F.col("n_tokens") / sequence), F.lit(1)) - 1
    pieces = sizes.select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece"))
    pieces = pieces.withColumn("start", F.col("piece") * sequence).withColumn(
        "length", F.least(F.lit(sequence), F.col("n_tokens") - F.col("start"))
    )
    histogram = pieces.groupBy("length").count().toPandas()
    buckets = best_buckets(histogram["length"].to_numpy(), histogram["count"].to_numpy(), n_buckets)
    n_slices = max(1, ceil(sqrt(int(histogram["count"].sum()))))
    bucket = F.array_min(F.filter(F.array(*map(F.lit, buckets or [sequence])), lambda b: b >= F.col("length")))
    placed = pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        bucket.cast("bigint").alias("bucket_length"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_slices)).alias("slice"),
    )
    before = Window.partitionBy("bucket_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("bucket_length", "slice")
        .count()
        .select("bucket_length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    in_slice = Window.partitionBy("bucket_length", "slice").orderBy("doc_id", "piece")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    number = F.col("offset") + F.col("number") - 1
    return (
        placed.withColumn("number", F.row_number().over(in_slice))
        .join(offsets, ["bucket_length", "slice"])
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "bucket_length",
            F.floor(number / per_batch).alias("batch"),
            (number % per_batch).alias("slot"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens of every document once, then :func:`pack` them."""
    return pack(materialize(token_counts(docs, tokenizer), "token-counts"))
