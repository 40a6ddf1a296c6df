"""A corpus as token ids, each stored in the fewest bits that hold the vocabulary.

Every row of the store is one block of whole documents in ascending document
order: ``payload`` holds the block's ids, packed back to back at ``bits`` bits
each (highest bit first, last byte padded with zeros), ``doc_tokens`` the number
of ids of each document in ``doc_ids``.  ``shard`` and ``first_id`` place the
block: id ``k`` of the block is id ``first_id + k`` of its shard, and shards
follow each other.  Any id or document can so be read from its block alone,
which numpy unpacks at once.  Blocks are rows of a Parquet table, so Spark
writes them to any file system and a lost task leaves nothing behind.

Defined results: null and empty texts hold the end id only; rows with the same
or a null document id are all kept, nulls first; an empty table makes an empty
store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.encoding import encoder

BLOCK_IDS = 1 << 18  # ids after which a block ends, at the end of a document
STORE_SCHEMA = (
    "shard int, block int, first_id bigint, n_ids bigint, bits int, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, payload binary"
)


def bits_for(vocab_size: int) -> int:
    """The fewest bits that tell ``vocab_size`` ids apart."""
    return max(1, (vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids back to back at ``bits`` bits each, highest bit first."""
    if bits in (8, 16, 32):  # whole bytes have the same layout
        return ids.astype(f">u{bits // 8}").tobytes()
    shifts = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    parts = []
    for lo in range(0, len(ids), 1 << 16):  # a multiple of 8 ids fills whole bytes
        part = ids[lo : lo + (1 << 16)].astype(np.uint32)
        parts.append(np.packbits((part[:, None] >> shifts & 1).astype(np.uint8)).tobytes())
    return b"".join(parts)


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a payload, read from their own bytes only."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f">u{bits // 8}", count, start * bits // 8).astype(np.uint32)
    first = start * bits // 8
    raw = np.frombuffer(payload, np.uint8, ((start + count) * bits + 7) // 8 - first, first)
    found = np.unpackbits(raw)[start * bits - first * 8 :][: count * bits].reshape(count, bits)
    return found @ (1 << np.arange(bits - 1, -1, -1, dtype=np.uint32)).astype(np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs(doc_id, text)`` whole, end each document with ``end_id`` and write the store."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        bits, end = bits_for(max(encode.vocab_size, end_id + 1)), np.array([end_id], "<u4").tobytes()
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        held, ids, sizes, parts = 0, [], [], []

        def done() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(parts), "<u4")
            columns = ([shard], [block], [first], [len(values)], [bits], [ids], [sizes], [pack(values, bits)])
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 2, pa.binary())
            names = [x.split()[0] for x in STORE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                parts.append(encode.encode(text.as_py()) + end)
                ids.append(doc_id)
                sizes.append(len(parts[-1]) // 4)
                held += sizes[-1]
                if held >= BLOCK_IDS:
                    yield done()
                    block, first = block + 1, first + held
                    held, ids, sizes, parts = 0, [], [], []
        if ids:
            yield done()
        encode.forget()

    (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(blocks, STORE_SCHEMA)
        .write.parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The store's blocks with ``start``, the number of ids in the whole store before the block.

    Only shard totals, one row per written partition, are summed in one place.
    """
    blocks = spark.read.schema(STORE_SCHEMA).parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    return blocks.join(F.broadcast(offsets), "shard").withColumn("start", F.col("shard_start") + F.col("first_id"))


def document_tokens(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, from its unpacked ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bits, payload = batch["bits"][row].as_py(), batch["payload"][row].as_py()
                sizes = batch["doc_tokens"][row].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = unpack(payload, bits, 0, int(ends[-1])).astype("<u4")
                checks = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, sizes, strict=True)]
                starts = batch["start"][row].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(starts), pa.array(sizes), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.select("start", "bits", "doc_ids", "doc_tokens", "payload").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
