"""How well the word pairs of a text are known from other texts of the same corpus.

Every pair of neighbouring words is counted over all texts.  A pair has the
probability ``(count / words + spelled) / 2``: half from its count in the other
parts of the corpus, half from spelling it out.  What a pair gains over its
spelling is ``log(1 + count / (words * spelled))``; pairs that no other part has
gain nothing.  A text belongs to one of ``PARTS`` parts by its content, so that
neither the text itself nor its exact copies vouch for it.

Pairs are dealt out by hash, and the table of counts is never in one place: a
block of texts sends each bucket its sorted pairs with the places of their
texts, and gets back one sum per text.  A pair is known by 44 bits; among a
billion different pairs, one in 17,000 new pairs is taken for a known one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.arrays import mix

PARTS = 4
PAIR_BITS = 44
BLOCK_BYTES = 8 << 20  # text whose pairs are sorted together
BUCKET_BYTES = 16 << 20  # text whose pairs are counted together
MAX_SPELLED = 255
GAIN_STEPS = 256  # sums of gains are rounded to this fraction


def pair_schema(texts: str) -> str:
    """Columns of the rows that blocks send to buckets; ``texts`` is the SQL type of one text's own columns."""
    return f"bucket int, block bigint, part_ends array<int>, n int, pairs binary, texts array<{texts}>"


@dataclass
class PairBlocks:
    """Gathers texts with their pairs and turns them into one row per bucket, and one with the texts themselves."""

    buckets: int
    numbers: count = field(default_factory=count)
    size: int = 0
    texts: list[pa.RecordBatch] = field(default_factory=list)
    parts: list[int] = field(default_factory=list)
    pairs: list[tuple[np.ndarray, ...]] = field(default_factory=list)

    def add(self, texts: list[bytes], rows: pa.RecordBatch, words: np.ndarray, bounds: np.ndarray, spelled: np.ndarray) -> None:
        """Take texts with their columns, word hashes, and the log probability of each spelled word."""
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        inside = owner[1:] == owner[:-1]
        keys = (mix(mix(words[:-1]) + words[1:]) >> np.uint64(64 - PAIR_BITS))[inside]
        costs = np.minimum(np.rint(-(spelled[:-1] + spelled[1:])[inside]), MAX_SPELLED).astype(np.uint8)
        self.pairs.append((keys, owner[1:][inside] + len(self.parts), costs))
        self.parts += [crc32(t) % PARTS for t in texts]
        self.texts.append(rows)
        self.size += sum(map(len, texts))

    def full(self) -> bool:
        return self.size >= BLOCK_BYTES or len(self.parts) >= 1 << 18

    def take(self) -> pa.RecordBatch:
        """The rows of the gathered texts, which are then forgotten."""
        parts = np.array(self.parts)
        order = np.argsort(parts, kind="stable")
        place = np.empty(len(parts), np.uint64)
        place[order] = np.arange(len(parts))
        keys, owner, costs = map(np.concatenate, zip(*self.pairs, strict=True))
        bits = np.uint64(len(parts).bit_length())
        codes = (keys << bits) | place[owner]
        by_code = np.argsort(codes)
        codes, costs = codes[by_code], costs[by_code]
        edges = [(b << PAIR_BITS) // self.buckets for b in range(1, self.buckets)]
        cuts = [0, *np.searchsorted(codes >> bits, np.array(edges, np.uint64)).tolist(), len(codes)]
        filled = [b for b in range(self.buckets) if cuts[b] < cuts[b + 1]]
        block = TaskContext.get().partitionId() << 32 | next(self.numbers)
        texts = pa.Table.from_batches(self.texts).take(pa.array(order)).combine_chunks().to_struct_array().combine_chunks()
        ends = np.searchsorted(parts[order], np.arange(PARTS), side="right").tolist()
        columns = {
            "bucket": pa.array([*filled, block % self.buckets], pa.int32()),
            "block": pa.array([block] * (len(filled) + 1), pa.int64()),
            "part_ends": pa.array([ends] * (len(filled) + 1), pa.list_(pa.int32())),
            "n": pa.array([*(cuts[b + 1] - cuts[b] for b in filled), 0], pa.int32()),
            "pairs": pa.array([*(_pack(codes[cuts[b] : cuts[b + 1]], costs[cuts[b] : cuts[b + 1]], bits) for b in filled), None], pa.binary()),
            "texts": pa.ListArray.from_arrays(
                pa.array([0] * (len(filled) + 1) + [len(texts)], pa.int32()), texts
            ),
        }
        self.size, self.texts, self.parts, self.pairs = 0, [], [], []
        return pa.RecordBatch.from_pydict(columns)


def _first(keys: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys differs from the one before it."""
    return np.append(True, keys[1:] != keys[:-1])


def _pack(codes: np.ndarray, costs: np.ndarray, bits: np.uint64) -> bytes:
    """Sorted codes as differences, byte by byte of equal weight, then the cost of each new pair."""
    steps = np.diff(codes, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return pa.compress(steps.T.tobytes() + (costs * _first(codes >> bits)).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, bits: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, place of the text and cost of each entry."""
    planes = np.frombuffer(pa.decompress(data, 9 * n, codec="zstd"), np.uint8).reshape(9, n)
    codes = np.cumsum(np.ascontiguousarray(planes[:8].T).view("<u8").ravel(), dtype=np.uint64)
    keys = codes >> bits
    first = _first(keys)
    return keys, (codes & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), planes[8][first][np.cumsum(first) - 1]


def _counts_elsewhere(keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """How often each entry's key occurs in other parts than its own."""
    groups, which, times = np.unique(keys * np.uint64(PARTS) + parts.astype(np.uint64), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(_first(groups // np.uint64(PARTS)))
    totals = np.repeat(np.add.reduceat(times, starts), np.diff(np.append(starts, len(groups))))
    return (totals - times)[which]


def _pack_sums(sums: np.ndarray) -> tuple[int, bytes]:
    """Number of texts that gain anything, and their places and rounded gains."""
    amounts = np.rint(sums * GAIN_STEPS).astype("<u8")
    places = np.flatnonzero(amounts)
    columns = np.stack([np.diff(places, prepend=0).astype("<u8"), amounts[places]], axis=1)
    return len(places), pa.compress(columns.view(np.uint8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack_sums(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 16 * n, codec="zstd"), np.uint8).reshape(16, n)
    columns = np.ascontiguousarray(planes.T).view("<u8")
    return np.cumsum(columns[:, 0], dtype=np.int64), columns[:, 1] / GAIN_STEPS


def add_gains(blocks: DataFrame, buckets: int, n_words: int) -> DataFrame:
    """The columns of every text in ``blocks``, with ``gain``: the sum over its word pairs."""
    kind = blocks.schema["texts"].dataType
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kind.elementType.fields)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, entries = [], []
        for batch in batches:
            for r in batch.select(["block", "part_ends", "n", "pairs"]).to_pylist():
                if r["n"]:
                    keys, places, costs = _unpack(r["pairs"], r["n"], np.uint64(r["part_ends"][-1].bit_length()))
                    parts = np.searchsorted(r["part_ends"], places, side="right").astype(np.uint8)
                    heads.append(r["block"])
                    entries.append((keys, parts, places.astype(np.int32), costs))
            texts = batch.filter(pc.is_valid(batch["texts"]))
            nothing = pa.nulls(texts.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([texts["block"], pa.array([0] * texts.num_rows, pa.int32()), nothing, texts["texts"]], names)
        if not entries:
            return
        elsewhere = _counts_elsewhere(*(np.concatenate([e[k] for e in entries]) for k in (0, 1)))
        lo, sums = 0, []
        for keys, _, places, costs in entries:
            seen = elsewhere[lo : lo + len(keys)]
            lo += len(keys)
            known = np.flatnonzero(seen)
            gains = np.log1p(seen[known] * np.exp(costs[known].astype(np.float64)) / n_words)
            sums.append(_pack_sums(np.bincount(places[known], gains)))
        sizes, packed = zip(*sums, strict=True)
        no_texts = pa.nulls(len(sums), texts.schema.field("texts").type)
        yield pa.RecordBatch.from_arrays([pa.array(heads, pa.int64()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary()), no_texts], names)

    def summed(block: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pa.chunked_array([c.flatten() for c in block["texts"].chunks]))
        gains = np.zeros(rows.num_rows)
        for n, data in zip(block["n"].to_pylist(), block["gains"].to_pylist(), strict=True):
            if n:
                places, amounts = _unpack_sums(data, n)
                gains[places] += amounts
        return rows.append_column("gain", pa.array(gains))

    names = ["block", "n", "gains", "texts"]
    sums = blocks.repartitionById(buckets, F.col("bucket")).mapInArrow(
        counted, f"block bigint, n int, gains binary, texts {kind.simpleString()}"
    )
    return sums.groupBy("block").applyInArrow(summed, f"{fields}, gain double")
