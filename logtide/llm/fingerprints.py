"""Near-duplicate documents by SimHash fingerprints, joined with themselves through binary tries.

A fingerprint bit is the majority of that bit over the hashes of a document's
four-word shingles, so similar texts differ in few of the ``BITS`` bits.  All
fingerprints that differ in at most ``BUDGET`` bits are linked, and documents that
can reach each other over links form one component.

A trie over the fingerprints is compared with itself: pairs of nodes go down
together, their differing bits add up, and a pair that exceeds the budget is dropped
with all below it.  Near the root no pair can be dropped, so ``BUDGET + 1`` tries
each begin with another block of bits; two linked fingerprints agree in at least one
block and meet in that trie's node for it.  Each such node is one unit of work.
Units with too many fingerprints are divided into pairs of their nodes some levels
further down until all are small, so neither a large group nor a frequent block
meets in one task.

Defined results: a text without words has the fingerprint zero, which is linked
like any other; equal fingerprints are linked; repeated documents each have a row; a
component is named by its smallest document id, null only if it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.graph import connected_components
from logtide.session import materialize

SHINGLE = 4  # words
SEED = 42
BITS = 64
BUDGET = 4  # differing bits of linked fingerprints
DIVISION = 4  # levels that a large unit of work goes down at once
UNIT_PAIRS = 1 << 25  # pairs of fingerprints that one unit of work may have
UNIT_VALUES = 1 << 20  # fingerprints that it may have
FREQUENT = 1000  # a fingerprint of more than one in so many documents is looked up without a shuffle
FEW = 256  # pairs of values below two nodes that are compared at once
PIECE = 1 << 16  # shingles counted, or node pairs compared, at a time


def fingerprint(text: bytes) -> int:
    """The majority of each bit over the hashes of all shingles; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(SHINGLE, len(words))
    begins = np.append(0, ends[: len(words) - size] + 1).tolist()
    spans = list(zip(begins, ends[size - 1 :].tolist(), strict=True))
    ones = np.zeros(BITS, np.int64)
    for lo in range(0, len(spans), PIECE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[lo : lo + PIECE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed integer) of every document."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch["text"].cast(pa.binary()))
            found = np.fromiter(map(fingerprint, texts), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(printed, f"doc_id {id_type}, fingerprint bigint")


# ------------------------------------------------------------- the trie join

BLOCKS = [BITS * k // (BUDGET + 1) for k in range(BUDGET + 2)]  # where the blocks of bits begin and end
UNIT = ("trie", "level", "a", "b")  # a unit of work: two nodes of a level, each named by its leading bits


def work_units(values: DataFrame) -> DataFrame:
    """``trie, level, a, b, value``: distinct fingerprints by the pairs of trie nodes in which they are compared.

    The bits of ``value`` are turned, so that the block that the trie begins with
    comes first.  Values below node ``a`` are compared with those below ``b``.
    """

    def begun(k: int) -> DataFrame:
        start, level = BLOCKS[k], BLOCKS[k + 1] - BLOCKS[k]
        turned = f"shiftleft(value, {start}) | shiftrightunsigned(value, {BITS - start})" if start else "value"
        node = f"shiftrightunsigned(value, {BITS - level})"
        return values.selectExpr(f"{turned} AS value").selectExpr(f"{k} AS trie", f"{level} AS level", f"{node} AS a", f"{node} AS b", "value")

    waiting = reduce(DataFrame.unionAll, [begun(k) for k in range(BUDGET + 1)])
    ready = None
    while True:
        waiting = materialize(waiting, "trie-units")
        below_a = F.expr(f"shiftrightunsigned(value, {BITS} - level)") == F.col("a")
        sizes = waiting.groupBy(*UNIT).agg(F.count("*").alias("n"), F.count_if(below_a).alias("n_a"))
        pairs = F.when(F.col("a") == F.col("b"), F.col("n") * (F.col("n") - 1) / 2).otherwise(F.col("n_a") * (F.col("n") - F.col("n_a")))
        large = (pairs > UNIT_PAIRS) | (F.col("n") > UNIT_VALUES)
        sizes = materialize(sizes.where(pairs > 0).select(*UNIT, large.alias("large")), "trie-sizes")
        small = waiting.join(sizes.where("NOT large"), [*UNIT], "left_semi")
        ready = small if ready is None else ready.unionAll(small)
        if sizes.where("large").isEmpty():
            return ready
        waiting = _divided(waiting.join(sizes.where("large"), [*UNIT], "left_semi"))


def _divided(units: DataFrame) -> DataFrame:
    """Each unit as the pairs of nodes ``DIVISION`` levels further down that stay within the budget."""
    children = F.sequence(F.lit(0), F.lit(2**DIVISION - 1))
    down = units.withColumn("level", F.col("level") + DIVISION).withColumn("child", F.explode(children))
    down = down.withColumn("own", F.expr(f"shiftrightunsigned(value, {BITS} - level)"))
    partner = F.when(F.shiftright("own", DIVISION) == F.col("a"), F.col("b")).otherwise(F.col("a"))
    down = down.withColumn("other", F.shiftleft(partner, DIVISION) + F.col("child"))
    near = F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= BUDGET
    return down.where(near).select("trie", "level", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "value")


def linked_pairs(values: np.ndarray, nodes: np.ndarray, level: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of ``values`` within the budget below pairs of trie nodes.

    A node is a range of sorted values that agree in their first ``level`` bits;
    ``nodes`` has a row ``a_begin, a_end, b_begin, b_end`` for each pair.
    """
    heads = (values[nodes[:, 0]] ^ values[nodes[:, 2]]) >> (BITS - level).astype(np.uint64)
    stack = [(nodes, level, np.bitwise_count(heads).astype(np.int64))]
    while stack:
        nodes, level, differing = stack.pop()
        if len(nodes) > PIECE:
            half = len(nodes) // 2
            stack += [(nodes[part], level[part], differing[part]) for part in (slice(half), slice(half, None))]
            continue
        few = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= FEW
        yield _near(values, nodes[few])
        nodes, level, differing = nodes[~few], level[~few], differing[~few]
        if not len(nodes):
            continue
        bit = np.uint64(1) << (BITS - 1 - level).astype(np.uint64)
        a, a_end, b, b_end = nodes.T
        a_ones, b_ones = _first_with(values, a, a_end, bit), _first_with(values, b, b_end, bit)
        once = np.where(a == b, b, b_ones)  # a node has only one mixed pair with itself
        down = [(a, a_ones, b, b_ones), (a_ones, a_end, b_ones, b_end), (a, a_ones, b_ones, b_end), (a_ones, a_end, b, once)]
        nodes = np.concatenate([np.stack(borders, axis=1) for borders in down])
        differing = np.concatenate([differing, differing, differing + 1, differing + 1])
        kept = (nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3]) & (differing <= BUDGET)
        stack.append((nodes[kept], np.tile(level + 1, 4)[kept], differing[kept]))


def _near(values: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs within the budget below pairs of nodes with few values, found by comparing them all."""
    wide = nodes[:, 3] - nodes[:, 2]
    sizes = (nodes[:, 1] - nodes[:, 0]) * wide
    pair = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    down, across = np.divmod(pair, np.repeat(wide, sizes))
    a, b = np.repeat(nodes[:, 0], sizes) + down, np.repeat(nodes[:, 2], sizes) + across
    near = (a < b) & (np.bitwise_count(values[a] ^ values[b]) <= BUDGET)
    return a[near], b[near]


def _first_with(values: np.ndarray, begin: np.ndarray, end: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """The place of the first value with ``bit`` in each range, whose values agree in all higher bits."""
    while (begin < end).any():
        middle = (begin + end) // 2
        has = (values[np.minimum(middle, len(values) - 1)] & bit) != 0
        begin, end = np.where((begin < end) & ~has, middle + 1, begin), np.where((begin < end) & has, middle, end)
    return begin


def spanning_links(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` places the smallest one that it can reach over ``links``."""
    names = np.arange(n)
    for a, b in links:
        while True:
            low, high = np.minimum(names[a], names[b]), np.maximum(names[a], names[b])
            apart = low != high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(names, high[apart], low[apart])
            while (names[names] != names).any():
                names = names[names]
    return names


def fingerprint_links(values: DataFrame) -> DataFrame:
    """``a, b``: links that join all fingerprints ``value`` within the budget of each other, directly or over others."""
    unsigned = F.col("value").bitwiseXOR(F.lit(-(2**63)))
    dealt = work_units(values).repartition(*UNIT).sortWithinPartitions(*UNIT, unsigned)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_units(batches):
            trie, level, a, b = (table[c].to_numpy().astype(np.int64) for c in UNIT)
            values = table["value"].to_numpy().view(np.uint64)
            begin = np.flatnonzero(_changes(table))
            end = np.append(begin[1:], len(values))
            # the values below the smaller node come first
            in_a = values >> (BITS - level).astype(np.uint64) == a.astype(np.uint64)
            middle = begin + np.add.reduceat(in_a, begin, dtype=np.int64)
            nodes = np.stack([begin, middle, np.where((a == b)[begin], begin, middle), end], axis=1)
            names = spanning_links(len(values), linked_pairs(values, nodes, level[begin]))
            other = np.flatnonzero(names != np.arange(len(values)))
            back = np.array(BLOCKS, np.uint64)[trie[other]]
            ends = [(v >> back) | (v << (np.uint64(BITS) - back)) if len(v) else v for v in (values[other], values[names[other]])]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["a", "b"])

    return dealt.mapInArrow(joined, "a bigint, b bigint")


def _changes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Whether each row begins a unit of work, as the first one does."""
    keys = np.stack([rows[c].to_numpy() for c in UNIT])
    return np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows as tables that end where a unit ends."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if table.num_rows:
            last = int(np.flatnonzero(_changes(table))[-1])
            if last:
                yield table.slice(0, last)
            rest = table.slice(last)
    if rest is not None:
        yield rest


# ---------------------------------------------------------------- components


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document; the fingerprint as 16 hex digits."""
    printed = materialize(fingerprints(docs), "fingerprints")
    named = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "distinct-fingerprints")
    links = fingerprint_links(named.select(F.col("fingerprint").alias("value")))
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    placed = named.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = materialize(placed.join(smallest, "component").select("fingerprint", "component_id", "n"), "components")
    # Fingerprints of very many documents, at most FREQUENT of them, are looked up without a shuffle.
    often = F.col("n") > named.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] / FREQUENT
    hot = found.where(often).select("fingerprint", F.col("component_id").alias("hot_id"), F.lit(True).alias("is_hot"))
    marked = printed.join(F.broadcast(hot), "fingerprint", "left")
    rest = marked.where("is_hot IS NULL").join(found.where(~often), "fingerprint")
    columns = ("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"))
    return marked.where("is_hot").select(*columns, F.col("hot_id").alias("component_id")).unionAll(rest.select(*columns, "component_id"))
