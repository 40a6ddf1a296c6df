"""Near-duplicate documents by order min-hashing, verified by banded alignment.

A document is read as its five-word shingles, each labelled with how often it
occurred before, so that repeated passages count as often as they stand there.
A sketch takes the ``LENGTH`` shingles with the smallest hashes and keeps them in
text order; two documents share a sketch only if they agree on these shingles
and on their order.  Documents that share any of ``SKETCHES`` sketches are
candidates.  Aligning their shingles finds the passages of five or more words that
both have in the same order; these words, as a share of all words of both, are
their similarity.  A band around the diagonal holds every match that an alignment
above the threshold can use.

Copies are taken together first.  The texts that share a sketch are not compared
all with each other: in ``ROUNDS`` rounds every text of such a group is compared
with one of its members, which takes most classes together.  The texts of groups
that still hold several classes are then split by their rarest shingles, of which
two texts with a share of common shingles above the threshold always share one.  Of
each such pair in different classes, sizes, places and marks of the shingles show
whether it can reach that share at all; every pair that can is aligned, so none of
these links is left out.  Linked documents and those linked to them form one class.

Defined results: a document without words is alone in its class; a class is
named by its smallest document id, null only if it has no other; repeated rows
are copies of each other and each has its row.  Word sequences are told apart
by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.arrays import BASE, hash_words, mix, text_groups, window_hashes
from logtide.llm.graph import merge_components
from logtide.llm.phrase_index import TERMS
from logtide.session import materialize

SHINGLE = 5  # words
SIMILARITY = 0.8
SKETCHES = 20
LENGTH = 3  # shingles of a sketch
SHORT = 12  # documents of at most so many shingles also get sketches of one shingle
ROUNDS = 2  # comparisons with one member before groups are split
MARKS = 8  # 64-bit numbers that mark which shingles a text has
CENTERS = 8  # orders that choose centers in a later round; a sketch uses one of them
CANDIDATES = 24  # shingles of a document that a sketch is expected to sort


def shingles(texts: list[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labelled shingles of all texts in order, where each text's begin, and a hash of each text's words.

    A text of fewer than ``size`` words is one shingle.
    """
    words, bounds = hash_words([t.translate(TERMS) for t in texts])
    n_words = np.diff(bounds)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    starts = np.append(0, np.cumsum(counts))
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.arange(starts[-1]) + (bounds[:-1] - starts[:-1])[owner]
    padded = np.append(words, np.zeros(size, np.uint64))
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + padded[k : k + len(words)]
    found = mix(runs[first])
    for i in np.flatnonzero((n_words > 0) & (n_words < size)):
        found[starts[i]] = window_hashes(words[bounds[i] : bounds[i + 1]], size)[0]
    found += _occurrences(found ^ mix(owner.astype(np.uint64))) * np.uint64(BASE)
    places = np.arange(len(words)) - np.repeat(bounds[:-1], n_words)
    running = np.append(np.uint64(0), np.cumsum(mix(words + places.astype(np.uint64) * np.uint64(BASE)), dtype=np.uint64))
    return found, starts, mix(running[bounds[1:]] - running[bounds[:-1]] + n_words.astype(np.uint64))


def _occurrences(values: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value."""
    before = np.zeros(len(values), np.uint64)
    ordered = np.sort(values)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        at = np.flatnonzero(repeated[np.minimum(np.searchsorted(repeated, values), len(repeated) - 1)] == values)
        at = at[np.argsort(values[at], kind="stable")]
        new = np.append(True, values[at][1:] != values[at][:-1])
        before[at] = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    return before


def sketches(labelled: np.ndarray, starts: np.ndarray) -> list[list[int]]:
    """The sketch hashes of every text, from its labelled shingles."""
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(counts)), counts)
    found: list[list[int]] = [[] for _ in counts]
    for length, texts in ((LENGTH, counts >= int(SHORT * SIMILARITY) - 1), (1, (counts > 0) & (counts <= SHORT))):
        used = texts[owner]
        values, own = labelled[used], owner[used]
        limits = np.minimum(1.0, CANDIDATES / np.maximum(counts, 1)) * (2.0**64 - 4096)
        limit = limits.astype(np.uint64)[own]
        for seed in range(SKETCHES if len(values) else 0):
            salt = mix(np.array([2 * seed, 2 * seed + 1], np.uint64))
            hashes = (values ^ salt[0]) * (salt[1] | np.uint64(1))
            at = np.flatnonzero(hashes <= limit)
            few = texts & (np.bincount(own[at], minlength=len(counts)) < length)
            if few.any():  # chance left too little below the limit: sort all shingles of these texts
                at = np.flatnonzero((hashes <= limit) | few[own])
            at = at[np.lexsort((hashes[at], own[at]))]
            begins = np.flatnonzero(np.append(True, own[at][1:] != own[at][:-1]))
            rank = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
            chosen = np.sort(at[rank < length]).reshape(-1, length)  # back in text order
            key = np.full(len(chosen), 2 * seed + (length == 1), np.uint64)
            for k in range(length):
                key = mix(key + values[chosen[:, k]])
            for text, value in zip(own[chosen[:, 0]].tolist(), key.view(np.int64).tolist(), strict=True):
                found[text].append(value)
    return found


def alignment_similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Words in passages that both texts have in the same order, as a share of all words of both.

    ``a`` and ``b`` are shingle lists; a passage is as long as a shingle or longer.
    Values below ``threshold`` may come out too low, never too high.
    """
    sizes = len(a) + SHINGLE - 1, len(b) + SHINGLE - 1
    wanted = threshold / (1 + threshold) * sum(sizes)  # words that have to be aligned
    if not len(a) or not len(b) or min(sizes) < wanted - 1e-6:
        return 0.0
    common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if SHINGLE * len(common) < wanted - 1e-6:
        return 0.0
    band = (1 - threshold) / (1 + threshold) * sum(sizes) + 1  # words that may stay unmatched
    near = np.abs(at_a - at_b) <= band
    order = np.argsort(at_a[near])
    at_a, at_b = at_a[near][order], at_b[near][order]
    if not len(at_a):
        return 0.0
    if (np.diff(at_b) <= 0).any():
        chain = _longest_rise(at_b.tolist())
        at_a, at_b = at_a[chain], at_b[chain]
    aligned = SHINGLE + int(np.minimum(np.minimum(np.diff(at_a), np.diff(at_b)), SHINGLE).sum())
    return aligned / (sum(sizes) - aligned)


def _longest_rise(values: list[int]) -> list[int]:
    """Places of a longest rising subsequence."""
    ends: list[int] = []
    places: list[int] = []
    before = [-1] * len(values)
    for i, x in enumerate(values):
        k = bisect_left(ends, x)
        ends[k : k + 1], places[k : k + 1] = [x], [i]
        before[i] = places[k - 1] if k else -1
    found = [places[-1]]
    while before[found[-1]] >= 0:
        found.append(before[found[-1]])
    return found[::-1]


def _sketch_table(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, sketches`` of every document; no key without words."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_groups(batch["text"], 1 << 19):
                labelled, starts, keys = shingles(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(lo, hi - lo),
                        pa.array(keys.view(np.int64), mask=np.diff(starts) == 0),
                        pa.array(sketches(labelled, starts), pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_key", "sketches"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketched, f"doc_id {id_type}, text_key bigint, sketches array<bigint>"
    )


def _shingle_table(docs: DataFrame) -> DataFrame:
    """``text_key, shingles`` of every different word sequence; shingles as 32-bit hashes in text order."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in text_groups(batch["text"], 1 << 19):
                labelled, starts, keys = shingles(texts)
                short = (labelled >> np.uint64(32)).astype(np.uint32)
                rows = {k: short[a:b].tobytes() for k, a, b in zip(keys.view(np.int64).tolist(), starts, starts[1:]) if b > a}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.binary())], ["text_key", "shingles"]
                )

    return (
        docs.select("text")
        .mapInArrow(listed, "text_key bigint, shingles binary")
        .groupBy("text_key")
        .agg(F.first("shingles").alias("shingles"))
    )


def shared_sketches(keyed: DataFrame) -> DataFrame:
    """``sketch, text_key`` where at least two different texts have the sketch."""
    members = keyed.select("text_key", F.explode("sketches").alias("sketch"))
    groups = members.groupBy("sketch").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
    return members.join(groups.where("low < high").select("sketch"), "sketch")


def candidate_pairs(shared: DataFrame, components: DataFrame | None, step: int) -> DataFrame:
    """Different pairs ``(text_key, center)`` of texts that share a sketch and are not in one component yet.

    The first round takes the same center wherever it can, which finds most
    links with few pairs; later rounds take others, several for every text.
    """
    if components is None:
        members = shared.withColumn("component", F.col("text_key"))
        order = F.col("text_key")
    else:
        members = shared.join(components.withColumnRenamed("node", "text_key"), "text_key", "left")
        members = members.withColumn("component", F.coalesce("component", "text_key"))
        order = F.xxhash64(F.lit(step), F.pmod("sketch", F.lit(CENTERS)), "text_key")
    centers = members.groupBy("sketch").agg(
        F.min(F.struct(order.alias("place"), "text_key", "component")).alias("c"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    centers = centers.where("low < high").select("sketch", "c")
    return (
        members.join(centers, "sketch")
        .where(F.col("component") != F.col("c.component"))
        .select("text_key", F.col("c.text_key").alias("center"))
        .distinct()
    )


def similar_pairs(texts: DataFrame, pairs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The pairs whose aligned similarity reaches ``threshold``; ``texts`` has ``text_key`` and ``shingles``."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["shingles"], batch["center_shingles"], strict=True)
            found = [alignment_similarity(*(np.frombuffer(x.as_py(), np.uint32) for x in p), threshold) for p in both]
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], batch["center"], pa.array(found, pa.float64())], ["text_key", "center", "similarity"]
            )

    # a center may have many partners: its join comes first, while the rows are still small
    centers = texts.select(F.col("text_key").alias("center"), F.col("shingles").alias("center_shingles"))
    return (
        pairs.join(centers, "center")
        .join(texts, "text_key")
        .select("text_key", "center", "shingles", "center_shingles")
        .mapInArrow(aligned, "text_key bigint, center bigint, similarity double")
        .where(F.col("similarity") >= threshold)
    )


def _marks(texts: DataFrame) -> DataFrame:
    """``text_key, m0, m1, ...``: for each of ``64 * MARKS`` kinds of shingles, whether a text has an odd number of them.

    Two texts differ in at least as many shingles as they have different marks.
    """

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((len(batch), 64 * MARKS), np.uint8)
            for row, packed in zip(found, batch["shingles"], strict=True):
                kinds = mix(np.unique(np.frombuffer(packed.as_py(), np.uint32))) % np.uint64(64 * MARKS)
                row[:] = np.bincount(kinds.astype(np.int64), minlength=64 * MARKS) & 1
            marks = np.packbits(found, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], *(pa.array(marks[:, k]) for k in range(MARKS))], ["text_key", *(f"m{k}" for k in range(MARKS))]
            )

    return texts.select("text_key", "shingles").mapInArrow(
        marked, ", ".join(["text_key bigint", *(f"m{k} bigint" for k in range(MARKS))])
    )


def rare_shingles(texts: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``text_key, component, size, n, shingle, rest``: each text's rarest shingles, as far as other texts have them too.

    A text misses at most a share of ``1 - threshold`` of its shingles in a
    similar text, so one more than that, taken in one order for all texts, hold a
    shared one.  ``n`` texts have the shingle, and ``rest`` of the text's
    shingles do not come before it in that order.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, component, packed in zip(*(batch[c].to_pylist() for c in ("text_key", "component", "shingles")), strict=True):
                values = np.unique(np.frombuffer(packed, np.int32))
                same = (pa.array(np.full(len(values), x, np.int64)) for x in (key, component, len(values)))
                yield pa.RecordBatch.from_arrays([*same, pa.array(values)], ["text_key", "component", "size", "shingle"])

    every = texts.select("text_key", "component", "shingles").mapInArrow(
        listed, "text_key bigint, component bigint, size bigint, shingle int"
    )
    every = materialize(every, "text-shingles")
    common = every.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    by_text = every.join(common, "shingle").groupBy("text_key", "component", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common")
    )
    # shingles that no other text has come first
    wanted = F.floor((1 - threshold) * F.col("size") + 1e-6) + 1 - (F.col("size") - F.size("common"))
    taken = by_text.where(wanted > 0).select(
        "text_key", "component", "size", F.size("common").alias("shared"), F.slice("common", F.lit(1), wanted.cast("int")).alias("s")
    )
    return taken.select("text_key", "component", "size", "shared", F.posexplode("s").alias("place", "s")).select(
        "text_key", "component", "size", "s.n", "s.shingle", (F.col("shared") - F.col("place")).alias("rest")
    )


def remaining_pairs(shared: DataFrame, texts: DataFrame, components: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """All pairs ``(text_key, center)`` that can still link two components of a sketch's group."""
    members = shared.join(components.withColumnRenamed("node", "text_key"), "text_key", "left")
    members = members.withColumn("component", F.coalesce("component", "text_key"))
    mixed = members.groupBy("sketch").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = members.join(mixed.select("sketch"), "sketch").select("text_key", "component").distinct()
    texts = materialize(texts.join(unsettled, "text_key"), "unsettled-texts")
    rare = materialize(rare_shingles(texts, threshold), "rare-shingles")
    # shingles of one passage stand in the same texts: the first of them is enough
    held = rare.groupBy("n", "shingle").agg(
        F.count("*").alias("found"),
        F.sum(F.xxhash64("text_key").cast("decimal(20,0)")).alias("who"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    held = held.where("low < high").groupBy("found", "who").agg(F.min(F.struct("n", "shingle")).alias("s")).select("s.shingle")
    split = materialize(rare.drop("n").join(held, "shingle").join(_marks(texts), "text_key"), "split-groups")
    other = split.select("shingle", *(F.col(c).alias(f"other_{c}") for c in split.columns if c != "shingle"))
    both = F.col("size") + F.col("other_size")
    unlike = sum(F.bit_count(F.col(f"m{k}").bitwiseXOR(F.col(f"other_m{k}"))) for k in range(MARKS))
    return (
        split.join(other, "shingle")
        .where("text_key < other_text_key AND component != other_component")
        .where(F.least("size", "other_size") >= threshold * F.greatest("size", "other_size") - 1e-6)
        .where(F.least("rest", "other_rest") >= threshold / (1 + threshold) * both - 1e-6)
        .where(unlike <= (1 - threshold) / (1 + threshold) * both + 1e-6)
        .select("text_key", F.col("other_text_key").alias("center"))
        .distinct()
    )


def text_components(docs: DataFrame, keyed: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``node, component`` for every word sequence (by key) that has a near duplicate."""
    sketched = keyed.groupBy("text_key").agg(F.first("sketches").alias("sketches"))
    shared = materialize(shared_sketches(sketched), "shared-sketches")
    texts = materialize(_shingle_table(docs).join(shared.select("text_key").distinct(), "text_key", "left_semi"), "shingles")
    components = None
    for step in range(ROUNDS + 1):
        if step < ROUNDS:
            pairs = candidate_pairs(shared, components, step)
        else:
            pairs = remaining_pairs(shared, texts, components, threshold)
        found = materialize(similar_pairs(texts, pairs, threshold), "similar")
        components = merge_components(components, found.select(F.col("text_key").alias("a"), F.col("center").alias("b")))
    return components


def duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for every document; ``kept`` marks the one that names its class."""
    table = materialize(_sketch_table(docs), "sketches")
    keyed = table.where(F.col("text_key").isNotNull())
    components = text_components(docs, keyed, threshold)
    named = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    named = named.join(components.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "component", F.coalesce("component", "text_key")
    )
    classes = named.groupBy("component").agg(F.min("first_id").alias("class_id"), F.sum("n").alias("class_size"))
    by_text = named.join(classes, "component").select("text_key", "class_id", "class_size")
    alone = F.col("text_key").isNull()
    return table.select("doc_id", "text_key").join(by_text, "text_key", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("class_size")).cast("bigint").alias("class_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"),
    )
