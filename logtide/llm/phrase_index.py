"""Finding test items in a training corpus with a distributed positional index.

The corpus is indexed in segments of whole documents.  A segment, one row of the
stored index, lists for each of its terms the places where it stands.  A search
sends the test phrases to every segment; there the list of a phrase's rarest
term is shifted by the term's offset in the phrase and cut with the shifted
lists of the other terms, from rare to frequent.  What remains are the phrase's
exact places; with ``slack`` each term may also stand up to that many words off
its place, which finds near matches.

Terms are runs of letters, digits and non-ASCII characters, without ASCII case.

Defined results: null, empty or word-less texts have no terms and match nothing;
repeated documents are each reported; repeated items count once by their id,
and an item without id marks words but is not listed; an empty table on either
side leaves every document clean.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.arrays import hash_words, text_groups, window_hashes
from logtide.session import materialize

WINDOW = 10  # consecutive words of an item that make a phrase
BLOCK_CHARS = 4 << 20  # characters of test items that are searched for at once
INDEX_SCHEMA = (
    "part int, segment int, doc_ids array<bigint>, doc_words array<bigint>, "
    "terms binary, term_starts binary, places binary"
)
TERMS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 32 for c in range(256)
)


def _packed(numbers: np.ndarray) -> bytes:
    """The steps from each number to the next, all lowest bytes first: steps are small, so that most bytes compress well."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type[np.integer]) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def write_index(docs: DataFrame, path: str) -> None:
    """Store the positional index of all words of ``docs(doc_id, text)``."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, hi, texts in text_groups(batch["text"]):
                words, bounds = hash_words([t.translate(TERMS) for t in texts])
                places = np.argsort(words, kind="stable")
                words = words[places]
                starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
                columns = (
                    pa.array([part], pa.int32()),
                    pa.array([segment], pa.int32()),
                    pa.array([batch["doc_id"].slice(lo, hi - lo).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(bounds)], pa.list_(pa.int64())),
                    *(
                        pa.array([_packed(x)], pa.binary())
                        for x in (words[starts], np.append(starts, len(words)).astype(np.int32), places.astype(np.int32))
                    ),
                )
                yield pa.RecordBatch.from_arrays([*columns], [x.split()[0] for x in INDEX_SCHEMA.split(", ")])
                segment += 1

    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(segments, INDEX_SCHEMA).write.parquet(
        path, compression="zstd"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as rows of term hashes (filled up with zeros), their lengths and their items."""

    terms: np.ndarray
    lengths: np.ndarray
    items: list[tuple[str | None, ...]]


def to_phrases(item_ids: list[str | None], texts: list[str | None], window: int = WINDOW) -> Phrases:
    """All runs of ``window`` consecutive words of every item; a shorter item is one phrase."""
    words, bounds = hash_words([(t or "").encode().translate(TERMS) for t in texts])
    rows: dict[int, np.ndarray] = {}
    owners: dict[int, set[str | None]] = defaultdict(set)
    for item, lo, hi in zip(item_ids, bounds[:-1], bounds[1:], strict=True):
        own = words[lo:hi]
        for k, key in enumerate(window_hashes(own, window).tolist()):
            rows.setdefault(key, own[k : k + window])
            owners[key].add(item)
    terms = np.zeros((len(rows), window), np.uint64)
    for i, row in enumerate(rows.values()):
        terms[i, : len(row)] = row
    lengths = np.fromiter(map(len, rows.values()), np.int64, len(rows))
    return Phrases(terms, lengths, [tuple(owners[k]) for k in rows])


class Segment:
    """One stored segment, ready to be searched."""

    def __init__(self, terms: bytes, term_starts: bytes, places: bytes, doc_words: np.ndarray) -> None:
        self.terms = _unpacked(terms, np.uint64)
        self.starts = _unpacked(term_starts, np.int32)
        self.places = _unpacked(places, np.int32)
        self.bounds = np.append(0, np.cumsum(doc_words))

    def search(self, phrases: Phrases, slack: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """Phrase numbers with the places (word numbers in the segment) where they begin."""
        if not len(self.terms) or not len(phrases.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        used = np.arange(phrases.terms.shape[1]) < phrases.lengths[:, None]
        sizes = np.where(used, self.starts[at + 1] - self.starts[at], np.iinfo(np.int32).max)
        for i in np.flatnonzero(((self.terms[at] == phrases.terms) | ~used).all(axis=1)):
            order = np.argsort(sizes[i], kind="stable")[: phrases.lengths[i]]
            rarest = self._list(at[i, order[0]])
            doc = np.searchsorted(self.bounds, rarest, "right")
            first, last = self.bounds[doc - 1], self.bounds[doc] - 1
            begin = rarest - order[0]
            for offset in order[1:]:
                places = self._list(at[i, offset])
                low = np.maximum(begin + offset - slack, first)
                near = np.searchsorted(places, low)
                high = np.minimum(begin + offset + slack, last)
                fits = (near < len(places)) & (places[np.minimum(near, len(places) - 1)] <= high)
                begin, first, last = begin[fits], first[fits], last[fits]
                if not len(begin):
                    break
            if len(begin):
                yield i, np.maximum(begin, first)

    def _list(self, term: int) -> np.ndarray:
        return self.places[self.starts[term] : self.starts[term + 1]].astype(np.int64)


def search(index: DataFrame, phrases: Phrases, slack: int = 0) -> DataFrame:
    """Matches per document: ``part, segment, doc``, merged word ``spans`` and ``items``.

    Only documents with a match have a row; ``doc`` is the place of the document
    in its segment, spans are half open and count from the document's start.
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                binary = [batch[c][row].as_py() for c in ("terms", "term_starts", "places")]
                segment = Segment(*binary, batch["doc_words"][row].values.to_numpy())
                spans, items = defaultdict(list), defaultdict(set)
                for i, begins in segment.search(shared.value, slack):
                    docs = np.searchsorted(segment.bounds, begins, "right") - 1
                    ends = np.minimum(begins + shared.value.lengths[i], segment.bounds[docs + 1])
                    for doc, begin, end in zip(docs.tolist(), begins.tolist(), ends.tolist(), strict=True):
                        spans[doc].append((begin, end))
                        items[doc].update(x for x in shared.value.items[i] if x is not None)
                docs = sorted(spans)
                merged = [
                    [{"start": a - int(segment.bounds[d]), "end": b - int(segment.bounds[d])} for a, b in _merge(spans[d])]
                    for d in docs
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array([batch[c][row].as_py()] * len(docs), pa.int32()) for c in ("part", "segment")),
                        pa.array(docs, pa.int32()),
                        pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array([sorted(items[d]) for d in docs], pa.list_(pa.string())),
                    ],
                    ["part", "segment", "doc", "spans", "items"],
                )

    return index.select("part", "segment", "doc_words", "terms", "term_starts", "places").mapInArrow(
        matched,
        "part int, segment int, doc int, spans array<struct<start: bigint, end: bigint>>, items array<string>",
    )


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every indexed document.

    ``n_hit`` counts the words inside any match.  ``items(item_id, text)`` are
    searched for in blocks of about ``BLOCK_CHARS`` characters.  A block's matches
    are written before the next block is read, so the driver and every task
    hold one block at a time however many items there are.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + total // BLOCK_CHARS
    found = None
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        part = search(index, to_phrases([r[0] for r in block], [r[1] for r in block], window), slack)
        part = materialize(part, "matches")
        found = part if found is None else found.unionAll(part)
    # spans of different blocks may overlap: count each word once, walking the sorted spans
    new_words = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("to")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["to"]))).alias("n"),
            F.greatest(a["to"], s["end"]).alias("to"),
        ),
        lambda a: a["n"],
    )
    matches = found.groupBy("part", "segment", "doc").agg(
        new_words.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    listed = index.select("part", "segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "d"))
    return listed.join(matches, ["part", "segment", "doc"], "left").select(
        F.col("d.doc_ids").alias("doc_id"),
        F.col("d.doc_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
