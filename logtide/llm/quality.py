"""Document quality from supervised subword embeddings.

Words and character n-grams are hashed to rows of a learned embedding table; a
document is the average of its rows, and a softmax layer turns that average
into class probabilities.  Both layers are trained together by stochastic
gradient descent on a bounded sample of labelled documents.  As everything
after the table is linear, scoring needs one number per row and class.

Defined results: a null, empty or blank text has no features and scores what
the bias alone says; documents with repeated or null ids are scored row by row;
without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.arrays import BASE, hash_words, text_groups
from logtide.llm.sampling import bounded_sample, held_out

BITS = 17  # the embedding table has 2**BITS rows
GRAMS = (2, 3, 4)
DIMENSIONS = 10
SAMPLE_DOCS = 5000  # labelled documents that are learned from, about
EPOCHS = 6
RATE = 0.5
SPACES = bytes.maketrans(b"\t\n\r\x0b\x0c", b"     ")
CHUNK = 1 << 19
GAP = " " * max(GRAMS)
UNIT = 2.0**-24


@dataclass(frozen=True)
class QualityModel:
    """``weights``: what each hashed feature adds to the log odds of label 1, in units of ``UNIT``; ``bias``: their start.

    Whole numbers add up to the same sum in any order, so equal texts score equally.
    """

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text (UTF-8, separated by spaces only)."""
        sums, counts = _feature_sums(texts, self.weights)
        return 1 / (1 + np.exp(-(self.bias + UNIT * sums / np.maximum(counts, 1))))


def _characters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each text followed by ``GAP``, and where each text starts.

    The gap keeps n-grams that reach over a text's end out of the next text.
    """
    decoded = [t.decode("utf-8", "replace") + GAP for t in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le", "replace"), np.uint32)
    return codes, np.append(0, np.cumsum(np.fromiter(map(len, decoded), np.int64, len(decoded))))


def _gram_rows(codes: np.ndarray, size: int) -> np.ndarray:
    """Table row of the n-gram that starts at each code point but the last ``size - 1``."""
    n = len(codes) - size + 1
    h = np.full(max(n, 0), size, np.uint64)
    for k in range(size):
        h = (h + codes[k : k + n]) * np.uint64(BASE)
    return (h >> np.uint64(64 - BITS)).astype(np.int64)


def _word_rows(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Table row of each word; all words that repeat the word before them in their text share row 0."""
    rows = (words >> np.uint64(64 - BITS)).astype(np.int64)
    repeats = np.append(False, words[1:] == words[:-1])[: len(words)]
    repeats[bounds[:-1][bounds[:-1] < len(words)]] = False
    rows[repeats] = 0
    return rows


def _feature_sums(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the weights of each text's features, and their number."""
    words, bounds = hash_words(texts)
    running = np.append(0, np.cumsum(weights[_word_rows(words, bounds)]))
    sums, counts = running[bounds[1:]] - running[bounds[:-1]], np.diff(bounds)
    codes, starts = _characters(texts)
    ends = starts[1:] - len(GAP) + 1  # an n-gram may begin with the first space behind its text
    for size in GRAMS:
        for lo in range(0, len(codes), CHUNK):  # bounded memory for texts of any length
            running = np.append(0, np.cumsum(weights[_gram_rows(codes[lo : lo + CHUNK + size - 1], size)]))
            sums += running[np.clip(ends - lo, 0, len(running) - 1)] - running[np.clip(starts[:-1] - lo, 0, len(running) - 1)]
        counts = counts + ends - starts[:-1]
    known = np.diff(bounds) > 0
    return np.where(known, sums, 0), np.where(known, counts, 0)


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct table rows of one text and the share of its features that each has."""
    counts = np.bincount(_word_rows(*hash_words([text])), minlength=1 << BITS)
    codes = _characters([text])[0]
    n = len(codes) - len(GAP) + 1
    for size in GRAMS:
        for lo in range(0, n, CHUNK):
            counts += np.bincount(_gram_rows(codes[lo : min(lo + CHUNK, n) + size - 1], size), minlength=1 << BITS)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), (counts[found] / max(1, counts.sum())).astype(np.float32)


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 7) -> QualityModel:
    """Learn embeddings and softmax layer from ``_features``, one document per step, at a falling rate."""
    random = np.random.default_rng(seed)
    table = random.uniform(-0.1, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = max(1, EPOCHS * len(features)), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(features)):
            rate = RATE * (1 - step / steps)
            step += 1
            rows, share = features[i]
            if not len(rows):
                continue
            hidden = share @ table[rows]
            odds = hidden @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # documents spread over thousands of rows, so their step is scaled by the square root of that number
            table[rows] -= (rate * np.sqrt(len(rows))) * np.outer(share, back)
    toward = layer[:, 1] - layer[:, 0]
    return QualityModel(np.rint(table @ toward / UNIT).astype(np.int64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Train on about ``sample_docs`` labelled documents outside the held-out third.

    Their whole texts are read in tasks; the driver gets at most ``2**BITS``
    features of each.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = bounded_sample(known.select("doc_id", "quality"), "doc_id", sample_docs)
    rows = docs.select("doc_id", "text").where(~held_out()).join(F.broadcast(chosen), "doc_id")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_groups(batch["text"], CHUNK):
                found = [_features(t.translate(SPACES)) for t in texts]
                columns = {c: batch[c].slice(lo, hi - lo) for c in ("doc_id", "quality")}
                columns |= {"rows": pa.array([r.tobytes() for r, _ in found], pa.binary())}
                columns |= {"shares": pa.array([s.tobytes() for _, s in found], pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = rows.select("doc_id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(
        described, f"doc_id {id_type}, quality int, rows binary, shares binary"
    )
    found = sample.toPandas().sort_values(["doc_id", "quality", "rows", "shares"])
    features = [(np.frombuffer(r, np.int32), np.frombuffer(s, np.float32)) for r, s in zip(found["rows"], found["shares"], strict=True)]
    return train(features, found["quality"].tolist())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` (0 to 1) from the whole ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = text_groups(batch["text"], CHUNK)
            parts = [shared.value.scores([t.translate(SPACES) for t in texts]) for _, _, texts in groups]
            found = pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "quality_score"])

    docs = docs.drop("quality_score")
    schema = docs.select("*", F.lit(0.0).alias("quality_score")).schema
    return docs.mapInArrow(scored, schema)
