"""Language identification by a convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes.  Each byte becomes a small
learned vector, filters of several widths slide over the window, each filter
keeps its largest response, and a softmax layer turns these into language
probabilities.  A text's probabilities are the mean over all of its windows,
weighted by their length, so the whole text counts.

Defined results: a null text or one without any letter is ``und`` with score 0,
as is every text when there is nothing to learn from; ties go to the first
language in alphabetical order; repeated rows are predicted one by one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.sampling import held_out

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 14  # of each width
VECTOR = 6  # numbers per byte
SAMPLE_WINDOWS = 1500  # windows learned from for each language, about
MAX_SAMPLE = 60_000  # and for all languages together
EPOCHS = 5
BATCH = 32  # windows computed together
RATE = 0.004
UNKNOWN = "und"
MAYBE_LETTER = re.compile(r"[^\W\d_]")  # also finds numerals such as ½


@dataclass
class LanguageModel:
    """Byte vectors, filters (as one matrix over the widest span), and the softmax layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte vectors around each place (span x window x place), and all filters' responses there."""
        span, n = max(WIDTHS), windows.shape[1]
        vectors = np.take(self.vectors.T, np.pad(windows, ((0, 0), (0, span - 1))), axis=1)
        spans = np.concatenate([vectors[:, :, k : k + n] for k in range(span)])
        return spans, (self.filters.T @ spans.reshape(len(spans), -1)).reshape(-1, *windows.shape)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window, computed in small batches."""
        found = [np.zeros((0, len(self.languages)), np.float32)]
        for lo in range(0, len(windows), BATCH):
            best = self.responses(windows[lo : lo + BATCH])[1].max(axis=2).T
            found.append(_softmax(np.maximum(best + self.offsets, 0) @ self.layer + self.bias))
        return np.concatenate(found)

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        """Language and score of each whole text."""
        known = [bool(self.languages) and bool(t) and _has_letter(t.decode("utf-8", "replace")) for t in texts]
        sums = np.zeros((len(texts), max(1, len(self.languages))))
        for rows, windows, weights in _windowed([t if k else b"" for t, k in zip(texts, known, strict=True)]):
            np.add.at(sums, rows, self.probabilities(windows) * weights[:, None])
        best = sums.argmax(axis=1)
        scores = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return names, [float(min(1.0, s)) if k else 0.0 for s, k in zip(scores, known, strict=True)]


def _has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in MAYBE_LETTER.finditer(text))


def _softmax(odds: np.ndarray) -> np.ndarray:
    e = np.exp(odds - odds.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def to_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text, the last one padded with zero bytes, and their lengths in bytes."""
    n = -(-len(text) // WINDOW)
    padded = np.frombuffer(text.ljust(n * WINDOW, b"\0"), np.uint8).reshape(n, WINDOW)
    return padded, np.minimum(WINDOW, len(text) - WINDOW * np.arange(n))


def _windowed(texts: list[bytes], limit: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text numbers, windows and lengths, some thousand windows at a time."""
    rows, windows, lengths, held = [], [], [], 0
    for i, text in enumerate(texts):
        for lo in range(0, len(text), limit * WINDOW):
            part, sizes = to_windows(text[lo : lo + limit * WINDOW])
            rows.append(np.full(len(part), i))
            windows.append(part)
            lengths.append(sizes)
            held += len(part)
            if held >= limit:
                yield np.concatenate(rows), np.concatenate(windows), np.concatenate(lengths)
                rows, windows, lengths, held = [], [], [], 0
    if held:
        yield np.concatenate(rows), np.concatenate(windows), np.concatenate(lengths)


def train(texts: list[bytes], labels: list[str], seed: int = 5) -> LanguageModel:
    """Fit the network to the first window of each text by minibatch gradient descent with Adam steps."""
    random, languages = np.random.default_rng(seed), sorted(set(labels))
    span, n_filters = max(WIDTHS), FILTERS * len(WIDTHS)
    used = np.zeros((span * VECTOR, n_filters), np.float32)  # narrower filters see only their own width
    for i, width in enumerate(WIDTHS):
        used[: width * VECTOR, i * FILTERS : (i + 1) * FILTERS] = 1

    def normal(*shape: int) -> np.ndarray:
        return random.normal(0, 1, shape).astype(np.float32)

    weights = [
        normal(256, VECTOR) * 0.5,
        normal(span * VECTOR, n_filters) * used / np.sqrt(span * VECTOR),
        np.zeros(n_filters, np.float32),
        normal(n_filters, max(1, len(languages))) / np.sqrt(n_filters),
        np.zeros(max(1, len(languages)), np.float32),
    ]
    model = LanguageModel(languages, *weights)
    if not texts:
        return model
    windows = np.stack([to_windows(t[:WINDOW] or b" ")[0][0] for t in texts])
    targets = np.array([languages.index(x) for x in labels])
    counts = np.bincount(targets)
    balance = (len(targets) / (len(counts) * counts))[targets].astype(np.float32)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(max(EPOCHS, -(-900 // max(1, len(texts) // BATCH)))):  # few texts need more passes
        order = random.permutation(len(texts))
        for lo in range(0, len(order), BATCH):
            chosen = order[lo : lo + BATCH]
            spans, every = model.responses(windows[chosen])
            place = every.argmax(axis=2).T
            hidden = np.maximum(every.max(axis=2).T + model.offsets, 0)
            error = _softmax(hidden @ model.layer + model.bias)
            error[np.arange(len(chosen)), targets[chosen]] -= 1
            error *= balance[chosen][:, None] / len(chosen)
            back = (error @ model.layer.T) * (hidden > 0)
            seen = spans[:, np.arange(len(chosen))[:, None], place]  # span x text x filter
            to_vectors = (back[:, :, None] * model.filters.T).reshape(-1, VECTOR)
            at = np.minimum(place[:, :, None] + np.arange(span), WINDOW - 1)
            touched = windows[chosen][np.arange(len(chosen))[:, None, None], at].reshape(-1)
            vector_steps = np.stack([np.bincount(touched, g, 256) for g in to_vectors.T], axis=1)
            steps = [
                vector_steps.astype(np.float32),
                np.einsum("nf,knf->kf", back, seen) * used,
                back.sum(axis=0),
                hidden.T @ error,
                error.sum(axis=0),
            ]
            step += 1
            for w, g, m, v in zip(weights, steps, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return model


def fit(docs: DataFrame, sample_windows: int = SAMPLE_WINDOWS) -> LanguageModel:
    """Train on about ``sample_windows`` windows of each language, from whole texts outside the held-out third.

    ``MAX_SAMPLE`` bounds the windows of all languages together, which reach the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out()).select("doc_id", "lang", "text")
    sizes = F.ceil(F.octet_length("text") / WINDOW)  # windows of a text
    totals = known.groupBy("lang").agg(F.sum(sizes).alias("n")).collect()  # one row per language
    wanted = min(sample_windows, MAX_SAMPLE // max(1, len(totals)))
    shares = {r["lang"]: min(1.0, wanted / r["n"]) for r in totals}

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, windows = [], []
            for i, (lang, text) in enumerate(zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True)):
                data = text.as_py()
                salt = zlib.crc32(data, zlib.crc32(str(batch["doc_id"][i].as_py()).encode()))
                random = np.random.default_rng(salt)  # the same windows every time
                n = -(-len(data) // WINDOW)
                for k in np.flatnonzero(random.random(n) < shares[lang]).tolist():
                    langs.append(lang)
                    windows.append(data[k * WINDOW : (k + 1) * WINDOW])
            yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "window": pa.array(windows, pa.binary())})

    rows = known.mapInArrow(chosen, "lang string, window binary").toPandas().sort_values(["lang", "window"])
    return train(rows["window"].tolist(), rows["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``lang_score`` from the whole ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"],
            )

    docs = docs.drop("lang_pred", "lang_score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    return docs.mapInArrow(identified, schema)
