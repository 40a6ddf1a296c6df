"""Quality rules from word counts and two perplexities, of spelling and of wording.

Spelling: a modified Kneser-Ney model over symbol n-grams is counted by Spark
from the whole corpus.  Text is read as UTF-8 bytes folded to 32 symbols
(letters without case, digits, sentence marks, other marks, white space, and the
two kinds of non-ASCII bytes), so that every task can hold the model.

Wording: every pair of neighbouring words, unfolded, is counted over the whole
corpus (see ``word_pairs``).  Spelling, with the share of each byte in its symbol,
only stands in for pairs that the rest of the corpus does not have.

A document is rejected when its spelling lies outside the band of its language,
or when its words gain less from their neighbours than is usual in that
language, as in shuffled text.  Both limits are set from the quartiles of the
language's documents; short texts get wider ones, since they vary more.

Defined results: a null, empty or blank text has no words and fails the base
rules; a null language has a band of its own; repeated rows are judged one by
one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.arrays import hash_words, mix, text_groups
from logtide.llm.word_pairs import BUCKET_BYTES, PairBlocks, add_gains, pair_schema
from logtide.session import materialize

ORDER = 4
SYMBOL_BITS = 5
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of words inside repeated three-word windows
BAND = 3.5  # half width of a band in interquartile ranges; for gains, in distances from the first quartile to the median
SHORT_TEXT = 1500  # bytes; below this length the band widens with the square root of the shortage
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))
TO_SPACES = bytes.maketrans(WHITE, b" " * len(WHITE))


def _symbol(byte: int) -> int:
    char = chr(byte).lower()
    if byte >= 0x80:
        return 31 if byte < 0xC0 else 30
    if "a" <= char <= "z":
        return ord(char) - 96
    return 0 if byte in WHITE else 27 if char.isdigit() else 28 if char in ".,;:!?'\"-()" else 29


TO_SYMBOLS = bytes(map(_symbol, range(256)))


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each text, and where each text starts; blanks stand before a text."""
    lead = b"\0" * (ORDER - 1)
    data = np.frombuffer(lead + lead.join(t.translate(TO_SYMBOLS) for t in texts), np.uint8).astype(np.int32)
    grams = np.zeros(len(data) - ORDER + 1, np.int32)
    for k in range(ORDER):
        grams = (grams << SYMBOL_BITS) | data[k : k + len(grams)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + ORDER - 1) - (ORDER - 1)
    return grams, np.stack([ends - sizes, ends])


@dataclass
class NgramModel:
    """For each n from 1 to ORDER: sorted n-gram hashes with probabilities, sorted context hashes with back-off weights."""

    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    byte_shares: np.ndarray = field(default_factory=lambda: np.zeros(256))  # log of each byte's share in its symbol
    n_bytes: int = 0
    n_words: int = 0

    def log_probs(self, codes: np.ndarray) -> np.ndarray:
        """Natural log of P(last symbol | the symbols before it) for n-grams of length ORDER."""
        weight, found = np.ones(len(codes)), np.zeros(len(codes))
        for n in range(len(self.grams), 0, -1):
            open_ = np.flatnonzero(found == 0)
            part = codes[open_] & ((1 << SYMBOL_BITS * n) - 1)
            values, hit = _look_up(*self.grams[n - 1], part)
            found[open_[hit]] = weight[open_[hit]] * values[hit]
            back, known = _look_up(*self.contexts[n - 1], part >> SYMBOL_BITS)
            rest = ~hit & known
            weight[open_[rest]] *= back[rest]
        found[found == 0] = weight[found == 0] / (1 << SYMBOL_BITS)
        return np.log(np.maximum(found, 1e-12))

    @cached_property
    def table(self) -> np.ndarray:
        """``log_probs`` of every possible n-gram, worked out once per Python worker."""
        return self.log_probs(np.arange(1 << SYMBOL_BITS * ORDER)).astype(np.float32)


def _hash_array(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = mix(codes.astype(np.uint64))
    order = np.argsort(keys)
    return keys[order], values[order]


def _look_up(keys: np.ndarray, values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wanted = mix(codes.astype(np.uint64))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at], keys[at] == wanted


def build_model(codes: np.ndarray, counts: np.ndarray) -> NgramModel:
    """Interpolated modified Kneser-Ney estimates from the counts of all n-grams of length ORDER.

    Below the highest order an n-gram counts once for each different symbol
    seen before it.
    """
    if not len(codes):
        return NgramModel()
    order = np.argsort(codes)
    levels = [(codes[order].astype(np.int64), counts[order].astype(np.float64))]
    for n in range(ORDER - 1, 0, -1):
        shorter, seen = np.unique(levels[-1][0] & ((1 << SYMBOL_BITS * n) - 1), return_counts=True)
        levels.append((shorter, seen.astype(np.float64)))
    model, lower = NgramModel(), None
    for n, (grams, seen) in enumerate(reversed(levels), start=1):
        n1, n2, n3, n4 = (max(1, int((seen == k).sum())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        steps = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.9, 2.85])
        discount = steps[np.minimum(seen, 3).astype(int)]
        contexts, which = np.unique(grams >> SYMBOL_BITS, return_inverse=True)
        total = np.bincount(which, seen)
        back = np.bincount(which, discount) / total
        if lower is None:
            below = np.full(len(grams), 1 / (1 << SYMBOL_BITS))
        else:
            below = lower[1][np.searchsorted(lower[0], grams & ((1 << SYMBOL_BITS * (n - 1)) - 1))]
        probs = (seen - discount) / total[which] + back[which] * below
        lower = (grams, probs)
        model.grams.append(_hash_array(grams, probs))
        model.contexts.append(_hash_array(contexts, back))
    return model


def count_ngrams(docs: DataFrame) -> NgramModel:
    """Count the n-grams and bytes of every whole text; at most ``32**ORDER + 256`` totals reach the driver."""
    n_grams = 1 << SYMBOL_BITS * ORDER

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_grams + 256, np.int64)
        for batch in batches:
            for _, _, texts in text_groups(batch["text"], 1 << 20):
                totals[:n_grams] += np.bincount(_grams([t for t in texts if t])[0], minlength=n_grams)
                totals[n_grams:] += np.bincount(np.frombuffer(b"".join(texts), np.uint8), minlength=256)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["gram", "n"])

    sums = docs.select("text").mapInArrow(counted, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = sums.toPandas()
    codes, counts = rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    is_gram = codes < n_grams
    times = np.ones(256)
    times[codes[~is_gram] - n_grams] += counts[~is_gram]
    codes, counts = codes[is_gram], counts[is_gram]
    model = build_model(codes, counts)
    symbols = np.frombuffer(TO_SYMBOLS, np.uint8)
    model.byte_shares = np.log(times / np.bincount(symbols, times)[symbols])
    last, before = codes & (1 << SYMBOL_BITS) - 1, codes >> SYMBOL_BITS & (1 << SYMBOL_BITS) - 1
    model.n_bytes, model.n_words = int(counts.sum()), int(counts[(last != 0) & (before == 0)].sum())
    return model


def _spelled_words(texts: list[bytes], grams: np.ndarray, model: NgramModel) -> np.ndarray:
    """Log probability of spelling each word and the blank behind it, whatever stands before the word.

    ``grams`` are those of ``texts``, of which the last is empty, so that a blank follows every word.
    """
    data = np.frombuffer((b" " * (ORDER - 1)).join(texts), np.uint8)
    inside = np.append(False, grams & (1 << SYMBOL_BITS) - 1 != 0).astype(np.int8)
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    alone = grams.copy()
    for k in range(ORDER - 1):
        at = starts + k
        alone[at[at < len(alone)]] &= (1 << SYMBOL_BITS * (k + 1)) - 1
    running = np.append(0, np.cumsum(model.table[alone] + model.byte_shares[data] * inside[1:], dtype=np.float64))
    return running[ends + 1] - running[starts]


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of words of each text inside three-word windows that the text has twice or more."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.zeros(len(words) + 1, bool)
    if len(words) > 2:
        whole = owner[2:] == owner[:-2]
        windows = mix(mix(mix(words[:-2] + owner[:-2].astype(np.uint64)) + words[1:-1]) + words[2:])[whole]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        at = np.flatnonzero(whole)[times[which] > 1]
        for k in range(3):
            inside[at + k] = True
    running = np.append(0, np.cumsum(inside[:-1]))
    return running[bounds[1:]] - running[bounds[:-1]]


def text_statistics(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id, lang`` with word, line and symbol counts, bytes and log probabilities of every whole text.

    ``log_prob`` is the mean over the text's bytes of their spelling, ``word_log_prob`` that of its wording, and
    ``pair_gain`` the mean over its words of what their pairs gain.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes")
    buckets = model.n_bytes // BUCKET_BYTES + 1

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = PairBlocks(buckets)
        for batch in batches:
            for lo, hi, part in text_groups(batch["text"], 1 << 21):
                words, bounds = hash_words([t.translate(TO_SPACES) for t in part])
                lines = [[x for x in t.split(b"\n") if x.strip()] for t in part]
                grams, (starts, ends) = _grams([*part, b""])
                running = np.append(0, np.cumsum(shared.value.table[grams], dtype=np.float64))
                spelled = _spelled_words([*part, b""], grams, shared.value)
                by_word = np.append(0, np.cumsum(spelled))
                sizes = np.fromiter(map(len, part), np.int64, len(part))
                columns = (
                    np.diff(bounds),
                    [len(t.translate(None, WHITE + CONTINUATION)) for t in part],
                    [len(t) - len(t.translate(None, SYMBOLS)) for t in part],
                    [len(x) - len(set(x)) for x in lines],
                    _repeated_words(words, bounds),
                    sizes,
                )
                rows = pa.RecordBatch.from_arrays(
                    [
                        *(batch[c].slice(lo, hi - lo) for c in ("doc_id", "lang")),
                        *(pa.array(c, pa.int64()) for c in columns),
                        pa.array((running[ends] - running[starts])[:-1] / np.maximum(sizes, 1), pa.float64()),
                        pa.array(by_word[bounds[1:]] - by_word[bounds[:-1]], pa.float64()),
                    ],
                    ["doc_id", "lang", *names, "log_prob", "spelled"],
                )
                blocks.add(part, rows, words, bounds, spelled)
                if blocks.full():
                    yield blocks.take()
        if blocks.parts:
            yield blocks.take()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{n}: bigint" for n in names)
    schema = pair_schema(f"struct<doc_id: {id_type}, lang: string, {counts}, log_prob: double, spelled: double>")
    texts = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
    found = add_gains(texts.mapInArrow(measured, schema), buckets, max(model.n_words, 1))
    # a word stands in two pairs, so that half of what its pairs gain is its own
    wording = (F.col("spelled") + F.col("gain") / 2) / F.greatest(F.col("n_bytes"), F.lit(1))
    gain = F.col("gain") / F.greatest(F.col("n_words"), F.lit(1))
    return found.withColumns({"word_log_prob": wording, "pair_gain": gain}).drop("spelled", "gain")


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, both perplexities with their bands, and ``kept``."""
    measured = materialize(text_statistics(docs, count_ngrams(docs)), "perplexity")
    measured = measured.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
    )
    quartiles = F.percentile_approx("log_prob", [0.25, 0.5, 0.75], 10_000)
    gains = F.percentile_approx(F.log(F.col("pair_gain") + 0.01), [0.25, 0.5], 10_000)
    bands = measured.where(~F.col("base_failed")).groupBy("lang").agg(quartiles.alias("q"), gains.alias("g"))
    bands = bands.withColumnRenamed("lang", "band_lang")
    widening = F.sqrt(F.greatest(F.lit(1.0), SHORT_TEXT / F.greatest(F.col("n_bytes"), F.lit(1))))
    reach = BAND * widening * F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(0.005))
    gain_reach = BAND * widening * F.greatest(F.col("g")[1] - F.col("g")[0], F.lit(0.05))
    return (
        measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("perplexity", F.exp(-F.col("log_prob")))
        .withColumn("perplexity_low", F.exp(-F.col("q")[1] - reach))
        .withColumn("perplexity_high", F.exp(-F.col("q")[1] + reach))
        .withColumn("word_perplexity", F.exp(-F.col("word_log_prob")))
        .withColumn("pair_gain_low", F.exp(F.col("g")[1] - gain_reach) - 0.01)
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & F.coalesce(F.col("perplexity").between(F.col("perplexity_low"), F.col("perplexity_high")), F.lit(False))
            & F.coalesce(F.col("pair_gain") >= F.col("pair_gain_low"), F.lit(False)),
        )
        .drop("band_lang", "q", "g", "log_prob", "word_log_prob")
    )
