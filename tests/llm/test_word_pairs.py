"""Perplexity of wording, on texts made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from logtide.llm import perplexity
from logtide.llm.word_pairs import PARTS


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")


def walk(seed: int, n: int) -> str:
    """Made-up language in which each of 600 words has four possible followers."""
    pick, at, words = random.Random(seed), seed % 600, []
    for _ in range(n):
        words.append("".join("aeiou"[at // 5**k % 5] + "bdklmnrst"[(at * 7 + k) % 9] for k in range(4)))
        at = (at * 37 + pick.choice((1, 50, 211, 402))) % 600
    return " ".join(words)


def test_wording_equals_a_plain_calculation(spark):
    texts = [None, "", "one", "É a  b\n", "a b", "a b a b", "a b a b", "Дом на реке", "на реке a", *(walk(i, 90) for i in range(30))]
    texts += texts[-3:]
    docs = documents(spark, texts).repartition(3)
    model = perplexity.count_ngrams(docs)
    split = [(t or "").encode().split() for t in texts]
    part = [zlib.crc32((t or "").encode()) % PARTS for t in texts]
    assert model.n_words == sum(map(len, split))

    def spelled(word: bytes) -> float:
        codes, total = 0, 0.0
        for byte in word + b" ":
            codes = (codes << 5 | perplexity.TO_SYMBOLS[byte]) % 32**4
            total += model.table[codes] + (model.byte_shares[byte] if byte != 32 else 0)
        return total

    counts = Counter((p, pair) for p, words in zip(part, split, strict=True) for pair in zip(words, words[1:]))
    found = {r.doc_id: r.word_log_prob for r in perplexity.text_statistics(docs, model).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(split):
        total = sum(map(spelled, words))
        for pair in zip(words, words[1:]):
            elsewhere = sum(counts[p, pair] for p in range(PARTS) if p != part[i])
            total += np.log1p(elsewhere * np.exp(np.rint(-sum(map(spelled, pair)))) / model.n_words) / 2
        assert found[i] == pytest.approx(total / max(len((texts[i] or "").encode()), 1), abs=5e-4), texts[i]


def test_shuffled_words_are_rejected(spark):
    texts = [walk(i, 200) for i in range(400)]
    for i in range(40):
        words = texts[i].split()
        random.Random(i).shuffle(words)
        texts[i] = " ".join(words)
    kept = {r.doc_id: r.kept for r in perplexity.judge(documents(spark, texts)).collect()}
    assert sum(kept[i] for i in range(40)) <= 4
    assert sum(kept[i] for i in range(40, 400)) >= 0.95 * 360
