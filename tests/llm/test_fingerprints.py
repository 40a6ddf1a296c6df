"""SimHash fingerprints and their components against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from logtide.llm import fingerprints


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(values: list[int]) -> dict[int, int]:
    """The smallest value that each value reaches over differences of at most four bits."""
    names = {v: v for v in values}

    def name(v):
        while names[v] != v:
            v = names[v]
        return v

    for a in names:
        for b in names:
            if (a ^ b).bit_count() <= 4 and name(a) != name(b):
                low, high = sorted((name(a), name(b)))
                names[high] = low
    return {v: name(v) for v in names}


def test_documents_are_named_by_the_smallest_id_they_reach(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [pick.choice(words) for _ in range(400)]
    texts = [None, "", " \t\x0b", "one", "One TWO", "one two", "É é É é ü", "a b c d", "x\x1cy z  q\x85r s t u"]
    for i in range(60):  # copies with more and more changed words
        changed = [*base]
        for k in pick.sample(range(400), i):
            changed[k] = f"n{i}"
        texts.append(" ".join(changed))
    texts += [" ".join(pick.choice(words) for _ in range(50)) for _ in range(40)] + texts[:12]
    rows = [(i * 7 % 1000, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = [plain_fingerprint(t) for t in texts]
    reached = components(prints)
    smallest = {}
    for (doc_id, *_), value in zip(rows, prints, strict=True):
        smallest[reached[value]] = min(doc_id, smallest.get(reached[value], doc_id))
    want = {(r[0], f"{p:016x}", smallest[reached[p]]) for r, p in zip(rows, prints, strict=True)}
    assert {tuple(r) for r in fingerprints.fingerprint_components(docs).collect()} == want
    assert 1 < len(set(smallest.values())) < len(set(prints))


@pytest.mark.parametrize("unit_pairs", [100, 1 << 25])
def test_links_join_all_fingerprints_within_the_budget(spark, monkeypatch, unit_pairs):
    """Also where large units of work have to be divided."""
    monkeypatch.setattr(fingerprints, "UNIT_PAIRS", unit_pairs)
    pick = random.Random(unit_pairs)
    values = {0, 2**64 - 1, 1 << 63}
    for _ in range(12):  # groups of neighbours, chains and pairs at just too great a distance
        value = pick.getrandbits(64)
        for _ in range(60):
            values.add(value)
            for bit in pick.sample(range(64), pick.choice((1, 3, 4, 5, 9))):
                value ^= 1 << bit
    signed = [(v - (v >> 63 << 64),) for v in values]
    links = fingerprints.fingerprint_links(spark.createDataFrame(signed, "value long")).collect()
    linked = [(r.a % 2**64, r.b % 2**64) for r in links]
    names = {v: v for v in values}
    for _ in range(len(values)):
        before = dict(names)
        for a, b in linked:
            names[a] = names[b] = min(names[a], names[b])
        if names == before:
            break
    assert names == components(sorted(values))


def test_documents_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (4, "a b")], "doc_id int, text string")
    found = fingerprints.fingerprint_components(docs)
    assert sorted((r.doc_id is None, r.component_id) for r in found.collect() if r.doc_id) == [(False, 4)]
    assert found.where("doc_id IS NULL AND component_id IS NULL").count() == 2
    assert fingerprints.fingerprint_components(docs.limit(0)).count() == 0
