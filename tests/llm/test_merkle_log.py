"""The Merkle manifest against a plain tree; all rows are made up for the tests."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logtide.llm import jobs, merkle_log


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str | None, list[list[tuple[str, str]]]]:
    """The root over ``leaves`` and each leaf's siblings (left, right) by level, hashed eight by eight."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return (nodes[0] if nodes else None), paths


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows: list[tuple]) -> dict:
    """doc_id -> leaf, subroot, root, proof_sha256, folded_root, verified; rows are doc_id, text, lang, source, n_chars."""

    def leaf(doc_id, text, lang, source, n_chars):
        return digest("".join(map(field, (doc_id, source, lang, n_chars, text))))

    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [tree([leaf(*r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    found = {}
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            steps = [*path, *top]
            text = row[1]
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row[0], text, *row[2:])
            for left, right in steps:
                folded = digest(left + folded + right)
            proof = digest("".join(a + b for a, b in steps))
            found[row[0]] = (leaf(*row), subroot, root, proof, folded, folded == root)
    return found


def rows_of(n: int, lang: str | None, start: int) -> list[tuple]:
    return [(start + i, None if i % 7 == 3 else f"Été {i} A:-" * (i % 3), lang, "s" if i % 2 else None, i) for i in range(n)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


@pytest.mark.parametrize("run", [8, 64, 4096])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, run):
    """Small builders make the same tree as large ones, in more rounds."""
    monkeypatch.setattr(merkle_log, "HEIGHT", {8: 1, 64: 2, 4096: 4}[run])
    monkeypatch.setattr(merkle_log, "RUN", run)
    rows = [*rows_of(150, "en", 1000), *rows_of(1, "Z", 0), *rows_of(9, None, 50), *rows_of(8, "é", 100), *rows_of(65, "a", -200)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r[0]: tuple(r[1:]) for r in jobs.merkle_manifest(spark, str(tmp_path)).collect()}
    assert found == expected(rows)


def test_manifest_of_one_row_and_of_none(spark, tmp_path):
    for rows in ([], [(3, "Abc", "en", None, None)]):
        path = tmp_path / str(len(rows))
        spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).write.parquet(str(path / "documents.parquet"))
        assert {r[0]: tuple(r[1:]) for r in jobs.merkle_manifest(spark, str(path)).collect()} == expected(rows)


def test_rows_without_or_with_the_same_id_each_have_a_proof(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (None, "b", "x"), (1, "c", "x"), (1, "c", "x")], "doc_id int, text string, lang string")
    found = merkle_log.verify(docs, merkle_log.row_digest([F.col("doc_id"), F.col("text")]), F.lit(None).cast("string")).collect()
    assert len(found) == 4 and all(r.verified for r in found)


def test_places_in_the_log_are_the_order_of_completion():
    for n in (1, 5, 8, 9, 64, 65, 600):
        done, order = [0] * 5, []
        for leaf in range(n):
            order.append((0, leaf))
            for level in range(1, 5):
                if leaf == n - 1 or (leaf + 1) % 8**level == 0:
                    order.append((level, done[level]))
                    done[level] += 1
        assert [int(merkle_log.postorder(k, j, n)) for k, j in order] == list(range(len(order)))
