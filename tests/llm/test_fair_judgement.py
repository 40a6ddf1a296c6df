"""Results that must not depend on names, neighbours or broken markup; all texts and pages are made up for the tests."""

from __future__ import annotations

import random
import time
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from logtide.llm import host_trust, jobs, language, main_text, near_duplicates, quality, web_archive

ARTICLE = "It was the best of times and it was the worst of times, and we had all of it before us in that year."


@pytest.mark.parametrize("name", ["layout has-sidebar", "content no-comments", "post comment-open", "with-menu", "shared", "sidebar"])
def test_a_container_is_not_dropped_for_a_part_of_its_name(name):
    page = f'<div class="{name}"><nav>Home</nav><main><h1>Tea</h1><p>{ARTICLE}</p></main></div>'
    assert main_text.extract_main_text(page) == f"Tea\n{ARTICLE}"


@pytest.mark.parametrize("name", ["sidebar", "site-nav", "cookie-notice", "post-comments", "left_sidebar_2", "share-buttons", "x  social"])
def test_places_around_the_article_are_left_out(name):
    page = f'<div><p>{ARTICLE}</p></div><div class="{name}"><p>{ARTICLE}</p></div>'
    assert main_text.extract_main_text(page) == ARTICLE


@pytest.mark.parametrize("broken", ["<a", "<a ", "<!--", "<title>", '<a href="', "</", "<p"])
def test_broken_pages_take_no_longer_than_others(broken):
    page, start = f"<p>{ARTICLE}</p>" + broken * 200_000, time.process_time()
    assert main_text.extract_main_text(page).startswith(ARTICLE)
    web_archive.derive("<r>", page.encode())
    assert time.process_time() - start < 5


def test_equal_texts_have_equal_scores_in_any_company():
    pick = np.random.default_rng(1)
    model = quality.QualityModel(pick.integers(-(2**26), 2**26, 1 << quality.BITS), 0.1)
    texts = [b"word", b"word word", b"", "é ü".encode(), b"the sea of stone", b" the sea ", b"a" * 5000]
    alone = [model.scores([t])[0] for t in texts]
    order = [*range(len(texts)), 0, 0, 6, 1, 0]
    assert model.scores([texts[i] for i in order]).tolist() == [alone[i] for i in order]
    assert alone[2] == pytest.approx(1 / (1 + np.exp(-0.1)))


def test_long_texts_are_scored_and_learned_from_as_a_whole(monkeypatch):
    text = " ".join(f"w{i}" for i in range(4000)).encode()
    weights = np.arange(1 << quality.BITS)
    whole, features = quality._feature_sums([b"x", text], weights), quality._features(text)
    monkeypatch.setattr(quality, "CHUNK", 1000)
    assert [x.tolist() for x in quality._feature_sums([b"x", text], weights)] == [x.tolist() for x in whole]
    assert all((a == b).all() for a, b in zip(quality._features(text), features, strict=True))
    assert (features[1] * weights[features[0]]).sum() == pytest.approx(whole[0][1] / whole[1][1], rel=1e-5)


def test_numerals_are_no_letters():
    model = language.train([b"the sea", b"das Meer"] * 20, ["en", "de"] * 20)
    texts = ["½ ²", "①", "12", "½ a", "é", "中"]
    assert [name == "und" for name in model.predict([t.encode() for t in texts])[0]] == [True, True, True, False, False, False]


def test_near_copies_are_found_as_by_comparing_all_pairs(spark):
    """At least nine of ten similar pairs are in one class, and no other documents are."""
    pick = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for n in (60, 200, 500):
        for k in range(40):
            text = [pick.choice(words) for _ in range(n)]
            other = [*text]
            for at in pick.sample(range(n), round(n * (k % 10 + 1) / 100)):  # 1 to 10 of 100 words changed
                other[at] = pick.choice(words)
            rows += [(len(rows), " ".join(text)), (len(rows) + 1, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}

    def shared(a: list[str], b: list[str]) -> int:
        """Words of changed copies in equal runs of five or more, place by place."""
        runs = "".join("=" if x == y else " " for x, y in zip(a, b, strict=True)).split()
        return sum(len(r) for r in runs if len(r) >= 5)

    similar = []
    for (i, a), (j, b) in combinations(rows, 2):
        a, b = a.split(), b.split()
        if len(a) == len(b):
            same = shared(a, b)
            if same >= 0.8 * (2 * len(a) - same):
                similar.append((i, j))
    assert len(similar) > 60
    assert sum(classes[i] == classes[j] for i, j in similar) >= 0.9 * len(similar)
    assert {(c, i) for i, c in classes.items() if c != i} <= set(similar)


@pytest.mark.parametrize("friends", [0, 1, 50])
def test_trusted_links_do_not_clear_a_host_that_is_mostly_blocked(spark, friends):
    rows = [(i, f"http://bad.org/ads/{i}", "") for i in range(4)] + [(9, "http://bad.org/other", "")]
    rows += [(100 + i, f"http://good{i}.com/", '<a href="http://bad.org/">x</a>') for i in range(friends)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: r.verdict for r in host_trust.judge_urls(pages, {"org/ads/": "block", "com/": "allow"}).collect()}
    assert found[9] == "block"


def test_columns_named_like_a_judgement_pass_the_pipeline_unchanged(spark, tmp_path):
    texts = ["the sea of stone and river with light under old trees " * 8, "das Meer und der Wald sind alt und der Fluss ist lang " * 8]
    rows = [(i, texts[i % 2], "en de".split()[i % 2], "mine", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, quality_score int")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.drop_unknown_language):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows


def test_empty_tables_give_empty_results(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.page_main_text, jobs.packed_token_ids, jobs.document_quality, jobs.document_language, jobs.perplexity_rules,
                jobs.benchmark_matches, jobs.near_duplicate_classes, jobs.url_verdicts, jobs.packed_batches, jobs.merkle_manifest,
                jobs.fingerprint_components, jobs.whitened_embeddings, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
