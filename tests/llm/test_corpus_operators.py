"""Corpus operators on small built rows, odd ones included; all texts are made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from logtide.llm import host_trust, language, main_text, near_duplicates, packing, perplexity, phrase_index, quality
from logtide.llm import token_store, web_archive
from logtide.llm.encoding import Encoder
from logtide.llm.graph import connected_components
from logtide.session import new_work_dir

WORDS = "the sea of stone and river with light under old trees where birds sing in a cold morning near our house".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(("", "s", "ing", "er")) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, rows):
    """Rows of ``doc_id, text, lang`` with an extra column whose name an operator uses itself."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div id="cookie-notice">We use cookies on this site, and you can read more about them in our notice.</div>
    <div><h2>Tea &amp; cake</h2><p>It was the best of times and it was the worst of times, and we had all of it<br>before us.
    <p>Short.</p><form><p>Sign up</p></form><script>var a = "<p>no</p>";</script></div>
    <div class="comments"><article><p>I think that this is the best text of the year, and I love it a lot.</p></article></div>"""
    assert main_text.extract_main_text(page).split("\n") == [
        "Tea & cake",
        "It was the best of times and it was the worst of times, and we had all of it before us.",
        "Short.",
    ]


def test_every_page_gives_one_row(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (2, "u", ""), (None, "v", "<p>é")], "page_id int, url string, html string")
    rows = main_text.extract_pages(pages).collect()
    assert sorted((r.text, r.n_chars) for r in rows) == [("", 0), ("", 0), ("", 0), ("é", 1)]


@pytest.mark.parametrize("bits", [1, 5, 13, 16, 17])
def test_packed_ids_are_read_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003).astype(np.uint32)
    packed = token_store.pack(ids, bits)
    assert len(packed) == (1003 * bits + 7) // 8
    assert (token_store.unpack(packed, bits, 0, 1003) == ids).all()
    assert (token_store.unpack(packed, bits, 37, 500) == ids[37:537]).all()


def test_word_by_word_encoding_equals_the_tokenizer(tokenizer):
    encoder = Encoder(tokenizer)
    assert encoder.by_word
    for text in ("It's, the END...", "İstanbul Ünïx 12,5", "ΣΑΣ. Σ", "<|endoftext|> x<|ENDOFTEXT|>", "áb  \t!'s", "x" * 3000):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == expected


def test_punctuation_after_other_marks_is_one_piece(tokenizer):
    encoder = Encoder(tokenizer)
    assert encoder._trims
    for text in ("»Wort«, »wort».", "“End”. ….", "5 €. 20°, 5€.", "the dogs', a>b>.", "की, कि.", "😀!", "İ. É, ½."):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == expected, text


def test_token_store_round_trip(spark, tokenizer):
    rows = [(5, "Fifth text.", "en"), (2, None, "en"), (9, prose(1, 3000), None), (3, "", "de"), (3, "", "de")]
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(documents(spark, rows), path, tokenizer, 1)
    found = token_store.document_tokens(token_store.read_tokens(spark, path)).orderBy("start").collect()
    start, whole = 0, Encoder(tokenizer).tokenizer
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_quality_and_language_models_on_unseen_texts(spark):
    good = [(i, prose(i, 60), "en") for i in range(60)]
    bad = [(i, " ".join(w + "$$$" for w in prose(i, 60).split()), "xx") for i in range(60, 120)]
    docs = documents(spark, [*good, *bad, (500, None, None), (501, "", "en"), (502, "12 !", "en"), (None, "the sea", "en")])
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    scored = quality.score(docs, quality.fit(docs, labels)).collect()
    assert len(scored) == 124 and all(0 <= r.quality_score <= 1 for r in scored)
    seen = [r for r in scored if r.doc_id is not None and r.doc_id < 120]
    assert all((r.quality_score >= 0.5) == (r.doc_id < 60) for r in seen)
    found = {r.doc_id: r for r in language.identify(docs, language.fit(docs)).collect()}
    assert all(found[i].lang_pred == ("en" if i < 60 else "xx") for i in range(120))
    assert [(found[i].lang_pred, found[i].lang_score) for i in (500, 501, 502)] == [("und", 0.0)] * 3


def test_models_without_anything_to_learn_from(spark):
    docs = documents(spark, [(1, "some words", None)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score(docs, quality.fit(docs, labels)).first().quality_score == pytest.approx(0.5, abs=0.1)
    assert language.identify(docs, language.fit(docs)).first().lang_pred == "und"


def test_word_counts_equal_a_plain_count(spark):
    texts = [None, "", " \n\t", "a b c a b c a b", "x#\n\nx#\n y z |", "a a a a", prose(3, 80), "line one\nline two\nline one"]
    rows = {r.doc_id: r for r in perplexity.judge(documents(spark, [(i, t, "en") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    assert rows[6].kept and not rows[0].kept


def test_ngram_probabilities_add_up_to_one():
    grams, _ = perplexity._grams([prose(1, 500).encode()])
    codes, counts = np.unique(grams, return_counts=True)
    table = perplexity.build_model(codes, counts).table
    assert np.allclose(np.exp(table.astype(float)).reshape(-1, 32).sum(axis=1), 1, atol=1e-4)


def test_phrases_and_near_matches(spark):
    item = prose(7, 14)
    words = item.split()
    rows = [
        (1, prose(8, 30) + " " + item.upper() + ". " + prose(9, 20), "en"),
        (2, " ".join(words[:5] + ["extra"] + words[5:]), "en"),
        (3, "say cheese!", "en"),
        (4, None, "en"),
        (5, words[0], "en"),
    ]
    items = spark.createDataFrame([(10, item), (2, item), (7, "Cheese"), (8, None), (None, "")], "item_id int, text string")
    path = new_work_dir(spark, "index")
    phrase_index.write_index(documents(spark, rows), path)
    index = phrase_index.read_index(spark, path)
    exact = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrase_index.find_items(index, items).collect()}
    assert exact == {1: (64, 14, ["10", "2"]), 2: (15, 0, []), 3: (2, 1, ["7"]), 4: (0, 0, []), 5: (1, 0, [])}
    near = {r.doc_id: r["items"] for r in phrase_index.find_items(index, items, slack=1).collect()}
    assert near[2] == ["10", "2"]


def test_phrase_index_takes_few_bytes_a_word(spark):
    path = new_work_dir(spark, "index")
    phrase_index.write_index(documents(spark, [(i, prose(i, 50_000), "en") for i in range(4)]).coalesce(1), path)
    assert sum(e.stat().st_size for e in os.scandir(path)) < 3 * 200_000


@pytest.mark.parametrize("block_chars", [40, 1 << 20])
def test_items_are_found_as_by_comparing_every_window(spark, monkeypatch, block_chars):
    monkeypatch.setattr(phrase_index, "BLOCK_CHARS", block_chars)
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    wanted = {f"i{k}": rng.choices("ab", k=rng.choice([0, 1, 3, 6, 7, 9])) for k in range(12)}
    want = []
    for doc, text in enumerate(texts):
        words, hit, found = text.split(), set(), set()
        for item, own in wanted.items():
            windows = [own[k : k + 6] for k in range(max(1, len(own) - 5))] if own else []
            for window in windows:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        want.append((doc, len(words), len(hit), sorted(found)))
    path = new_work_dir(spark, "index")
    phrase_index.write_index(documents(spark, [(i, t, "en") for i, t in enumerate(texts)]), path)
    items = spark.createDataFrame([(k, " ".join(v)) for k, v in wanted.items()], "item_id string, text string")
    rows = phrase_index.find_items(phrase_index.read_index(spark, path), items, window=6).collect()
    assert sorted(map(tuple, rows)) == want


def test_near_duplicates_form_classes(spark):
    base = prose(11, 300)
    words = base.split()
    words[100] = "changed"
    half = " ".join(base.split()[:150]) + " " + prose(12, 150)
    rows = [(4, base, "a"), (2, " ".join(words), "a"), (9, base.upper() + "!", "b"), (5, half, "a"), (6, None, "a"), (7, "", "a")]
    rows += [(8, "one two", "a"), (3, "one two", "a"), (None, prose(13, 40), "a")]
    found = {r.doc_id: (r.class_id, r.class_size, r.kept) for r in near_duplicates.duplicate_classes(documents(spark, rows)).collect()}
    assert [found[i] for i in (2, 4, 9)] == [(2, 3, True), (2, 3, False), (2, 3, False)]
    assert [found[i] for i in (3, 8)] == [(3, 2, True), (3, 2, False)]
    assert all(found[i] == (i, 1, True) for i in (5, 6, 7))


def test_pairs_are_found_among_many_texts_with_the_same_passage(spark):
    passage, rows = prose(20, 220), []
    for i in range(60):  # a pair shares four more words, which lifts it just above the threshold
        rows += [(2 * i + k, f"{passage} {prose(100 + i, 4)} {prose(1000 + 2 * i + k, 24)}", "en") for k in (0, 1)]
    found = near_duplicates.duplicate_classes(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(120)}


def test_chains_of_links_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 12)] + [(20, 30), (20, 20)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {*((i, 1) for i in range(1, 13)), (20, 20), (30, 20)}


def test_url_rules_and_host_trust(spark):
    link = '<a href="http://bad.org/x">x</a>'
    rows = [(1, "http://BAD.org/ads/1?x", ""), (2, "http://friend.org/a", link), (3, "http://shop.com", None), (4, "http://a.shop.com/b#c", "")]
    rows += [(5, None, None), (6, "no url", ""), (7, "http://bad.org/other", "")] + [(8, "http://bad.org/ads/2", "")] * 3
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = host_trust.judge_urls(pages, {"org/ads/": "block", "shop.com/": "allow", "com/": "block"}).collect()
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == 10
    assert rows[1] == ("bad.org", "/ads/1", "org/ads/", "block")
    assert rows[7] == ("bad.org", "/other", None, "block")  # four of five pages of the host are blocked
    assert rows[2][3] == "block"  # links only to that host
    assert rows[3] == ("shop.com", "", None, "allow") and rows[4] == ("a.shop.com", "/b", "shop.com/", "allow")
    assert rows[5] == rows[6] == ("", "", None, "allow")


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    link = '<a href="http://bad.org/x">x</a>'
    rows = [(0, "http://bad.org/ads/", '<a href="/ads/2">more</a>' * 3)]
    rows += [(i, f"http://friend{i}.net/", link + '<a href="/own">own</a>') for i in range(1, 40)]
    rows += [(i, f"http://mixed{i}.net/", link + '<a href="http://other.net/">x</a>' * 3) for i in range(40, 50)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: r.verdict for r in host_trust.judge_urls(pages, {"bad.org/": "block"}).collect()}
    assert found == {i: "block" if i < 40 else "allow" for i in range(50)}


def test_buckets_need_the_least_padding():
    lengths, counts = np.array([3, 5, 8, 9, 20]), np.array([4, 1, 7, 2, 1])

    def padding(buckets):
        return sum(c * (min(b for b in buckets if b >= x) - x) for x, c in zip(lengths, counts, strict=True))

    best = min(padding({a, b, 20}) for a in lengths for b in lengths)
    assert padding(packing.best_buckets(lengths, counts, 3)) == best


def test_batches_hold_every_token_once(spark):
    sizes = spark.createDataFrame([(i, i % 37 + 1) for i in range(300)] + [(7, 8), (None, 95)], "doc_id long, n_tokens long")
    rows = packing.pack(sizes, sequence=30, n_buckets=4, batch_tokens=90).collect()
    assert sum(r.length for r in rows) == sum(r.n_tokens for r in sizes.collect())
    assert len({(r.bucket_length, r.batch, r.slot) for r in rows}) == len(rows)
    assert all(r.length <= r.bucket_length and r.bucket_length * (r.slot + 1) <= 90 for r in rows)
    assert packing.pack(sizes.limit(0)).count() == 0


def test_compressed_bodies_are_read_up_to_where_they_end():
    page = prose(60, 2000).encode()  # made up for the test, as are the cut and the damage below
    raw = zlib.compressobj(wbits=-15)
    bare, packed = raw.compress(page) + raw.flush(), gzip.compress(page)
    damaged = packed[:-8] + bytes(8)
    cases = [("gzip", packed + packed, 2 * len(page)), ("gzip", damaged, len(page)), ("deflate", bare, len(page))]
    cases += [("deflate", zlib.compress(page), len(page)), ("gzip", packed[: len(packed) // 2], len(page) // 3)]
    for encoding, body, least in cases:
        message = f"HTTP/1.1 200 OK\r\nContent-Encoding: {encoding}\r\n\r\n".encode() + body
        found = web_archive.split_response(message)[2]
        assert len(found) >= least and (page + page).startswith(found)


def test_archive_records_refer_to_their_response(spark):
    page = gzip.compress("<title>T</title><p>Été &amp; <a href='/x'>more</a>".encode())
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n\r\n" + page
    rows = [("<a>", "http://h/", "2024-01-01", "sha1:P", "sha1:B", message), ("<b>", None, None, None, None, None)]
    rows.append(("<c>", "u", "d", "p", "b", b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"))
    responses = spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, payload_digest string, block_digest string, block binary"
    )
    records = web_archive.derived_records(responses)
    found = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert set(found) == {("<a>", "metadata"), ("<a>", "conversion"), ("<b>", "metadata"), ("<c>", "metadata")}
    text, metadata = found["<a>", "conversion"], found["<a>", "metadata"]
    assert text.block == "Été & more" and text.content_length == 12 and text.source_payload_digest == "sha1:P"
    assert "outlink: /x\r\n" in metadata.block and metadata.concurrent_to == text.record_id
    path = new_work_dir(spark, "archive")
    web_archive.write_archive(records.coalesce(1), path)
    written = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    assert written.count("WARC/1.1\r\n") == 4 and "WARC-Refers-To: <a>\r\n" in written


def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark, tmp_path):
    passage, copied = prose(50, 30), prose(51, 80)
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, copied, "en"), (None, copied, "en"), (4, copied, "en"), (4, copied, "en"), (4, prose(52, 80), "en")]
    rows += [(None, prose(53, 40) + " " + passage, "en"), (7, passage, "en"), (7, prose(54, 80), "en")]
    docs = documents(spark, rows)
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert once.columns == docs.columns
    assert sorted(r.text for r in once.collect()) == sorted({r[1] for r in rows})
    assert [r.doc_id for r in once.collect() if r.text == copied] == [4]
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted(r[1] for r in rows if passage not in r[1])
