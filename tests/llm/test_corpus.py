"""Operators that compare texts with each other, against plain Python versions of their results."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxkin.llm import decontamination, near_duplicates, repeated_passages, suffix_tree_model, toxicity, web_archives
from taxkin.llm.components import connected_components

IDS_AND_TEXTS = "doc_id long, text string"


def test_components_of_a_chain_a_star_and_a_self_link(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (200, 200)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}
    assert len(got) == 41


@pytest.mark.parametrize("block", [2, 1000])
def test_near_duplicates_equal_all_pairs(spark, odd_docs, no_docs, prose, block):
    words = prose(9, 100).split()
    edited = [(50 + k, " ".join(w if (i + 1) % (97 - 7 * k) else "edit%d" % k for i, w in enumerate(words))) for k in range(9)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(edited, IDS_AND_TEXTS))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs, 3, 85, block).collect()}
    sets = {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        w = (r.text or "").split()
        sets[r.doc_id] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: c for i, c in got.items() if i is not None} == group
    assert near_duplicates.near_duplicate_components(no_docs).count() == 0


@pytest.mark.parametrize("keep_first, crowded", [(True, 2000), (False, 2000), (True, 1), (False, 1)])
def test_repeated_bytes_equal_a_plain_search(odd_docs, texts_of, monkeypatch, keep_first, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    texts = {i: t.encode() for i, t in texts_of(odd_docs).items()}
    often = Counter(t[p : p + 200] for t in texts.values() for p in range(len(t) - 199))
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        gone = np.zeros(len(t), dtype=bool)
        for p in range(len(t) - 199):
            window = t[p : p + 200]
            if (window in seen) if keep_first else often[window] > 1:
                gone[p : p + 200] = True
            seen.add(window)
        expected[i] = bytes(np.frombuffer(t, np.uint8)[~gone])
    got = repeated_passages.remove_repeated_passages(odd_docs, keep_first=keep_first).collect()
    assert {r.doc_id: bytes(r.kept_text) for r in got if r.doc_id is not None} == expected
    assert len(got) == odd_docs.count()


@pytest.mark.parametrize("length", [280, 290, 400])
def test_long_windows_and_negative_ids_equal_a_plain_search(spark, prose, length):
    """Made-up texts that share passages of 250 to 900 bytes, in documents with ids below 0."""
    shared = [prose(40, 200)[:n] for n in (250, 300, 450, 900)]
    texts = {i - 3: f"{prose(50 + i, 40)} {part} {prose(60 + i, 40)}".encode() for i, part in enumerate([*shared, *shared[1:]])}
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        gone = np.zeros(len(t), dtype=bool)
        for p in range(len(t) - length + 1):
            if t[p : p + length] in seen:
                gone[p : p + length] = True
            seen.add(t[p : p + length])
        expected[i] = bytes(np.frombuffer(t, np.uint8)[~gone])
    docs = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], IDS_AND_TEXTS)
    got = repeated_passages.remove_repeated_passages(docs, length=length).collect()
    assert {r.doc_id: bytes(r.kept_text) for r in got} == expected
    assert any(len(expected[i]) < len(t) for i, t in texts.items())


def test_a_window_must_hold_an_anchor_and_fit_its_range(no_docs):
    for length in (10, 1 << 16):
        with pytest.raises(ValueError, match="length must be"):
            repeated_passages.remove_repeated_passages(no_docs, length=length)


def test_random_letters_are_less_likely_than_held_out_texts(spark, prose):
    """Made-up texts: prose from a small vocabulary, and words of letters that training never had."""
    pick = random.Random(8)
    vocabulary = prose(70, 300).split()
    docs = [(i, " ".join(pick.choices(vocabulary, k=80))) for i in range(120)]
    docs += [(1000 + i, " ".join("".join(pick.choices("pqrstuvw", k=9)) for _ in range(80))) for i in range(5)]
    scored = suffix_tree_model.score_documents(spark.createDataFrame(docs, IDS_AND_TEXTS), F.col("doc_id") < 100).collect()
    per_token = {r.doc_id: r.score / r.n_tokens for r in scored if r.doc_id >= 100}
    assert max(v for i, v in per_token.items() if i >= 1000) < min(v for i, v in per_token.items() if i < 1000)


def test_no_repeats_in_no_documents(no_docs):
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_benchmark_items_are_found_whole_cut_short_and_in_capitals(spark, odd_docs, prose):
    item = prose(20, 40)
    cut = " ".join(item.split()[:35])
    docs = [(1, f"{prose(21, 50)} {item} {prose(22, 50)}"), (2, f"{cut}. {prose(23, 90)}"), (3, item.upper()),
            (4, " ".join(item.split()[:15]) + " " + prose(24, 90)), (5, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, prose(25, 30))], "item_id long, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame(docs, IDS_AND_TEXTS), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(1, 7, 50), (2, 7, 0), (3, 7, 0)}
    assert decontamination.find_benchmark_passages(odd_docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("length, added", [(50, 2), (100, 7)])
def test_benchmark_items_are_found_with_words_added(spark, prose, length, added):
    item = prose(30, length).split()
    copy = [*item[: length // 2], *prose(31, added).split(), *item[length // 2 :]]
    docs = spark.createDataFrame([(1, f"{prose(32, 60)} {' '.join(copy)} {prose(33, 60)}")], IDS_AND_TEXTS)
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).first()
    assert (found.first_word, found.n_words) == (60, length + added)
    assert found.similarity == pytest.approx((length - 8) / (length + added))


@pytest.mark.parametrize("at_once", [10_000, 3])
def test_benchmark_items_that_share_a_passage_are_found_after_an_edit(spark, prose, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
    passage = prose(40, 204).split()
    edited = " ".join([*passage[:100], "changed", *passage[101:]])
    docs = spark.createDataFrame([(1, f"{prose(41, 60)} {edited} {prose(42, 60)}")], IDS_AND_TEXTS)
    items = [(i, " ".join(passage)) for i in range(9)] + [(9, " ".join(passage) + " " + prose(43, 5))]
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    similarity = {r.item_id: r.similarity for r in found.collect()}
    assert similarity == pytest.approx(dict.fromkeys(range(9), 195 / 205))  # the last has a part of its own


def test_toxic_words_decide_and_nearest_examples_are_exact(spark, odd_docs, no_docs, prose):
    insult = lambda i: " ".join(["stinkard", "oaf"][: 1 + i % 2])  # stands for insults, made up
    docs = [(i, f"{prose(i, 40)} {insult(i) if i % 4 == 0 else ''}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1)], "doc_id long, toxic int")
    frame = spark.createDataFrame(docs, IDS_AND_TEXTS)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, labels, F.lit(True)).collect()}
    assert all((scores[i] > 0.5) == (i % 4 == 0) for i in range(300, 400))
    examples = toxicity.learn_examples(frame, labels, F.lit(True))
    dense = np.zeros((len(examples.ids), len(examples.words)))
    dense[examples.posting_example, examples.posting_word] = examples.posting_weight
    query = toxicity.weigh(np.ones(len(examples.words)), examples.idf)
    near, similarity = examples.nearest(np.arange(len(examples.words)), query)
    expected = np.lexsort((np.arange(len(dense)), -np.round(dense @ query, 9)))[: len(near)]
    assert near.tolist() == expected.tolist() and np.allclose(similarity, (dense @ query)[near])
    assert toxicity.score_toxicity(odd_docs, labels.limit(0), F.lit(True)).where("score = 0.5").count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, labels, F.lit(True)).count() == 0


def test_language_model_counts_and_gains(spark, odd_docs, no_docs, prose, texts_of):
    got = {r.doc_id: r for r in suffix_tree_model.score_documents(odd_docs, F.col("doc_id") < 9).collect()}
    texts = {i: [*t.translate(str.maketrans("I", "i")).split(), None] for i, t in texts_of(odd_docs).items()}
    counts = Counter(w for i, t in texts.items() if i < 9 for w in t)
    total = sum(counts.values())
    for i, t in texts.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert got[i].base_score == pytest.approx(base)
    assert suffix_tree_model.score_documents(odd_docs, F.lit(False)).where("score = 0").count() == odd_docs.count()
    assert suffix_tree_model.score_documents(no_docs, F.lit(True)).count() == 0
    # Where each word depends on the one before, contexts make held-out text likelier.
    chain = [(i, " ".join(str((i + 3 * k) % 50) for k in range(100))) for i in range(200)]
    scored = suffix_tree_model.score_documents(spark.createDataFrame(chain, IDS_AND_TEXTS), F.col("doc_id") % 5 != 0)
    assert scored.where("score < base_score / 5").count() == 0


@pytest.mark.parametrize("share", [1e-6, 1.0])
def test_language_model_keeps_contexts_that_are_rare_in_a_large_corpus(spark, prose, monkeypatch, share):
    monkeypatch.setattr(suffix_tree_model, "MIN_SHARE", share)  # 1.0: everything is looked up in the table
    rare = [(i, "alpha beta gamma delta") for i in range(9)]
    words = [(100 + i, "alpha delta gamma beta" if i % 2 else "beta alpha delta gamma") for i in range(4)]
    docs = spark.createDataFrame(rare + words + [(1000 + i, prose(i, 2000)) for i in range(100)], IDS_AND_TEXTS)
    scores = {r.doc_id: r.score for r in suffix_tree_model.score_documents(docs, ~F.col("doc_id").isin(8, 100, 101)).collect()}
    # Eight of ten texts with these words go on in this order, each word after the one before.
    assert scores[8] > -5 and scores[8] > scores[100] + 2


def test_runs_are_counted_and_looked_up_in_packed_shares(spark, prose, monkeypatch):
    texts = [" ".join(prose(i % 7, 60).split()[i % 5 :]) for i in range(40)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), IDS_AND_TEXTS).coalesce(1)
    in_one = {r.doc_id: r.score for r in suffix_tree_model.score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    monkeypatch.setattr(suffix_tree_model, "SHARE_TOKENS", 100)
    monkeypatch.setattr(suffix_tree_model, "MIN_SHARE", 1.0)
    in_many = {r.doc_id: r.score for r in suffix_tree_model.score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    assert in_many == pytest.approx(in_one)
    tokens = [None] + [w for t in texts for w in [*(t or "").split(), None]]
    pairs = Counter(zip(tokens[:-1], tokens[1:]))
    every_word = suffix_tree_model.key_filter(suffix_tree_model.count_words(docs).select(F.col("word").alias("key")))
    counted = suffix_tree_model._count_next(docs, 1, every_word, len(tokens))
    assert sorted(r.n for r in counted.collect()) == sorted(n for n in pairs.values() if n > 1)
    # What is moved grows with the shares, not with the runs.
    moved = suffix_tree_model._packed_runs(docs, 1, every_word, 100).count()
    assert 1 < moved <= 2 < len(pairs)


def test_archives_round_trip_with_revisits(spark, tmp_path):
    page = "<p>ü</p>\r\n\r\nWARC/1.0\r\n" * 80
    rows = [(1, "http://a.example/x?q=1", page), (2, "http://a.example/x?q=1", page), (3, None, page), (4, "http://[bad", None),
            (5, "http://b.example/\n", ""), (6, "HTTP://WWW.a.example", "short"), (7, "http://a.example", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archives.write_archives(pages, F.timestamp_seconds("page_id"), str(tmp_path / "w"))
    index = web_archives.capture_index(spark, str(tmp_path / "w")).orderBy("key_range", "position").collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in index} == {
        1: ("revisit", 3), 2: ("revisit", 3), **{i: ("response", None) for i in (3, 4, 5, 6, 7)}
    }
    assert {r.page_id: r.payload_bytes for r in index} == {i: len((t or "").encode()) for i, _, t in rows}
    assert all(r.intact for r in index)
    keys = [(r.url_key, r.captured_at, r.page_id) for r in index]
    assert keys == sorted(keys)
