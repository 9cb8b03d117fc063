"""Operators that work on each text alone, against plain Python versions of their results."""

import base64
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxkin.llm import byte_pairs, licences, piece_counts, quality
from taxkin.llm.queries import rank_file


@pytest.fixture(scope="module")
def ranks():
    return rank_file()


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab Z9'st\n\r\t.é　🙂"), max_size=120), st.integers(1, 9))
def test_joined_halves_equal_one_encoding(text, leaf):
    file = rank_file()
    tokenizer, sizes = byte_pairs.encoding(file), byte_pairs.token_sizes(file)
    ids = byte_pairs.encode(tokenizer, sizes, text, leaf)
    assert ids.tolist() == tokenizer.encode_ordinary(text)
    assert byte_pairs.decode(tokenizer, ids, leaf) == text.encode()


def test_encoding_keeps_every_row(odd_docs, no_docs, texts_of, ranks):
    encoded = byte_pairs.encode_documents(odd_docs, ranks)
    assert encoded.count() == odd_docs.count()
    decoded = encoded.select("doc_id", byte_pairs.decoded_bytes(ranks)("token_ids").alias("b")).collect()
    assert {r.doc_id: bytes(r.b).decode() for r in decoded if r.doc_id is not None} == texts_of(odd_docs)
    assert byte_pairs.encode_documents(no_docs, ranks).count() == 0


def test_piece_counts_equal_greedy_matching(odd_docs, no_docs, texts_of, ranks):
    vocabulary = {base64.b64decode(line.split()[0]) for line in ranks.splitlines()}
    longest = max(map(len, vocabulary))

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            size = next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in vocabulary)
            word, n = word[size:], n + 1
        return n

    got = {r.doc_id: r.n_tokens for r in piece_counts.count_pieces(odd_docs, ranks).collect()}
    for i, text in texts_of(odd_docs).items():
        assert got[i] == sum(greedy(b" " + w.encode()) for w in re.findall(r"[^\x20\x09-\x0D]+", text)), i
    assert piece_counts.count_pieces(no_docs, ranks).count() == 0


@pytest.mark.parametrize("text, label", [
    ("Licensed under the Apache License,\nVersion 2.0 (the", "apache-2.0"),
    ("licensed under the GNU General Public License version 3", "gpl-3.0"),
    ("Licensed under the terms of the General Public License, version 3.", "gpl-3.0"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0"),
    ("Copyright 2020 A. Writer and others. All rights reserved.", "all-rights-reserved"),
])
def test_templates_accept_optional_and_free_regions(spark, text, label):
    row = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert label in row.labels and row.score == 1.0


def test_templates_need_their_exact_wording(spark, odd_docs, no_docs):
    changed = [(1, "Licensed under the Apache Licence, Version 2.0"), (2, "Copyright " + "w " * 9 + "all rights reserved")]
    rows = licences.scan_licences(spark.createDataFrame(changed, "doc_id long, text string")).collect()
    assert [r.notices for r in rows] == [[], []] and rows[1].labels == ["reserved"]
    assert licences.scan_licences(odd_docs).where("n_base > 0").count() == 0
    assert licences.scan_licences(no_docs).count() == 0


def test_quality_measures_and_certified_cutoffs(spark, odd_docs, no_docs, texts_of, prose):
    labels = spark.createDataFrame([(0, 1), (4, 1), (None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_verdicts(odd_docs, labels).collect()}
    for i, text in texts_of(odd_docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered)), i
    assert quality.quality_verdicts(no_docs, labels).count() == 0

    junk = " ".join(w + "###" for w in prose(5, 60).split())
    many = [(i, prose(i, 55), "en") for i in range(4000)] + [(9000, junk, "en"), (9001, junk, "xx")]
    good = spark.createDataFrame([(i, 1) for i in range(4000)], "doc_id long, quality int")
    verdicts = quality.quality_verdicts(spark.createDataFrame(many, "doc_id long, text string, lang string"), good)
    # The cutoff is certified for the language that has labels, and for no other.
    assert [r.doc_id for r in verdicts.where("NOT kept").collect()] == [9000]


def test_tokens_are_read_from_the_folder_named_in_the_environment():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"]) and np.all(byte_pairs.token_sizes(rank_file()) >= 1)
