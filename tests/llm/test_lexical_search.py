"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from tillstar.llm import lexical_search
from tillstar.llm.lexical_search import best_matches, search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(docs, queries, top):
    read = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    read = [(i, terms, sum(terms.values())) for i, terms in read if terms]
    n_docs, n_terms = len(read), sum(n for *_, n in read)
    holding = Counter(t for _, terms, _ in read for t in terms)
    out = []
    for query, text in queries:
        scored = []
        for doc, terms, n in read:
            m = 50 + (50 * n * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 20 * m))
                for t in set(TERM.findall((text or "").translate(LOWER)))
                if t in terms
            )
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(query, at + 1, s[3], -s[0]) for at, s in enumerate(sorted(scored)[:top])]
    return sorted(out, key=str)


def found(spark, docs, queries, top):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, query string, score int").repartition(3)
    queries = spark.createDataFrame([(i, t, 2) for i, t in queries], "item_id long, text string, doc_id int")
    return sorted(map(tuple, search(docs, queries, top).collect()), key=str)


def _texts(n, longest, seed):
    rng = random.Random(seed)
    # Few words are frequent and most are rare.
    return [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("pass_terms", [20, 200_000])
def test_ranks_equal_scoring_everything(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    docs = list(enumerate(_texts(400, 60, 1))) + [(1000, None), (1001, ""), (1002, " .,!"), (None, "w1 w2 w77"), (3, "W3 w3, w3-w5")]
    docs += [(2000 + i, "Straße ÉCOLE w9 école") for i in range(12)] + [(5000, "w4 w5 " * 30_000)]
    queries = list(enumerate(_texts(15, 12, 2))) + [(100, None), (101, "..."), (102, "ÉCOLE Straße w9"), (None, "w3 w3 W4"), (103, "unheardof")]
    assert found(spark, docs, queries, 10) == by_hand(docs, queries, 10)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")], 5) == []
    assert found(spark, [(1, "a")], [], 5) == []


def test_texts_are_split_into_bounded_pieces(monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE", 10)
    text = b"one two,three  four " * 50
    pieces = list(lexical_search.term_pieces(text))
    assert [t for p in pieces for t in p] == [b"one", b"two", b"three", b"four"] * 50
    assert max(map(len, pieces)) <= 10


def test_skipping_loses_no_match():
    rng = np.random.default_rng(3)
    for case in range(200):
        lists, whole = [], np.zeros(300, np.int64)
        for _ in range(rng.integers(1, 8)):
            docs = np.flatnonzero(rng.random(300) < rng.choice([0.02, 0.2, 0.9]))
            if len(docs):
                values = rng.integers(1, 20, len(docs))
                lists.append((docs, values))
                whole[docs] += values
        if not lists:
            continue
        threshold = int(rng.integers(1, 40))
        docs, scores = best_matches(lists, int(rng.integers(0, 200)), 5, threshold)
        assert (whole[docs] == scores).all() and len(set(docs.tolist())) == len(docs)
        limit = max(threshold, int(np.sort(whole)[-5]))
        assert set(np.flatnonzero(whole >= limit)) <= set(docs.tolist()), case
