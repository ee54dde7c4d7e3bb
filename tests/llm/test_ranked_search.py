"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from dimhistory.llm import ranked_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_hand(docs, queries, k):
    words = [WORD.findall(small(text)) for _, text in docs]
    documents, length = sum(map(bool, words)), sum(map(len, words))
    found = set()
    for query, text in set(queries):
        scored = []
        for (doc_id, _), own in zip(docs, words):
            norm, score = 100 - 90 + 90 * len(own) * documents // max(length, 1), 0
            for word in set(WORD.findall(small(text))):
                df, tf = sum(word in other for other in words), own.count(word)
                if tf:
                    score += math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * norm))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found |= {(query, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.mark.parametrize("block_words", [300, 2_000_000])
def test_best_matches_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(ranked_search, "QUERY_WORDS", 60)
    rng, common = random.Random(7), ["the", "of", "And", "É", "a1"]
    text = lambda n: " ".join(rng.choice(common) if rng.random() < 0.5 else f"w{int(rng.paretovariate(0.4)) % 300}" for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(300)]
    docs += [(5, docs[5][1]), (6, docs[8][1]), (None, docs[8][1]), (900, None), (901, ""), (902, "?! --"), (903, "the " * 5000)]
    queries = [(i, text(rng.randint(1, 30))) for i in range(25)] + [(50, None), (51, "unknown-word"), (52, "THE"), (52, "THE")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "query_id long, text string")
    rows = ranked_search.best_matches(table, asked, 4).collect()
    assert {tuple(r) for r in rows} == by_hand(docs, queries, 4) and len({(r.query_id, r.rank) for r in rows}) == len(rows)
    assert ranked_search.best_matches(table.limit(0), asked, 4).count() == 0
    assert ranked_search.best_matches(table, asked.limit(0), 4).count() == 0


@pytest.mark.parametrize("short, step", [(0, 7), (50, 16), (10_000, 4096)])
def test_skipping_loses_nothing(short, step):
    rng = np.random.default_rng(1)
    for _ in range(200):
        totals, lists = np.zeros(200, np.int64), []
        for _ in range(rng.integers(0, 8)):
            docs = np.flatnonzero(rng.random(200) < rng.choice([0.02, 0.3, 0.9]))
            scores = rng.integers(0, rng.choice([3, 50]), len(docs))
            totals[docs] += scores
            lists.append(ranked_search._List(docs, scores))
        expected = [d for d in np.lexsort((np.arange(200), -totals))[:5] if totals[d] > 0]
        best, sums = ranked_search.best_documents(lists, 5, short, step)
        assert best.tolist() == expected and sums.tolist() == totals[expected].tolist()
