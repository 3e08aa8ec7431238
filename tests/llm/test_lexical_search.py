"""Ranked search against scoring every document, on made-up words."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from lexicart.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def ranked(documents, items, k):
    terms = [(d, TERM.findall((t or "").translate(FOLD))) for d, t in documents]
    terms = [(d, t) for d, t in terms if t]
    total, words = len(terms), sum(len(t) for _, t in terms)
    holding = {}
    for _, own in terms:
        for t in set(own):
            holding[t] = holding.get(t, 0) + 1
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(TERM.findall((text or "").translate(FOLD)))
    out = []
    for item, query in asked.items():
        scores = []
        for doc, own in terms:
            m = 100 - 50 + (50 * len(own) * total) // words
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * ((10**9 * own.count(t)) // (1000 * own.count(t) + 20 * m))
                for t in query if t in holding and t in own
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, n + 1, doc, -s) for n, (s, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    words = ["É", "é", "Straße", "don't", "a_b", "x1", "İ", *(f"w{i}" for i in range(150))]
    text = lambda n: " ".join(rng.choice(words) if rng.random() < 0.5 else rng.choice(words[:12]) for _ in range(n))
    documents = [(i, text(rng.choice([0, 1, 5, 40, 90]))) for i in range(700)]
    documents += [(701, None), (702, "..."), (703, "w1 " * 3000), *((800 + i, documents[5][1] + " w7") for i in range(60))]
    items = [(i, text(rng.choice([1, 3, 20]))) for i in range(25)] + [(25, None), (26, "unseen words only"), (3, "w7 w8"), (None, "w9")]
    return documents, items


@pytest.mark.parametrize("block", [8192, 64])
def test_ranking_equals_scoring_every_document(spark, tables, monkeypatch, block):
    monkeypatch.setattr(ls, "PART_QUERIES", 10 if block == 64 else 20_000)
    documents, items = tables
    docs = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, n int").repartition(3)
    queries = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, terms int")
    got = ls.rank_documents(spark, docs, queries, 10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(documents, items, 10)


def test_treap_opens_few_ranges_for_a_rare_term():
    rng = np.random.default_rng(1)
    rows, columns = np.divmod(np.unique(rng.integers(0, 64 * 4096, 40_000)), 4096)
    values = rng.integers(1, 100, len(rows))
    values[columns == 77] = 10_000
    grid = ls.K2Treap(rows, columns, values)
    query = np.array([1, 5, 9, 60])
    sums = np.zeros(4096, np.int64)
    np.add.at(sums, columns[np.isin(rows, query)], values[np.isin(rows, query)])
    found, scores = grid.best(query, 3, 1)
    best = np.sort(sums)[::-1][:3]
    assert set(best) <= set(scores) and (sums[found] == scores).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ls.rank_documents(spark, none, items, 5).count() == 0
    assert ls.rank_documents(spark, items.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id"), 5).count() == 0
