"""Benchmark matches against sliding every item over every document, on made-up texts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from lexicart.llm import decontamination as dc


def grams(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute(docs, items):
    held = Counter(g for _, t in items for g in grams(t.split()))
    weight = {g: 1 / n for g, n in held.items()}
    out = {}
    for d, text in docs:
        words = (text or "").split()
        for i, item in items:
            mine = grams(item.split())
            lightest = min(weight[g] for g in mine)
            best = 0
            for at in range(len(words)):
                theirs = grams(words[at : at + len(item.split())])
                every = mine | theirs
                total = sum(n * weight[g] for g, n in mine.items()) + lightest * (every - mine).total()
                best = max(best, sum(n * weight[g] for g, n in (mine & theirs).items()) / total)
            if best >= 0.8:
                out[d, i] = round(best, 6)
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(7)
    word = lambda: "w" + str(rng.randrange(400))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([15, 22, 37, 59, 59, 48, 300, 3])]
    items[4] = (4, items[3][1][: len(items[3][1]) // 2] + " " + items[4][1][-100:])
    docs = []
    for d in range(60):
        text = [word() for _ in range(rng.choice([0, 30, 200]))]
        if d % 3:
            own = items[d % 7][1].split()
            if d % 5 == 0:
                own[rng.randrange(len(own))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = own
        docs.append((d, " ".join(text)))
    return docs, items


@pytest.mark.parametrize("part_items", [100, 3])
def test_matches_equal_sliding_every_item(spark, tables, monkeypatch, part_items):
    docs, items = tables
    monkeypatch.setattr(dc, "PART_ITEMS", part_items)
    d = spark.createDataFrame([*docs, (None, None), (99, "")], "doc_id long, text string")
    b = spark.createDataFrame([*items, (50, None), (51, " .. ")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 6) for r in dc.benchmark_matches(d, b).collect()}
    want = brute(docs, items)
    assert len(want) > 30 and got == want
    kept = {r["doc_id"] for r in dc.without_benchmark_items(d, b).collect()}
    assert kept == {None, 99, *[i for i, _ in docs]} - {i for i, _ in want}


@pytest.mark.parametrize("part_items", [100, 4])
def test_edited_copy_of_a_repeated_item_matches_all_its_ids(spark, monkeypatch, part_items):
    monkeypatch.setattr(dc, "PART_ITEMS", part_items)
    words = [f"w{i}" for i in range(100)]
    items = spark.createDataFrame([(i, " ".join(words)) for i in range(10)], "item_id long, text string")
    words[50] = "changed"
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "a text of its own")], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 6) for r in dc.benchmark_matches(docs, items).collect()}
    assert got == {(1, i): round(91 / 101, 6) for i in range(10)}
    assert [r["doc_id"] for r in dc.without_benchmark_items(docs, items).collect()] == [2]


def test_windows_meet_many_items_in_bounded_memory():
    rng = random.Random(3)
    index = dc.BenchmarkIndex([(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(9))) for i in range(3000)], {})
    words = np.random.default_rng(3).integers(0, 2**64, 16000, dtype=np.uint64)
    words[500:509], words[15000:15009] = index.words[7], index.words[2999]
    tracemalloc.start()
    found = index.matches(words, np.array([0, len(words)]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {(0, 7): (1.0, -500, 9), (0, 2999): (1.0, -15000, 9)}
    assert most < 50e6


def test_empty_tables(spark, tables):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert dc.benchmark_matches(none, items).count() == 0
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert dc.benchmark_matches(some, items.limit(0)).count() == 0
    assert dc.without_benchmark_items(some, items.limit(0)).count() == 1
