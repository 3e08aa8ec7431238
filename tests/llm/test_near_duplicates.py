"""Near-duplicate classes against comparing every pair, on made-up word sequences."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicart.llm import near_duplicates as nd
from lexicart.llm.words import shingles


def shingle_list(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def similarity(a, b):
    """Plain alignment table over shingles."""
    a, b = shingle_list(a), shingle_list(b)
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(row[j], last[j + 1])
    return row[-1] / (len(a) + len(b) - row[-1]) if a and b else 0.0


def test_alignment_equals_plain_table():
    rng = random.Random(3)
    for _ in range(200):
        a = [rng.randrange(30) for _ in range(rng.randrange(1, 60))]
        b = [x for x in a if rng.random() > 0.05] + [rng.randrange(30) for _ in range(rng.randrange(3))]
        row = [0] * (len(b) + 1)
        for x in a:
            last = row[:]
            for j, y in enumerate(b):
                row[j + 1] = last[j] + 1 if x == y else max(row[j], last[j + 1])
        want = row[-1] / (len(a) + len(b) - row[-1])
        got = nd.aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
        assert got == want if want >= 0.8 else got < 0.8


def test_short_and_empty_sequences():
    assert nd.order_minhash(np.zeros(0, np.uint64)) == []
    assert len(nd.order_minhash(np.arange(2, dtype=np.uint64))) == nd.SKETCHES
    assert len(shingles(np.arange(3, dtype=np.uint64))) == 1


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    out = []
    for family in range(5):
        base = [rng.choice(words) for _ in range(60)]
        for copy in range(9):
            text = base[:]
            for _ in range(copy % 5):
                text[rng.randrange(len(text))] = rng.choice(words)
            out.append(" ".join(text))
    out += ["One, two three", "one two THREE", "alone here", "", None, "...", "!!", out[0], out[0]]
    rows = list(enumerate(out)) + [(3, out[3]), (None, out[0])]
    return [(i, t, 7) for i, t in rows]


def expected(rows):
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if (rows[i][1] or "") == (rows[j][1] or "") or similarity(rows[i][1], rows[j][1]) >= 0.8:
            parent[root(j)] = root(i)
    ids = {}
    for i, r in enumerate(rows):
        ids.setdefault(root(i), []).append(r[0])
    return [min(x for x in ids[root(i)] if x is not None) for i in range(len(rows))]


def test_classes_equal_comparing_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int").withColumn("_node", F.lit(4))
    got = nd.near_duplicate_classes(spark, docs).collect()
    want = sorted(((r[0], c) for r, c in zip(rows, expected(rows))), key=str)
    assert sorted(((r["doc_id"], r["class_id"]) for r in got), key=str) == want
    kept = nd.one_of_each_class(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected(rows)))
    assert {(r["node"], r["_node"]) for r in kept.collect()} == {(7, 4)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_classes(spark, docs).count() == 0
