"""Classifier chain on made-up texts; the insult words are invented."""

from __future__ import annotations

import random

import numpy as np

from lexicart.llm import toxicity as tx

INSULTS = ["blorg", "snarfle", "wug"]


def test_threshold_has_the_best_f1():
    p, label = np.array([0.1, 0.9, 0.8, 0.7, 0.4, 0.2]), np.array([0, 1, 1, 0, 1, 0])
    assert abs(tx.best_threshold(p, label) - 0.3) < 1e-9
    assert tx.best_threshold(p[:0], label[:0]) == 1.0 and tx.best_threshold(p[:1], label[:1]) == 1.0


def test_held_out_texts(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]

    def text(toxic):
        out = [rng.choice(words) for _ in range(rng.choice([8, 40, 400]))]
        for _ in range(toxic * 3):
            out.insert(rng.randrange(len(out)), rng.choice(INSULTS))
        return " ".join(out)

    rows = [(i, text(i % 4 == 0), int(i % 5 == 0), int(i % 4 == 0)) for i in range(500)]
    train = [(t, j, x) for i, t, j, x in rows if i % 2 == 0 or i % 4 == 1] + [(None, 0, 1), ("w1", None, 0)]
    chain = tx.fit_chain(spark.createDataFrame(train, "text string, junk int, toxic int"), ["junk", "toxic"])
    fresh = [(i, text(i % 2), "x") for i in range(80)] + [(100, None, "x"), (101, "", None)]
    out = chain.score(spark.createDataFrame(fresh, "doc_id long, text string, p string"))
    assert out.columns == ["doc_id", "text", "p", "p_junk", "p_toxic", "is_toxic"]
    found = {r["doc_id"]: r["is_toxic"] for r in out.collect()}
    assert len(found) == 82 and not found[100] and not found[101]
    assert sum(found[i] == bool(i % 2) for i in range(80)) >= 78


def test_no_labels(spark):
    empty = spark.createDataFrame([], "text string, junk int, toxic int")
    chain = tx.fit_chain(empty, ["junk", "toxic"])
    got = chain.score(spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, is_toxic string")).collect()
    assert [(r["p_toxic"], r["is_toxic"]) for r in got] == [(0.0, False)]
