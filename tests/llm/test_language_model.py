"""Likelihoods against summing over all state paths; counts and base scores against plain Python."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np

from lexicart.llm import language_model as lm


def test_forward_equals_summing_over_all_paths():
    rng = np.random.default_rng(2)
    norm = lambda a, axis: a / a.sum(axis=axis, keepdims=True)
    model = lm.HiddenMarkovModel(norm(rng.random(2), 0), norm(rng.random((2, 2)), 1), norm(rng.random((3, 2)), 0))
    sequences = [np.array(s) for s in ([0, 1, 2, 1], [2], [1, 1], [0, 2, 2, 0, 1])]
    for s, got in zip(sequences, model.log10_likelihoods(sequences)):
        want = 0
        for path in itertools.product(range(2), repeat=len(s)):
            p = model.start[path[0]] * model.emit[s[0], path[0]]
            for a, b, x in zip(path, path[1:], s[1:]):
                p *= model.move[a, b] * model.emit[x, b]
            want += p
        assert abs(got - math.log10(want)) < 1e-9
    share, last = np.full(3, 1 / 3), -1e9
    for _ in range(6):
        counts = model.expected_counts(sequences)
        assert abs(counts[:3].sum() - 12) < 1e-9 and abs(counts[3].sum() - 4) < 1e-9 and abs(counts[4:].sum() - 8) < 1e-9
        assert model.log10_likelihoods(sequences).sum() > last - 0.5
        last = model.log10_likelihoods(sequences).sum()
        model = lm.HiddenMarkovModel.from_counts(counts, share)


def test_scores(spark, monkeypatch):
    rng = random.Random(1)
    speech = [["the", "of", "AND", "é", "to,"], ["la", "de", "que", "Y", "ñ"]]
    texts = [" ".join(rng.choice(speech[i % 2]) + rng.choice(["", "", "s", str(rng.randrange(50))]) for _ in range(rng.choice([3, 60, 1500]))) for i in range(120)]
    rows = [(i, t, i % 7 == 2) for i, t in enumerate([*texts, None, "", "a\xa0b\x0bc\x1cd\n", "neverseen words2 here3"])]
    rows += [(0, texts[0], False), (None, texts[1], False)]
    got = lm.score_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    split = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t, _ in rows}
    counts = Counter(w for i, _, h in rows if not h for w in split[i])
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        words = split[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert abs(r["base_score"] - sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)) < 1e-6
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_empty_table(spark):
    assert lm.score_documents(spark, spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
