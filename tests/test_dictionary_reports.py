"""Phrases, update impact and bursts on small made-up tables, against plain searches."""

from __future__ import annotations

import datetime
import itertools
import math
import random
import re
import tempfile

import pytest

from lexicart.operators.bursts import bursts, gain
from tests.fixtures import write_tables

T1, T2 = datetime.datetime(2021, 1, 1), datetime.datetime(2021, 2, 1)


def tables(spark, **rows):
    empty = {"articles": [], "clinical_trials": [], "drugs": []}
    return write_tables(spark, tempfile.mkdtemp(prefix="lexicart-test-"), **(empty | rows))


def test_bursts_equal_trying_every_assignment():
    rng = random.Random(2)
    for _ in range(300):
        totals = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        hits = [rng.randrange(t + 1) if rng.random() < 0.5 else 0 for t in totals]
        if not any(hits):
            continue
        gains = [gain(h, t, sum(hits) / sum(totals)) for h, t in zip(hits, totals)]
        best = None
        for states in itertools.product((0, 1), repeat=len(totals)):
            entries = sum(b > a for a, b in zip((0, *states), states))
            saved = sum(g for g, s in zip(gains, states) if s) - entries * math.log(len(totals))
            best = max(best or (-math.inf,), (round(saved, 9), -sum(states), states))
        got = bursts(hits, totals)
        assert tuple(int(any(a <= i <= b for a, b, _ in got)) for i in range(len(totals))) == best[2]
        assert all(weight > math.log(len(totals)) for *_, weight in got)
    assert bursts([3, 6, 30], [10, 20, 100]) == [] == bursts([5], [5]) == bursts([2, 2], [2, 2])
