"""Whole documents are packed into as few sequences as possible."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexicart.llm.bin_completion import best_fit, complete_bins, fewest_bins, pack_whole_documents


def counted(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1).tolist()


def fewest_by_trying_all(sizes, capacity):
    """The least number of bins, by dynamic programming over all subsets."""

    @cache
    def least(items):
        if not items:
            return 0
        first, rest = items[0], items[1:]
        return 1 + min(
            least(tuple(x for i, x in enumerate(rest) if i not in chosen))
            for n in range(len(rest) + 1)
            for chosen in itertools.combinations(range(len(rest)), n)
            if first + sum(rest[i] for i in chosen) <= capacity
        )

    return least(tuple(sorted(sizes, reverse=True)))


def test_small_sets_need_the_fewest_bins():
    rng = random.Random(4)
    for _ in range(60):
        capacity = rng.choice([10, 20, 33])
        sizes = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(0, 9))]
        counts = counted(sizes, capacity)
        bins = complete_bins(counts)
        assert sorted(itertools.chain(*bins)) == sorted(sizes)
        assert all(sum(b) <= capacity for b in bins)
        assert fewest_bins(np.array(counts)) <= len(bins) == fewest_by_trying_all(sizes, capacity)
    # Best fit needs a third bin here.
    counts = counted([5, 4, 4, 3, 2, 2], 10)
    assert len(best_fit(counts)) == 3 and len(complete_bins(counts)) == 2


def test_thousands_of_pieces_fill_their_sequences():
    rng = random.Random(7)
    for sizes in (
        [rng.randrange(1, 1025) for _ in range(8000)],
        [rng.randrange(200, 420) for _ in range(6000)],
        [1] * 5000 + [1023] * 40 + [700] * 300,
        [513] * 1000,
    ):
        counts = counted(sizes, 1024)
        bins = complete_bins(counts)
        assert sorted(itertools.chain(*bins)) == sorted(sizes)
        assert len(bins) <= len(best_fit(counts))
        assert len(bins) <= 1.002 * fewest_bins(np.array(counts)) + 1 or min(sizes) >= 200


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_only_long_documents_are_cut(spark, vocabulary):
    rng = random.Random(1)
    texts = [None, "", "x " * 1023, "x " * 1022, "word " * 5000] + ["word it's é " * rng.randrange(1, 700) for _ in range(60)]
    whole = Tokenizer.from_file(vocabulary)
    want = {i: np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_whole_documents(spark, docs.repartition(3), vocabulary).collect()
    places, pieces = {}, {}
    for r in rows:
        ids = want[r["doc_id"]]
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"]))
    for doc, own in pieces.items():
        n = len(want[doc])
        first = n % 1024 or 1024
        starts = [0, *range(first, n, 1024)]
        assert sorted(own) == [(i, s, first if i == 0 else 1024) for i, s in enumerate(starts)]
    assert len(pieces) == len(texts)
    for own in places.values():
        ends = [o + n for o, n in sorted(own)]
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 1024
    short = [n for own in pieces.values() for _, _, n in own if n < 1024]
    full = sum(n == 1024 for own in pieces.values() for _, _, n in own)
    assert len(places) <= full + fewest_bins(np.array(counted(short, 1024))) + 1


def test_empty_table(spark, vocabulary):
    assert pack_whole_documents(spark, spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
