"""Packing keeps every token once; ids equal encoding whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexicart.llm.packing import balanced_steps, byte_level_encoding, pack_documents, pack_lengths


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_windows_are_full_and_hold_every_token_once():
    rng = random.Random(2)
    lengths = [rng.choice([1, 5, 90, 400, 1024, 1025, rng.randrange(1, 5000)]) for _ in range(400)]
    seen = {}
    padded = 0
    for tier, pieces in pack_lengths(lengths):
        assert sum(n for _, _, n in pieces) <= tier
        padded += sum(n for _, _, n in pieces) < tier
        for doc, start, n in pieces:
            seen.setdefault(doc, []).append((start, n))
    assert padded <= 1
    for doc, n in enumerate(lengths):
        at = 0
        for start, length in sorted(seen[doc]):
            assert start == at and length > 0
            at += length
        assert at == n


def test_steps_have_equal_size_and_near_equal_cost():
    costs = [random.Random(i).randrange(1, 1000) for i in range(64)]
    steps = balanced_steps(costs)
    assert all(steps.count(s) == 8 for s in range(8))
    totals = [sum(c for c, t in zip(costs, steps) if t == s) for s in range(8)]
    assert max(totals) < 1.2 * min(totals)
    assert balanced_steps([]) == []


def test_pieces_carry_the_ids_of_whole_texts(spark, vocabulary):
    rng = random.Random(1)
    signs = ["word", "Word", "it's", " ", "  ", "\n", "\t ", "é", "😀", "123", "...", " ", "\xa0", "<|endoftext|>", "\x1c", "a" * 30]
    texts = [None, "", " ", "   x", "x   "] + ["".join(rng.choice(signs) + rng.choice([" ", ""]) for _ in range(rng.randrange(1, 900))) for _ in range(60)]
    whole = Tokenizer.from_file(vocabulary)
    want = {i: np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in enumerate(texts)}
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    places = {}
    for r in rows:
        ids = want[r["doc_id"]]
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, want.values()))
    for pieces in places.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_very_long_runs_have_the_ids_of_the_tokenizer_file(vocabulary):
    whole, fast = Tokenizer.from_file(vocabulary), byte_level_encoding(vocabulary)
    for text in (" " * 300_000, "x" * 300_000, "\n \t y" * 30_000, "12 " * 50_000 + "\n" * 50_000 + " z"):
        assert fast.encode_to_numpy(text, allowed_special="all").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
