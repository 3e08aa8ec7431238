"""The conversation trie against building every prefix by itself, on made-up turns."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from lexicart.llm import prefix_trie as pt
from lexicart.session import RunTables

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(convs):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {(): sorted(convs)} if convs else {}
    for c in sorted(convs):
        for d in range(1, len(convs[c]) + 1):
            members.setdefault(tuple(convs[c][:d]), []).append(c)
    rows = []
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((own[0], len(node), parent, len(own), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rebuilt(rows):
    convs = {}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(c, []).append((role or "", text or ""))
    out = {}
    for c, own in convs.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = convs.get(c - c % 100, [])[:h] + own[h:]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    out = []
    for c in [*range(0, 330), *range(900, 960), 12_000, 12_001, 5_000_000]:
        if c == 200:
            continue
        for turn in range(rng.randrange(1, 9)):
            text = rng.choice(["yes", "no", "é😀", "", None, "why"]) if rng.random() < 0.8 else f"text {rng.randrange(9)}"
            out.append((c, turn if turn else rng.choice([0, None]), rng.choice(["user", "user", None]), text))
    # A long conversation, its copies, and one that continues it.
    for c in (20_000, 20_001, 20_017, 30_000):
        out += [(c, t, "user", f"t{t}") for t in range(300 + (c == 30_000))]
    return out


@pytest.mark.parametrize("batch", [10_000, 7])
def test_trie_equals_building_every_prefix(spark, rows, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        stored = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, node int")
        sequences = pt.with_shared_openings(pt.turn_sequences(stored), RunTables(spark, "test"))
        got = pt.prefix_trie(spark, sequences)
        assert got.columns == COLUMNS
        assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rebuilt(rows))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_radix_nodes_grow_through_all_layouts():
    keys = [bytes([0] * 15 + [i]) for i in random.Random(1).sample(range(256), 256)]
    root = pt.radix_tree(keys)
    top = root.child(0)
    assert len(top.path) == 15 and top.bytes is None
    assert [top.child(k[-1]).row for k in keys] == list(range(256))


def test_conversations_without_turns_end_at_the_root(spark):
    # Conversation 1 shares five turns with conversation 0, which is absent, so it has none left.
    lone = next(c for c in range(1, 100) if zlib.crc32(str(c).encode()) % 6 == 5)
    stored = spark.createDataFrame([(lone, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    got = pt.prefix_trie(spark, pt.with_shared_openings(pt.turn_sequences(stored), RunTables(spark, "test"))).collect()
    assert list(map(tuple, got)) == [(lone, 0, None, 1, 0, 1, 0, sha256(str(lone).encode()).hexdigest())]


def test_empty_table(spark):
    stored = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert pt.prefix_trie(spark, pt.turn_sequences(stored)).count() == 0
