"""The trie of all conversations' shared beginnings, from adaptive radix trees.

A turn's id is a 16-byte number made from its role and text, and a
conversation's key is its turn ids one after another, big end first.  Equal
keys collapse, the rest are sorted over the cluster, and every batch of keys
becomes a radix tree: nodes branch on one byte, hold their children in one
of four layouts that grow with their number, and keep bytes without a branch
as one path.  Only depths at which a turn ends are nodes of the trie.

A node may have members in several batches.  Everything a batch tells about
a node can therefore be added up: each key carries how many turns it shares
with the key before it in sorted order, so exactly one batch counts each
node as new, and whether the next key continues it, so leaves count once.

Defined results: turns are ordered by number, null first, and turns with the
same number by their id; a null role or text is empty; turns without a
conversation take no part.  A conversation's turn ids (16 bytes each, not its
texts) must fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.session import RunTables

TURN_BYTES = 16
ROOT = b"\0" * TURN_BYTES
_KEYS = "key binary, chars array<long>, n long, conv_id long, ends string"
_LINKED = _KEYS + ", shared int, leaf boolean"
_NODES = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends string"
)


class ArtNode:
    """A radix tree node: the bytes of its path, its children by their first byte, and the key that ends here."""

    __slots__ = ("path", "bytes", "children", "row")

    def __init__(self, path: bytes, row: int | None = None) -> None:
        self.path, self.row = path, row
        # Up to 16 children: their bytes in a list beside them.  Up to 48: a table from byte to place.  More: a child
        # slot for every byte.
        self.bytes: bytearray | None = bytearray()
        self.children: list[ArtNode | None] = []

    def child(self, byte: int) -> ArtNode | None:
        if self.bytes is None:
            return self.children[byte]
        if len(self.bytes) == 256:
            at = self.bytes[byte]
            return self.children[at - 1] if at else None
        at = self.bytes.find(byte)
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, node: ArtNode) -> None:
        """Add a child under a new byte, growing the layout where it is full."""
        n = len(self.children)
        if self.bytes is not None and len(self.bytes) < 256 and n == 16:
            places = bytearray(256)
            for at, known in enumerate(self.bytes):
                places[known] = at + 1
            self.bytes = places
        elif self.bytes is not None and n == 48:
            slots: list[ArtNode | None] = [None] * 256
            for known, at in enumerate(self.bytes):
                if at:
                    slots[known] = self.children[at - 1]
            self.bytes, self.children = None, slots
        if self.bytes is None:
            self.children[byte] = node
        elif len(self.bytes) == 256:
            self.children.append(node)
            self.bytes[byte] = len(self.children)
        else:
            self.children.append(node)
            self.bytes.append(byte)

    def replace(self, byte: int, node: ArtNode) -> None:
        at = byte if self.bytes is None else self.bytes[byte] - 1 if len(self.bytes) == 256 else self.bytes.find(byte)
        self.children[at] = node


def _common(a: bytes, b: bytes) -> int:
    """The number of first bytes that two byte strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def radix_tree(keys: list[bytes]) -> ArtNode:
    """The tree of distinct keys; a node's ``row`` is the number of the key that ends there."""
    root = ArtNode(b"")
    for row, key in enumerate(keys):
        node, at = root, 0
        while True:
            if at == len(key):
                node.row = row
                break
            below = node.child(key[at])
            if below is None:
                node.add(key[at], ArtNode(key[at:], row))
                break
            same = _common(below.path, key[at : at + len(below.path)])
            if same < len(below.path):
                upper = ArtNode(below.path[:same])
                below.path = below.path[same:]
                upper.add(below.path[0], below)
                node.replace(key[at], upper)
                below = upper
            node, at = below, at + same
    return root


def _visit(root: ArtNode) -> list[tuple[ArtNode, int, int]]:
    """(node, place of its parent in the list, bytes above its path), parents first."""
    found = [(root, -1, 0)]
    for at, (node, _, above) in enumerate(found):
        for child in node.children:
            if child is not None:
                found.append((child, at, above + len(node.path)))
    return found


def trie_nodes(
    keys: list[bytes], chars: list[list[int]], n: list[int], convs: list[int], ends: list[str], shared: list[int], leaf: list[bool]
) -> Iterator[tuple]:
    """What a batch of keys adds to every node that it touches, in the order of the node columns."""
    visited = _visit(radix_tree(keys))
    some_key = [node.row for node, _, _ in visited]
    for at in range(len(visited) - 1, 0, -1):
        above = visited[at][1]
        if some_key[above] is None:
            some_key[above] = some_key[at]
    # A node's name follows from its parent's name and its last turn.
    names: list[list[bytes]] = []
    for (node, above, start), row in zip(visited, some_key):
        chain = [names[above][-1] if above >= 0 else ROOT]
        for turn in range(start // TURN_BYTES, (start + len(node.path)) // TURN_BYTES):
            last = keys[row][turn * TURN_BYTES : (turn + 1) * TURN_BYTES]
            chain.append(blake2b(chain[-1] + last, digest_size=TURN_BYTES).digest())
        names.append(chain)
    # Sums over what hangs below a node: members, smallest member, fewest shared turns, leaves, new children, tokens.
    sums = [[0, 1 << 63, 1 << 31, 0, 0, 0] for _ in visited]
    for at in range(len(visited) - 1, -1, -1):
        (node, above, start), row, total = visited[at], some_key[at], sums[at]
        if node.row is not None:
            total[0] += n[row]
            total[1] = min(total[1], convs[row])
            total[2] = min(total[2], shared[row])
            total[3] += leaf[row]
        chain = names[at]
        end = start + len(node.path)
        for turn in range(end // TURN_BYTES, start // TURN_BYTES, -1):
            size = chars[row][turn - 1]
            new = total[2] < turn
            total[5] += (total[0] - new) * size
            own = ends[row] if node.row is not None and turn * TURN_BYTES == end else None
            i = turn - start // TURN_BYTES
            yield chain[i], chain[i - 1], turn, total[1], total[0], total[4], total[3], total[5], own
            total[4] = int(new)
        if above >= 0:
            upper = sums[above]
            for i in (0, 3, 4, 5):
                upper[i] += total[i]
            upper[1], upper[2] = min(upper[1], total[1]), min(upper[2], total[2])
    root, total = visited[0][0], sums[0]
    yield ROOT, None, 0, total[1], total[0], total[4], total[3], total[5], None if root.row is None else ends[root.row]


def _batch_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _NODES.split(", ")]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string()]
    for batch in batches:
        if batch.num_rows:
            rows = list(trie_nodes(*(batch.column(c.split()[0]).to_pylist() for c in _LINKED.split(", "))))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key from rows sorted by key and id block, with the digest of all ids."""
    names = [c.split()[0] for c in _KEYS.split(", ")]
    kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]

    def rows(done: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*done), kinds)], names)

    held, digest = None, None
    for batch in batches:
        done = []
        for key, chars, n, conv, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "chars", "n", "conv_id", "ids"))):
            if held is not None and held[0] == key:
                held[2] += n
                digest.update(b"," + ids.encode())
                continue
            if held is not None:
                done.append([*held, digest.hexdigest()])
            held, digest = [key, chars, n, conv], sha256(ids.encode())
        if done:
            yield rows(done)
    if held is not None:
        yield rows([[*held, digest.hexdigest()]])


def _link(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Fill in ``shared`` and ``leaf`` of rows sorted by key from their neighbours.

    Unless the rows are ``whole``, the first row's ``shared`` and the last
    row's ``leaf`` stay null, since their neighbours are elsewhere.
    """

    def linked(batch: pa.RecordBatch, before: bytes | None, after: bytes | None) -> pa.RecordBatch:
        keys = [before, *batch.column("key").to_pylist(), after]
        shared, leaf = batch.column("shared").to_pylist(), batch.column("leaf").to_pylist()
        for i, key in enumerate(keys[1:-1]):
            if shared[i] is None and (keys[i] is not None or whole):
                shared[i] = _common(keys[i] or b"", key) // TURN_BYTES
            if leaf[i] is None and (keys[i + 2] is not None or whole):
                leaf[i] = keys[i + 2] is None or not keys[i + 2].startswith(key)
        columns = [batch.column(c.split()[0]) for c in _KEYS.split(", ")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(shared, pa.int32()), pa.array(leaf, pa.bool_())], [c.split()[0] for c in _LINKED.split(", ")])

    held, before = None, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held is not None:
            yield linked(held, before, batch.column("key")[0].as_py())
            before = held.column("key")[-1].as_py()
        held = batch
    if held is not None:
        yield linked(held, before, None)


def prefix_trie(spark: SparkSession, sequences: DataFrame) -> DataFrame:
    """Every shared beginning of ``sequences`` (conv_id, turns array<struct<id binary, chars int>>), the root included.

    Columns: conv_id, the smallest member; depth in turns; parent_conv_id;
    n_convs, its members; n_children; n_leaves, childless nodes below or at
    it; saved_tokens, the code points that storing each turn below or at it
    once saves; ends_sha256, a digest of the members that end there.
    """
    tables = RunTables(spark, "prefix-trie")
    rows = sequences.select(
        F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")).alias("key"),
        F.transform("turns", lambda t: t["chars"].cast("long")).alias("chars"), "conv_id",
    )
    # A group of equal conversations first shrinks to one row for every 4,096 ids.
    blocks = rows.groupBy("key", F.shiftright("conv_id", 12).alias("block")).agg(
        F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    blocks = blocks.repartition("key").sortWithinPartitions("key", "block")
    keys = tables.save(blocks.select("key", "chars", "n", "conv_id", "ids").mapInArrow(_collapse, _KEYS))
    keys = keys.withColumn("shared", F.lit(None).cast("int")).withColumn("leaf", F.lit(None).cast("boolean"))
    ordered = keys.repartitionByRange("key").sortWithinPartitions("key")
    linked = tables.save(ordered.mapInArrow(lambda rows: _link(rows, False), _LINKED))
    # Two rows of every range are left without a neighbour.
    edges = linked.where("shared IS NULL OR leaf IS NULL").repartition(1).sortWithinPartitions("key")
    edges = edges.mapInArrow(lambda rows: _link(rows, True), _LINKED)
    linked = linked.where("shared IS NOT NULL AND leaf IS NOT NULL").unionByName(edges)
    found = linked.mapInArrow(_batch_nodes, _NODES).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends").alias("ends"),
    )
    found = tables.save(found)
    parents = found.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn: equal for equal role and text only."""
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) of every conversation of (conv_id, turn, role, text)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", turn_id(role, text).alias("id"), F.length(text).alias("chars"))
    ordered = F.sort_array(F.collect_list(turn))
    conversations = conversations.where("conv_id IS NOT NULL")
    return conversations.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["id"], t["chars"])).alias("turns"))


def with_shared_openings(sequences: DataFrame, tables: RunTables, *, block: int = 100, most: int = 5) -> DataFrame:
    """Conversations whose first turns, up to ``most``, are those of the first conversation of their id block.

    How many turns are shared follows from a checksum of the id.
    """
    own = tables.save(sequences)
    heads = own.where(F.col("conv_id") % block == 0).select(
        F.col("conv_id").alias("first"), F.slice("turns", 1, most).alias("head")
    )
    shared = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("int")
    joined = own.withColumn("first", F.col("conv_id") - F.col("conv_id") % block).join(heads, "first", "left")
    none = F.expr("slice(turns, 1, 0)")
    opening = F.slice(F.coalesce("head", none), F.lit(1), shared)
    rest = F.slice("turns", shared + 1, F.greatest(F.size("turns"), F.lit(1)))
    return joined.select("conv_id", F.concat(opening, rest).alias("turns"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of a data folder's conversations, which share openings by id block."""
    stored = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return prefix_trie(spark, with_shared_openings(turn_sequences(stored), RunTables(spark, "shared-openings")))
