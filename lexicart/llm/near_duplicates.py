"""Near-duplicate documents by order MinHash, confirmed by banded alignment.

A text is the sequence of its five-word shingles, each labelled with its
occurrence number.  One sketch keeps the few smallest labelled shingles
under a random order, in the order the text has them; two texts share a
sketch when they share those shingles and their order, which makes
collisions sensitive to edits and moves alike.  Texts sharing any sketch
are candidates.  A candidate pair is confirmed by aligning the two shingle
sequences: matched / (all shingles of both - matched) must reach the
threshold, and matches further off the diagonal than an accepted alignment
can reach are left out (the band).

Defined results: a null text counts as empty; equal texts are always one
class; texts without a word are alike only when equal; texts of fewer than
five words have one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.llm.linking import linked_groups
from lexicart.llm.words import hash_words, mix, shingles, small_batches
from lexicart.session import RunTables

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares one sketch of four shingles with chance
# 0.8 ** 4, and at least one of sixteen with chance 0.9998.
SKETCHES = 16
SKETCH_SHINGLES = 4
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
_WORK = 1 << 20
_FEW_PAIRS = 1 << 14


def _labelled(items: np.ndarray) -> np.ndarray:
    """Hashes of (item, how many equal items come before it)."""
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    repeats = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
    if len(repeats) == 0:
        return items
    start = np.arange(len(items))
    start[repeats] = 0
    nth = np.arange(len(items)) - np.maximum.accumulate(start)
    out = items.copy()
    out[order] = mix(ranked + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out


def order_minhash(words: np.ndarray) -> list[int]:
    """One signed 64-bit key per sketch; a text without words has none."""
    if len(words) == 0:
        return []
    items = _labelled(shingles(words, SHINGLE_WORDS))
    size = min(SKETCH_SHINGLES, len(items))
    keys = []
    step = max(1, _WORK // len(items))
    for at in range(0, SKETCHES, step):
        ranks = items[None, :] * _SEEDS[at : at + step, None]
        least = np.argpartition(ranks, size - 1, axis=1)[:, :size] if len(items) > size else None
        if least is None:
            least = np.tile(np.arange(size), (len(ranks), 1))
        least.sort(axis=1)
        key = _SEEDS[at : at + step].copy()
        for i in range(size):
            key = mix(key * np.uint64(3) + items[least[:, i]])
        keys.append(key)
    return np.concatenate(keys).view(np.int64).tolist()


def shingle_profile(items: np.ndarray) -> bytes:
    """The number of shingles, then how many fall into each of 128 bins (255 at most)."""
    bins = np.bincount((items >> np.uint64(57)).astype(np.int64), minlength=128)
    return np.uint32(len(items)).tobytes() + np.minimum(bins, 255).astype(np.uint8).tobytes()


def profiles_near(x: np.ndarray, y: np.ndarray, least: float = SIMILARITY) -> np.ndarray:
    """False where the bins already differ by more shingles than an accepted alignment leaves unmatched."""
    total = np.ascontiguousarray(x[:, :4]).view(np.uint32)[:, 0].astype(float) + np.ascontiguousarray(y[:, :4]).view(np.uint32)[:, 0]
    x, y = x[:, 4:], y[:, 4:]
    unmatched = (np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.uint32)
    return unmatched <= total * (1 - least) / (1 + least) + 1e-6


def _in_both(a: np.ndarray, b: np.ndarray) -> int:
    """How many items of ``a`` are in ``b``; comparing all pairs is ten times faster for short sequences."""
    few = len(a) * len(b) <= _FEW_PAIRS
    return np.count_nonzero((a[:, None] == b).any(axis=1) if few else np.isin(a, b))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Matched shingles over all shingles of the best banded alignment; 0 if surely below ``least``."""
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    need = least / (1 + least) * total
    if min(len(a), len(b)) < need or _in_both(a, b) < need:
        return 0.0
    band = int(total - 2 * need) + 1
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - short :][::-1] != b[len(b) - short :][::-1])
    tail = int(differ[0]) if len(differ) else short
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    # Longest common subsequence, one row of the alignment table per integer operation.
    places: dict[int, int] = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    full = (1 << len(a)) - 1
    window = (1 << (2 * band + 1)) - 1
    row = full
    for j, item in enumerate(b):
        at = places.get(item)
        if at:
            hit = row & at & ((window << j) >> band)
            row = ((row + hit) | (row - hit)) & full
    matched = head + tail + len(a) - row.bit_count()
    return matched / (total - matched)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, at = hash_words(batch.column("text"))
        keys = [order_minhash(words[i:j]) for i, j in zip(at[:-1], at[1:])]
        profiles = [shingle_profile(shingles(words[i:j], SHINGLE_WORDS)) for i, j in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("node"), pa.array(keys, pa.list_(pa.int64())), pa.array(profiles, pa.binary())],
            ["doc_id", "node", "keys", "profile"],
        )


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, at = hash_words(batch.column("text"))
        items = [shingles(words[i:j], SHINGLE_WORDS).tobytes() for i, j in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(items, pa.binary())], ["node", "body"])


def _alike(a: bytes, b: bytes) -> bool:
    return aligned_similarity(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) >= SIMILARITY


def _text_node() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _classed_texts(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents: doc_id, node), (texts: node, doc_id, copies, links, class_id, first)."""
    tables = RunTables(spark, "near-duplicates")
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _text_node().alias("node"))
    sketched = tables.save(own.mapInArrow(_sketch, "doc_id long, node binary, keys array<long>, profile binary"))
    # Copies collapse in two steps: repeated rows first, then all rows of a text.
    rows = sketched.groupBy("node", "doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("keys").alias("keys"), F.first("profile").alias("profile")
    )
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "rows", "keys", "profile")
    texts = tables.save(
        rows.groupBy("node").agg(F.min(first).alias("m")).select("node", "m.doc_id", "m.rows", "m.keys", "m.profile")
    )
    buckets = texts.select(F.explode("keys").alias("key"), "node", "profile")

    def bodies(nodes: DataFrame) -> DataFrame:
        asked = nodes.join(texts.select("node", "doc_id"), "node")
        known = own.join(asked, (own["node"] == asked["node"]) & own["doc_id"].eqNullSafe(asked["doc_id"]), "left_semi")
        return known.groupBy("node").agg(F.first("text").alias("text")).mapInArrow(_bodies, "node binary, body binary")

    groups, links = linked_groups(spark, buckets, profiles_near, bodies, _alike, tables)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    named = (
        texts.drop("keys", "profile").join(groups, "node", "left").join(degree, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    named = tables.save(named)
    chosen = named.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node")).alias("m")
    )
    named = named.join(chosen, "component").select(
        "node", "doc_id", "rows", F.coalesce("links", F.lit(0)).alias("links"),
        F.col("m.doc_id").alias("class_id"), (F.col("m.node") == F.col("node")).alias("first"),
    )
    return sketched.select("doc_id", "node"), tables.save(named)


def near_duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, links) for every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id of the class; ``links`` counts the
    confirmed links of the document's text to other texts that joined the
    class.  Texts already in one class are not all compared, so a text may
    be like more texts than it has links.
    """
    rows, texts = _classed_texts(spark, docs)
    return rows.join(texts.select("node", "class_id", "links"), "node").select("doc_id", "class_id", "links")


def one_of_each_class(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with only the smallest doc_id of every class left."""
    _, texts = _classed_texts(spark, docs)
    keep = texts.where("first").select("node", F.col("doc_id").alias("kept"), (F.col("rows") > 1).alias("repeated"))
    # The caller's columns travel in one struct, so none can clash with these.
    rows = docs.select(F.struct("*").alias("row"), _text_node().alias("node"))
    kept = rows.join(keep, "node").where(F.col("row.doc_id").eqNullSafe(F.col("kept")))
    once = kept.where("NOT repeated").select("row.*")
    return once.unionByName(kept.where("repeated").dropDuplicates(["node"]).select("row.*"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document of a data folder."""
    return near_duplicate_classes(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
