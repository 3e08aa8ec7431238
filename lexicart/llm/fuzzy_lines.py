"""Removal of lines that repeat, exactly or nearly, within and across documents.

A line is normalised to its lower-case words.  Equal lines collapse first.
Every distinct line gets a 64-bit SimHash, the majority of its words' hashes.
Lines meet where two of the four rarest words of each are the same, however
many lines there are.  Of those that meet, pairs whose SimHashes differ in at
most ``MOST_BITS`` bits are candidates, and their edit similarity over words,
twice the matched words over all words of both, decides.  Of every connected
group one occurrence stays: the first by document and line.

Defined results: lines without a word stay; lines of one to four words
collapse only with equal ones, since likeness between so few words is
chance; a null text stays null; rows equal in doc_id and text are one
document, so both keep the same lines; a document may end up with an empty
text but never disappears.

Measured on 70,796 distinct lines against a lossless search, candidates held
99.3% of the pairs of edit similarity 0.8 whose SimHashes are near, and the
same ones when all counts of words were 2 to 1,000 times as high.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.llm.linking import linked_groups, whole_runs
from lexicart.llm.near_duplicates import aligned_similarity
from lexicart.llm.words import hash_words, mix, simhash_runs, small_batches
from lexicart.operators.sizing import broadcast_if_small
from lexicart.session import RunTables

MIN_WORDS = 5
EDIT_SIMILARITY = 0.8
# 2 m / (n + n') >= s and m / (n + n' - m) >= s / (2 - s) say the same of m matched words.
_LEAST = EDIT_SIMILARITY / (2 - EDIT_SIMILARITY)
RARE_WORDS = 4
MOST_BITS = 16
# Up to so many lines that meet are compared at once; more are left to the linking, which finds the same pairs.
TASK_LINES = 2048
# Words of at most this share of all words are equally rare, as are those that occur only so often in a small input.
RARE_SHARE = 2e-5
RARE_COUNT = 50
# Enough slots that those of rare words stay below that share, whatever the size of the input.
_SLOT_BITS = 18
_LINE = "doc binary, doc_id long, line int, node binary, simhash binary, rare array<long>"


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << _SLOT_BITS, np.int64)
    for batch in small_batches(batches):
        total += np.bincount(_slots(hash_words(batch.column("text"))[0]), minlength=len(total))
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(total[slots])], ["slot", "n"])


def word_counts(texts: DataFrame) -> np.ndarray:
    """How often the words of each hash slot occur, which decides where lines meet."""
    found = texts.mapInArrow(_count_words, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return counts


class RareWords:
    """Finds the rarest words of lines.

    What counts is a word's share of all words, so more text of the same kind
    changes nothing.  Words up to ``RARE_SHARE`` are equally rare; above it,
    each doubling is a level of its own.  Within a level hashes decide, so a
    word that an edit brought in is not preferred to one that both lines have.
    Words are renamed to their level and then the rest of the hash.
    """

    _REST = np.uint64(58)
    NONE = np.uint64(2**64 - 1)

    def __init__(self, counts: np.ndarray) -> None:
        most = max(RARE_SHARE * counts.sum(), RARE_COUNT)
        self.level = np.ceil(np.log2(np.maximum(counts / most, 1))).astype(np.uint8)

    def find(self, words: np.ndarray, starts: np.ndarray, most: int = 3) -> np.ndarray:
        """Names of the ``most`` rarest different words of every line, a column for each; lines begin at ``starts``.

        Names of words that a line lacks are the greatest there is.
        """
        names = (self.level[_slots(words)].astype(np.uint64) << self._REST) | (words & np.uint64((1 << int(self._REST)) - 1))
        found = np.full((most, len(starts)), self.NONE)
        size = np.diff(np.append(starts, len(words)))
        for i in range(most if len(starts) else 0):
            found[i] = np.minimum.reduceat(names, starts)
            names[names == np.repeat(found[i], size)] = self.NONE
        return found


def meeting_keys(rare: Column) -> Column:
    """The keys at which a line meets others: each two of its rarest words.

    A line with fewer than ``RARE_WORDS`` of them, such as one word said over
    and over, also has a key for each single one.
    """
    words = [F.get(rare, F.lit(i)) for i in range(RARE_WORDS)]
    pairs = [F.when(b.isNotNull(), F.xxhash64(a, b)) for a, b in combinations(words, 2)]
    single = [F.when(words[-1].isNull(), word) for word in words[:-1]]
    return F.array_compact(F.array(*pairs, *single))


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MOST_BITS


def simhashes_near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``_near`` for matrices of SimHash bytes."""
    return _near(np.ascontiguousarray(x).view(np.uint64)[:, 0], np.ascontiguousarray(y).view(np.uint64)[:, 0])


def near_in_runs(starts: np.ndarray, simhashes: np.ndarray) -> np.ndarray:
    """For every item the number of the first one linked to it by near items of its run, or -1 if it has none."""
    size = np.diff(np.append(starts, len(simhashes)))
    end = np.repeat(starts + size, size)
    x, a, b = np.arange(len(simhashes)), [], []
    for step in range(1, int(size.max(initial=1))):
        x = x[x + step < end[x]]
        near = x[_near(simhashes[x], simhashes[x + step])]
        a.append(near)
        b.append(near + step)
    group = np.arange(len(simhashes))
    if not a:
        return np.full(len(simhashes), -1)
    a, b = np.concatenate(a), np.concatenate(b)
    linked = np.zeros(len(simhashes), bool)
    linked[a] = linked[b] = True
    while len(a):
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]
        a, b = group[a], group[b]
        a, b = a[a != b], b[a != b]
    return np.where(linked, group, -1)


def _binary(rows: np.ndarray) -> pa.Array:
    """The bytes of every row of a matrix."""
    size = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """``n`` lists of longs: the values of each owner, which rise."""
    ends = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, line number, words, bounds, node) of all lines that have a word; nodes of equal lines are equal."""
    split = pc.split_pattern(texts, "\n")
    words, at = hash_words(pc.list_flatten(split))
    text = pc.list_parent_indices(split).to_numpy()
    number = np.arange(len(text)) - np.searchsorted(text, text)
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(at[:-1], np.diff(at)).astype(np.uint64)
    keep = np.flatnonzero(np.diff(at))
    start, end = at[keep], at[keep + 1]
    node = np.empty((len(keep), 2), np.uint64)
    for i, step in enumerate((0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place * np.uint64(step)), dtype=np.uint64)])
        node[:, i] = sums[end] - sums[start]
    return text[keep], number[keep], words, np.append(start, len(words)), node


def _lines(counts: np.ndarray):
    """A function that turns documents into their lines, with the rarest words of those of five words or more."""
    rare_words = RareWords(counts)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, number, words, bounds, node = _split_lines(batch.column("text"))
            simhash = simhash_runs(words, bounds[:-1], bounds[1:])
            rare = rare_words.find(words, bounds[:-1], RARE_WORDS)
            use = ((np.diff(bounds) >= MIN_WORDS) & (rare != rare_words.NONE)).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(text)), batch.column("doc_id").take(pa.array(text)),
                    pa.array(number.astype(np.int32)), _binary(node), _binary(simhash[:, None]),
                    _lists(np.nonzero(use)[0], rare.T[use], len(text)),
                ],
                [c.split()[0] for c in _LINE.split(", ")],
            )

    return lines


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of lines that may be near, from lines sorted by key."""
    for rows, starts in whole_runs(batches, ["key"]):
        size = np.diff(np.append(starts, rows.num_rows))
        # Most lines meet no other at most of their keys.
        rows = rows.filter(pa.array(np.repeat(size > 1, size))).combine_chunks()
        size = size[size > 1]
        if not len(size):
            continue
        starts = np.cumsum(size) - size
        simhash = np.frombuffer(b"".join(rows.column("simhash").to_pylist()), np.uint64)
        few = size <= TASK_LINES
        group = np.repeat(starts, size)
        compared = np.flatnonzero(np.repeat(few, size))
        found = near_in_runs(np.cumsum(size[few]) - size[few], simhash[compared])
        group[compared] = np.where(found >= 0, compared[found], -1) if len(found) else found
        near = np.flatnonzero(group >= 0)
        first = group[near]
        key = mix(rows.column("key").to_numpy().view(np.uint64)[near] + simhash[first])
        node = rows.column("node").combine_chunks().take(pa.array(near))
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), node, _binary(simhash[near][:, None])], ["key", "node", "profile"])


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        _, _, words, bounds, node = _split_lines(batch.column("text"))
        keep = np.flatnonzero(np.diff(bounds) >= MIN_WORDS)
        # Half of each hash is enough to tell the words of two lines apart.
        short = (words >> np.uint64(32)).astype(np.uint32)
        body = [short[bounds[i] : bounds[i + 1]].tobytes() for i in keep]
        yield pa.RecordBatch.from_arrays([_binary(node[keep]), pa.array(body, pa.binary())], ["node", "body"])


def _alike(a: bytes, b: bytes) -> bool:
    return aligned_similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), _LEAST) >= _LEAST - 1e-9


def without_repeated_lines(spark: SparkSession, docs: DataFrame, count: str | None = "lines_dropped") -> DataFrame:
    """``docs`` with repeated lines taken out of text.

    Their number is in a column named by ``count``, which replaces one of the
    same name; None adds no column.
    """
    tables = RunTables(spark, "fuzzy-lines")
    doc_key = F.unhex(F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text")))
    own = docs.select(doc_key.alias("doc"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = tables.save(own.mapInArrow(_lines(word_counts(own.select("text"))), _LINE))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "doc", "line")
    distinct = lines.groupBy("node").agg(
        F.min(place).alias("at"), F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("simhash", "rare"))
    )
    distinct = tables.save(distinct)

    meeting = distinct.select(F.explode(meeting_keys(F.col("rare"))).alias("key"), "node", "simhash").repartition("key").sortWithinPartitions("key")
    buckets = tables.save(meeting.mapInArrow(_meet, "key long, node binary, profile binary"))

    met = tables.save(buckets.select("node").distinct())
    known = own.select("text").mapInArrow(_bodies, "node binary, body binary").join(broadcast_if_small(met), "node", "left_semi")
    known = tables.save(known.groupBy("node").agg(F.first("body").alias("body")))
    groups, _ = linked_groups(spark, buckets, simhashes_near, lambda nodes: known.join(nodes, "node", "left_semi"), _alike, tables)
    # The occurrence that stays: the first of the line, or of its group where it has one.
    linked = distinct.join(groups, "node").select("node", "component", "at")
    first = linked.groupBy("component").agg(F.min("at").alias("keep"))
    linked = linked.join(first, "component").select("node", "keep")
    repeated = distinct.select("node", "n", "at").join(linked, "node", "left").where("n > 1 OR keep IS NOT NULL")
    repeated = repeated.select("node", F.coalesce("keep", "at").alias("keep"))
    dropped = lines.select("doc", "line", "node").join(repeated, "node")
    dropped = dropped.where((F.col("doc") != F.col("keep.doc")) | (F.col("line") != F.col("keep.line")))
    dropped = tables.save(dropped.groupBy("doc").agg(F.collect_set("line").alias("dropped")))

    # The caller's columns travel in one struct, so none can clash with these.
    marked = docs.select(F.struct("*").alias("row"), doc_key.alias("doc")).join(broadcast_if_small(dropped), "doc", "left")
    left = F.array_join(
        F.filter(F.split("row.text", "\n"), lambda x, i: ~F.array_contains(F.col("dropped"), i)), "\n"
    )
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(left)
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != count]
    return marked.select(*columns, *([F.coalesce(F.size("dropped"), F.lit(0)).alias(count)] if count else []))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text, lines_dropped) of every document of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeated_lines(spark, docs.select("doc_id", "text"))
