"""Documents that contain benchmark items, found by SimHash over item-sized windows.

Every window of a document as long as an item (lengths are rounded down to
1, 2, 3, 4, 6, 9, ... words, each half as long again) gets a 64-bit SimHash over its words.  The fingerprints
of the items are indexed by four blocks of 16 bits: a window within the
radius of an item differs from it by at most radius / 4 bits in some block,
so looking up each block among all values that near an item's block misses
none.  Windows within the radius are verified, unless they hold too few
shingles of any item: the weighted Jaccard
similarity between the five-word shingles of item and passage must reach
the threshold.  A shingle weighs one over the number of items of the whole
benchmark that have it.  What a passage has beyond the item weighs as little
as the item's lightest shingle, so an edited copy of a repeated item is
found like one of any other item.

The benchmark is a stated query set; it is compared in parts of a bounded
number of items, each against all documents.

Defined results: null texts and items without a word match nothing; items
of fewer than five words have one shingle; of several passages matching an
item in a document the most similar, then the first, is reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.llm.words import BitCounts, hash_words, shingles, small_batches
from lexicart.session import RunTables

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 11
PART_ITEMS = 20_000
_WORK_WORDS = 16384
_WORK_PAIRS = 1 << 18
_MATCH = "item_id long, similarity double, first_word long, n_words long"


def _window(words: int) -> int:
    size = 1
    while max(size + 1, size * 3 // 2) <= words:
        size = max(size + 1, size * 3 // 2)
    return size


def _slots(words: np.ndarray) -> np.ndarray:
    """A table slot for every shingle of full length, from a quick linear hash."""
    out = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        out += words[i : i + len(out)] * np.uint64(2 * i + 3)
    return (out >> np.uint64(44)).astype(np.int64)


def _close(found: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within the radius, from comparing at most ``_WORK_PAIRS`` or one row at once."""
    step = max(1, _WORK_PAIRS // len(prints))
    pairs = [np.zeros(0, np.int64)]
    for at in range(0, len(found), step):
        near = np.bitwise_count(found[at : at + step, None] ^ prints[None, :]) <= RADIUS
        pairs.append(np.flatnonzero(near) + at * len(prints))
    return np.divmod(np.concatenate(pairs), len(prints))


class BenchmarkIndex:
    """Items by window length, with the block values that lie near each item's fingerprint.

    ``spread`` has the number of holders of shingles that items elsewhere in the benchmark have too.
    """

    def __init__(self, items: list[tuple[int, str]], spread: dict[int, int]) -> None:
        words, at = hash_words(pa.array([t for _, t in items], pa.string()))
        self.ids = [i for i, _ in items]
        self.words = [words[i:j] for i, j in zip(at[:-1], at[1:])]
        self.shingles = [Counter(shingles(w, SHINGLE_WORDS).tolist()) for w in self.words]
        holders = Counter(s for counts in self.shingles for s in counts)
        self.weight = {s: 1 / spread.get(s, n) for s, n in holders.items()}
        self.total = np.array([sum(n * self.weight[s] for s, n in c.items()) for c in self.shingles])
        self.lightest = [min((self.weight[s] for s in c), default=1.0) for c in self.shingles]
        # The most a shingle of each slot can add to what a passage shares with an item.
        self.held = np.zeros(1 << 20)
        for w in self.words:
            if len(w) >= SHINGLE_WORDS:
                np.maximum.at(self.held, _slots(w), [self.weight[s] for s in shingles(w, SHINGLE_WORDS).tolist()])
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        by_size = defaultdict(list)
        for n, w in enumerate(self.words):
            if len(w):
                by_size[_window(len(w))].append(n)
        self.lane = 8 if max(by_size, default=0) <= 255 else 16
        flips = [sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(16), n)]
        self.sizes = []
        for size, members in sorted(by_size.items()):
            prints = np.array([BitCounts(self.words[n][:size], self.lane).majority(0, size, size) for n in members], np.uint64)
            near = np.zeros((4, 1 << 16), bool)
            for block in range(4):
                values = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
                near[block, (values[:, None] ^ np.array(flips)).ravel()] = True
            self.sizes.append((size, np.array(members), prints, near))

    def similarity(self, item: int, passage: np.ndarray) -> float:
        """Weighted Jaccard similarity of the shingles of an item and a passage."""
        mine, theirs = self.shingles[item], Counter(shingles(passage, SHINGLE_WORDS).tolist())
        both = {s: min(n, theirs[s]) for s, n in mine.items() if s in theirs}
        shared = sum(n * self.weight[s] for s, n in both.items())
        return shared / (self.total[item] + self.lightest[item] * (theirs.total() - sum(both.values())))

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, int, int]]:
        """{(document, item): (similarity, -first word, words)} for the documents words[bounds[i]:bounds[i + 1]]."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        longest = max(map(len, self.words), default=0)
        for base in range(0, len(words) if self.sizes else 0, _WORK_WORDS):
            part = words[base : base + _WORK_WORDS + longest]
            counts = BitCounts(part, self.lane)
            held = np.concatenate([[0], np.cumsum(self.held[_slots(part)])])
            for size, members, prints, near in self.sizes:
                starts = min(_WORK_WORDS, len(part) - size + 1)
                if starts <= 0:
                    continue
                found = counts.majority(slice(0, starts), slice(size, size + starts), size)
                hit = near[0][found & np.uint64(0xFFFF)]
                for block in range(1, 4):
                    hit |= near[block][(found >> np.uint64(16 * block)) & np.uint64(0xFFFF)]
                some = np.flatnonzero(hit)
                at, own = _close(found[some], prints)
                at, item = some[at], members[own]
                length = self.lengths[item]
                last = np.minimum(at + np.maximum(length - SHINGLE_WORDS + 1, 0), len(held) - 1)
                shares = held[last] - held[np.minimum(at, len(held) - 1)] >= SIMILARITY * self.total[item] - 1e-6
                for i in np.flatnonzero(shares | (length < SHINGLE_WORDS)).tolist():
                    self._verify(words, bounds, base + int(at[i]), int(item[i]), best)
        return best

    def _verify(self, words: np.ndarray, bounds: np.ndarray, at: int, item: int, best: dict) -> None:
        doc = int(np.searchsorted(bounds, at, "right")) - 1
        passage = words[at : min(at + len(self.words[item]), bounds[doc + 1])]
        similarity = self.similarity(item, passage)
        if similarity >= SIMILARITY:
            found = (similarity, int(bounds[doc]) - at, len(passage))
            best[doc, item] = max(best.get((doc, item), found), found)


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, at = hash_words(batch.column("text"))
        found = [np.unique(shingles(words[i:j], SHINGLE_WORDS)) for i, j in zip(at[:-1], at[1:])]
        part = batch.column("part").take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
        every = np.concatenate([np.zeros(0, np.uint64), *found])
        yield pa.RecordBatch.from_arrays([part, pa.array(every.view(np.int64))], ["part", "shingle"])


def _parts(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over parts of the benchmark of about PART_ITEMS items each."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    parts = -(-items.count() // PART_ITEMS)
    items = items.withColumn("part", F.expr(f"pmod(xxhash64(item_id, text), {max(parts, 1)})"))
    if parts > 1:
        held = items.select("part", "text").mapInArrow(_item_shingles, "part long, shingle long")
        held = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts"))
        held = RunTables(benchmark.sparkSession, "decontamination").save(held.where("size(parts) > 1"))
    for part in range(parts):
        spread = held.where(F.array_contains("parts", F.lit(part).cast("long"))).collect() if parts > 1 else []
        rows = items.where(F.col("part") == part).orderBy("item_id", "text").collect()
        yield BenchmarkIndex([(r["item_id"], r["text"]) for r in rows], {r["shingle"] % 2**64: r["n"] for r in spread})


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document of ``docs`` and benchmark item it contains: doc_id, item_id, similarity, place."""
    out = docs.select("doc_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in _MATCH.split(", ")]).limit(0)
    schema = out.schema
    for index in _parts(benchmark):

        def find(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = index.matches(*hash_words(batch.column("text")))
                rows = [(index.ids[i], s, -at, n) for (_, i), (s, at, n) in found.items()]
                columns = list(zip(*rows)) or [[]] * 4
                types = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
                doc = batch.column("doc_id").take(pa.array([d for d, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([doc, *[pa.array(c, t) for c, t in zip(columns, types)]], schema.names)

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(find, schema))
    return out


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    for index in _parts(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                hit = {doc for doc, _ in index.matches(*hash_words(batch.column("text")))}
                yield batch.take(pa.array([i for i in range(batch.num_rows) if i not in hit], pa.int64()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the documents of a data folder."""
    return benchmark_matches(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
