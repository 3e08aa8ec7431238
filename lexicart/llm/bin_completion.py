"""Packing of whole documents into as few sequences as possible, by bin completion.

Only documents longer than a sequence are cut: all their pieces but the
first fill a sequence each.  The pieces left are dealt at random into groups
of a few thousand, and every group is packed on its own.  The largest piece
opens a sequence, and the search branches over the undominated fillings of
its gap, those with the least waste first.  A branch ends when it has wasted
more than a solution better than the best known one may waste.  The best known
solution starts as the best fit of pieces in falling order.  In large groups,
each search packs a few hundred sequences anew, the emptiest among them.

Token ids are never shuffled, only the lengths of the pieces.

Defined results: a null text counts as empty and gives its end token alone;
repeated rows are documents of their own.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.llm.packing import byte_level_encoding
from lexicart.llm.words import mix
from lexicart.session import RunTables

SEQUENCE_TOKENS = 1024
END_ID = 2
# Pieces packed together.  A group leaves about one sequence part empty.
GROUP_PIECES = 8192
# Searches for a sequence less in every group, the steps each may take, and how many sequences it may pack anew beside
# the emptiest.  They bound the time only: a group's packing is complete after any number of them.
SEARCHES = 20
SEARCH_STEPS = 20_000
OTHER_BINS = 300

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long"
_PLACED = _PIECE + ", offset long"


def fewest_bins(counts: np.ndarray) -> int:
    """A number of bins that no packing can go below; ``counts[n]`` items have size n, up to the capacity."""
    capacity = len(counts) - 1
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half = capacity // 2
    # Items over half need a bin each; those of size k up to half fit only beside items of at most capacity - k.
    k = np.arange(half + 1)
    room = (number[capacity - k] - number[half]) * capacity - (total[capacity - k] - total[half])
    small = total[half] - np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    return int(number[capacity] - number[half] + np.maximum(0, -(-(small - room) // capacity)).max())


def best_fit(counts: list[int]) -> list[list[int]]:
    """Bins of item sizes: the largest item left goes to the fullest bin that has room."""
    capacity = len(counts) - 1
    bins: list[list[int]] = []
    with_gap: list[list[int]] = [[] for _ in counts]
    gaps = 0  # bit g is set when some bin has a gap of g
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            wide = gaps >> size
            if wide:
                gap = size + (wide & -wide).bit_length() - 1
                at = with_gap[gap].pop()
                if not with_gap[gap]:
                    gaps ^= 1 << gap
            else:
                gap, at = capacity, len(bins)
                bins.append([])
            bins[at].append(size)
            if gap > size:
                with_gap[gap - size].append(at)
                gaps |= 1 << (gap - size)
    return bins


class _OutOfSteps(Exception):
    pass


class _Search:
    """Depth-first search for a packing into at most ``most_bins`` bins."""

    def __init__(self, counts: list[int], steps: int) -> None:
        self.counts, self.steps = list(counts), steps
        self.sizes = sum(1 << size for size, n in enumerate(counts) if n)  # bit s is set while an item of size s is left

    def take(self, size: int, n: int) -> None:
        """Remove ``n`` items of a size, or return them where ``n`` is negative."""
        self.counts[size] -= n
        if self.counts[size]:
            self.sizes |= 1 << size
        else:
            self.sizes &= ~(1 << size)

    def fillings(self, gap: int, top: int, least: int, most: int) -> Iterator[list[int]]:
        """Undominated fillings of ``gap`` with sizes up to ``top`` that waste from ``least`` to ``most``.

        While a filling is in use, its items are taken.
        """
        if gap and self.sizes >> gap & 1:
            # One item that fills the gap is never worse than several smaller ones.
            if gap <= top and least == 0:
                self.take(gap, 1)
                yield [gap]
                self.take(gap, -1)
            return
        if not self.sizes & ((2 << gap) - 1):
            if least <= gap <= most:
                yield []
            return
        size = (self.sizes & ((2 << min(gap, top)) - 1)).bit_length() - 1
        while size > 0:
            for n in range(min(self.counts[size], gap // size), 0, -1):
                self.steps -= 1
                if self.steps < 0:
                    raise _OutOfSteps
                self.take(size, n)
                for rest in self.fillings(gap - n * size, size - 1, least, most):
                    yield [size] * n + rest
                self.take(size, -n)
            size = (self.sizes & ((1 << size) - 1)).bit_length() - 1

    def by_waste(self, gap: int, most: int) -> Iterator[list[int]]:
        """The fillings of ``gap`` that waste at most ``most``, by rising bands of waste."""
        least, upto = 0, 0
        while least <= most:
            yield from self.fillings(gap, gap, least, min(upto, most))
            least, upto = upto + 1, 2 * upto + 1

    def bins(self, capacity: int, most_bins: int) -> list[list[int]] | None:
        """A packing, or None where there is none or the steps ran out."""
        waste = most_bins * capacity - sum(size * n for size, n in enumerate(self.counts))
        if waste < 0:
            return None
        done: list[list[int]] = []
        open_bins: list[tuple[int, int, Iterator[list[int]]]] = []
        try:
            while self.sizes:
                size = self.sizes.bit_length() - 1
                self.take(size, 1)
                open_bins.append((size, waste, self.by_waste(capacity - size, waste)))
                while True:
                    size, waste, fillings = open_bins[-1]
                    filling = next(fillings, None)
                    if filling is not None:
                        break
                    self.take(size, -1)
                    open_bins.pop()
                    if not open_bins:
                        return None
                    done.pop()
                done.append([size, *filling])
                waste -= capacity - sum(done[-1])
        except _OutOfSteps:
            return None
        return done


def complete_bins(counts: list[int], searches: int = SEARCHES, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Bins of item sizes for ``counts[n]`` items of size n, up to the capacity; as few as the searches find.

    Each search packs some bins of the best solution anew into one less: the
    emptiest ones, which together waste a whole bin, and others at random.
    """
    capacity, chance = len(counts) - 1, random.Random(0)
    best = best_fit(counts)
    fewest = fewest_bins(np.array(counts, np.int64))
    for _ in range(searches):
        best.sort(key=sum)
        emptiest = int(np.searchsorted(np.cumsum([capacity - sum(b) for b in best]), capacity)) + 1
        if len(best) <= fewest or emptiest > len(best):
            break
        others = len(best) - emptiest
        anew = {*range(emptiest), *(emptiest + i for i in chance.sample(range(others), min(OTHER_BINS, others)))}
        sizes = np.bincount([size for i in anew for size in best[i]], minlength=capacity + 1)
        found = _Search(sizes.tolist(), steps).bins(capacity, len(anew) - 1)
        if found is not None:
            best = found + [b for i, b in enumerate(best) if i not in anew]
        elif len(anew) == len(best):
            break
    return best


def _pack_group(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
    lengths = pieces.column("length").to_numpy()
    counts = np.bincount(lengths, minlength=SEQUENCE_TOKENS + 1)
    next_row = np.cumsum(counts) - counts
    order, sequence, offset = [], [], []
    for number, sizes in enumerate(complete_bins(counts.tolist())):
        at = 0
        for size in sizes:
            order.append(next_row[size])
            next_row[size] += 1
            sequence.append(number)
            offset.append(at)
            at += size
    placed = pieces.take(pa.array(order, pa.int64()))
    ids = (placed.column("grp").to_numpy() << 32) + np.array(sequence, np.int64)
    placed = placed.drop_columns(["grp", "sequence_id"]).append_column("sequence_id", pa.array(ids))
    return placed.append_column("offset", pa.array(offset, pa.int64()))


def pack_whole_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece of a document of ``docs`` (doc_id, text), with its place in a sequence.

    Columns: doc_id; piece, from 0; start and length in the document's ids;
    ids_crc32 of the piece; sequence_id and offset there.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer_file)
        task = TaskContext.get().partitionId() << 33
        rows_before = 0
        for batch in batches:
            rows = []
            for doc, text in enumerate(batch.column("text")):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                start, end = 0, len(ids) % SEQUENCE_TOKENS or SEQUENCE_TOKENS
                piece = 0
                while start < len(ids):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end, piece = end, end + SEQUENCE_TOKENS, piece + 1
            doc, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            number = task + rows_before + np.arange(len(rows))
            rows_before += len(rows)
            # Full pieces have a sequence of their own; the others get a random number that deals them into groups.
            own = pa.array(-1 - number, mask=length < SEQUENCE_TOKENS)
            dealt = mix(number.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length), pa.array(crc), own, pa.array(dealt),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "dealt"],
            )

    tables = RunTables(spark, "bin-completion")
    pieces = tables.save(docs.select("doc_id", "text").mapInArrow(cut, _PIECE + ", dealt long"))
    full = pieces.where("sequence_id IS NOT NULL").drop("dealt").withColumn("offset", F.lit(0).cast("long"))
    short = pieces.where("sequence_id IS NULL")
    groups = max(1, -(-short.count() // GROUP_PIECES))
    short = short.withColumn("grp", F.expr(f"pmod(dealt, {groups}L)")).drop("dealt")
    return full.unionByName(short.groupBy("grp").applyInArrow(_pack_group, _PLACED))


def whole_packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of a data folder packed into as few sequences of 1,024 tokens as possible.

    ``tokenizer_dir`` (default: the environment variable TOKENIZER_DIR)
    holds byte_bpe_50k.json on every machine.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_whole_documents(spark, docs, os.path.join(folder, "byte_bpe_50k.json"))
