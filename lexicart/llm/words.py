"""Hashes of all words of a batch of texts, computed on byte arrays.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters of
the lower-cased text.  Hashing whole batches with numpy costs a few
nanoseconds per character, where splitting into Python strings costs
hundreds per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 16
# A batch holds thousands of texts, and the work arrays of a step take many times their size.
BATCH_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut so that the texts of a batch begin within ``BATCH_BYTES`` of each other.

    For steps that treat every row alone: their memory then depends on the longest text, not on the rows of a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept up to the block size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, _BLOCK + 4096), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 4 * _BLOCK:
            _powers[base] = have
    return have[:n]


def _block_words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, hash) of every word of ``data``; words also end before each cut."""
    inside = np.zeros(len(data) + 2, bool)
    np.take(_IN_WORD, data, out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    both = cuts[inside[cuts] & inside[cuts + 1]]
    edges = np.flatnonzero(edge)
    if len(both):
        edges = np.sort(np.concatenate([edges, both, both]))
    first, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = (data + np.uint64(1)) * _power(_MULTIPLIER, len(data))
    np.cumsum(terms, out=sums[1:])
    return first, mix((sums[end] - sums[first]) * _power(_INVERSE, len(data))[first])


def hash_words(texts: pa.Array, lower: Callable = pc.utf8_lower) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i are hashes[bounds[i]:bounds[i + 1]].

    ``lower`` folds the case of all texts.  A null text has no words.  Work arrays cover one block of bytes at a
    time, whatever the length of the texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lowered = lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)
    at, stop = int(offsets[0]), int(offsets[-1])
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    while at < stop:
        end = min(at + _BLOCK, stop)
        while end < stop and _IN_WORD[data[end]]:
            end += 1
        cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        first, found = _block_words(data[at:end], np.unique(cuts))
        starts.append(first + at)
        hashes.append(found)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of every run of ``size`` words; shorter texts give one shingle, empty ones none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(3) + words[i : i + len(out)])
    return out


def _spread(bits: int) -> np.ndarray:
    """For every value of ``bits`` bits, a 64-bit word holding each bit in a lane of its own."""
    lane = 64 // bits
    values = np.arange(1 << bits, dtype=np.uint64)
    return sum(((values >> np.uint64(i)) & np.uint64(1)) << np.uint64(lane * i) for i in range(bits))


class BitCounts:
    """How often each of the 64 bits is set among any run of a sequence of hashes.

    Prefix sums over packed lanes: the difference of two sums is exact as
    long as no lane of the run itself overflows, so runs may hold up to 255
    hashes with 8 bits to a lane and 65,535 with 16.
    """

    def __init__(self, hashes: np.ndarray, lane: int = 8) -> None:
        self.lane, per = lane, 64 // lane
        table, mask = _spread(per), np.uint64((1 << per) - 1)
        self.sums = np.zeros((lane, len(hashes) + 1), np.uint64)
        for i in range(lane):
            np.cumsum(table[(hashes >> np.uint64(per * i)) & mask], out=self.sums[i, 1:])

    def majority(self, start, end, size) -> np.ndarray:
        """SimHash of hashes[start:end]: bit j is set when more than half of the ``size`` hashes set it."""
        lane, per = self.lane, 64 // self.lane
        top = 1 << (lane - 1)
        ones = sum(1 << (lane * i) for i in range(per))
        lift = (np.uint64(top - 1) - np.asarray(size, np.uint64) // np.uint64(2)) * np.uint64(ones)
        out = 0
        for i in range(lane):
            high = (self.sums[i][end] - self.sums[i][start] + lift) & np.uint64(top * ones)
            high >>= np.uint64(lane - 1)
            gather = sum(1 << ((lane - 1) * j) for j in range(per))
            # Multiplying moves the lowest bit of every lane next to each other at the top.
            high = (high * np.array(gather, np.uint64)) >> np.uint64((lane - 1) * (per - 1))
            out = out | ((high & np.uint64((1 << per) - 1)) << np.uint64(per * i))
        return out


def simhash_runs(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of every run hashes[start[i]:end[i]]; runs are in order and do not overlap."""
    out = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        upto = max(at + 1, int(np.searchsorted(end, base + 4096, "right")))
        if end[upto - 1] - base < 1 << 16:
            lane = 8 if (end[at:upto] - start[at:upto]).max() < 256 else 16
            counts = BitCounts(hashes[base : end[upto - 1]], lane)
            out[at:upto] = counts.majority(start[at:upto] - base, end[at:upto] - base, end[at:upto] - start[at:upto])
        else:
            size = int(end[at] - base)
            for bit in range(64):
                ones = int(((hashes[base : end[at]] >> np.uint64(bit)) & np.uint64(1)).sum())
                out[at] |= np.uint64((ones > size // 2) << bit)
        at = upto
    return out
