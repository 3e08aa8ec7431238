"""Packing of tokenised documents into training sequences of several lengths.

Documents are cut into full windows of the longest context; what remains of
each is routed to the shortest tier that holds it.  The longest remainder
opens a window of its tier, and the gap is filled from shorter ones: the
longest that fits, or else the head of the shortest.  All windows are thus
full, and one per batch of documents at most is padded.  The sequences of a
batch are then dealt into step groups of equal size whose attention cost
(the sum of squared piece lengths) is balanced.

Batches are packed where they are read, so token ids are never shuffled.

Defined results: a null text counts as empty and gives its end token alone.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

TIERS = (1024, 512, 256, 128)
STEP_SEQUENCES = 8
END_ID = 0
_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "tier int, step long"
)
# How byte-level BPE splits a text before merging.
_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _bytes_of_letters() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary stands for: printable ones themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a `tokenizers` file, kept by each worker process.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``,
    computed by tiktoken in less than half the time.  The file's merges must
    be numbered in the order in which they apply.
    """
    tokenizer, letters = Tokenizer.from_file(path), _bytes_of_letters()
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False).items()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary if token not in special}
    return tiktoken.Encoding(path, pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)


def pack_lengths(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences (tier, [(document, start, length), ...]) holding every token of the documents once."""
    longest = tiers[0]
    sequences = []
    rest: list[tuple[int, int, int]] = []  # (length, document, start)
    for doc, n in enumerate(lengths):
        full = n // longest * longest
        sequences += [(longest, [(doc, start, longest)]) for start in range(0, full, longest)]
        if n > full:
            rest.append((n - full, doc, full))
    rest.sort()
    while rest:
        length, doc, start = rest.pop()
        tier = min(t for t in tiers if t >= length)
        pieces, gap = [(doc, start, length)], tier - length
        while gap and rest:
            fits = bisect_right(rest, (gap, len(lengths), 0))
            length, doc, start = rest.pop(fits - 1 if fits else 0)
            taken = min(length, gap)
            pieces.append((doc, start, taken))
            gap -= taken
            if taken < length:
                insort(rest, (length - taken, doc, start + taken))
        sequences.append((tier, pieces))
    return sequences


def balanced_steps(costs: list[int], size: int = STEP_SEQUENCES) -> list[int]:
    """A step for each sequence: steps of at most ``size``, dealt back and forth by falling cost."""
    steps = -(-len(costs) // size)
    out = [0] * len(costs)
    for place, i in enumerate(sorted(range(len(costs)), key=lambda i: -costs[i])):
        turn, step = divmod(place, steps)
        out[i] = steps - 1 - step if turn % 2 else step
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece of a document of ``docs`` (doc_id, text), with its place in a sequence.

    Columns: doc_id; start and length in the document's ids; ids_crc32 of
    the piece; doc_tokens with the end token; sequence_id and offset there;
    tier, the sequence's context length; step, its step group.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer_file)
        base = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            ids = [np.append(encoding.encode_to_numpy(t, allowed_special="all"), END_ID).astype("<u4") for t in texts]
            sequences = pack_lengths([len(x) for x in ids])
            steps = balanced_steps([sum(n * n for _, _, n in pieces) for _, pieces in sequences])
            rows = []
            for number, ((tier, pieces), step) in enumerate(zip(sequences, steps)):
                offset = 0
                for doc, start, n in pieces:
                    crc = zlib.crc32(ids[doc][start : start + n])
                    rows.append((doc, start, n, crc, len(ids[doc]), base + number, offset, tier, base + step))
                    offset += n
            base += len(sequences)
            doc, *columns = np.array(rows, np.int64).reshape(-1, 9).T
            columns[6] = columns[6].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, columns)],
                [c.split()[0] for c in _SCHEMA.split(", ")],
            )

    return docs.select("doc_id", "text").mapInArrow(pack, _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of a data folder packed into sequences of at most 1,024 tokens.

    ``tokenizer_dir`` (default: the environment variable TOKENIZER_DIR)
    holds byte_bpe_50k.json on every machine.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json"))
