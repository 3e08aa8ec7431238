"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built from a bounded sample of
labelled text.  A text is parsed greedily into the longest phrases that
occur in a language's sample; the language needing the fewest phrases per
letter wins, since its sample explains the text best.

Texts are reduced to lower-case letters and single spaces.  Long texts are
parsed in blocks, all blocks and languages in step, so a batch costs a few
table lookups per letter.

Defined results: a null text or one without a letter is ``und`` with score
0; ties go to the language first in alphabetical order; without any
labelled text every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Labelled text learned per language: at most this many rows, which share this many characters.
SAMPLE_ROWS = 200
SAMPLE_CHARS = 40_000
BLOCK_CHARS = 2048
_BATCH_CHARS = 4_000_000
# Word characters that are neither letters nor decimal digits, such as superscripts and fractions.
_NUMBERS = "".join(c for c in map(chr, range(0x110000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
_NOT_WORDS = re.compile(r"[\W\d_]+")
_NOT_LETTERS = re.compile(rf"[\W\d_{_NUMBERS}]+")
UNKNOWN = "und"


def letters_only(text: str | None) -> str:
    words = _NOT_WORDS.sub(" ", (text or "").lower()).strip()
    # The full pattern is ten times slower, and few texts hold a number that the short one leaves.
    return words if words.replace(" ", "").isalpha() else _NOT_LETTERS.sub(" ", words).strip()


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton accepting every part of ``text``; state 0 is the start."""
    arcs: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(arcs)
        arcs.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in arcs[p]:
            arcs[p][c] = new
            p = link[p]
        if p >= 0:
            q = arcs[p][c]
            if length[q] != length[p] + 1:
                clone = len(arcs)
                arcs.append(dict(arcs[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and arcs[p].get(c) == q:
                    arcs[p][c] = clone
                    p = link[p]
                link[q] = clone
                q = clone
            link[new] = q
        last = new
    return arcs


class PhraseCounter:
    """Greedy parses of texts into longest phrases of each language's sample."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        self.alphabet = sorted(set("".join(samples.values())) | {" "})
        width = len(self.alphabet) + 1  # the last symbol stands for all unseen letters
        tables, self.roots, base = [], [], 0
        for language in self.languages:
            arcs = suffix_automaton(self._symbols(samples[language]))
            # A missing arc starts a new phrase: it leads where the start state leads, marked in the lowest bit.
            # All arcs of the start state itself are of that kind.
            fresh = np.full(width, 2 * base * width + 1, np.int64)
            for c, to in arcs[0].items():
                fresh[c] = 2 * (base + to) * width + 1
            table = np.tile(fresh, (len(arcs), 1))
            for state, out in enumerate(arcs):
                if out and state:
                    table[state, list(out)] = [2 * (base + to) * width for to in out.values()]
            self.roots.append(base * width)
            tables.append(table.ravel())
            base += len(arcs)
        self.table = np.concatenate(tables).astype(np.int32) if tables else np.zeros(0, np.int32)

    def _symbols(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        known = np.array([ord(c) for c in self.alphabet], np.uint32)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        return np.where(known[at] == codes, at, len(known)).astype(np.int32)

    def count(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text (row) in each language (column)."""
        symbols = self._symbols("".join(texts))
        ends = np.cumsum([len(t) for t in texts])
        starts, owner = [], []
        for i, (end, t) in enumerate(zip(ends.tolist(), texts)):
            blocks = range(end - len(t), end, BLOCK_CHARS)
            starts += blocks
            owner += [i] * len(blocks)
        start, owner = np.array(starts, np.int64), np.array(owner, np.int64)
        length = np.minimum(start + BLOCK_CHARS, ends[owner]) - start if len(owner) else start
        order = np.argsort(-length, kind="stable")
        start, owner, length = start[order], owner[order], length[order]
        state = np.tile(np.array(self.roots, np.int32)[:, None], (1, len(start)))
        phrases = np.zeros((len(self.roots), len(start)), np.int32)
        active = np.searchsorted(-length, -np.arange(BLOCK_CHARS), "left")
        for step in range(int(length.max(initial=0))):
            n = active[step]
            now = self.table[state[:, :n] + symbols[start[:n] + step]]
            phrases[:, :n] += now & 1
            state[:, :n] = now >> 1
        out = np.zeros((len(texts), len(self.roots)))
        for language in range(len(self.roots)):
            out[:, language] = np.bincount(owner, phrases[language], len(texts))
        return out


def identify(texts: list[str | None], counter: PhraseCounter) -> tuple[list[str], list[float]]:
    """(language, score) of each text; the score is how far the winner's phrase count lies below the runner-up's."""
    letters = [letters_only(t) for t in texts]
    languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if not counter.languages:
        return languages, scores
    at = 0
    while at < len(letters):
        size, upto = 0, at
        while upto < len(letters) and (upto == at or size + len(letters[upto]) <= _BATCH_CHARS):
            size += len(letters[upto])
            upto += 1
        counts = counter.count(letters[at:upto])
        best = counts.argmin(axis=1)
        ranked = np.sort(counts, axis=1)
        for i, t in enumerate(letters[at:upto]):
            if t:
                languages[at + i] = counter.languages[best[i]]
                scores[at + i] = 1 - ranked[i, 0] / ranked[i, 1] if ranked.shape[1] > 1 else 1.0
        at = upto
    return languages, scores


def pieces(texts: list[str], chars: int) -> str:
    """The start of every text, ``chars`` characters in all; only texts longer than an equal share are cut."""
    left = chars
    share = 0
    for n, size in enumerate(sorted(len(t) + 1 for t in texts)):
        share = max(share, left // (len(texts) - n))
        left -= min(size, share)
    return " ".join(t[: max(share - 1, 1)] for t in texts)[:chars].strip()


def labelled_samples(labelled: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A bounded, repeatable sample of text per value of lang; copies of a text count once."""
    distinct = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", F.xxhash64("text").alias("h"), F.substring("text", 1, chars).alias("text")
    )
    first = Window.partitionBy("lang").orderBy("h")
    # dense_rank would keep every copy of a hot text; copies are dropped after the row limit instead.
    by_hash = distinct.select("lang", "h").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= rows)
    kept = distinct.join(F.broadcast(by_hash), ["lang", "h"]).groupBy("lang", "h").agg(F.first("text").alias("text"))
    by_language = groupby(kept.orderBy("lang", "h").toLocalIterator(), key=lambda row: row["lang"])
    samples = {lang: pieces([t for row in found if (t := letters_only(row["text"]))], chars) for lang, found in by_language}
    return {k: v for k, v in samples.items() if v}


def predict_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``docs`` (with text) plus lang_pred and score, which replace columns of those names."""
    docs = docs.drop("lang_pred", "score")
    schema = docs.drop("text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    names = docs.drop("text").columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(samples)
        for batch in batches:
            found, scores = identify(batch.column("text").to_pylist(), counter)
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], schema.names)

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): learned from two thirds of the labelled documents, the rest held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    samples = labelled_samples(docs.where("NOT held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), samples)
