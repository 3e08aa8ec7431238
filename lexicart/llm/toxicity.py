"""Toxicity by a classifier chain.

Categories are predicted one after another.  Each has a logistic model over
the words that tell its examples apart and the log odds of the categories
before it.  In training those earlier odds come from models that have not
seen the text (out-of-fold predictions), so a later model learns how far to
trust them on new texts.  The probability from which a text counts as toxic
is the one that separates the out-of-fold predictions best.

Models are fitted on a bounded, repeatable sample of labelled texts; every
document is scored whole, where it is read.

Defined results: a null text counts as empty; copies of a text are learned
once; a missing label makes no example; without examples of both kinds a
category has probability 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.llm.words import hash_words, small_batches

# Labelled texts learned from, and words in a model, at most.
SAMPLE_TEXTS = 10_000
MODEL_WORDS = 300
FOLDS = 3
# A word enters a model when it occurs in this many texts and its link to the label is this many deviations from chance.
MIN_TEXTS = 5
MIN_DEVIATIONS = 6.0
RIDGE = 1.0


def _odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


class Texts:
    """Distinct word hashes of texts: ``words`` sorted within ``owner``."""

    def __init__(self, parts: list[np.ndarray]) -> None:
        self.size = len(parts)
        self.words = np.concatenate([np.zeros(0, np.uint64), *parts])
        self.owner = np.repeat(np.arange(self.size), [len(p) for p in parts])

    def marks(self, words: np.ndarray) -> np.ndarray:
        """Texts by words: 1 where the text has the word."""
        out = np.zeros((self.size, len(words)))
        if len(words):
            at = np.minimum(np.searchsorted(words, self.words), len(words) - 1)
            has = words[at] == self.words
            out[self.owner[has], at[has]] = 1
        return out


@dataclass
class LogisticModel:
    words: np.ndarray
    weights: np.ndarray  # bias, words, earlier categories

    def predict(self, texts: Texts, earlier: np.ndarray) -> np.ndarray:
        inputs = np.column_stack([np.ones(texts.size), texts.marks(self.words), earlier])
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights, -30, 30)))


class Never:
    """Stands for a category without examples of both kinds."""

    def predict(self, texts: Texts, earlier: np.ndarray) -> np.ndarray:
        return np.zeros(texts.size)


def telling_words(texts: Texts, label: np.ndarray) -> np.ndarray:
    """The words most strongly linked to the label, sorted by hash."""
    words, at = np.unique(texts.words, return_inverse=True)
    total, share = np.bincount(at, minlength=len(words)), label.mean()
    positive = np.bincount(at, label[texts.owner], len(words))
    deviations = np.abs(positive - total * share) / np.sqrt(total * share * (1 - share) + 1e-12)
    good = np.flatnonzero((total >= MIN_TEXTS) & (deviations >= MIN_DEVIATIONS))
    return np.sort(words[good[np.argsort(-deviations[good], kind="stable")[:MODEL_WORDS]]])


def fit(texts: Texts, earlier: np.ndarray, label: np.ndarray) -> LogisticModel | Never:
    """Ridge logistic regression by Newton steps."""
    if len(label) == 0 or label.min() == label.max():
        return Never()
    words = telling_words(texts, label)
    inputs = np.column_stack([np.ones(texts.size), texts.marks(words), earlier])
    weights = np.zeros(inputs.shape[1])
    ridge = np.full(len(weights), RIDGE)
    ridge[0] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (label - p) - ridge * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return LogisticModel(words, weights)


def best_threshold(p: np.ndarray, label: np.ndarray) -> float:
    """The cut, halfway between two probabilities, that gives the best F1."""
    order = np.argsort(-p, kind="stable")
    p, label = p[order], label[order]
    after = np.append(p[1:], 0.0)
    f1 = 2 * np.cumsum(label) / (np.arange(1, len(p) + 1) + label.sum())
    f1[after >= p] = 0
    best = int(f1.argmax()) if len(f1) else 0
    return float((p[best] + after[best]) / 2) if len(f1) and f1[best] > 0 else 1.0


@dataclass
class ToxicityChain:
    """Fitted models in the order of their categories, and the cut for the last one."""

    categories: list[str]
    models: list[LogisticModel | Never]
    threshold: float

    def predict(self, texts: Texts) -> np.ndarray:
        """Probabilities of the categories (rows) for each text."""
        out = np.zeros((0, texts.size))
        for model in self.models:
            out = np.vstack([out, model.predict(texts, _odds(out).T)])
        return out

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a probability column p_<category> for each category and the flag ``is_toxic``.

        They replace columns of the same names.
        """
        new = {f"p_{c}": F.lit(0.0) for c in self.categories} | {"is_toxic": F.lit(True)}
        docs = docs.drop(*new)
        schema = docs.withColumns(new).schema
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *[m.words for m in self.models if isinstance(m, LogisticModel)]]))
        flags = np.zeros(1 << 16, bool)
        flags[(known & np.uint64(0xFFFF)).astype(np.int64)] = True

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                words, at = hash_words(batch.column("text"))
                some = np.flatnonzero(flags[words & np.uint64(0xFFFF)])  # all others are in no model
                ends = np.searchsorted(some, at)
                found = self.predict(Texts([words[some[i:j]] for i, j in zip(ends[:-1], ends[1:])]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *map(pa.array, found), pa.array(found[-1] >= self.threshold)], schema.names
                )

        return docs.mapInArrow(predict, schema)


def fit_chain(labelled: DataFrame, categories: list[str], texts: int = SAMPLE_TEXTS, folds: int = FOLDS) -> ToxicityChain:
    """Fit the chain on ``labelled``: text and one 0/1 column per category, the toxic one last."""
    marks = labelled.where("text IS NOT NULL").select(F.xxhash64("text").alias("h"), *categories)
    return fit_on_marks(labelled, marks, categories, texts, folds)


def fit_on_marks(
    docs: DataFrame, marks: DataFrame, categories: list[str], texts: int = SAMPLE_TEXTS, folds: int = FOLDS
) -> ToxicityChain:
    """Fit the chain on texts of ``docs`` whose xxhash64 is ``h`` in ``marks`` (h and the categories)."""
    known = marks.where(" AND ".join(f"{c} IS NOT NULL" for c in categories))
    chosen = known.groupBy("h").agg(*[F.max(c).cast("double").alias(c) for c in categories]).orderBy("h").limit(texts)
    hashed = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("h"), "text")
    rows = hashed.join(F.broadcast(chosen), "h")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, at = hash_words(batch.column("text"))
            packed = [np.unique(words[i:j]).tobytes() for i, j in zip(at[:-1], at[1:])]
            columns = [batch.column("h"), *[batch.column(c) for c in categories], pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["h", *categories, "words"])

    schema = ", ".join(["h long", *[f"{c} double" for c in categories], "words binary"])
    sample = sorted(rows.dropDuplicates(["h"]).mapInArrow(distinct_words, schema).collect(), key=lambda r: r["h"])
    parts = [np.frombuffer(r["words"], np.uint64) for r in sample]
    fold = np.array([r["h"] % folds for r in sample], np.int64)
    earlier, models = np.zeros((len(sample), 0)), []
    threshold = 1.0
    for category in categories:
        label = np.array([r[category] for r in sample], float)
        held_out = np.zeros(len(sample))
        for f in range(folds):
            own, other = np.flatnonzero(fold == f), np.flatnonzero(fold != f)
            model = fit(Texts([parts[i] for i in other]), earlier[other], label[other])
            held_out[own] = model.predict(Texts([parts[i] for i in own]), earlier[own])
        models.append(fit(Texts(parts), earlier, label))
        earlier = np.column_stack([earlier, _odds(held_out)])
        threshold = best_threshold(held_out, label)
    return ToxicityChain(categories, models, threshold)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain of the two categories the labels tell apart: junk (low quality), then toxic.

    Documents meet their labels by the hash of their text, so no text is shuffled but those learned from.
    """
    marks = labels.select("doc_id", (F.lit(1) - F.col("quality")).alias("junk"), "toxic")
    hashes = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("h"))
    return fit_on_marks(docs, hashes.join(marks, "doc_id").drop("doc_id"), ["junk", "toxic"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, p_junk, p_toxic, is_toxic) of every document of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    chain = fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return chain.score(docs).drop("text")
