"""A hidden Markov language model scored by its exact sequence likelihood.

Words are counted over all training texts.  Each of the most frequent words
is a class of its own; the others share classes by their last letters.  A
hidden state emits a class, and a class emits its words by their smoothed
counts, so the chance of every possible text is defined and the numbers add
up to one over each class, unseen words included.

Baum-Welch runs over all training texts: each task adds up expected counts
for its texts, and Spark sums them by class.  Training reads long texts in
consecutive windows; scoring runs the scaled forward recursion over whole
texts.

Defined results: a null text is empty and consists of the end token;
repeated rows are scored and counted each.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.session import RunTables

STATES = 8
ROUNDS = 5
FREQUENT_WORDS = 20_000
ENDING_CLASSES = 1024
WINDOW = 1024
_WORK_TOKENS = 400_000
_END = 0


def tokens(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _ending(word: bytes) -> int:
    return 1 + FREQUENT_WORDS + zlib.crc32(word[-3:]) % ENDING_CLASSES


CLASSES = 1 + FREQUENT_WORDS + ENDING_CLASSES


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch.column("text"):
            counts.update(tokens(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "c"])


class Steps:
    """Sequences laid out step by step, longest first, so that each step is one slice."""

    def __init__(self, sequences: list[np.ndarray]) -> None:
        length = np.array([len(s) for s in sequences])
        self.order = np.argsort(-length, kind="stable")
        length = length[self.order]
        self.lanes = np.searchsorted(-length, -np.arange(length[0]), "left") if len(length) else length
        self.at = np.concatenate([[0], np.cumsum(self.lanes)])
        lane = np.repeat(np.arange(len(length)), length)
        step = np.arange(len(lane)) - np.repeat(np.cumsum(length) - length, length)
        self.symbols = np.empty(len(lane), np.int64)
        self.lane = np.empty(len(lane), np.int64)
        place = self.at[step] + lane
        self.symbols[place] = np.concatenate([sequences[i] for i in self.order]) if len(length) else 0
        self.lane[place] = lane


class HiddenMarkovModel:
    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        self.start, self.move, self.emit = start, move, emit  # states; states x states; classes x states

    def forward(self, steps: Steps, emitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled state probabilities after each symbol, and the scales, whose product is the likelihood."""
        alpha, scale = np.empty_like(emitted), np.empty((len(emitted), 1))
        now = np.tile(self.start, (steps.lanes[0], 1)) if len(steps.lanes) else None
        for t, n in enumerate(steps.lanes):
            i, j = steps.at[t], steps.at[t + 1]
            now = (now[:n] @ self.move if t else now) * emitted[i:j]
            scale[i:j] = now.sum(axis=1, keepdims=True)
            now /= scale[i:j]
            alpha[i:j] = now
        return alpha, scale

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        steps = Steps(sequences)
        _, scale = self.forward(steps, self.emit[steps.symbols])
        out = np.empty(len(sequences))
        out[steps.order] = np.bincount(steps.lane, np.log10(scale[:, 0]), len(sequences))
        return out

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Expected emissions by class, then starts, then moves from each state; one column per state."""
        steps, states = Steps(sequences), len(self.start)
        emitted = self.emit[steps.symbols]
        alpha, scale = self.forward(steps, emitted)
        beta = np.ones_like(alpha)
        moves = np.zeros((states, states))
        for t in range(len(steps.lanes) - 2, -1, -1):
            i, j, k = steps.at[t], steps.at[t + 1], steps.at[t + 2]
            ahead = emitted[j:k] * beta[j:k] / scale[j:k]
            moves += alpha[i : i + k - j].T @ ahead
            beta[i : i + k - j] = ahead @ self.move.T
        beta *= alpha
        emissions = np.stack([np.bincount(steps.symbols, beta[:, s], len(self.emit)) for s in range(states)], axis=1)
        return np.vstack([emissions, beta[: steps.lanes[0]].sum(axis=0), moves * self.move])

    @staticmethod
    def first(share: np.ndarray, states: int = STATES) -> HiddenMarkovModel:
        """States that tend to stay, each with its own fixed variation of the overall class shares."""
        emit = share[:, None] * np.exp(np.random.default_rng(7).normal(size=(len(share), states)))
        move = np.full((states, states), 0.05 / max(1, states - 1))
        np.fill_diagonal(move, 0.95 if states > 1 else 1.0)
        return HiddenMarkovModel(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    @staticmethod
    def from_counts(counts: np.ndarray, share: np.ndarray) -> HiddenMarkovModel:
        """Probabilities from expected counts; emissions are smoothed by the overall shares."""
        states = counts.shape[1]
        emit, start, move = counts[:-states - 1], counts[-states - 1] + 0.1, counts[-states:] + 0.1
        emit = emit + 50 * share[:, None]
        return HiddenMarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _groups(sequences: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Sequences in lists of about a bounded number of symbols."""
    held, size = [], 0
    for s in sequences:
        if held and size + len(s) > _WORK_TOKENS:
            yield held
            held, size = [], 0
        held.append(s)
        size += len(s)
    if held:
        yield held


def train(encoded: DataFrame, share: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over ``encoded`` (classes: binary of 16-bit classes)."""
    names = [f"s{i}" for i in range(states)]
    schema = "slot int, " + ", ".join(f"{n} double" for n in names)
    model = HiddenMarkovModel.first(share, states)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(share) + 1 + states, states))
            for batch in batches:
                texts = [np.frombuffer(c, np.uint16) for c in batch.column("classes").to_pylist()]
                windows = [t[i : i + WINDOW] for t in texts for i in range(0, len(t), WINDOW)]
                for group in _groups(windows):
                    total += model.expected_counts(group)
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *map(pa.array, total[used].T)], ["slot", *names])

        sums = encoded.select("classes").mapInArrow(expect, schema).groupBy("slot").agg(*[F.sum(n).alias(n) for n in names])
        counts = np.zeros((len(share) + 1 + states, states))
        for row in sums.collect():  # one row per class and state
            counts[row["slot"]] = row[1:]
        model = HiddenMarkovModel.from_counts(counts, share)
    return model


def score_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` (doc_id, text, held_out) under a model of those not held out.

    Columns: doc_id, held_out, n_tokens with the end token, n_known tokens
    that training texts have, train_tokens, base_score of a smoothed
    unigram model and score of the hidden Markov model, both log10.
    """
    tables = RunTables(spark, "language-model")
    learned = docs.where("NOT held_out")
    counts = tables.save(learned.select("text").mapInArrow(_counted, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")))
    texts = learned.count()
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = size[0] + texts, size[1] + (texts > 0)
    frequent = {bytes(r["word"]): (i + 1, r["c"]) for i, r in enumerate(counts.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).collect())}
    code = {w: i for w, (i, _) in frequent.items()}

    def rare_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w, c, _ending(w)) for w, c in zip(batch.column("word").to_pylist(), batch.column("c").to_pylist()) if w not in code]
            word, c, cls = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(word, pa.binary()), pa.array(c, pa.int64()), pa.array(cls, pa.int32())], ["word", "c", "class"])

    rare = tables.save(counts.mapInArrow(rare_only, "word binary, c long, class int"))
    seen, mass = np.zeros(CLASSES), np.zeros(CLASSES)  # count of each class; count + words + 1 for shared classes
    seen[_END] = texts
    mass[1 + FREQUENT_WORDS :] = 1
    for i, c in frequent.values():
        seen[i] = c
    for row in rare.groupBy("class").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).collect():
        seen[row["class"]] = row["c"]
        mass[row["class"]] = row["c"] + row["v"] + 1
    share = (seen + 0.5) / (seen + 0.5).sum()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, words, times = [], [], []
            for text in batch.column("text"):
                own = tokens(text.as_py())
                found = [code.get(w, 0) for w in own]
                others = Counter(w for w, i in zip(own, found) if not i)
                endings = {w: _ending(w) for w in others}
                classes.append(np.array([i or endings[w] for w, i in zip(own, found)] + [_END], np.uint16).tobytes())
                words.append(list(others))
                times.append(list(others.values()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("held_out"), batch.column("row"), pa.array(classes, pa.binary()),
                    pa.array(words, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int32())),
                ],
                ["doc_id", "held_out", "row", "classes", "words", "times"],
            )

    numbered = docs.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), "text")
    encoded = tables.save(numbered.mapInArrow(
        encode, "doc_id long, held_out boolean, row long, classes binary, words array<binary>, times array<int>"
    ))
    model = train(encoded.where("NOT held_out"), share)
    own_log = np.where(mass > 0, 0, np.log10(seen + 1))
    class_log = np.where(mass > 0, np.log10(np.maximum(mass, 1)), 0)
    is_known = (mass == 0) & (seen > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(c, np.uint16) for c in batch.column("classes").to_pylist()]
            likely = np.concatenate([np.zeros(0), *[model.log10_likelihoods(g) for g in _groups(texts)]])
            n = np.array([len(t) for t in texts], np.int64)
            known = np.array([is_known[t].sum() for t in texts], np.int64)
            base = np.array([own_log[t].sum() for t in texts], float)
            inside = np.array([class_log[t].sum() for t in texts], float)
            columns = [batch.column(c) for c in ("doc_id", "held_out", "row")]
            yield pa.RecordBatch.from_arrays(
                [*columns, *map(pa.array, (n, known, base, likely - inside))], ["doc_id", "held_out", "row", "n", "known", "base", "likely"]
            )

    scored = encoded.drop("words", "times").mapInArrow(
        score, "doc_id long, held_out boolean, row long, n long, known long, base double, likely double"
    )
    pairs = encoded.select("row", F.explode(F.arrays_zip("words", "times")).alias("p")).select("row", "p.words", "p.times")
    joined = pairs.join(rare.select(F.col("word").alias("words"), "c"), "words", "left")
    logs = joined.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("logs"),
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("more"),
    )
    logs_of = F.coalesce("logs", F.lit(0.0))
    return scored.join(logs, "row", "left").select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs_of - F.col("n") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("likely") + logs_of).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document of a data folder; a seventh of the documents is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(spark, docs.select("doc_id", "text", held_out.alias("held_out")))
