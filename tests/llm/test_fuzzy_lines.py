"""Line deduplication on made-up documents."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lexicart.llm import fuzzy_lines as fl
from lexicart.llm.words import hash_words, simhash_runs


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [f"new{rng.randrange(999)}"], [words[at], f"new{rng.randrange(999)}"]])
    return words


def matched(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_most_pairs_of_like_lines_are_candidates_at_every_length():
    rng = random.Random(5)
    found, alike = {}, {}
    rare_words = fl.RareWords(np.random.default_rng(1).integers(2, 99, 1 << fl._SLOT_BITS))
    for n in [*range(5, 41), 60, 90, 130, 200]:
        band = next(b for b in (10, 20, 40, 200) if n <= b)
        for _ in range(12):
            line = [f"w{rng.randrange(5000)}" for _ in range(n)]
            pair = [line, edited(rng, line, rng.randrange(1, max(2, n // 8) + 1))]
            if min(map(len, pair)) < 5 or 10 * matched(*pair) < 4 * sum(map(len, pair)):
                continue
            words, at = hash_words(pa.array([" ".join(x) for x in pair]))
            rare = rare_words.find(words, at[:-1])
            simhash = simhash_runs(words, at[:-1], at[1:])
            near = set(rare[:, 0]) & set(rare[:, 1]) and fl.near_in_runs(np.zeros(1, int), simhash)[1] == 0
            alike[band] = alike.get(band, 0) + 1
            found[band] = found.get(band, 0) + bool(near)
    assert all(alike[b] > 20 and found[b] >= 0.85 * alike[b] for b in alike), (found, alike)


def test_rarest_words_of_each_line():
    words = np.arange(1, 9, dtype=np.uint64) << np.uint64(64 - fl._SLOT_BITS)
    counts = np.ones(1 << fl._SLOT_BITS, np.int64)
    counts[1:9] = [5, 1, 9, 3, 5000, 7, 2, 2]
    rare = fl.RareWords(counts)
    found = rare.find(np.append(words, words[[4, 4, 1]]), np.array([0, 5, 8]))
    named = rare.find(words, np.arange(8))[0]
    assert (found == np.array([[named[0], named[5], named[1]], [named[1], named[6], named[4]], [named[2], named[7], rare.NONE]])).all()
    assert (rare.find(words, np.array([0]), 9)[:, 0] == [*named[[0, 1, 2, 3, 5, 6, 7, 4]], rare.NONE]).all()


def test_common_words_are_taken_last():
    words = np.arange(1, 5, dtype=np.uint64) << np.uint64(64 - fl._SLOT_BITS)
    counts = np.zeros(1 << fl._SLOT_BITS, np.int64)
    counts[1:5] = [5000, 200, 60, 50]
    rare = fl.RareWords(counts)
    assert (rare.find(words, np.array([0]), 4)[:, 0] == rare.find(words, np.arange(4))[0][::-1]).all()


def test_rarest_words_do_not_depend_on_the_amount_of_text():
    rng = np.random.default_rng(2)
    words, starts = rng.integers(0, 2**64, 4000, dtype=np.uint64), np.arange(0, 4000, 20)
    counts = (rng.pareto(1, 1 << fl._SLOT_BITS) * 10 + 1).astype(np.int64)
    few = fl.RareWords(counts).find(words, starts, 4)
    assert all((fl.RareWords(counts * n).find(words, starts, 4) == few).all() for n in (2, 60, 5000))


def test_lines_that_stay_are_the_same_when_all_texts_come_again(spark):
    rng = random.Random(6)
    rows = []
    while len(rows) < 40:
        line = [f"w{rng.randrange(10**6)}" for _ in range(20)]
        changed = [f"w{rng.randrange(10**6)}" if i in (3, 9, 15) else w for i, w in enumerate(line)]
        words, at = hash_words(pa.array([" ".join(line), " ".join(changed)]))
        a, b = simhash_runs(words, at[:-1], at[1:])
        if np.bitwise_count(a ^ b) <= fl.MOST_BITS:
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(changed))]

    def dropped(rows):
        out = fl.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"))
        return {r["doc_id"] for r in out.collect() if r["lines_dropped"]}

    once = dropped(rows)
    assert len(once) >= 17
    assert dropped(rows + [(i + 100, text) for i, text in rows]) == once | {i + 100 for i, _ in rows}


@pytest.mark.parametrize("step", [fl._count_words, fl._lines(np.ones(1 << fl._SLOT_BITS, np.int64)), fl._bodies])
def test_memory_does_not_grow_with_the_rows_of_a_batch(step):
    def peak(rows):
        columns = {"doc": [b"d"] * rows, "doc_id": list(range(rows)), "text": ["some words of a line\n" * 100] * rows}
        batch = pa.RecordBatch.from_pydict(columns)
        tracemalloc.start()
        found = sum(out.num_rows for out in step(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found, most

    (few, small), (many, large) = peak(1000), peak(4000)
    assert few and large < 1.3 * small
    assert step is fl._count_words or many == 4 * few


def test_near_items_are_grouped_within_their_run_only():
    base = np.uint64(0x0123456789ABCDEF)
    simhashes = np.array([base, ~base, base ^ np.uint64(1), base ^ np.uint64(3), base, 7, base], np.uint64)
    assert fl.near_in_runs(np.array([0, 4, 6]), simhashes).tolist() == [0, -1, 0, 0, -1, -1, -1]


def test_edited_copies_of_lines_of_any_length_are_dropped(spark):
    rng = random.Random(8)
    rows = []
    for i, n in enumerate([6, 8, 10, 15, 20, 27, 40, 57, 80, 120, 200]):
        line = [f"w{rng.randrange(5000)}" for _ in range(n)]
        changed = list(line)
        for at in range(2, n, 10):
            changed[at] = f"new{at}"
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(changed))]
    out = fl.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["lines_dropped"] for r in out} == {i: i % 2 for i, _ in rows}


@pytest.mark.parametrize("task_lines", [2048, 0])
def test_result_equals_comparing_all_lines(spark, monkeypatch, task_lines):
    monkeypatch.setattr(fl, "TASK_LINES", task_lines)
    rng = random.Random(12)
    lines = []
    for family in range(25):
        line = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([2, 4, 12, 30, 70]))]
        lines += [line] + [edited(rng, line, 1) if len(line) > 9 else list(line) for _ in range(rng.randrange(5))]
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j in range(i):
            b = lines[j]
            if a == b or min(len(a), len(b)) >= 5 and 10 * matched(a, b) >= 4 * (len(a) + len(b)):
                group = [group[j] if g == group[i] else g for g in group]
    kept = {min(i for i, h in enumerate(group) if h == g) for g in group}
    docs = spark.createDataFrame([(i, " ".join(x), "x") for i, x in enumerate(lines)], "doc_id long, text string, lines_dropped string")
    out = fl.without_repeated_lines(spark, docs)
    assert out.columns == ["doc_id", "text", "lines_dropped"]
    assert {r["doc_id"] for r in out.collect() if r["lines_dropped"] == 0} == kept


def pairs_without_an_equal_byte():
    """(doc_id, line) of pairs of like lines whose SimHashes are near but differ in every byte."""
    rng = random.Random(4)
    rows = []
    while len(rows) < 24:
        line = [f"w{rng.randrange(400)}" for _ in range(12)]
        pair = [line, [*line[:5], f"w{rng.randrange(400)}", *line[6:]]]
        words, at = hash_words(pa.array([" ".join(x) for x in pair]))
        a, b = simhash_runs(words, at[:-1], at[1:])
        if (np.array([a ^ b]).view(np.uint8) != 0).all() and np.bitwise_count(a ^ b) <= 14:
            rows += [(len(rows) + i, " ".join(x)) for i, x in enumerate(pair)]
    return rows


@pytest.mark.parametrize("task_lines", [2048, 0])
def test_result_does_not_depend_on_how_common_words_are(spark, monkeypatch, task_lines):
    monkeypatch.setattr(fl, "TASK_LINES", task_lines)
    rows = pairs_without_an_equal_byte()
    out = fl.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["lines_dropped"] for r in out} == {i: i % 2 for i, _ in rows}


def test_lines_of_one_repeated_word_are_compared(spark):
    rows = [(1, "ha ha ha ha ha ha"), (2, "ha ha ha ha ha ha ha"), (3, "no ha ha ha ha ha ha"), (4, "no no no no no")]
    out = fl.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["lines_dropped"] for r in out} == {1: 0, 2: 1, 3: 1, 4: 0}


def test_simhash_of_very_long_and_short_runs_agree_with_counting():
    words = np.random.default_rng(1).integers(0, 2**63, 90_000, dtype=np.uint64)
    ends = np.array([7, 40, 80_000, 90_000])
    starts = np.array([0, 7, 40, 80_000])
    for start, end, got in zip(starts, ends, simhash_runs(words, starts, ends).tolist()):
        for bit in (0, 31, 63):
            ones = int(((words[start:end] >> np.uint64(bit)) & np.uint64(1)).sum())
            assert (got >> bit) & 1 == (ones > (end - start) // 2)


def test_one_occurrence_of_every_line_group_stays(spark):
    rng = random.Random(3)
    long = [rng.choice(["ash", "birch", "cedar", "elm", "fir", "oak", "pine", "yew"]) + str(rng.randrange(99)) for _ in range(120)]
    near = long[:60] + ["changed"] + long[61:]
    rows = [
        (1, "Read all about our terms here.\nfirst text of its own, unlike others\nYes.", "x"),
        (2, "Yes.\nread ALL about our terms, here\nsecond document with one more line", "x"),
        (3, " ".join(long) + "\nYes.", "x"), (4, " ".join(near), "x"),
        (5, "twice the same line in one\n\ntwice the same line in one", "x"),
        (6, None, "x"), (7, "", "x"), (8, "\n\n", None), (None, "twice the same line in one\nno id here but words of its own", "x"),
        (1, "Read all about our terms here.\nfirst text of its own, unlike others\nYes.", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    out = fl.without_repeated_lines(spark, docs)
    assert out.columns == ["doc_id", "text", "node", "lines_dropped"]
    got = out.collect()
    assert len(got) == len(rows)
    text = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in got}
    assert text[1] == (rows[0][1], 0)
    assert text[2] == ("second document with one more line", 2)
    assert text[3] == (" ".join(long), 1)
    assert text[4] == ("", 1)
    assert text[5] == ("twice the same line in one\n", 1)
    assert text[6] == (None, 0) and text[7] == ("", 0) and text[8] == ("\n\n", 0)
    assert text[None] == ("no id here but words of its own", 1)


def test_empty_table(spark):
    assert fl.without_repeated_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
