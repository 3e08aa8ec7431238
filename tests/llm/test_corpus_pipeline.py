"""All stages in a row over made-up documents with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from lexicart.llm import fuzzy_lines
from tests.llm.test_fuzzy_lines import pairs_without_an_equal_byte

DOCS = "doc_id long, text string, lang string, source string, n_chars long, is_toxic string"


def write(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    rows = [(i, text(120) + (" vile insult " * 5 if i % 4 == 0 else "")) for i in range(120)]
    item = text(40)
    copy = rows[1][1].split()
    copy[60] = "changed"
    odd = [(200, " ".join(copy)), (201, f"{text(50)} {item} {text(50)}"), (202, None), (203, ""), (204, rows[3][1]), rows[5], rows[5]]
    docs = [(i, t, None, "s", None, "x") for i, t in rows + odd]
    data = write(spark, tmp_path, docs, [(i, 1, int(i % 4 == 0)) for i in range(0, 120)], [(1, item), (2, None)])
    kept = spark.read.parquet(f"{data}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, data)
        assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    ids = sorted(r["doc_id"] for r in kept.collect())
    # An empty text stands for the missing one and for those whose only line repeats.
    assert [i for i in ids if i < 200] == [i for i in range(120) if i % 4]
    assert 201 not in ids and len([i for i in ids if i >= 200]) == 1
    packed = corpus_pipeline.run(spark, data)
    assert sorted({r["doc_id"] for r in packed.collect()}) == ids


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [], [])).count() == 0


@pytest.mark.parametrize("task_lines", [2048, 0])
def test_line_stage_does_not_depend_on_how_common_words_are(spark, monkeypatch, task_lines):
    monkeypatch.setattr(fuzzy_lines, "TASK_LINES", task_lines)
    rows = pairs_without_an_equal_byte()
    docs = spark.createDataFrame([(i, text, "en", "web", len(text), None) for i, text in rows], DOCS)
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {i: "" if i % 2 else text for i, text in rows}
