"""Inputs that only look right: made-up feed bodies, names and CSV fields."""

from __future__ import annotations

import pytest

from lexicart.plans.ingest_jobs import publications_from_csv
from lexicart.functions.text import VALID_TERM
from lexicart.sources.json_feed import parse_feed
from lexicart.streaming.graph_updates import GraphStore
from pyspark.sql import functions as F

ONE = '{"id": 1, "title": "a", "date": "2020-01-01", "journal": "J"}'


def test_feed_bodies_hold_one_array_and_nothing_else(spark):
    bodies = {
        "one": f"[{ONE}]", "comma": f"[{ONE},\n]\n", "empty": "[]", "two arrays": f"[{ONE}][{ONE}]",
        "text after": f"[{ONE}] text", "single quotes": "[{'id': 1}]", "cut": f"[{ONE}", "object": ONE, "null": None,
    }
    articles, rejected = parse_feed(spark.createDataFrame(list(bodies.items()), "path string, body string"))
    assert {r["path"] for r in rejected.collect()} == set(bodies) - {"one", "comma", "empty"}
    assert {r["path"] for r in articles.collect()} == {"one", "comma"}


def test_name_pattern_covers_the_whole_name(spark):
    names = spark.createDataFrame([("AB-1",), ("AB-1\n",), ("ab",)], "name string")
    assert [r[0] for r in names.select(F.rlike("name", F.lit(VALID_TERM))).collect()] == [True, False, False]


def test_quoted_line_breaks_in_csv_exports(spark, tmp_path):
    for name, title in (("a", "title"), ("t", "scientific_title")):
        (tmp_path / name).mkdir()
        order = f"id,{title},date,journal,line_no"
        (tmp_path / name / "f.csv").write_text(f'{order}\n1,"two\nlines ""x""",2020-01-01,J,1\n')
    rows = publications_from_csv(spark, str(tmp_path / "a"), str(tmp_path / "t")).collect()
    assert [r["title"] for r in rows] == ['two\nlines "x"'] * 2


def test_a_stopped_batch_can_be_applied_again(spark, tmp_path, monkeypatch):
    drugs = spark.createDataFrame([("A1", "ABC")], "atccode string, drug string")
    columns = "line_no long, id string, {} string, date string, journal string"
    articles = spark.createDataFrame([(1, "1", "abc", "2020-01-01", "J")], columns.format("title"))
    trials = spark.createDataFrame([], columns.format("scientific_title"))
    store = GraphStore(spark, str(tmp_path / "store"))

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr("lexicart.streaming.graph_updates.graph_files.write_graph", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.apply(drugs, articles, trials, "b1")
    assert [len(r["article_references"]) for r in store.apply(drugs, articles, trials, "b1").collect()] == [1]
