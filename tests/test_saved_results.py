"""Published documents and loads: whole after every run, unchanged by a stopped one."""

from __future__ import annotations

import datetime
import glob
import json
import tempfile
from decimal import Decimal

import pytest

from lexicart import schemas
from lexicart.plans import mention_jobs
from lexicart.plans.sales_load import SalesStore
from lexicart.sources import graph_document
from lexicart.sources.manifest import Manifest
from tests.fixtures import DRUGS, write_tables


def folder():
    return tempfile.mkdtemp(prefix="lexicart-test-")


def joined(path):
    parts = sorted(glob.glob(f"{path}/part-*"))
    return "".join(open(f, encoding="utf-8", newline="").read() for f in parts)


def as_dict(rows):
    return {r["id"]: r.asDict(recursive=True) for r in rows}


def test_document_files_join_to_one_json_document(spark):
    data, out = write_tables(spark, folder()), folder()
    rows = mention_jobs.mention_graph_json_export(spark, data, out).collect()
    graph = as_dict(mention_jobs.mention_graph(spark, data).collect())
    assert as_dict(rows) == graph and len(rows) == len(DRUGS)
    text = joined(graph_document.current_document(spark, out))
    document = json.loads(text)
    assert list(document) == ["drugs"] and {d["id"]: d for d in document["drugs"]} == graph
    assert text == "\n".join(['{"drugs": [', *(
        json.dumps(d, sort_keys=True, ensure_ascii=False, separators=(",", ":")) + "," * (i + 1 < len(graph))
        for i, d in enumerate(document["drugs"])
    ), "]}", ""])


def test_document_of_an_empty_dictionary_and_of_many_files(spark, sf0001):
    empty, out = write_tables(spark, folder(), drugs=[]), folder()
    assert mention_jobs.mention_graph_json_export(spark, empty, out).count() == 0
    assert json.loads(joined(graph_document.current_document(spark, out))) == {"drugs": []}
    # A later save replaces the document.
    graph = mention_jobs.mention_graph(spark, sf0001).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = graph_document.save_document(spark, graph, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert path == graph_document.current_document(spark, out)
    assert len(glob.glob(f"{path}/part-*")) > 1
    assert {d["id"]: d for d in json.loads(joined(path))["drugs"]} == as_dict(graph.collect())


def test_failed_save_keeps_the_document(spark):
    out = folder()
    path = graph_document.save_document(spark, mention_jobs.mention_graph(spark, write_tables(spark, folder())), out)
    with pytest.raises(Exception, match="name"):
        mention_jobs.mention_graph_json_export(spark, write_tables(spark, folder(), drugs=[("X01", "two words")]), out)
    assert graph_document.current_document(spark, out) == path


DAY = datetime.datetime(2021, 3, 4, 23, 59, 59)
NEXT = datetime.datetime(2021, 3, 5, 0, 0, 0)
LINES = [
    ("3/4/21", 1, 7, 100, Decimal("2.50"), 2, DAY),
    ("3/4/21", 1, 7, 100, Decimal("2.50"), 2, DAY),
    ("3/4/21", 1, 7, 100, Decimal("2.50"), None, DAY),
    ("3/4/21", 1, 7, 100, Decimal("2.50"), None, DAY),
    ("13/32/21", 2, 7, 100, Decimal("1.00"), 1, DAY),
    ("13/32/21", 2, 7, 100, Decimal("1.00"), 1, DAY),
    (None, 3, 7, 100, Decimal("1.00"), 1, DAY),
    ("3/1/21", 4, 8, 999, None, 1, NEXT),
]
REPORT = [(datetime.date(2021, 3, 4), 7, 3, 2, 2, 5.0), (datetime.date(2021, 3, 5), 1, 0, 0, 1, None)]


def state(store):
    return [sorted(map(tuple, store.read(t).collect()), key=str) for t in ("clean", "rejected", "days")]


def report(store):
    days = store.read("days").select("load_day", "n_received", "n_repeats", "n_rejected", "n_loaded", "ventes")
    return sorted(map(tuple, days.collect()))


def test_days_are_loaded_once_however_often(spark, monkeypatch):
    lines = spark.createDataFrame(LINES, schemas.SHOP_TRANSACTIONS)
    store = SalesStore(spark, folder())
    assert store.read("clean").count() == 0
    store.load(lines)
    first = state(store)
    assert report(store) == REPORT
    assert [len(rows) for rows in first] == [3, 2, 2]
    assert {r["date"] for r in store.read("clean").collect()} == {datetime.date(2021, 3, 4), datetime.date(2021, 3, 1)}
    store.load(lines)
    assert state(store) == first

    # A load that stops before it is published changes nothing, and can be repeated.
    changed = spark.createDataFrame([("3/5/21", 5, 8, 100, Decimal("3.00"), 1, NEXT)], schemas.SHOP_TRANSACTIONS)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Manifest, "publish", stop)
        with pytest.raises(RuntimeError):
            store.load(changed)
    assert state(store) == first
    store.load(changed)
    assert report(store) == [REPORT[0], (datetime.date(2021, 3, 5), 1, 0, 0, 1, 3.0)]
