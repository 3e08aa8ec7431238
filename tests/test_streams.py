"""Streams and the incremental graph store on made-up files: restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

from lexicart import schemas
from lexicart.operators.sizing import spread
from lexicart.plans import mention_jobs as M
from lexicart.sources.tables import Catalogue
from lexicart.streaming import mention_streams
from lexicart.streaming.graph_updates import GraphStore
from tests.fixtures import ARTICLES, DRUGS, TRIALS, write_tables

D = decimal.Decimal


def append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_a_streamed_file_is_spread_over_all_cores(spark):
    root = tempfile.mkdtemp(prefix="lexicart-stream-")
    append(spark, [(i, f"title {i}") for i in range(200)], "line_no long, title string", os.path.join(root, "a"))
    stream = spread(spark.readStream.schema("line_no long, title string").parquet(os.path.join(root, "a")), 4)
    found = []
    query = stream.writeStream.foreachBatch(lambda batch, _: found.append((batch.rdd.getNumPartitions(), batch.count())))
    query.option("checkpointLocation", os.path.join(root, "ck")).trigger(availableNow=True).start().awaitTermination()
    assert found == [(4, 200)]


def test_mentions_stream_restarts_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="lexicart-stream-")
    drugs = spark.createDataFrame(DRUGS, schemas.DRUGS)
    arts, trials = os.path.join(root, "a"), os.path.join(root, "t")
    args = (arts, trials, os.path.join(root, "out"), os.path.join(root, "ck"))
    append(spark, ARTICLES[:3], schemas.ARTICLES, arts)
    append(spark, TRIALS, schemas.CLINICAL_TRIALS, trials)
    first = mention_streams.run_drug_mentions_stream(spark, drugs, *args).count()
    append(spark, ARTICLES[3:], schemas.ARTICLES, arts)
    mention_streams.run_drug_mentions_stream(spark, drugs, *args)
    final = mention_streams.run_drug_mentions_stream(spark, drugs, *args)
    batch = M.report_mentions(
        Catalogue(drugs, spark.createDataFrame(ARTICLES, schemas.ARTICLES), spark.createDataFrame(TRIALS, schemas.CLINICAL_TRIALS))
    )
    assert 0 < first < final.count()
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in batch.collect())


def test_graph_store_applies_each_batch_once(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="lexicart-fx-"))
    drugs = spark.createDataFrame(DRUGS, schemas.DRUGS)
    arts = spark.createDataFrame(ARTICLES, schemas.ARTICLES)
    trials = spark.createDataFrame(TRIALS, schemas.CLINICAL_TRIALS)
    store = GraphStore(spark, tempfile.mkdtemp(prefix="lexicart-store-"))
    low, high = arts.where("line_no <= 3"), arts.where("line_no > 3")
    store.apply(drugs, low, trials.where("line_no <= 1"), "b1")
    store.apply(drugs, low, trials.where("line_no <= 1"), "b1")
    store.apply(drugs, high, trials.where("line_no > 1"), "b2")
    assert store.committed_batches() == ["b1", "b2"]

    def rows(df):
        return sorted(
            (r["id"], [tuple(x) for x in r["article_references"]], [tuple(x) for x in r["clinical_trial_references"]],
             [tuple(x) for x in r["journal_references"]])
            for r in df.collect()
        )

    assert rows(store.current()) == rows(M.mention_graph(spark, folder))
