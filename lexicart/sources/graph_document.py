"""The mention graph as one JSON document, written in parallel over ordered files.

The files of a document, joined in name order, hold ``{"drugs": [...]}`` with
one drug per line and keys in alphabetical order at every level.  Each save
writes to a folder of its own and is then published (see ``manifest``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart import schemas
from lexicart.sources.manifest import Manifest

_HEAD, _FOOT = '{"drugs": [', "]}"
_PART = "document"


def _sorted_entries(column: str, *fields: str) -> Column:
    return F.transform(column, lambda r: F.struct(*(r[f].alias(f) for f in sorted(fields)))).alias(column)


def document_lines(graph: DataFrame) -> DataFrame:
    """(place, id, value): the document's lines, in the order of place and id."""
    drug = F.struct(
        _sorted_entries("article_references", *schemas.ARTICLE_REF.fieldNames()),
        _sorted_entries("clinical_trial_references", *schemas.TRIAL_REF.fieldNames()),
        "id",
        _sorted_entries("journal_references", *schemas.JOURNAL_REF.fieldNames()),
        "name",
    )
    last = graph.agg(F.max("id")).first()[0]
    comma = F.when(F.col("id") == F.lit(last), "").otherwise(",")
    drugs = graph.select(
        F.lit(1).alias("place"), "id", F.concat(F.to_json(drug, {"ignoreNullFields": "false"}), comma).alias("value")
    )
    ends = graph.sparkSession.createDataFrame([(0, None, _HEAD), (2, None, _FOOT)], drugs.schema)
    return ends.unionByName(drugs)


def save_document(spark: SparkSession, graph: DataFrame, folder: str) -> str:
    """Save ``graph`` as the current document of ``folder`` and return where its files are.

    ``graph`` is read more than once and has one row per id.
    """
    manifest = Manifest(spark, folder)
    run = manifest.new_run()
    path = f"{manifest.folder}/documents/{run}"
    document_lines(graph).orderBy("place", "id").select("value").write.text(path)
    manifest.publish(run, spark.createDataFrame([(_PART,)], "part string"))
    return path


def current_document(spark: SparkSession, folder: str) -> str | None:
    """Where the files of the current document of ``folder`` are, or None before the first save."""
    manifest = Manifest(spark, folder)
    run = manifest.run_of(_PART)
    return run and f"{manifest.folder}/documents/{run}"


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Graph rows of a saved document, each file read by tasks of its own."""
    lines = spark.read.text(path).where(~F.col("value").isin(_HEAD, _FOOT))
    text = F.regexp_replace("value", ",$", "")
    return lines.select(F.from_json(text, schemas.GRAPH, {"mode": "FAILFAST"}).alias("drug")).select("drug.*")
