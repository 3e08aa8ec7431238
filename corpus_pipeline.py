"""Clean, deduplicate and pack a corpus for training a language model.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last returns their places in packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.llm import decontamination, fuzzy_lines, near_duplicates, packing, toxicity
from lexicart.session import RunTables


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier chain fitted on the labelled ones does not take for toxic."""
    chain = toxicity.fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    # The documents' columns travel in one struct, so none can clash with the classifier's.
    return chain.score(docs.select("text", F.struct("*").alias("row"))).where("NOT is_toxic").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with one occurrence left of every group of like lines."""
    kept = fuzzy_lines.without_repeated_lines(spark, docs, count=None)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate class."""
    return near_duplicates.one_of_each_class(spark, docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every token of the documents in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, saving the result of each."""
    tables = RunTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, data_dir))
    return docs
