"""Keyed upserts from micro-batches into a log of per-batch Parquet folders.

Each micro-batch writes its updated keys to ``<table>/batch=<id>`` with
overwrite, which makes a replay after a failure idempotent.  Reading the
table keeps, per key, the row of the highest batch id, so every batch
writes only what changed rather than rewriting the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to its own batch folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The latest row per key over all batch folders of an upsert table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.parquet(path)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
