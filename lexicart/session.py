"""Where jobs keep intermediate and output tables.

Jobs that write tables (graph documents, stream checkpoints, quarantine
tables) put them under the shared folder named by the session's
``spark.checkpoint.dir``, which on a cluster must be storage every executor
can reach.  Only a local-mode session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="lexicart-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lexicart/{job}/{uuid.uuid4().hex}"



class RunTables:
    """Parquet tables of one run, under a fresh folder of the shared checkpoint root.

    Saving and rereading a table cuts its lineage, so a lost executor never
    recomputes earlier steps, and gives the optimizer its true size.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.n = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/t{self.n:05d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
