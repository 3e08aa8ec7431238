"""A saved mention graph kept current as publication batches arrive.

The store holds numbered graph snapshots (JSON lines) and one commit marker
per applied batch.  Applying a batch builds the strict graph of the new
publications alone, merges it into the latest committed snapshot, writes
the next snapshot and only then commits the batch name.  A batch already
committed is skipped, and a run stopped before its commit is simply redone
(the snapshot folder is overwritten), so every batch is applied exactly once.

Reference lists are concatenated in batch order, so batches must arrive in
publication (line number) order for the lists to stay in that order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lexicart.operators import graph as G
from lexicart.plans.mention_jobs import mention_graph_from
from lexicart.sources import graph_files
from lexicart.sources.tables import Catalogue


class GraphStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[tuple[int, str]]:
        try:
            rows = self.spark.read.schema("version int, batch string").json(f"{self.root}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((r["version"], r["batch"]) for r in rows)

    def committed_batches(self) -> list[str]:
        return [b for _, b in self._commits()]

    def _snapshot(self, version: int) -> str:
        return f"{self.root}/graphs/v={version:06d}"

    def current(self) -> DataFrame | None:
        commits = self._commits()
        if not commits:
            return None
        return graph_files.read_graph(self.spark, self._snapshot(commits[-1][0]))

    def apply(self, drugs: DataFrame, articles: DataFrame, trials: DataFrame, batch: str) -> DataFrame:
        """Merge one batch of articles and trials into the saved graph, once."""
        commits = self._commits()
        if batch in {b for _, b in commits}:
            return self.current()
        version = (commits[-1][0] + 1) if commits else 1
        # A folder of its own for every attempt, so a stopped batch can be applied again.
        work = f"{self.root}/work/{batch}/v={version:06d}-{uuid.uuid4().hex}"
        batch_graph = mention_graph_from(self.spark, Catalogue(drugs, articles, trials), work)
        previous = self.current()
        merged = batch_graph if previous is None else G.merge(previous, batch_graph)
        graph_files.write_graph(merged, self._snapshot(version), mode="overwrite")
        marker = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(batch).alias("batch"))
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/v={version:06d}")
        return graph_files.read_graph(self.spark, self._snapshot(version))
