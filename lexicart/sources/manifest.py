"""Publishing saved results by a manifest that is written last.

Every run writes its files to new folders and then adds one manifest file
that names them.  Readers follow the newest entry of each part, so a stopped
run leaves the published state as it was, and nothing saved earlier is ever
changed or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_ENTRY = "number long, part string, run string"


class Manifest:
    """The published parts of a folder; each part belongs to the run that published it last."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _entries(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_ENTRY).json(f"{self.folder}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def new_run(self) -> str:
        """A name for a run's folders that no other run has."""
        return uuid.uuid4().hex

    def latest(self) -> DataFrame:
        """(part, run) of every published part."""
        entries = self._entries()
        if entries is None:
            return self.spark.createDataFrame([], "part string, run string")
        return entries.groupBy("part").agg(F.max_by("run", "number").alias("run"))

    def run_of(self, part: str) -> str | None:
        """The run that published ``part`` last, or None."""
        row = self.latest().where(F.col("part") == part).first()
        return row["run"] if row else None

    def publish(self, run: str, parts: DataFrame) -> None:
        """Make all ``parts`` (part) those of ``run``, together or not at all."""
        entries = self._entries()
        last = None if entries is None else entries.agg(F.max("number")).first()[0]
        rows = parts.select(F.lit((last or 0) + 1).cast("long").alias("number"), "part", F.lit(run).alias("run"))
        # One file, so that no reader can see a part of it.
        rows.coalesce(1).write.mode("append").json(f"{self.folder}/manifest")
