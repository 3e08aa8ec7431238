"""Drug mentions and journal diversity maintained over streams of publications.

Articles and trials arrive as Parquet files in two source folders; the drug
dictionary is a static table joined to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexicart import schemas
from lexicart.operators.mentions import mentions
from lexicart.sources.tables import publications


def publication_stream(
    spark: SparkSession, articles_dir: str, trials_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Articles and trials read as streams of Parquet files, as one publication stream."""
    def read(path: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    return publications(read(articles_dir, schemas.ARTICLES), read(trials_dir, schemas.CLINICAL_TRIALS))


AVAILABLE_NOW = {"availableNow": True}


def start_drug_mentions_stream(
    spark: SparkSession,
    drugs: DataFrame,
    articles_dir: str,
    trials_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining the mentions table at ``out_dir``; ``trigger`` as for ``DataStreamWriter.trigger``.

    The Parquet file sink commits each micro-batch's files in its log, so a
    restart from ``checkpoint_dir`` continues after the last committed batch.
    """
    found = mentions(drugs, publication_stream(spark, articles_dir, trials_dir, max_files_per_trigger))
    return (
        found.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(out_dir)
    )


def run_drug_mentions_stream(
    spark: SparkSession,
    drugs: DataFrame,
    articles_dir: str,
    trials_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all publication files present now into the mentions table; return the table."""
    start_drug_mentions_stream(
        spark, drugs, articles_dir, trials_dir, out_dir, checkpoint_dir, AVAILABLE_NOW, max_files_per_trigger
    ).awaitTermination()
    return spark.read.schema(schemas.MENTIONS).parquet(out_dir)


def start_journal_diversity_stream(
    spark: SparkSession,
    drugs: DataFrame,
    articles_dir: str,
    trials_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining the distinct (journal, drug) links at ``out_dir``.

    Deduplication state lives in the checkpoint, and each link reaches the
    file sink once, so counting links per journal never double counts.
    """
    found = mentions(drugs, publication_stream(spark, articles_dir, trials_dir, max_files_per_trigger))
    links = (
        found.where(F.col("journal").isNotNull())
        .select(F.col("journal").alias("journal_name"), "atccode")
        .dropDuplicates(["journal_name", "atccode"])
    )
    return (
        links.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(out_dir)
    )


def journal_diversity_of_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct drugs per journal from the links table of a journal diversity stream."""
    saved = spark.read.schema("journal_name string, atccode string").parquet(out_dir)
    return saved.groupBy("journal_name").agg(F.count_distinct("atccode").alias("n_drugs"))


def run_journal_diversity_stream(
    spark: SparkSession,
    drugs: DataFrame,
    articles_dir: str,
    trials_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all publication files present now; return drugs per journal."""
    start_journal_diversity_stream(
        spark, drugs, articles_dir, trials_dir, out_dir, checkpoint_dir, AVAILABLE_NOW, max_files_per_trigger
    ).awaitTermination()
    return journal_diversity_of_links(spark, out_dir)
