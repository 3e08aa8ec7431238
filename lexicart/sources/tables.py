"""Parquet tables of a data folder, read with declared schemas.

Each table is a folder (or file) named ``<table>.parquet`` holding any number
of Parquet files.  Reading with the declared schema keeps codes as text and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart import schemas
from lexicart.sources import csv_files

ARTICLE = "article"
TRIAL = "clinical_trial"


def table_path(data_dir: str, name: str) -> str:
    """The Parquet folder or file of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def articles_as_publications(articles: DataFrame) -> DataFrame:
    """Articles in the publication layout, kind 'article'."""
    return articles.select(
        F.lit(ARTICLE).alias("kind"), "line_no", "id", "title", "date", "journal"
    )


def trials_as_publications(trials: DataFrame) -> DataFrame:
    """Trials in the publication layout, kind 'clinical_trial', scientific_title as title."""
    return trials.select(
        F.lit(TRIAL).alias("kind"),
        "line_no",
        "id",
        F.col("scientific_title").alias("title"),
        "date",
        "journal",
    )


def publications(articles: DataFrame, trials: DataFrame) -> DataFrame:
    """Articles and trials as one table with a ``kind`` column; repeats kept."""
    return articles_as_publications(articles).unionByName(trials_as_publications(trials))


@dataclass(frozen=True)
class Catalogue:
    """The three inputs of the mention jobs, loaded lazily with declared schemas."""

    drugs: DataFrame
    articles: DataFrame
    clinical_trials: DataFrame

    def publications(self) -> DataFrame:
        return publications(self.articles, self.clinical_trials)

    def register(self) -> None:
        """Register the tables as temporary views under their own names."""
        self.drugs.createOrReplaceTempView("drugs")
        self.articles.createOrReplaceTempView("articles")
        self.clinical_trials.createOrReplaceTempView("clinical_trials")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "drugs": self.drugs,
            "articles": self.articles,
            "clinical_trials": self.clinical_trials,
        }


def load_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """The dictionary, articles and trials of ``data_dir`` with declared schemas."""
    return Catalogue(
        drugs=read_table(spark, data_dir, "drugs"),
        articles=read_table(spark, data_dir, "articles"),
        clinical_trials=read_table(spark, data_dir, "clinical_trials"),
    )


def load_catalogue_csv(
    spark: SparkSession, drugs_path: str, articles_path: str, trials_path: str, folder: str
) -> Catalogue:
    """The catalogue from CSV files as delivered, publications numbered in file order.

    ``folder`` receives the numbered publication rows (written once).
    """
    drugs = csv_files.read_csv_table(spark, drugs_path, csv_files.DRUGS_FILE)
    articles = csv_files.with_line_numbers(
        spark, csv_files.read_csv_table(spark, articles_path, csv_files.ARTICLES_FILE), f"{folder}/articles"
    )
    trials = csv_files.with_line_numbers(
        spark, csv_files.read_csv_table(spark, trials_path, csv_files.TRIALS_FILE), f"{folder}/trials"
    )
    return Catalogue(
        drugs=drugs,
        articles=articles.select(*schemas.ARTICLES.fieldNames()),
        clinical_trials=trials.select(*schemas.CLINICAL_TRIALS.fieldNames()),
    )
