"""Loading and profiling publication inputs: catalogue, feeds, CSV, dates, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart import session
from lexicart.functions.dates import publication_date_parts
from lexicart.functions.text import WORD_RUN
from lexicart.operators.mentions import mentions
from lexicart.sources import csv_files
from lexicart.sources.json_feed import parse_feed
from lexicart.sources.tables import (
    articles_as_publications,
    load_catalogue,
    read_table,
    trials_as_publications,
)


def catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and register the dictionary, articles and trials; one summary row per table."""
    cat = load_catalogue(spark, data_dir)
    cat.register()
    rows = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in cat.tables().items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def parquet_publications_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and trials as one publication table with a ``kind`` column."""
    return load_catalogue(spark, data_dir).publications()


def repartition_input(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Flat mentions computed after hash-partitioning publications into ``partitions``.

    The partition count (default: the session's shuffle partitions) spreads
    the matching work; it never changes the result.
    """
    cat = load_catalogue(spark, data_dir)
    keys = ("kind", "line_no")
    pubs = cat.publications()
    pubs = pubs.repartition(partitions, *keys) if partitions else pubs.repartition(*keys)
    return mentions(cat.drugs, pubs, spread_texts=False)


def articles_json_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Flat article rows of the JSON feed files; unparsable files go to a rejected table."""
    folder = folder or session.run_folder(spark, "articles_json_ingest")
    articles, rejected = parse_feed(read_table(spark, data_dir, "article_files"), folder)
    rejected.write.parquet(f"{folder}/rejected_files")
    return articles


def publications_from_csv(spark: SparkSession, articles_path: str, trials_path: str) -> DataFrame:
    """Publication rows from CSV exports of articles and trials (declared schemas).

    Quoted fields may hold line breaks, so each file is read by one task.
    """
    arts = csv_files.read_publication_csv(spark, articles_path, csv_files.ARTICLE_CSV, multiline=True)
    trials = csv_files.read_publication_csv(spark, trials_path, csv_files.TRIAL_CSV, multiline=True)
    return articles_as_publications(arts).unionByName(trials_as_publications(trials))


def publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every publication's date text with the calendar date and the form that fitted."""
    pubs = load_catalogue(spark, data_dir).publications()
    date, form = publication_date_parts("date")
    return pubs.select("kind", "line_no", F.col("date").alias("date_text"), date.alias("date"), form.alias("form"))


def quarantine(drugs: DataFrame, pubs: DataFrame) -> DataFrame:
    """(kind, line_no, problem, mentioned) for each publication row and problem."""
    date, _ = publication_date_parts("date")
    problems = F.array(
        F.when(F.col("title").isNull() | F.col("title").rlike(r"(?U)^\s*$"), F.lit("title_missing")),
        F.when(date.isNull(), F.lit("date_unreadable")),
        F.when(F.col("journal").isNull(), F.lit("journal_missing")),
        F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("id_missing")),
    )
    # Only rows with a problem are matched and joined.
    bad = pubs.withColumn("problems", F.filter(problems, lambda p: p.isNotNull())).where(F.size("problems") > 0)
    flagged = bad.select("kind", "line_no", F.explode("problems").alias("problem"))
    mentioned = mentions(drugs, bad).select("kind", "line_no").distinct().withColumn("mentioned", F.lit(True))
    return flagged.join(mentioned, ["kind", "line_no"], "left").select(
        "kind", "line_no", "problem", F.coalesce("mentioned", F.lit(False)).alias("mentioned")
    )


def publication_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publication rows with missing or unreadable fields, written to their own table."""
    cat = load_catalogue(spark, data_dir)
    path = f"{folder or session.run_folder(spark, 'publication_quarantine')}/quarantine"
    quarantine(cat.drugs, cat.publications()).write.parquet(path)
    return spark.read.parquet(path)


def trial_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials split over two consecutive rows, shown rejoined.

    Only candidate rows (first halves: id, no journal; second halves: no id,
    no date) take part in the equi-join on the next line number.
    """
    trials = read_table(spark, data_dir, "clinical_trials")
    first = trials.where(F.col("id").isNotNull() & F.col("journal").isNull()).select(
        F.col("line_no").alias("first_line_no"), "id", F.col("scientific_title").alias("t1"), "date"
    )
    second = trials.where(F.col("id").isNull() & F.col("date").isNull()).select(
        (F.col("line_no") - 1).alias("first_line_no"), F.col("scientific_title").alias("t2"), "journal"
    )
    joined = first.join(second, "first_line_no")
    return joined.select(
        "first_line_no",
        "id",
        F.concat(F.coalesce("t1", F.lit("")), F.lit(" "), F.coalesce("t2", F.lit(""))).alias("title"),
        "date",
        "journal",
    )


def duplicate_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of publication rows with identical id, title, date and journal."""
    pubs = load_catalogue(spark, data_dir).publications()
    groups = pubs.groupBy("kind", "id", "title", "date", "journal").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_rows")
    )
    return groups.where(F.col("n_rows") > 1).select(
        "kind", "first_line_no", "n_rows", "id", "title", "date", "journal"
    )


def journal_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal names equal after trimming white space and lower-casing."""
    pubs = load_catalogue(spark, data_dir).publications().where(F.col("journal").isNotNull())
    norm = F.lower(F.regexp_replace("journal", r"(?U)^\s+|\s+$", ""))
    groups = pubs.groupBy(norm.alias("norm_name")).agg(
        F.array_sort(F.collect_set("journal")).alias("variants"), F.count(F.lit(1)).alias("n_rows")
    )
    return groups.where(F.size("variants") > 1)


def title_terms(pubs: DataFrame) -> DataFrame:
    """(term, n_rows): every lower-case word of the titles with the number of rows that hold it."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(WORD_RUN), 0), F.lower))
    return pubs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_rows"))


def frequent_title_terms(spark: SparkSession, data_dir: str, min_share: float = 0.002) -> DataFrame:
    """Lower-cased title words found in at least ``min_share`` of publication rows.

    Counts are exact: each row's distinct words are counted with map-side
    combining, so the shuffle carries one partial count per word and task.
    """
    pubs = load_catalogue(spark, data_dir).publications()
    n = pubs.count()
    return title_terms(pubs).where(F.col("n_rows") >= F.lit(min_share * n))


