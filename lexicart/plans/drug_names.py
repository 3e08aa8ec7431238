"""Finding drug names that the dictionary lacks, by how drug names are spelled.

Known names are the only examples there are: a title word that is not in the
dictionary may be a drug or not.  Models therefore learn to tell known names
from all other words by their runs of two to four characters, and every word
is scored by a model that has not seen it, or a missing drug would be learned
as no drug.  Words in more titles than nearly any known name score 0: they are
everyday words.  Known names are scored in the same way, and the score from
which a word is a candidate is the one that nearly all of them reach.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicart.plans.ingest_jobs import title_terms
from lexicart.session import RunTables
from lexicart.sources.tables import load_catalogue

# The share of known names that would be candidates.
FOUND_SHARE = 0.95
FOLDS = 3


def character_runs(word: str) -> Column:
    """All runs of two to four characters of a word with its ends marked."""
    marked = F.concat(F.lit("^"), F.col(word), F.lit("$"))
    runs = [
        F.transform(F.sequence(F.lit(1), F.length(marked) - (n - 1)), lambda i: F.substring(marked, i, F.lit(n)))
        for n in (2, 3)
    ]
    four = F.when(
        F.length(marked) >= 4,
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - 3, F.lit(1))), lambda i: F.substring(marked, i, F.lit(4))),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(*runs, four)


def score_terms(tables: RunTables, terms: DataFrame, names: DataFrame) -> DataFrame:
    """Title words ``terms`` (term, n_rows) that are not in ``names`` (term), with a score and ``is_candidate``.

    Without known names there are no candidates.
    """
    usual = terms.join(names, "term", "left_semi").agg(F.percentile("n_rows", F.lit(0.99)).alias("n")).first()["n"]
    terms = terms.join(names, "term", "left_anti")
    fold = F.pmod(F.xxhash64("term"), F.lit(FOLDS)).alias("fold")
    columns = ["term", fold, character_runs("term").alias("runs")]
    known = names.select(*columns, F.lit(1.0).alias("label"))
    examples = tables.save(known.unionByName(terms.select(*columns, F.lit(0.0).alias("label"))))
    size = {(r["fold"], r["label"]): r["count"] for r in examples.groupBy("fold", "label").count().collect()}
    scored = None
    for left_out in range(FOLDS):
        named, others = (sum(n for (f, label), n in size.items() if f != left_out and label == x) for x in (1.0, 0.0))
        if named == 0 or others == 0:
            return terms.withColumn("score", F.lit(0.0)).withColumn("is_candidate", F.lit(False))
        weight = F.when(F.col("label") == 1, others / named).otherwise(1.0)
        model = Pipeline(stages=[
            HashingTF(inputCol="runs", outputCol="features", numFeatures=1 << 15, binary=True),
            LogisticRegression(weightCol="weight", maxIter=40, regParam=0.01),
        ]).fit(examples.where(F.col("fold") != left_out).withColumn("weight", weight))
        own = model.transform(examples.where(F.col("fold") == left_out))
        own = own.select("term", "label", vector_to_array("probability")[1].alias("score"))
        scored = own if scored is None else scored.unionByName(own)
    scored = tables.save(scored)
    least = scored.where("label = 1").agg(F.percentile("score", F.lit(1 - FOUND_SHARE)).alias("s")).first()["s"]
    found = terms.join(scored.where("label = 0").select("term", "score"), "term")
    if usual is not None:
        found = found.withColumn("score", F.when(F.col("n_rows") > usual, 0.0).otherwise(F.col("score")))
    return found.withColumn("is_candidate", F.col("score") >= F.lit(max(least, 1e-9)))


def unlisted_drug_candidates(spark: SparkSession, data_dir: str, hide_every: int = 5) -> DataFrame:
    """Title words that are probably drugs missing from the dictionary.

    (term, n_rows, score, is_candidate, in_dictionary) for every word that is
    not a known name.  To measure how many drugs are found, every fifth name
    is hidden from the model and marked ``in_dictionary`` in the result.
    """
    tables = RunTables(spark, "unlisted_drug_candidates")
    cat = load_catalogue(spark, data_dir)
    names = cat.drugs.where(F.col("drug").rlike(r"^[A-Z0-9]+\z")).select("drug").distinct()
    place = F.row_number().over(Window.orderBy("drug"))
    names = tables.save(names.select(F.lower("drug").alias("term"), (place % hide_every == 0).alias("hidden")))
    visible, hidden = names.where("NOT hidden").select("term"), names.where("hidden").select("term", F.lit(True).alias("known"))
    terms = tables.save(title_terms(cat.publications()))
    scored = score_terms(tables, terms, visible).join(hidden, "term", "left")
    return scored.select("term", "n_rows", "score", "is_candidate", F.coalesce("known", F.lit(False)).alias("in_dictionary"))
