"""Names hidden from the dictionary are found again among the title words."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexicart.plans.drug_names import character_runs, unlisted_drug_candidates


def test_character_runs(spark):
    words = spark.createDataFrame([("abc",), ("é",)], "word string")
    assert [r[0] for r in words.select(character_runs("word")).collect()] == [
        ["^a", "ab", "bc", "c$", "^ab", "abc", "bc$", "^abc", "abc$"], ["^é", "é$", "^é$"],
    ]


def test_hidden_names_are_candidates(spark, sf001):
    found = unlisted_drug_candidates(spark, sf001)
    hidden, rows = F.col("in_dictionary"), F.col("n_rows")
    got = found.agg(
        F.avg(F.when(hidden, F.col("is_candidate").cast("int"))).alias("found"),
        (F.sum(F.when(~hidden & F.col("is_candidate"), rows)) / F.sum(F.when(~hidden, rows))).alias("others"),
        F.min("score").alias("low"), F.max("score").alias("high"), F.count_if(hidden).alias("n"),
    ).first()
    assert got["n"] > 10 and got["found"] >= 0.8 and (got["others"] or 0) <= 0.1, got
    assert 0 <= got["low"] <= got["high"] <= 1
