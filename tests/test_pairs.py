"""Pairs of group members, on groups built by the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexicart.operators.pairs import pairs_within


def test_every_pair_once_in_order(spark):
    groups = spark.createDataFrame([([1, 2, 3],), ([7],), ([],), (None,)], "p array<long>")
    assert sorted(map(tuple, pairs_within(groups, "p", "a", "b").collect())) == [(1, 2), (1, 3), (2, 3)]


def test_group_of_thousands(spark):
    groups = spark.range(1).select(F.sequence(F.lit(1), F.lit(3000)).alias("p"))
    row = pairs_within(groups, "p", "a", "b").agg(F.count("*").alias("n"), F.min(F.expr("b - a")).alias("least")).first()
    assert tuple(row) == (3000 * 2999 // 2, 1)
