"""Pairs of the items of a group, such as the products of an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within(groups: DataFrame, items: str, a: str, b: str) -> DataFrame:
    """(a, b) for every two elements of the array column ``items``, the earlier one as ``a``.

    One element is exploded first and the elements after it next, so no row
    ever holds all pairs of a large group.
    """
    first = groups.select(items, F.posexplode(items).alias("_at", a))
    return first.select(a, F.explode(F.slice(items, F.col("_at") + 2, F.size(items))).alias(b))
