"""Money arithmetic: exact decimal amounts and sums, reported as double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: str = "prod_price", qty: str = "prod_qty") -> Column:
    """Exact amount of a sales line, null when price or quantity is null."""
    return F.col(price) * F.col(qty)


def revenue(amount: Column) -> Column:
    """Exact decimal sum of amounts (nulls skipped, null if none left) as double."""
    return F.sum(amount).cast("double")


def revenue_if(cond: Column, amount: Column) -> Column:
    """Sum of the amounts of the rows meeting ``cond``; null when none."""
    return F.sum(F.when(cond, amount)).cast("double")
