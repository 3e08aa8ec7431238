"""The flat mentions table: one row per (dictionary row, publication row) mention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicart.functions.dates import publication_date
from lexicart.operators.matching import find_mentions


def mentions(
    drugs: DataFrame,
    publications: DataFrame,
    *,
    keep_date_text: bool = False,
    extra: tuple[str, ...] = (),
    spread_texts: bool = True,
) -> DataFrame:
    """Mentions of ``drugs`` in ``publications`` titles.

    Columns: atccode, drug, kind, line_no, title, date (parsed day first, null
    when unreadable), journal, ``date_text`` when asked for, then the
    publication columns named in ``extra``.  Dates are parsed after the join,
    so only mentioned rows are parsed.
    """
    pubs = publications.select(
        "kind", "line_no", "title", F.col("date").alias("date_text"), "journal", *extra
    )
    found = find_mentions(
        pubs, drugs.select("atccode", "drug"), text_col="title", term_col="drug", spread_texts=spread_texts
    )
    cols = [
        "atccode",
        "drug",
        "kind",
        "line_no",
        "title",
        publication_date("date_text").alias("date"),
        "journal",
    ]
    if keep_date_text:
        cols.append("date_text")
    return found.select(*cols, *extra)
