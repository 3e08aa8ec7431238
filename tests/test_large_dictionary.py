"""Mentions are the same whether or not the dictionary fits a broadcast."""

from __future__ import annotations

from lexicart.operators.matching import find_mentions


def test_shuffled_join_finds_the_same_mentions(spark):
    terms = [(f"C{i}", f"TERM{i}") for i in range(40)] + [("D1", "--"), ("D2", "A-B"), ("D3", None), ("C1", "TERM1")]
    texts = [(i, f"about term{i % 50} and a-b") for i in range(60)] + [(60, "dash -- here"), (61, None), (62, "")]
    drugs = spark.createDataFrame(terms, "atccode string, drug string")
    titles = spark.createDataFrame(texts, "line_no long, title string")
    small = sorted(tuple(r) for r in find_mentions(titles, drugs).collect())
    large = sorted(tuple(r) for r in find_mentions(titles, drugs, broadcast_rows=1, broadcast_bytes=1).collect())
    assert small == large and any(r[-1] == "--" for r in small) and len(small) > 100
