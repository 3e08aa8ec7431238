"""Whole-word matching, the mention graph and its strict rules on hand-made rows."""

from __future__ import annotations

import tempfile

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexicart.errors import DataQualityError
from lexicart.operators.matching import find_mentions
from lexicart.plans import mention_jobs as M
from tests.fixtures import ARTICLES, DRUGS, TRIALS, write_tables


def fixture_dir(spark, **overrides) -> str:
    return write_tables(spark, tempfile.mkdtemp(prefix="lexicart-fx-"), **overrides)


def simple_fold(s: str) -> str:
    """Unicode simple case folding, character by character."""
    out = []
    for ch in s:
        folded = ch.casefold()
        out.append(folded if len(folded) == 1 else ch.lower() if len(ch.lower()) == 1 else ch)
    return "".join(out)


def brute_force_mentions(text: str | None, term: str) -> bool:
    if text is None:
        return False
    pattern = r"(?<![\p{L}\p{N}_])" + regex.escape(simple_fold(term)) + r"(?![\p{L}\p{N}_])"
    return regex.search(pattern, simple_fold(text)) is not None


def test_simple_fold_reference():
    assert simple_fold("KORVEXALINE") == "korvexaline"
    assert simple_fold("ſ") == "s" and simple_fold("K") == "k"
    assert simple_fold("İ") != "i"


def test_fixture_graph(spark):
    graph = {r["id"]: r for r in M.mention_graph(spark, fixture_dir(spark)).collect()}
    assert set(graph) == {"X01", "X02", "007", "X04"}
    x01 = graph["X01"]
    assert [a["article_name"] for a in x01["article_references"]] == [ARTICLES[0][2], ARTICLES[1][2]]
    assert [t["clinical_trial_name"] for t in x01["clinical_trial_references"]] == ["Zoramine in adults"]
    assert [tuple(j) for j in x01["journal_references"]] == [("2021-02-03", "Acta Alpha", 3)]
    x02 = graph["X02"]
    assert [a["date"] for a in x02["article_references"]] == ["2021-02-03", "2021-01-09"]
    assert [tuple(j) for j in x02["journal_references"]] == [
        ("2021-02-03", "Acta Alpha", 1),
        ("2021-01-09", "Revue Bêta", 1),
        ("2020-12-25", "Revue Bêta\\xc3\\x28", 1),
    ]
    five = graph["007"]
    assert [a["article_name"] for a in five["article_references"]] == ["Dosing 5-kx weekly"]
    assert five["journal_references"] == []
    x04 = graph["X04"]
    assert x04["article_references"] == [] and x04["clinical_trial_references"] == []
    assert x04["journal_references"] == []


def test_fixture_most_diverse_journal(spark):
    rows = M.most_diverse_journal(spark, fixture_dir(spark)).collect()
    assert [tuple(r) for r in rows] == [("Acta Alpha", 2)]


@pytest.mark.parametrize(
    "overrides",
    [
        {"drugs": DRUGS + [("X05", "Veltrol")]},
        {"drugs": DRUGS + [("X05", "TWO WORDS")]},
        {"drugs": DRUGS + [("X01", "OTHER")]},
        {"drugs": DRUGS + [("X09", None)]},
        {"articles": [(1, "1", ARTICLES[0][2], "03-02-2021", "Acta Alpha")]},
        {"articles": ARTICLES + [(7, "7", None, "1/1/2021", "Acta Alpha")]},
    ],
)
def test_strict_graph_refuses_dirty_input(spark, overrides):
    with pytest.raises(Exception) as err:
        M.mention_graph(spark, fixture_dir(spark, **overrides)).collect()
    assert isinstance(err.value, DataQualityError) or "fits no form" in str(err.value)


def test_repeated_dictionary_row_doubles_references(spark):
    graph = {r["id"]: r for r in M.mention_graph(spark, fixture_dir(spark, drugs=DRUGS + [DRUGS[0]])).collect()}
    x01 = graph["X01"]
    assert len(x01["article_references"]) == 4 and len(x01["clinical_trial_references"]) == 2
    assert [j["ref_count"] for j in x01["journal_references"]] == [6]


def test_repeated_article_counts_twice(spark):
    graph = {r["id"]: r for r in M.mention_graph(spark, fixture_dir(spark, articles=ARTICLES + [
        (7,) + ARTICLES[0][1:]
    ])).collect()}
    assert len(graph["X01"]["article_references"]) == 3
    assert graph["X01"]["journal_references"][0]["ref_count"] == 4


def test_no_publications_gives_empty_nodes_and_no_top_journal(spark):
    folder = fixture_dir(spark, articles=[], clinical_trials=[])
    graph = M.mention_graph(spark, folder).collect()
    assert len(graph) == 4 and all(r["journal_references"] == [] for r in graph)
    assert M.most_diverse_journal(spark, folder).collect() == []


def test_lenient_graph_sets_aside_dirty_rows(spark):
    folder = fixture_dir(
        spark,
        drugs=DRUGS + [("X05", "lower"), ("X01", "OTHER")],
        articles=ARTICLES + [(7, "7", None, "x", "Acta Alpha"), (8, "8", "nullavin", "nope", "Acta Alpha")],
    )
    graph = {r["id"]: r for r in M.mention_graph_lenient(spark, folder).collect()}
    assert "X01" not in graph and "X05" not in graph
    x04 = graph["X04"]
    assert [tuple(a) for a in x04["article_references"]] == [(None, "nullavin")]
    assert x04["journal_references"] == []


def test_flat_graph_positions(spark):
    flat = M.mention_graph_flat(spark, fixture_dir(spark)).collect()
    x04 = [r for r in flat if r["id"] == "X04"]
    assert len(x04) == 1 and x04[0]["list"] is None
    x02 = sorted((r["list"], r["pos"], r["label"]) for r in flat if r["id"] == "X02")
    assert ("article", 0, "VELTROL versus zoramine") in x02
    assert ("journal", 2, "Revue Bêta\\xc3\\x28") in x02


# Made-up words and separators that stress word boundaries and case folding.
ALPHABET = st.sampled_from(
    ["korv", "KORV", "k", "K", "ſ", "s", "S", "İ", "i", "-", "_", " ", "é", "²", "3", "x", "™", "(", "́"]
)
TERMS = ["KORV", "S", "KS", "K-S", "3-X", "I", "X", "-", "--", "-S"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=8).map("".join), min_size=1, max_size=30))
def test_token_join_equals_brute_force(spark, texts):
    pubs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no long, title string")
    terms = spark.createDataFrame([(f"C{i}", t) for i, t in enumerate(TERMS)], "atccode string, drug string")
    got = sorted((r["line_no"], r["drug"]) for r in find_mentions(pubs, terms).collect())
    want = sorted((i, term) for i, t in enumerate(texts) for term in TERMS if brute_force_mentions(t, term))
    assert got == want


def test_keyless_terms_use_the_regex_path(spark):
    pubs = spark.createDataFrame([(1, "a -- b"), (2, "a--b"), (3, "x ---")], "line_no long, title string")
    terms = spark.createDataFrame([("H", "--")], "atccode string, drug string")
    got = sorted(r["line_no"] for r in find_mentions(pubs, terms).collect())
    assert got == [1, 3]


def test_whole_word_filter_cases(spark):
    rows = [
        (1, "1", "korvexaline", "1/1/2020", "J"),
        (2, "2", "Korvexaline-induced", "1/1/2020", "J"),
        (3, "3", "(KORVEXALINE)", "1/1/2020", "J"),
        (4, "4", "metakorvexaline", "1/1/2020", "J"),
        (5, "5", "korvexaline_2", "1/1/2020", "J"),
        (6, "6", "éKORVEXALINE", "1/1/2020", "J"),
        (7, "7", "KORVEXALINE", "1/1/2020", "J"),
        (8, "8", None, "1/1/2020", "J"),
    ]
    folder = fixture_dir(spark, articles=rows)
    got = sorted(r["line_no"] for r in M.whole_word_filter(spark, folder).collect())
    assert got == [1, 2, 3, 7]


def test_mentions_do_not_depend_on_partitioning(spark, sf0001):
    from lexicart.plans.ingest_jobs import repartition_input

    def rows(n):
        return sorted(tuple(r) for r in repartition_input(spark, sf0001, n).collect())

    assert rows(1) == rows(7)


def test_graph_sum_of_ref_counts_equals_mentions_with_journal(spark, sf0001):
    graph = M.mention_graph(spark, sf0001)
    total = graph.select(F.inline("journal_references")).agg(F.sum("ref_count")).first()[0]
    mentions = M.drug_mentions(spark, sf0001).where(F.col("journal").isNotNull()).count()
    assert total == mentions
