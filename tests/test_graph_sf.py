"""The mention graph at sf0.01 equals a plain-Python nesting of the reference mentions."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from lexicart.plans import mention_jobs as M
from lexicart.plans import reference_sql
from tests.compare import duck


def expected_graph(data_dir: str) -> dict:
    con = duck(data_dir)
    mentions = con.execute(reference_sql.DRUG_MENTIONS).fetchall()
    nodes = con.execute("SELECT DISTINCT atccode, drug FROM drugs").fetchall()
    arts, trials, journals = defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(int))
    for atccode, _drug, kind, line_no, title, date, journal in mentions:
        iso = date.isoformat()
        (arts if kind == "article" else trials)[atccode].append((line_no, iso, title))
        if journal is not None:
            journals[atccode][(journal, iso)] += 1
    graph = {}
    for atccode, drug in nodes:
        graph[atccode] = (
            drug,
            [(d, t) for _, d, t in sorted(trials[atccode])],
            [(d, t) for _, d, t in sorted(arts[atccode])],
            [(d, j, n) for (j, d), n in sorted(journals[atccode].items())],
        )
    return graph


def test_graph_equals_python_nesting(spark, sf001):
    got = {
        r["id"]: (
            r["name"],
            [tuple(x) for x in r["clinical_trial_references"]],
            [tuple(x) for x in r["article_references"]],
            [tuple(x) for x in r["journal_references"]],
        )
        for r in M.mention_graph(spark, sf001).collect()
    }
    assert got == expected_graph(sf001)


def test_graph_from_saved_lines_answers_like_mentions(spark, sf001, tmp_path):
    graph = M.mention_graph(spark, sf001)
    graph.write.option("ignoreNullFields", "false").json(str(tmp_path / "g"))
    from_file = M.most_diverse_journal_in_graph(spark, str(tmp_path / "g")).collect()
    assert from_file == M.most_diverse_journal(spark, sf001).collect()


def test_comention_rank_is_a_fixed_point(spark, sf001):
    ranks = {r["atccode"]: r["score"] for r in M.drug_comention_rank(spark, sf001).collect()}
    pairs = M.drug_cooccurrence(spark, sf001).collect()
    weight = defaultdict(float)
    nbrs = defaultdict(list)
    for p in pairs:
        a, b, w = p["atccode_a"], p["atccode_b"], float(p["n_publications"])
        nbrs[a].append((b, w))
        nbrs[b].append((a, w))
        weight[a] += w
        weight[b] += w
    n = len(ranks)
    assert set(ranks) == set(weight)
    assert abs(sum(ranks.values()) - 1.0) < 1e-6
    for v in ranks:
        s = 0.15 / n + 0.85 * sum(ranks[u] * w / weight[u] for u, w in nbrs[v])
        assert abs(s - ranks[v]) <= 1e-3 * ranks[v]


def test_components_label_every_linked_node(spark, sf001):
    comps = M.drug_journal_components(spark, sf001).collect()
    pairs = M.distinct_drug_journals(spark, sf001).collect()
    label = {(r["node_type"], r["node"]): r["component"] for r in comps}
    for p in pairs:
        assert label[("drug", p["atccode"])] == label[("journal", p["journal_name"])]
    by_comp = defaultdict(list)
    for (t, n), c in label.items():
        if t == "drug":
            by_comp[c].append(n)
    assert all(c == min(ds) for c, ds in by_comp.items())


def test_frequent_terms_thresholds(spark, sf001):
    from lexicart.plans.ingest_jobs import frequent_title_terms
    from lexicart.sources.tables import load_catalogue

    pubs = load_catalogue(spark, sf001).publications()
    n = pubs.count()
    exact = {
        r["term"]: r["c"]
        for r in pubs.select(
            F.explode(F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(r"[\p{L}\p{N}_]+"), 0), F.lower))).alias("term")
        ).groupBy("term").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    got = {r["term"]: r["n_rows"] for r in frequent_title_terms(spark, sf001).collect()}
    assert all(t in got for t, c in exact.items() if c >= 0.002 * n)
    assert all(exact[t] >= 0.001 * n and abs(got[t] - exact[t]) <= 0.0005 * n for t in got)


def test_approx_journal_diversity_within_ten_percent(spark, sf001):
    exact = {r["journal_name"]: r["n_drugs"] for r in M.journal_diversity(spark, sf001).collect()}
    approx = {r["journal_name"]: r["n_drugs"] for r in M.approx_journal_diversity(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[j] - exact[j]) <= max(1, 0.1 * exact[j]) for j in exact)
