"""Drug mention jobs: the mention graph and the reports built on flat mentions.

Strict jobs (the graph and the questions asked of it) refuse dirty input:
an invalid or ambiguous dictionary, a null title, or a mentioned row whose
date fits no form.  They check the dictionary and titles first, persist the
flat mentions once under the run folder, check the mentioned dates on that
table, and only then build and write their result, so a failing run writes
no result.  Report jobs never fail on dates: unreadable dates are null.

Titles need matching only once: every report takes the table that
``drug_mentions`` wrote as ``saved``.  Jobs that write take the ``folder`` to
write to and never overwrite a table there; without one they use a fresh
folder under the checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexicart import session
from lexicart.functions.dates import iso_date
from lexicart.functions.text import fold_case, is_valid_term, word_tokens
from lexicart.operators import graph as G
from lexicart.operators.matching import mentions_term
from lexicart.operators.mentions import mentions
from lexicart.operators.network import bipartite_components, pagerank
from lexicart.operators.pairs import pairs_within
from lexicart.operators.sizing import broadcast_if_small
from lexicart.operators.spelling import one_edit_apart
from lexicart.operators.validation import require_empty, validate_catalogue
from lexicart.sources import graph_files
from lexicart.sources.graph_document import read_document, save_document
from lexicart.sources.json_feed import parse_feed
from lexicart.sources.tables import ARTICLE, TRIAL, Catalogue, load_catalogue, read_table


# ---------------------------------------------------------------- strict graph


def strict_mentions(
    spark: SparkSession,
    cat: Catalogue,
    folder: str,
    pubs: DataFrame | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Validated mentions, written once to ``folder`` and read back.

    ``pubs`` defaults to the catalogue's articles and trials.  Raises
    ``DataQualityError`` for an invalid dictionary, a null title, or a
    mentioned row whose date is unreadable.
    """
    pubs = cat.publications() if pubs is None else pubs
    validate_catalogue(cat.drugs, pubs)
    path = f"{folder}/mentions"
    mentions(cat.drugs, pubs, keep_date_text=True, extra=extra).write.parquet(path)
    saved = spark.read.parquet(path)
    require_empty(
        saved.where(F.col("date").isNull()).select("kind", "line_no", "date_text"),
        "a mentioned publication's date fits no form",
    )
    return saved


def graph_nodes(drugs: DataFrame) -> DataFrame:
    """One graph node per distinct (atccode, drug) of the dictionary."""
    return drugs.select("atccode", "drug").distinct()


def build_graph(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Nest mentions (with a DATE ``date``) into graph rows for ``nodes``."""
    return G.nest(nodes, found.withColumn("date", iso_date("date")))


def write_and_read_graph(spark: SparkSession, graph: DataFrame, path: str) -> DataFrame:
    """Write ``graph`` as JSON lines at ``path`` and read it back with the declared schema."""
    graph_files.write_graph(graph, path)
    return graph_files.read_graph(spark, path)


def mention_graph_from(spark: SparkSession, cat: Catalogue, folder: str) -> DataFrame:
    """Strict mention graph of a catalogue, written as JSON lines under ``folder``."""
    found = strict_mentions(spark, cat, folder)
    graph = build_graph(graph_nodes(cat.drugs), found)
    return write_and_read_graph(spark, graph, f"{folder}/graph")


def mention_graph(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One nested record per dictionary drug with its article, trial and journal references."""
    cat = load_catalogue(spark, data_dir)
    return mention_graph_from(spark, cat, folder or session.run_folder(spark, "mention_graph"))


def mention_graph_json_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save the mention graph as the current JSON document of ``folder`` and read it back.

    A run that fails, or stops, leaves the document saved before in place.
    """
    graph = mention_graph(spark, data_dir)
    path = save_document(spark, graph, folder or session.run_folder(spark, "mention_graph_json_export"))
    return read_document(spark, path)


def most_diverse_journal(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The journal mentioning most distinct drugs (strict mention rules)."""
    cat = load_catalogue(spark, data_dir)
    found = strict_mentions(spark, cat, folder or session.run_folder(spark, "most_diverse_journal"))
    return G.top_journal(G.journal_diversity(drug_journals(found)))


def mention_graph_flat(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The mention graph as one row per reference, with list positions; never nested."""
    cat = load_catalogue(spark, data_dir)
    found = strict_mentions(spark, cat, folder or session.run_folder(spark, "mention_graph_flat"))
    return G.flat_references(graph_nodes(cat.drugs), found.withColumn("date", iso_date("date")))


# ---------------------------------------------------------------- flat mentions


def report_mentions(cat: Catalogue) -> DataFrame:
    """Mentions over all publications; never fails, dates null when unreadable."""
    return mentions(cat.drugs, cat.publications())


def known_mentions(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """``saved``, the result of an earlier ``drug_mentions``, or else the mentions found anew."""
    return report_mentions(load_catalogue(spark, data_dir)) if saved is None else saved


def drug_mentions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All drug mentions in articles and trials, written as a Parquet table."""
    cat = load_catalogue(spark, data_dir)
    path = f"{folder or session.run_folder(spark, 'drug_mentions')}/mentions"
    report_mentions(cat).write.parquet(path)
    return spark.read.parquet(path)


def article_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per drug mention in an article title."""
    cat = load_catalogue(spark, data_dir)
    pubs = cat.publications().where(F.col("kind") == ARTICLE)
    return mentions(cat.drugs, pubs).drop("kind")


def trial_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per drug mention in a clinical trial title."""
    cat = load_catalogue(spark, data_dir)
    pubs = cat.publications().where(F.col("kind") == TRIAL)
    return mentions(cat.drugs, pubs).drop("kind")


def journal_ref_counts(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Mentions per drug, journal and day (null day its own group)."""
    counts = G.journal_counts(known_mentions(spark, data_dir, saved))
    return counts.select("atccode", "journal_name", "date", F.col("ref_count").cast("bigint"))


def drug_spelling_variants(spark: SparkSession, data_dir: str, min_length: int = 6) -> DataFrame:
    """Title words one character away from a dictionary name, likely misspellings that exact matching misses.

    (word, drug, n_rows): the word in folded case, the name as stored, and the
    number of article and trial rows whose title holds the word.  Names of
    letters and digits with at least ``min_length`` characters take part;
    words that are dictionary names themselves do not.
    """
    cat = load_catalogue(spark, data_dir)
    words = cat.publications().select(F.explode(word_tokens(fold_case("title"))).alias("word"))
    words = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_rows"))
    names = cat.drugs.where(F.col("drug").isNotNull()).select("drug", fold_case("drug").alias("term")).distinct()
    unknown = words.join(broadcast_if_small(names.select(F.col("term").alias("word"))), "word", "left_anti")
    terms = names.where(F.col("drug").rlike(r"^[A-Z0-9]+\z") & (F.length("drug") >= min_length))
    found = one_edit_apart(unknown.select("word"), terms.select("term"))
    return found.join(words, "word").join(broadcast_if_small(terms), "term").select("word", "drug", "n_rows")


def drug_journals(found: DataFrame) -> DataFrame:
    """Distinct (atccode, journal_name) pairs of mentions with a journal."""
    return (
        found.where(F.col("journal").isNotNull())
        .select("atccode", F.col("journal").alias("journal_name"))
        .distinct()
    )


def distinct_drug_journals(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Distinct (drug code, journal) pairs linked by at least one mention."""
    return drug_journals(known_mentions(spark, data_dir, saved))


def journal_diversity(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Distinct drugs mentioned per journal; dates play no part."""
    return G.journal_diversity(drug_journals(known_mentions(spark, data_dir, saved)))


def approx_journal_diversity(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Per-journal distinct drug estimate with a HyperLogLog++ sketch (2% standard error, a few KB per journal)."""
    found = known_mentions(spark, data_dir, saved)
    return (
        found.where(F.col("journal").isNotNull())
        .groupBy(F.col("journal").alias("journal_name"))
        .agg(F.approx_count_distinct("atccode", 0.02).cast("bigint").alias("n_drugs"))
    )


def top_journals(spark: SparkSession, data_dir: str, n: int = 10, saved: DataFrame | None = None) -> DataFrame:
    """The ``n`` journals mentioning most distinct drugs, ranked 1..n."""
    diversity = journal_diversity(spark, data_dir, saved)
    top = diversity.orderBy(F.desc("n_drugs"), F.asc("journal_name")).limit(n)
    # The window sees at most n rows, so its single partition stays small.
    w = Window.orderBy(F.desc("n_drugs"), F.asc("journal_name"))
    return top.select(F.row_number().over(w).alias("rank"), "journal_name", "n_drugs")


def unmentioned_drugs(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Dictionary (atccode, drug) pairs whose code no title mentions (a null name included)."""
    cat = load_catalogue(spark, data_dir)
    mentioned = known_mentions(spark, data_dir, saved).select("atccode").distinct()
    return cat.drugs.select("atccode", "drug").distinct().join(mentioned, "atccode", "left_anti")


def drug_mention_summary(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Article, trial and journal counts per dictionary code; zero when unmentioned."""
    return mention_summary(load_catalogue(spark, data_dir).drugs, known_mentions(spark, data_dir, saved))


def mention_summary(drugs: DataFrame, found: DataFrame) -> DataFrame:
    """``drug_mention_summary`` of a dictionary and its mentions."""
    stats = found.groupBy("atccode").agg(
        F.count(F.when(F.col("kind") == ARTICLE, 1)).alias("n_articles"),
        F.count(F.when(F.col("kind") == TRIAL, 1)).alias("n_trials"),
        F.count_distinct("journal").alias("n_journals"),
    )
    codes = drugs.select("atccode").distinct()
    return codes.join(stats, "atccode", "left").select(
        "atccode",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_articles", "n_trials", "n_journals")],
    )


def drug_top_journal(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Per code, the journal with most mentions; ties to the smallest name."""
    found = known_mentions(spark, data_dir, saved)
    counts = found.where(F.col("journal").isNotNull()).groupBy("atccode", "journal").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Largest count first, then smallest name: max of (n, -name order) via a struct.
    best = counts.groupBy("atccode").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("journal").alias("journal_name"))).alias("b")
    )
    return best.select(
        "atccode",
        F.col("b.journal_name").alias("journal_name"),
        (-F.col("b.neg_n")).cast("bigint").alias("n_mentions"),
    )


def drug_first_mention(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Per mentioned code: earliest and latest readable mention date and the mention count."""
    found = known_mentions(spark, data_dir, saved)
    return found.groupBy("atccode").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_mentions"),
    )


def drug_mentions_by_year(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Article and trial mentions per code and publication year (null year when unreadable)."""
    found = known_mentions(spark, data_dir, saved)
    return found.groupBy("atccode", F.year("date").alias("year")).agg(
        F.count(F.when(F.col("kind") == ARTICLE, 1)).alias("n_articles"),
        F.count(F.when(F.col("kind") == TRIAL, 1)).alias("n_trials"),
    )


def whole_word_filter(spark: SparkSession, data_dir: str, term: str = "KORVEXALINE") -> DataFrame:
    """Publications whose title mentions ``term`` as a whole word, in any case."""
    pubs = load_catalogue(spark, data_dir).publications()
    return pubs.where(mentions_term("title", term)).select("kind", "line_no", "title")


# ---------------------------------------------------------------- graph variants


def _ordered(pubs: DataFrame, src: int) -> DataFrame:
    """Add the list order and bucket of table publications (source ``src``)."""
    ord_type = "struct<src:int,line_no:bigint,path:string,pos:int>"
    bucket_type = "struct<src:int,block:bigint,path:string>"
    return pubs.withColumn(
        "ord", F.struct(F.lit(src).alias("src"), "line_no", F.lit(None).cast("string").alias("path"),
                        F.lit(None).cast("int").alias("pos")).cast(ord_type)
    ).withColumn(
        "bucket", F.struct(F.lit(src).alias("src"), F.floor(F.col("line_no") / F.lit(G.BUCKET_LINES)).alias("block"),
                           F.lit(None).cast("string").alias("path")).cast(bucket_type)
    )


def mention_graph_with_json_articles(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The strict mention graph over articles, trials and the JSON article feed.

    Feed articles follow all table articles in the reference lists, ordered
    by file path and position in the file.
    """
    cat = load_catalogue(spark, data_dir)
    folder = folder or session.run_folder(spark, "mention_graph_with_json_articles")
    feed, rejected = parse_feed(read_table(spark, data_dir, "article_files"), folder)
    table_pubs = _ordered(cat.publications(), 0)
    feed_pubs = feed.select(
        F.lit(ARTICLE).alias("kind"),
        F.lit(None).cast("bigint").alias("line_no"),
        "title",
        "date",
        "journal",
        F.struct(F.lit(1).alias("src"), F.lit(None).cast("bigint").alias("line_no"), "path", "pos").alias("ord"),
        F.struct(F.lit(1).alias("src"), F.lit(None).cast("bigint").alias("block"), "path").alias("bucket"),
    )
    pubs = table_pubs.select(*feed_pubs.columns).unionByName(feed_pubs)
    found = strict_mentions(spark, cat, folder, pubs=pubs, extra=("ord", "bucket"))
    rejected.write.parquet(f"{folder}/rejected_files")
    graph = build_graph(graph_nodes(cat.drugs), found)
    return write_and_read_graph(spark, graph, f"{folder}/graph")


def lenient_dictionary(drugs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, set-aside rows with a reason) of a dictionary."""
    names = drugs.where(F.col("drug").isNotNull()).groupBy("atccode").agg(
        F.count_distinct("drug").alias("n_names")
    )
    flagged = drugs.join(names, "atccode", "left").withColumn(
        "reason",
        F.when(~is_valid_term("drug"), F.lit("invalid_name")).when(
            F.col("n_names") > 1, F.lit("code_with_two_names")
        ),
    )
    kept = flagged.where(F.col("reason").isNull()).select("atccode", "drug")
    aside = flagged.where(F.col("reason").isNotNull()).select("atccode", "drug", "reason")
    return kept, aside


def mention_graph_lenient(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The mention graph without failing: dirty rows are set aside with a reason.

    Invalid or ambiguous dictionary rows are left out; null titles mention
    nothing; a mentioned row with an unreadable date keeps its list place with
    a null date and adds no journal entry.
    """
    cat = load_catalogue(spark, data_dir)
    folder = folder or session.run_folder(spark, "mention_graph_lenient")
    kept, aside = lenient_dictionary(cat.drugs)
    aside.write.parquet(f"{folder}/set_aside_dictionary")
    pubs = cat.publications()
    found_path = f"{folder}/mentions"
    mentions(kept, pubs, keep_date_text=True).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    null_titles = pubs.where(F.col("title").isNull()).select(
        "kind", "line_no", F.lit("title_missing").alias("reason")
    )
    bad_dates = found.where(F.col("date").isNull()).select(
        "kind", "line_no", F.lit("date_unreadable").alias("reason")
    ).distinct()
    null_titles.unionByName(bad_dates).write.parquet(f"{folder}/set_aside_publications")
    graph = build_graph(graph_nodes(kept), found)
    return write_and_read_graph(spark, graph, f"{folder}/graph")


def most_diverse_journal_name(graph: DataFrame) -> str:
    """Name of the journal with most distinct drugs in ``graph``; raises when it has none."""
    row = G.top_journal(graph_journal_diversity(graph)).first()
    if row is None:
        raise ValueError("the graph has no journal reference")
    return row["journal_name"]


def graph_journal_diversity(graph: DataFrame) -> DataFrame:
    """Distinct drugs per journal read from a graph's journal references."""
    return G.journal_diversity(G.graph_drug_journals(graph))


def most_diverse_journal_in_graph(spark: SparkSession, graph_path: str) -> DataFrame:
    """Most diverse journal read from a saved graph (JSON lines, declared schema)."""
    return G.top_journal(graph_journal_diversity(graph_files.read_graph(spark, graph_path)))


# ---------------------------------------------------------------- co-mentions


def comention_pairs(found: DataFrame) -> DataFrame:
    """(atccode_a, atccode_b, n_publications) over distinct codes per publication row.

    Pairs are formed per publication from its (few) distinct codes.
    """
    sets = found.groupBy("kind", "line_no").agg(F.array_sort(F.collect_set("atccode")).alias("c"))
    pairs = pairs_within(sets, "c", "atccode_a", "atccode_b")
    return pairs.groupBy("atccode_a", "atccode_b").agg(F.count(F.lit(1)).alias("n_publications"))


def drug_cooccurrence(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Pairs of drug codes mentioned in the same publication row, with the row count."""
    return comention_pairs(known_mentions(spark, data_dir, saved))


def drug_comention_rank(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """PageRank (damping 0.85) of drugs in the weighted co-mention network."""
    pairs = drug_cooccurrence(spark, data_dir, saved)
    edges = pairs.select(
        F.col("atccode_a").alias("src"), F.col("atccode_b").alias("dst"), F.col("n_publications").alias("w")
    )
    ranks = pagerank(spark, edges)
    return ranks.select(F.col("node").alias("atccode"), "score")


def drug_journal_components(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Connected clusters of drugs and journals linked by mentions.

    Each node is labelled with the smallest drug code of its component.
    """
    pairs = drug_journals(known_mentions(spark, data_dir, saved))
    return bipartite_components(spark, pairs, left="atccode", right="journal_name")


def journal_drug_trends(spark: SparkSession, data_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Mentions per journal, drug and publication month ('yyyy-MM', null when unreadable).

    Follows how coverage of each drug moves between journals over time;
    counts combine map-side, so a very common drug or journal never lands in
    one task.
    """
    found = known_mentions(spark, data_dir, saved).where(F.col("journal").isNotNull())
    return found.groupBy(
        F.col("journal").alias("journal_name"), "atccode", F.date_format("date", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_mentions"))
