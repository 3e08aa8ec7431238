"""Declared schemas of every input and output table.

Inputs are never inferred: codes such as ``4410723`` must stay text, and a
declared schema lets the Parquet reader prune columns before decoding.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

DRUGS = T.StructType([T.StructField("atccode", S), T.StructField("drug", S)])

DRUG_BATCHES = T.StructType([
    T.StructField("batch_id", L),
    T.StructField("atccode", S),
    T.StructField("drug", S),
    T.StructField("received_at", T.TimestampType()),
])

ARTICLES = T.StructType([
    T.StructField("line_no", L),
    T.StructField("id", S),
    T.StructField("title", S),
    T.StructField("date", S),
    T.StructField("journal", S),
])

CLINICAL_TRIALS = T.StructType([
    T.StructField("line_no", L),
    T.StructField("id", S),
    T.StructField("scientific_title", S),
    T.StructField("date", S),
    T.StructField("journal", S),
])

ARTICLE_FILES = T.StructType([T.StructField("path", S), T.StructField("body", S)])

SHOP_TRANSACTIONS = T.StructType([
    T.StructField("date", S),
    T.StructField("order_id", L),
    T.StructField("client_id", L),
    T.StructField("prod_id", L),
    T.StructField("prod_price", T.DecimalType(18, 2)),
    T.StructField("prod_qty", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PRODUCT_NOMENCLATURE = T.StructType([
    T.StructField("product_id", L),
    T.StructField("product_type", S),
    T.StructField("product_name", S),
])

TABLES = {
    "drugs": DRUGS,
    "drug_batches": DRUG_BATCHES,
    "articles": ARTICLES,
    "clinical_trials": CLINICAL_TRIALS,
    "article_files": ARTICLE_FILES,
    "shop_transactions": SHOP_TRANSACTIONS,
    "product_nomenclature": PRODUCT_NOMENCLATURE,
}

# One publication row, articles and trials together.
PUBLICATIONS = T.StructType([
    T.StructField("kind", S),
    T.StructField("line_no", L),
    T.StructField("id", S),
    T.StructField("title", S),
    T.StructField("date", S),
    T.StructField("journal", S),
])

# One node of the mention graph: a dictionary drug and its references.
TRIAL_REF = T.StructType([T.StructField("date", S), T.StructField("clinical_trial_name", S)])
ARTICLE_REF = T.StructType([T.StructField("date", S), T.StructField("article_name", S)])
JOURNAL_REF = T.StructType([
    T.StructField("date", S),
    T.StructField("journal_name", S),
    T.StructField("ref_count", L),
])
GRAPH = T.StructType([
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("clinical_trial_references", T.ArrayType(TRIAL_REF)),
    T.StructField("article_references", T.ArrayType(ARTICLE_REF)),
    T.StructField("journal_references", T.ArrayType(JOURNAL_REF)),
])

# The single-document form of the graph: {"drugs": [node, ...]}.
GRAPH_DOCUMENT = T.StructType([T.StructField("drugs", T.ArrayType(GRAPH))])

# Flat mentions, the base table of every mention report.
MENTIONS = T.StructType([
    T.StructField("atccode", S),
    T.StructField("drug", S),
    T.StructField("kind", S),
    T.StructField("line_no", L),
    T.StructField("title", S),
    T.StructField("date", T.DateType()),
    T.StructField("journal", S),
])
