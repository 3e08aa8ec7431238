"""Ranked lexical search with K2-treaps over term-document grids.

Documents are taken in blocks.  A block is a grid with a row for every query
term and a column for every document, and a cell holds what the term adds to
the document's score.  Its K2-treap is a quadtree that stores the greatest
value of every square that is not empty.  A query follows the paths of all
its terms down the tree together, over ranges of documents: the greatest
values of its rows in a range add up to a bound on any score there.  Ranges
with the highest bounds open first, and those below the k-th best score found
so far never open.

One pass over the texts keeps each document's length and how often it holds
the query terms; scores need those counts only.

Defined results: queries of one id are one query with the terms of all;
queries and documents without a term find nothing and are never found; every
row of the documents is a document; equal scores rank by smaller doc_id.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicart.llm.words import hash_words
from lexicart.session import RunTables

# Queries answered by one pass over the documents; more take more passes.
PART_QUERIES = 20_000
BLOCK_DOCUMENTS = 8192
# Ranges of documents opened at once.
WAVE = 256
_POSTINGS = "doc_id long, n long, terms array<int>, tf array<int>"


def _spread_bits(x: np.ndarray) -> np.ndarray:
    """Move bit i of every number to bit 2 i."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class K2Treap:
    """Greatest values of all squares of a sparse grid, from single cells up to the whole."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        side = max(int(rows.max(initial=0)), int(columns.max(initial=0)))
        self.levels = side.bit_length()
        codes = (_spread_bits(rows) << np.uint64(1)) | _spread_bits(columns)
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        # Every level ends with an empty square of value 0, which stands for all that are not stored.
        self.most = [np.append(values, 0)]
        self.inner: list[np.ndarray] = [np.zeros((0, 4), np.int64)]
        for _ in range(self.levels):
            above = codes >> np.uint64(2)
            first = np.flatnonzero(np.append(True, above[1:] != above[:-1])[: len(above)])
            parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
            inner = np.full((len(first) + 1, 4), len(codes))
            inner[parent, (codes & np.uint64(3)).astype(np.int64)] = np.arange(len(codes))
            values = np.maximum.reduceat(values, first) if len(first) else values
            codes = above[first]
            self.most.append(np.append(values, 0))
            self.inner.append(inner)

    def best(self, rows: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(columns, sums over ``rows``) of the columns that may be among the ``k`` best and reach ``least``."""
        paths = np.zeros((1, len(rows)), np.int64)
        bound = self.most[self.levels][paths].sum(axis=1)
        waiting = [(-int(bound[0]), 0, self.levels, bound, np.zeros(1, np.int64), paths)]
        turn, columns, sums = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
        while waiting and -waiting[0][0] >= least:
            _, _, level, bound, ranges, paths = heapq.heappop(waiting)
            order = np.argsort(-bound, kind="stable")
            order = order[bound[order] >= least]
            if level == 0:
                columns, sums = np.append(columns, ranges[order]), np.append(sums, bound[order])
                if len(sums) > k:
                    least = max(least, int(np.partition(sums, len(sums) - k)[len(sums) - k]))
                    kept = sums >= least
                    columns, sums = columns[kept], sums[kept]
                continue
            later, now = order[WAVE:], order[:WAVE]
            if len(later):
                turn += 1
                heapq.heappush(waiting, (-int(bound[later[0]]), turn, level, bound[later], ranges[later], paths[later]))
            half = 2 * ((rows >> (level - 1)) & 1)
            paths = np.concatenate([self.inner[level][paths[now], half + side] for side in (0, 1)])
            ranges = np.concatenate([2 * ranges[now], 2 * ranges[now] + 1])
            bound = self.most[level - 1][paths].sum(axis=1)
            open_ = np.flatnonzero(bound >= least)
            if len(open_):
                turn += 1
                heapq.heappush(waiting, (-int(bound[open_].max()), turn, level - 1, bound[open_], ranges[open_], paths[open_]))
        return columns, sums


def _query_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of letters, digits and characters beyond ASCII; only A to Z are folded."""
    return hash_words(texts, pc.ascii_lower)


def _term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _postings(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Length and query term counts of every document that has a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = _query_terms(batch.column("text"))
            n = np.diff(bounds)
            doc = np.repeat(np.arange(len(n)), n)
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[at] == words
            pairs, tf = np.unique(doc[known] * len(vocabulary) + at[known], return_counts=True)
            doc, term = np.divmod(pairs, len(vocabulary))
            ends = pa.array(np.searchsorted(doc, np.arange(len(n) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (term, tf)]
            rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), *lists], ["doc_id", "n", "terms", "tf"])
            yield rows.filter(pa.array(n > 0))

    return documents.select("doc_id", "text").mapInArrow(count, _POSTINGS)


def _documents_holding(postings: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(terms, np.int64)
    holding[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return holding


def _search_part(tables: RunTables, documents: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """(item_id, doc_id, score): the ``k`` best documents of every task for each query of (item_id, terms)."""
    terms = [np.unique(np.array(t, np.int64).view(np.uint64)) for t in queries.column("terms").to_pylist()]
    vocabulary = np.unique(np.concatenate(terms))
    postings = tables.save(_postings(documents, vocabulary))
    size = postings.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("words")).first()
    documents_with_terms, all_words = size["documents"], size["words"] or 1
    holding = _documents_holding(postings, len(vocabulary))
    # Terms of like weight are neighbours, so squares bound them closely.
    by_weight = np.argsort(holding, kind="stable")
    row_of = np.empty_like(by_weight)
    row_of[by_weight] = np.arange(len(by_weight))
    weights = np.array([_term_weight(documents_with_terms, int(n)) for n in holding], np.int64)
    rows_of_query = [row_of[np.searchsorted(vocabulary, t)] for t in terms]
    item_ids = queries.column("item_id").combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in terms]
        for block in _blocks(batches):
            # Documents of like length are neighbours too.
            block = block.sort_by("n").combine_chunks()
            ids, n = block.column("doc_id").combine_chunks(), block.column("n").to_numpy()
            term, tf = (block.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
            column = np.repeat(np.arange(len(n)), pc.list_value_length(block.column("terms")).to_numpy())
            length = 100 - 50 + (50 * n * documents_with_terms) // all_words
            value = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length[column]))
            grid = K2Treap(row_of[term], column, value)
            ids = ids.to_numpy()
            for query, rows in enumerate(rows_of_query):
                docs, scores = best[query]
                least = int(scores[-1]) if len(scores) == k else 1
                columns, sums = grid.best(rows, k, least)
                if len(columns):
                    docs, scores = np.append(docs, ids[columns]), np.append(scores, sums)
                    order = np.lexsort((docs, -scores))[:k]
                    best[query] = docs[order], scores[order]
        owner = np.repeat(np.arange(len(terms)), [len(docs) for docs, _ in best])
        if len(owner):
            found = [pa.array(np.concatenate(c)) for c in zip(*best)]
            yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(owner)), *found], ["item_id", "doc_id", "score"])

    return postings.mapInArrow(search, "item_id long, doc_id long, score long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined into blocks of documents."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_DOCUMENTS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def rank_documents(spark: SparkSession, documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` documents (doc_id, text) that suit each query (item_id, text) best."""
    tables = RunTables(spark, "lexical-search")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = _query_terms(batch.column("text"))
            item = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(item)), pa.array(words.view(np.int64))], ["item_id", "term"])

    terms = queries.select("item_id", "text").mapInArrow(hashed, "item_id long, term long")
    asked = tables.save(terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")))
    parts = -(-asked.count() // PART_QUERIES)
    found = None
    for part in range(parts):
        own = asked.where(F.expr(f"pmod(xxhash64(item_id), {parts}) = {part}")).toArrow()
        if own.num_rows:
            more = _search_part(tables, documents, own, k)
            found = more if found is None else found.unionByName(more)
    if found is None:
        found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The best documents of a data folder for each of its benchmark items."""
    documents, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(spark, documents, items, k)
