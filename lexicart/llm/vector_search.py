"""Exact top-k inner-product search with one KD-tree per shard.

Vectors are dealt into shards of a few thousand by their id.  A task builds
its shard's tree by median splits along the widest side, keeping a tight box
around every leaf, and answers a block of queries best-first: each query
visits leaves in falling order of the highest score their box allows, and
stops when that falls below its k-th best score so far.  The k-th scores
found in the first shard travel with the queries into the others, so those
return only what can still change the result.

Defined results: vectors that are null or hold a null or non-finite
component take no part; only vectors of equal length meet; repeated ids are
separate candidates, but a query never meets rows with its own id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicart.session import RunTables

SHARD_VECTORS = 8192
BLOCK_QUERIES = 32768
LEAF_VECTORS = 256
_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.int64).reshape(rows, -1)


def kd_leaves(vectors: np.ndarray, size: int = LEAF_VECTORS) -> list[np.ndarray]:
    """Row numbers of each leaf after median splits along the widest side of the box."""
    todo, leaves = [np.arange(len(vectors))], []
    while todo:
        rows = todo.pop()
        spread = np.ptp(vectors[rows], axis=0) if len(rows) > size else np.zeros(1)
        if spread.size == 0 or spread.max() == 0:
            leaves.extend(np.array_split(rows, -(-len(rows) // size)))
            continue
        half = len(rows) // 2
        rows = rows[np.argpartition(vectors[rows, spread.argmax()], half)]
        todo += [rows[:half], rows[half:]]
    return leaves


def search_tree(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, bound: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vec_id, score) of each query's k best among those scoring at least ``bound``."""
    reach = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64  # exact in each case
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    leaves = kd_leaves(vectors)
    low = np.stack([vectors[rows].min(axis=0) for rows in leaves])
    high = np.stack([vectors[rows].max(axis=0) for rows in leaves])
    limits = (np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T).astype(np.int64)
    order = np.argsort(-limits, axis=1)
    floor = np.iinfo(np.int64).min
    score = np.full((len(queries), k), floor)
    vec = np.full((len(queries), k), np.iinfo(np.int64).max)
    kth = bound.copy()
    for turn in range(len(leaves)):
        leaf = order[:, turn]
        active = np.flatnonzero(limits[np.arange(len(queries)), leaf] >= kth)
        if len(active) == 0:
            break
        active = active[np.argsort(leaf[active], kind="stable")]
        for group in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
            rows = leaves[leaf[group[0]]]
            found = (queries[group] @ vectors[rows].T).astype(np.int64)
            found[(ids[rows][None, :] == query_ids[group][:, None]) | (found < kth[group][:, None])] = floor
            better = (found > floor).any(axis=1)
            group, found = group[better], found[better]
            scores = np.concatenate([score[group], found], axis=1)
            owners = np.concatenate([vec[group], np.broadcast_to(ids[rows], found.shape)], axis=1)
            best = np.lexsort((owners, ~scores), axis=1)[:, :k]
            score[group] = np.take_along_axis(scores, best, 1)
            vec[group] = np.take_along_axis(owners, best, 1)
            kth[group] = np.maximum(kth[group], score[group][:, -1])
    row, column = np.nonzero(score > floor)
    return row, vec[row, column], score[row, column]


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best vectors per query; ties to the smaller vec_id.

    Both tables have vec_id long and vector array<long>.
    """
    tables = RunTables(spark, "vector-search")
    count = vectors.count()
    shards = max(1, -(-count // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    vectors = vectors.withColumn("shard", F.expr(f"pmod(xxhash64(vec_id), {shards})")).withColumn("d", F.size("vector"))
    queries = queries.withColumn("block", F.expr(f"pmod(xxhash64(vec_id), {blocks})")).withColumn("d", F.size("vector"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return pa.table({"query_id": [], "vec_id": [], "score": []}, pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")]))
        ids, query_ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        row, vec, score = search_tree(
            _matrix(left.column("vector"), left.num_rows), ids,
            _matrix(right.column("vector"), right.num_rows), query_ids, right.column("bound").to_numpy(), k,
        )
        return pa.table({"query_id": query_ids[row], "vec_id": vec, "score": score})

    def visit(shards_of: DataFrame, asked: DataFrame, first: int, last: int) -> DataFrame:
        every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
        every_shard = F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<bigint>"))
        keys = ["shard", "block", "d"]
        left = shards_of.withColumn("block", every_block).groupBy(*keys)
        return left.cogroup(asked.withColumn("shard", every_shard).groupBy(*keys)).applyInArrow(search, _FOUND)

    lowest = F.lit(np.iinfo(np.int64).min + 1)
    asked = tables.save(queries.dropDuplicates(["vec_id", "vector"]))
    found = tables.save(visit(vectors.where("shard = 0"), asked.withColumn("bound", lowest), 0, 0))
    if shards > 1:
        kth = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
        bounded = asked.join(kth, "vec_id", "left").withColumn("bound", F.coalesce("kth", lowest))
        bounded = bounded.select("vec_id", "vector", "block", "d", "bound")
        found = found.unionByName(visit(vectors.where("shard > 0"), bounded, 1, shards - 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The k best partners, by integer inner product, of each embedding whose id ``every`` divides."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(64) * x.cast("double")))
    vectors = table.where(F.col("vec_id").isNotNull() & usable).select("vec_id", whole.alias("vector"))
    return top_k(spark, vectors, vectors.where(F.col("vec_id") % every == 0), k)
