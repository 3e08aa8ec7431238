"""Iterative graph algorithms over edge tables: PageRank and connected components.

Both iterate joins and aggregations over DataFrames.  Each iteration's
result is written as a Parquet table under the run's folder in the shared
checkpoint location and read back.  That cuts the lineage, so plans stay
small and a lost executor never recomputes earlier iterations, and it gives
the optimizer true table sizes (a checkpointed frame keeps the size
estimate of the plan it came from, which multiplies with every iteration's
join).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.session import RunTables

# Edges that one task can link by itself, a few hundred bytes each.
TASK_EDGES = 500_000


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tol: float = 1e-4,
    max_iter: int = 200,
    check_every: int = 3,
    broadcast_nodes: int = 2_000_000,
) -> DataFrame:
    """Stationary PageRank of an undirected weighted graph: (node, score), summing to 1.

    ``edges`` has src, dst and weight ``w``; each edge links both ways.
    s(v) = (1-d)/N + d * sum_u s(u) w(u,v) / W(u), where W(u) is the total
    weight at u.  Every node has an edge, so no score is lost.

    On an undirected graph the walk matrix is similar to a symmetric one, so
    its eigenvalues are real and the iteration map s -> c + d P's has its
    spectrum in [-d, d].  Chebyshev semi-iteration on that interval converges
    at rate (1 - sqrt(1 - d^2)) / d (about 0.56 for d = 0.85) instead of d,
    with the same one join-and-aggregate per step as plain power iteration.
    The edge table is saved once; every step's (node, score, previous score)
    table is saved, and every ``check_every`` steps the largest relative
    change is compared with ``tol`` (the error left is about as large).  Score tables of at most
    ``broadcast_nodes`` rows are broadcast into the join.
    """
    tables = RunTables(spark, "pagerank")
    e = edges.select("src", "dst", F.col("w").cast("double").alias("w"))
    e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    e = tables.save(e.groupBy("src", "dst").agg(F.sum("w").alias("w")))
    out_w = tables.save(e.groupBy("src").agg(F.sum("w").alias("total_w")))
    trans = tables.save(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p")))
    stats = out_w.agg(F.count(F.lit(1)).alias("n"), F.sum("total_w").alias("t")).first()
    n, total = stats["n"], stats["t"]
    if n == 0:
        return out_w.select(F.col("src").alias("node"), F.lit(0.0).alias("score"))
    small = n <= broadcast_nodes
    teleport = (1.0 - damping) / n

    def step(state: DataFrame, omega: float) -> DataFrame:
        """Next (node, score, prev): score = w (T x - x_prev) + x_prev with T x = c + d P'x.

        Each node's own score and previous score travel through the same
        aggregation as the contributions it receives, so one join and one
        shuffle make a step.
        """
        side = state.select(F.col("node").alias("src"), "score")
        side = F.broadcast(side) if small else side
        received = trans.join(side, "src").select(
            F.col("dst").alias("node"), (F.col("p") * F.col("score")).alias("c"),
            F.lit(None).cast("double").alias("s"), F.lit(None).cast("double").alias("pv"),
        )
        own = state.select("node", F.lit(0.0).alias("c"), F.col("score").alias("s"), F.col("prev").alias("pv"))
        summed = received.unionByName(own).groupBy("node").agg(
            F.sum("c").alias("c"), F.max("s").alias("s"), F.max("pv").alias("pv")
        )
        t = F.lit(teleport) + F.lit(damping) * F.col("c")
        return summed.select(
            "node",
            (F.lit(omega) * (t - F.col("pv")) + F.col("pv")).alias("score"),
            F.col("s").alias("prev"),
        )

    start = out_w.select(F.col("src").alias("node"), (F.col("total_w") / F.lit(total)).alias("score"))
    current = tables.save(step(start.withColumn("prev", F.col("score")), 1.0))
    rho2 = damping * damping
    omega = 1.0
    for i in range(2, max_iter + 1):
        omega = 1.0 / (1.0 - rho2 / 2.0) if i == 2 else 1.0 / (1.0 - rho2 * omega / 4.0)
        current = tables.save(step(current, omega))
        if i % check_every == 0:
            change = current.agg(
                F.max(F.abs(F.col("score") - F.col("prev")) / F.col("prev")).alias("d")
            ).first()["d"]
            if change is None or change < tol:
                return current.select("node", "score")
    raise RuntimeError(f"scores still change by more than {tol} after {max_iter} steps")


def _closest(edges: DataFrame, seed: int) -> DataFrame:
    """(node, rep): each node's end of a two-step walk to the neighbour first in a random order.

    Random orders make the number of nodes left after contracting shrink by
    a constant factor per round, also on long chains.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rank = F.struct(F.xxhash64("b", F.lit(seed)).alias("h"), F.col("b"))
    own = F.struct(F.xxhash64("a", F.lit(seed)).alias("h"), F.col("a").alias("b"))
    return both.groupBy("a").agg(F.min(rank).alias("m")).select(
        F.col("a").alias("node"), F.least(F.col("m"), own)["b"].alias("rep")
    )


def _components_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) of the edges (a, b) that one task holds."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    edges = pa.Table.from_batches(held)
    ends = pa.chunked_array(edges.column("a").chunks + edges.column("b").chunks).combine_chunks()
    nodes = pc.unique(ends)
    nodes = nodes.take(pc.sort_indices(nodes))
    at = pc.index_in(ends, nodes).to_numpy()
    a, b = at[: len(edges)], at[len(edges) :]
    # Nodes are numbered in order, so the least number of a component is its smallest node.
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    yield pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(root))], ["node", "component"])


def connected_components(spark: SparkSession, edges: DataFrame, *, task_edges: int = TASK_EDGES) -> DataFrame:
    """(node, component) for every node of an undirected edge table (a, b).

    The component is its smallest node.  Each round merges every node into a
    neighbour and keeps only the edges between merged nodes, so the rounds
    grow with the logarithm of the node count, not with the diameter.  Once
    at most ``task_edges`` edges are left, one task links them.
    """
    tables = RunTables(spark, "components")
    given = tables.save(edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL"))
    kind = given.schema["a"].dataType.simpleString()

    def in_one_task(few: DataFrame) -> DataFrame:
        return tables.save(few.coalesce(1).mapInArrow(_components_of_task, f"node {kind}, component {kind}"))

    if given.count() <= task_edges:
        return in_one_task(given)
    current = tables.save(given.where("a <> b").distinct())
    maps: list[DataFrame] = []
    while current.count() > task_edges:
        step = tables.save(_closest(current, len(maps)))
        jump = step.select(F.col("node").alias("rep"), F.col("rep").alias("next"))
        step = tables.save(step.join(jump, "rep").select("node", F.col("next").alias("rep")))
        maps.append(step)
        for side in ("a", "b"):
            other = "b" if side == "a" else "a"
            current = current.join(step.withColumnRenamed("node", side), side).select(F.col("rep").alias(side), other)
        current = tables.save(
            current.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        )
    groups = in_one_task(current).withColumnRenamed("component", "rep")
    while maps:
        later = groups.select(F.col("node").alias("rep"), F.col("rep").alias("last"))
        groups = maps.pop().join(later, "rep", "left").select("node", F.coalesce("last", "rep").alias("rep"))
    groups = tables.save(groups)
    smallest = groups.groupBy("rep").agg(F.min("node").alias("component"))
    named = groups.join(smallest, "rep").select("node", "component")
    everyone = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    lone = everyone.join(named, "node", "left_anti").select("node", F.col("node").alias("component"))
    return tables.save(named.unionByName(lone))


def bipartite_components(
    spark: SparkSession, pairs: DataFrame, *, left: str, right: str, left_type: str = "drug", right_type: str = "journal"
) -> DataFrame:
    """Connected components of a bipartite graph given as (left, right) text pairs.

    Output: node_type, node, component, where component is the smallest
    left node of the component.
    """
    edges = pairs.select(F.concat(F.lit("l"), left).alias("a"), F.concat(F.lit("r"), right).alias("b"))
    side, name = F.substring("node", 1, 1), F.expr("substring(node, 2)")
    # 'l' sorts before 'r', so a component's smallest node is its smallest left node.
    return connected_components(spark, edges).select(
        F.when(side == "l", left_type).otherwise(right_type).alias("node_type"),
        name.alias("node"),
        F.expr("substring(component, 2)").alias("component"),
    )
