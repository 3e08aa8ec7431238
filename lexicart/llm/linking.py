"""Groups of like items from candidate buckets, without emitting all pairs of a bucket.

Every member of a bucket is first compared with one hub, the member that
meets most others over all buckets.  That joins a large family of copies
with as many comparisons as it has members.  What stays outside a bucket's
main group then meets every member of another group, in blocks of bounded
size.  A task confirms those pairs itself and passes over items that it has
joined already, so it emits fewer links than it reads rows.  Any two items
that share a bucket end up in one group exactly when a chain of confirmed
links joins them.

Items carry a short ``profile`` of bytes.  ``near`` compares profiles and
may only reject pairs that cannot be alike; the pairs that pass are
confirmed on the items' bodies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.operators.network import connected_components
from lexicart.session import RunTables

BLOCK_ITEMS = 4096
BODIES_AT_ONCE = 256
PAIRS_AT_ONCE = 1 << 17


def _bytes(column: pa.Array) -> np.ndarray:
    """A column of equally long binary values as a matrix of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches regrouped so that none splits a run of equal ``keys``, each with the starts of its runs."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        more = pa.Table.from_batches([batch])
        held = more if held is None else pa.concat_tables([held, more])
        columns = np.stack([held.column(k).to_numpy() for k in keys])
        starts = np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0)))
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts[:-1]
        held = held.slice(starts[-1])
    if held is not None:
        yield held, np.zeros(1, np.int64)


def linked_groups(
    spark: SparkSession,
    buckets: DataFrame,
    near: Callable[[np.ndarray, np.ndarray], np.ndarray],
    bodies: Callable[[DataFrame], DataFrame],
    alike: Callable[[bytes, bytes], bool],
    tables: RunTables,
) -> tuple[DataFrame, DataFrame]:
    """((node, component), links (a, b)) from ``buckets`` (key, node, profile).

    ``key`` is a long and ``node`` binary.  ``near`` takes two matrices of
    profile bytes, row against row.  ``bodies`` takes nodes and returns
    (node, body), and ``alike`` decides on two bodies.  Nodes without a link
    are in neither result.
    """
    pair = "x binary, y binary"

    def with_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                passed = near(_bytes(batch.column("profile")), _bytes(batch.column("hub_profile")))
                yield batch.select(["x", "y"]).filter(pa.array(passed))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed: list[bool] = []
            for at in range(0, batch.num_rows, BODIES_AT_ONCE):
                pairs = [batch.column(c).slice(at, BODIES_AT_ONCE).to_pylist() for c in ("bx", "by")]
                passed += map(alike, *pairs)
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows that are near some row of another group in their run."""
        for rows, starts in whole_runs(batches, ["key", "bx", "by"]):
            rows = rows.combine_chunks()
            profile = _bytes(rows.column("profile"))
            group = rows.column("grp").combine_chunks().dictionary_encode().indices.to_numpy()
            asks = rows.column("asks").to_numpy()
            partner = np.zeros(len(asks), bool)
            # In every run the rows asked come first, and each asking row meets all of them.
            met = np.add.reduceat(~asks, starts, dtype=np.int64)
            asking = np.flatnonzero(asks)
            run = np.searchsorted(starts, asking, "right") - 1
            upto = np.cumsum(met[run])
            at = 0
            while at < len(asking):
                done = upto[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(upto, done + PAIRS_AT_ONCE, "right")))
                sizes = met[run[at:end]]
                x = np.repeat(asking[at:end], sizes)
                y = np.arange(len(x)) + np.repeat(starts[run[at:end]] - (upto[at:end] - sizes - done), sizes)
                apart = group[x] != group[y]
                x, y = x[apart], y[apart]
                close = near(profile[x], profile[y])
                partner[x[close]] = partner[y[close]] = True
                at = end
            yield from rows.filter(pa.array(partner)).to_batches()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that join groups of a run, each found by comparing bodies."""
        for rows, starts in whole_runs(batches, ["key", "bx", "by"]):
            rows = rows.combine_chunks()
            profile, body = _bytes(rows.column("profile")), rows.column("body")
            group = rows.column("grp").combine_chunks().dictionary_encode().indices.to_pylist()
            asks = rows.column("asks").to_numpy()
            root: dict[int, int] = {}

            def group_of(i: int) -> int:
                g = group[i]
                while g in root:
                    g = root[g]
                group[i] = g
                return g

            found: list[tuple[int, int]] = []
            for start, end in zip(starts, [*starts[1:], len(asks)]):
                root.clear()
                asked = start + int((~asks[start:end]).sum())
                for x in range(asked, end):
                    for y in start + np.flatnonzero(near(profile[x : x + 1], profile[start:asked])):
                        gx, gy = group_of(x), group_of(y)
                        if gx != gy and alike(body[x].as_py(), body[y].as_py()):
                            root[gx] = gy
                            found.append((x, y))
            node = rows.column("node").combine_chunks()
            sides = [node.take(pa.array([f[i] for f in found], pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(sides, ["x", "y"])

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()

    crowded = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = tables.save(buckets.join(crowded, "key"))
    meets = rows.groupBy("node").agg(F.sum("n").alias("meets"))
    hubs = rows.join(meets, "node").groupBy("key").agg(F.max(F.struct("meets", "node", "profile")).alias("hub"))
    star = rows.join(hubs, "key").select(
        F.col("node").alias("x"), "profile", F.col("hub.node").alias("y"), F.col("hub.profile").alias("hub_profile")
    )
    star = tables.save(ordered(star.where("x <> y").mapInArrow(with_hub, pair)))
    known = tables.save(bodies(star.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
    sides = [known.select(F.col("node").alias(n), F.col("body").alias(f"b{side}")) for n, side in (("a", "x"), ("b", "y"))]
    links = star.join(sides[0], "a").join(sides[1], "b").select("a", "b", "bx", "by")
    links = tables.save(links.mapInArrow(confirmed, "a binary, b binary"))
    groups = connected_components(spark, links)

    # The only pair of a bucket of two has been compared.
    named = tables.save(rows.where("n > 2").join(groups, "node", "left").withColumn("grp", F.coalesce("component", "node")))
    counts = named.groupBy("key", "grp").agg(F.count(F.lit(1)).alias("n"))
    split = counts.groupBy("key").agg(
        F.max(F.struct("n", "grp"))["grp"].alias("main"), F.count(F.lit(1)).alias("groups")
    ).where("groups > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ITEMS).cast("int")
    mixed = named.join(split, "key").withColumn("blocks", blocks).withColumn("own", F.expr("pmod(hash(node), blocks)"))
    every = F.explode(F.expr("sequence(0, blocks - 1)"))
    columns = ["key", "bx", "by", "asks", "node", "grp", "profile"]
    asking = mixed.where("grp <> main").withColumn("by", every).withColumn("bx", F.col("own")).withColumn("asks", F.lit(True))
    asked = mixed.withColumn("bx", every).withColumn("by", F.col("own")).withColumn("asks", F.lit(False))

    def in_runs(meeting: DataFrame) -> DataFrame:
        return meeting.repartition("key", "bx", "by").sortWithinPartitions("key", "bx", "by", "asks")

    meeting = in_runs(asking.select(columns).unionByName(asked.select(columns)))
    kinds = "key long, bx int, by int, asks boolean, node binary, grp binary, profile binary"
    meeting = tables.save(meeting.mapInArrow(with_partner, kinds))
    if meeting.isEmpty():
        return groups, links
    meeting = meeting.join(tables.save(bodies(meeting.select("node").distinct())), "node").select(*columns, "body")
    more = tables.save(ordered(in_runs(meeting).mapInArrow(joined, pair)))
    # The new links join whole groups, so only groups take part in the second search.
    of_a = groups.select(F.col("node").alias("a"), F.col("component").alias("ga"))
    of_b = groups.select(F.col("node").alias("b"), F.col("component").alias("gb"))
    between = more.join(of_a, "a", "left").join(of_b, "b", "left")
    between = between.select(F.coalesce("ga", "a").alias("a"), F.coalesce("gb", "b").alias("b"))
    whole = connected_components(spark, between).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    fresh = more.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(groups, "node", "left_anti")
    everyone = groups.unionByName(fresh.withColumn("component", F.col("node"))).join(whole, "component", "left")
    return tables.save(everyone.select("node", F.coalesce("whole", "component").alias("component"))), links.unionByName(more)
