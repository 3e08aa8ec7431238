"""Broadcast a join side only when its size is checked against a bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reference-table-sized sides up to these bounds are shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of a row: string lengths plus 8 per other field."""
    parts = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType | T.BinaryType) else F.lit(8)
        for f in df.schema.fields
    ]
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total


def side_size(df: DataFrame, extra: dict[str, Column] | None = None):
    """(rows, bytes, extras) of the whole of ``df``, in one aggregate combined on the map side."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("bytes")]
    aggs += [c.alias(k) for k, c in (extra or {}).items()]
    return df.agg(*aggs).first()


def fits_broadcast(size, max_rows: int, max_bytes: int) -> bool:
    """True when a measured side is within both broadcast bounds."""
    return size["rows"] <= max_rows and size["bytes"] <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Above either bound the frame is returned unchanged and Spark picks a
    shuffled join (with adaptive execution splitting skewed partitions).
    """
    return F.broadcast(df) if fits_broadcast(side_size(df), max_rows, max_bytes) else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in too few partitions.

    Inputs stored as a few large unsplittable files are read by a few tasks;
    when the work per row (tokenising and matching text) outweighs moving the
    row, spreading the rows first keeps every core busy.  Inputs that already
    have ``min_partitions`` (default: the cluster's default parallelism) are
    left as they are.  A stream is always spread: its micro-batches hold few
    files, and their number is not known before they arrive.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(wanted) if df.isStreaming or df.rdd.getNumPartitions() < wanted else df
