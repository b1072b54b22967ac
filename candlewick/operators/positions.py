"""Dense row positions within groups without a one-task window.

``row_number()`` over a group puts the whole group in one task; with two
label classes that is half of the data in one task.  Instead rows are spread
over ``buckets`` hash buckets per group, numbered inside their (group,
bucket) — an evenly spread shuffle — and shifted by the row count of the
group's earlier buckets, taken from a tiny per-bucket count table.  The
result is a position 0..n-1 per group in the deterministic order
(bucket, order columns), the same for any partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.hashing import hash32

DEFAULT_BUCKETS = 256


def dense_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out: str = "pos",
    buckets: int = DEFAULT_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Add ``out``: the row's 0-based position within its group."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    bucket = F.pmod(hash32(seed, "bucket", *order_cols), F.lit(buckets))
    tagged = df.withColumn("_pos_bucket", bucket)
    counts = tagged.groupBy(*group_cols, "_pos_bucket").agg(F.count(F.lit(1)).alias("_pos_n"))
    # One row per (group, bucket): at most groups x buckets rows.
    running = Window.partitionBy(*group_cols).orderBy("_pos_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.withColumn(
        "_pos_offset", F.sum("_pos_n").over(running) - F.col("_pos_n")
    ).drop("_pos_n")
    local = Window.partitionBy(*group_cols, "_pos_bucket").orderBy(*order_cols)
    numbered = tagged.withColumn("_pos_local", F.row_number().over(local) - 1)
    return (
        numbered.join(offsets, [*group_cols, "_pos_bucket"], "inner")
        .withColumn(out, F.col("_pos_offset") + F.col("_pos_local"))
        .drop("_pos_bucket", "_pos_offset", "_pos_local")
    )


def ordered_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    store: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str] = (),
    out: str = "pos",
) -> DataFrame:
    """Add ``out``: the row's 0-based position within its group in the order of ``order_cols``.

    Rows are dealt into ranges of (group, order), numbered inside their range
    and shifted by the row counts of the group's earlier ranges.  ``store``
    writes a table and returns the stored copy: range limits are drawn anew by
    every run, so the dealt rows must be kept once.  Rows that are equal in
    group and order take neighbouring positions in any order.
    """
    group_cols = list(group_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    dealt = store(df.repartitionByRange(*group_cols, *order).withColumn("_pos_range", F.spark_partition_id()))
    counts = dealt.groupBy(*group_cols, "_pos_range").agg(F.count(F.lit(1)).alias("_pos_n"))
    # One row per (group, range): a range holds one group or many small ones.
    before = Window.partitionBy(*group_cols).orderBy("_pos_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *(F.col(c).alias(f"_pos_{c}") for c in group_cols),
        F.col("_pos_range").alias("_pos_r"),
        F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_offset"),
    )
    local = Window.partitionBy(*group_cols, "_pos_range").orderBy(*order)
    numbered = dealt.withColumn("_pos_local", F.row_number().over(local) - 1)
    same = F.col("_pos_range") == F.col("_pos_r")
    for c in group_cols:
        same &= F.col(c).eqNullSafe(F.col(f"_pos_{c}"))
    # Broadcast, as a shuffle join would deal all rows out once more.
    return numbered.join(F.broadcast(offsets), same).select(*df.columns, (F.col("_pos_offset") + F.col("_pos_local")).alias(out))
