"""Sorted output with an explicit 1-based position, without a global window.

A window with no partition would move every row into one task.  Instead the
rows are range-partitioned and sorted within partitions (both distributed),
each row's index inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, row
number in the low 33 bits), and a per-partition row count, one row per
partition, turns that index into a global position.  The sorted rows are
checkpointed first so that both uses see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.sources.workspace import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` plus a ``name`` column: its 1-based rank ascending on ``order``
    with NULLs last.  Ties get distinct consecutive positions."""
    checkpoint_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_last() for c in order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    local = F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the cumulative count before each partition.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ),
    ).select("_part", "_offset")
    positioned = tagged.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    return positioned.select(
        (F.col("_offset") + local + 1).cast("long").alias(name),
        *[F.col(c) for c in df.columns],
    )
