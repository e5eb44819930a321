"""Running totals over groups of any size, without one task holding a group.

A window over a whole group needs all its rows in one task.  Here the rows of
a group are dealt into chunks that follow its order; totals run within a chunk
and start from the sum of the chunks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.operators.sizing import broadcast_if_small

# Rows that one chunk holds on average.
CHUNK_ROWS = 5_000


def chunk_count(rows: int) -> int:
    """Chunks that ``rows`` rows are dealt into."""
    return rows // CHUNK_ROWS + 1


def chunk_of(share: Column, rows: int) -> Column:
    """The chunk of a row whose place in the order is ``share``, from 0 to below 1."""
    chunks = chunk_count(rows)
    return F.least(F.floor(share * chunks), F.lit(chunks - 1)).cast("int")


def hash_share(*cols: Column | str) -> Column:
    """A number from 0 to below 1 that depends only on the values of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def running_total(df: DataFrame, groups: list[str], chunk: str, order: list[str], value: str, before: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over the rows of the same group
    that come earlier by ``chunk`` and then ``order``.

    ``groups`` may be empty, for one order over all rows; its columns must not be null.
    """
    keys = [*groups, chunk]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*groups).orderBy(chunk)
    starts = sums.select(*keys, (F.sum("__sum").over(earlier) - F.col("__sum")).alias("__start"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("__local", F.sum(value).over(within) - F.col(value))
    joined = local.join(broadcast_if_small(starts), keys)
    return joined.withColumn(before, F.col("__start") + F.col("__local")).drop("__start", "__local")
