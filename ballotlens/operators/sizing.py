"""Broadcasting only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.sources.workspace import work_folder

# Rows a dimension table may have and still be sent whole to every task.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Counting stops one row past the bound, so a large table costs a scan of
    that many rows, not of the whole table.  A larger table is returned
    unmarked and joins by shuffle.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def join_in_parts(rows: DataFrame, table: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Inner join on ``key`` for ``rows`` that would take too much disk to shuffle; ``table`` may have any size.

    The table is sent to every task in parts of about ``max_rows`` rows.  With more
    than one part, ``rows`` are read once for each, and what a part matches is
    written before the next one is sent.  ``table`` should be stored, as it is read as often.
    """
    parts = -(-table.count() // max_rows)
    if parts <= 1:
        return rows.join(F.broadcast(table), key)
    folder = work_folder(rows.sparkSession, "joined_parts")
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    for k in range(parts):
        found = rows.where(part == k).join(F.broadcast(table.where(part == k)), key)
        found.write.mode("append").parquet(folder)
    return rows.sparkSession.read.parquet(folder)
