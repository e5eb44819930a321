"""CSV sinks and the dashboard-style CSV reader.

Published CSVs have a header, quote with ``"`` and escape a quote by doubling
it, write NULL as an empty cell and an empty string as ``""``, and keep
leading and trailing spaces inside cells.

A sorted export is range-partitioned and written as ordered part files, each
with its header: reading the folder, or concatenating the parts in name order
without the repeated headers, gives the one sorted CSV, and no single task
handles the whole table.  Only outputs bounded by the number of elections
(QA summaries, reconciliation figures, label reports) are written by one
writer as a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.text import leading_integer_or_zero
from ballotlens.schemas import KEY, TURNOUT_COLUMNS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unquoted empty cell reads as NULL and a quoted one (``""``) as the empty
# string.  Spark maps both to its ``nullValue`` when that is empty, so the
# reader uses a control character that never occurs in the data instead.
NULL_SENTINEL = "\u0001"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_SENTINEL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, *, order_by: tuple[str, ...] = (), single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header into a new folder ``path``.

    ``order_by`` sorts ascending with NULLs last (binary text order) into
    ordered part files.  ``single_file`` concatenates the sorted partitions in
    one writer; use it only for small, bounded outputs.  An empty frame still
    writes a header-only file.
    """
    out = df
    if order_by:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read a CSV by its header with every cell as text.

    An unquoted empty cell is NULL; ``""`` is the empty string; spaces inside
    cells are kept.  A cell holding only U+0001 would also read as NULL.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return df.select(*[F.col(c).cast("string") for c in columns])


def read_turnout_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a published turnout CSV the way the dashboard does.

    Cells are read by header name as text.  Counts take the leading integer
    of the cell (``'12x'`` is 12, ``'3.9'`` is 3, blank is 0); the rate is the
    number in the cell, NULL when empty.
    """
    raw = read_csv_text(spark, path, TURNOUT_COLUMNS)
    return raw.select(
        *[F.col(c) for c in KEY],
        leading_integer_or_zero(F.col("registered_count")).alias("registered_count"),
        leading_integer_or_zero(F.col("voted_count")).alias("voted_count"),
        F.col("turnout_rate").try_cast("double").alias("turnout_rate"),
    )
