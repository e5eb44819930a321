"""Elections as a small DataFrame.

The turnout build handles every election in one plan: the election is a
column, and this module produces the table of elections that other inputs are
joined to.  An election exists when the stats folder holds a file named
``voter_stats_YYYYMMDD.txt``; the file name, not its rows, decides the
election, so an empty stats file still gives an election.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.dates import label_parts, stamp_to_date, stamp_to_label
from ballotlens.schemas import STATS_FILE_PATTERN, STATS_FILE_PREFIX

log = logging.getLogger(__name__)

ELECTION_COLUMNS = ("file_name", "election_lbl", "election_date", "election_year")

# Largest listing whose elections table is broadcast to every join.  The
# table has one short row per stats file, so this many rows stay far below
# a megabyte.
MAX_BROADCAST_ELECTIONS = 100_000


class NoStatsFilesError(RuntimeError):
    """The stats listing holds no stats file at all."""


def discover_elections(listing: DataFrame, *, validate: bool = True) -> DataFrame:
    """One election per dated stats file name of a folder listing.

    ``listing`` has a ``file_name`` column (the names in the stats folder).
    Names other than ``voter_stats_`` + 8 digits + ``.txt`` give no row and
    are reported with a warning.  With ``validate``, a listing without any
    ``voter_stats_*.txt`` file raises :class:`NoStatsFilesError`.

    Validation runs one small job over the listing, which has one row per
    file of the stats folder; no table rows are read.  Its count also bounds
    the elections table, which is then marked for broadcast so that joining
    it to the history never shuffles the history.
    """
    names = listing.select(F.col("file_name"))
    listed = None
    if validate:
        name = F.col("file_name")
        checked = names.select(
            F.count_if(name.startswith(STATS_FILE_PREFIX) & name.endswith(".txt")).alias("stats_files"),
            F.collect_list(F.when(~name.rlike(STATS_FILE_PATTERN), name)).alias("skipped"),
        ).first()
        if checked["stats_files"] == 0:
            raise NoStatsFilesError("the stats listing holds no voter_stats_*.txt file")
        listed = checked["stats_files"]
        for name in sorted(checked["skipped"]):
            log.warning("skipping %s: it is not named voter_stats_YYYYMMDD.txt", name)
    stamp = F.regexp_extract("file_name", STATS_FILE_PATTERN, 1)
    elections = names.where(F.col("file_name").rlike(STATS_FILE_PATTERN)).select(
        F.col("file_name"),
        stamp_to_label(stamp).alias("election_lbl"),
        stamp_to_date(stamp).alias("election_date"),
        F.substring(stamp, 1, 4).cast("int").alias("election_year"),
    )
    if listed is not None and listed <= MAX_BROADCAST_ELECTIONS:
        elections = F.broadcast(elections)
    return elections


def election_from_label(spark: SparkSession, label: str) -> DataFrame:
    """A one-row elections table for a single ``MM/DD/YYYY`` label.

    The election's stats rows are those of ``voter_stats_YYYYMMDD.txt`` of the
    same date.  The row is a small dataset rather than literal columns, so the
    optimizer keeps the joins on it as broadcast hash joins instead of folding
    the values into filters and nested-loop joins.  Its filter on the label
    lets the optimizer infer the same filter for the history it is joined to,
    which prunes every other label's folder of a staged history.
    """
    lbl, iso, year = label_parts(label)
    stamp = iso.replace("-", "")
    row = [(f"{STATS_FILE_PREFIX}{stamp}.txt", lbl, iso, year)]
    schema = "file_name string, election_lbl string, election_date string, election_year int"
    one = spark.createDataFrame(row, schema).where(F.col("election_lbl") == F.lit(lbl))
    return F.broadcast(one)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of a folder as ``(file_name, modified_ts)``, empty files included.

    The listing is read through the Hadoop file system on the driver, as
    Spark itself lists input folders; file-based sources skip zero-byte
    files, and an empty stats file must still give its election.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    statuses = path.getFileSystem(conf).listStatus(path)
    rows = [
        (s.getPath().getName(), s.getModificationTime())
        for s in statuses
        if s.isFile() and not s.getPath().getName().startswith((".", "_"))
    ]
    listing = spark.createDataFrame(rows, "file_name string, modified_ms long")
    return listing.select("file_name", F.timestamp_millis("modified_ms").alias("modified_ts"))
