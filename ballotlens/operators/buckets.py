"""Denominators, numerators and the turnout table.

Both sides are aggregated before they meet, so the bucket join sees at most
one row per bucket on each side.  Keys join by plain equality: a NULL key
groups with other NULLs on its own side but never matches across sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.measures import ratio
from ballotlens.schemas import KEY


def select_stats(stats: DataFrame, elections: DataFrame) -> DataFrame:
    """Cleaned stats rows that count toward an election's denominator.

    A row counts when it comes from the election's stats file, its date text
    equals the election label exactly and its type is ``voter`` in any case.
    """
    listed = elections.select(
        F.col("file_name").alias("source_file"),
        F.col("election_lbl").alias("election_date_raw"),
        F.col("election_date"),
    )
    return stats.join(listed, ["source_file", "election_date_raw"], "inner").where(
        F.lower(F.col("stats_type")) == F.lit("voter")
    )


def registered_buckets(selected_stats: DataFrame) -> DataFrame:
    """Registered people per bucket: the sum of the precinct counts."""
    return selected_stats.groupBy(*KEY).agg(F.sum("total_voters").cast("long").alias("registered_count"))


def voted_buckets(voters: DataFrame) -> DataFrame:
    """Matched voters counted per bucket (one per registry row of a voter)."""
    return voters.groupBy(*KEY).agg(F.count(F.lit(1)).alias("voted_count"))


def _key_condition(left: DataFrame, right: DataFrame):
    cond = None
    for c in KEY:
        term = left[c] == right[c]
        cond = term if cond is None else cond & term
    return cond


def bucket_pairs(registered: DataFrame, voted: DataFrame) -> DataFrame:
    """Full outer join of denominator and numerator buckets on ``KEY``.

    Output columns: ``KEY`` (from whichever side is present),
    ``registered_count`` (NULL when the bucket has no denominator),
    ``voted_count`` (NULL when nobody voted in it), and ``has_registered`` /
    ``has_voted`` flags.  Turnout, orphan votes and the reconciliation figures
    all derive from this one join.  A filter on ``registered_count`` turns it
    into a left join, which Catalyst does by itself.
    """
    r = registered.alias("r")
    v = voted.alias("v")
    joined = r.join(v, _key_condition(r, v), "full_outer")
    # The key comes from the denominator side when it is present (both sides
    # are equal then), else from the numerator side.
    has_r = F.col("r.registered_count").isNotNull()
    has_v = F.col("v.voted_count").isNotNull()
    picked = [
        F.when(has_r, F.col(f"r.{c}")).otherwise(F.col(f"v.{c}")).alias(c) for c in KEY
    ]
    return joined.select(
        *picked,
        F.col("r.registered_count").alias("registered_count"),
        F.col("v.voted_count").alias("voted_count"),
        has_r.alias("has_registered"),
        has_v.alias("has_voted"),
    )


def turnout_buckets(registered: DataFrame, voted: DataFrame) -> DataFrame:
    """One row per denominator bucket with its votes and rate.

    Buckets without votes get 0; the rate is NULL on a zero denominator and is
    never clamped.  Votes whose bucket has no denominator are left out.
    """
    joined = registered.join(voted, list(KEY), "left")
    voted_count = F.coalesce(F.col("voted_count"), F.lit(0).cast("long"))
    return joined.select(
        *[F.col(c) for c in KEY],
        F.col("registered_count"),
        voted_count.alias("voted_count"),
        ratio(voted_count, F.col("registered_count")).alias("turnout_rate"),
    )


def orphan_buckets(registered: DataFrame, voted: DataFrame) -> DataFrame:
    """Voted buckets with no equal denominator bucket (NULL keys never match)."""
    return voted.join(registered.select(*KEY), list(KEY), "left_anti")
