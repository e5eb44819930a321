"""From vote records to counted voters: election match, dedupe, registry join.

Plan shape.  The vote history is the largest input.  It is filtered to the
listed elections first (a join to the small elections table, broadcast once
its listing has been counted), then aggregated per (election, voter).  That
aggregation is partial on the map side, so repeated rows and a voter id that
holds a large share of all rows collapse before the shuffle.  The deduplicated
rows, at most one per voter and election, then meet the registry on ``ncid``
in an inner join plus an anti join that share the shuffle of the votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.measures import age_group


def match_elections(history: DataFrame, elections: DataFrame) -> DataFrame:
    """Cleaned history rows of listed elections, stamped with ISO date and year.

    Labels match by exact text: ``11/5/2024`` does not match ``11/05/2024``.
    """
    listed = elections.select("election_lbl", "election_date", "election_year")
    return history.join(listed, "election_lbl", "inner")


def voter_votes(matched: DataFrame) -> DataFrame:
    """Per election and voter: smallest and largest non-NULL county, and the
    number of history rows."""
    return matched.groupBy("election_date", "election_year", "ncid").agg(
        F.min("county_desc").alias("voted_county_desc"),
        F.max("county_desc").alias("max_county_desc"),
        F.count(F.lit(1)).alias("history_rows"),
    )


def dedupe_votes(matched: DataFrame) -> DataFrame:
    """One row per election and voter, with the alphabetically first county.

    ``min`` skips NULLs, so a voter's county is NULL only when all of their
    rows lack one.  Output: ``(election_date, election_year, ncid,
    voted_county_desc)``.
    """
    return matched.groupBy("election_date", "election_year", "ncid").agg(
        F.min("county_desc").alias("voted_county_desc")
    )


REGISTRY_ATTRIBUTES = ("reg_county_desc", "party_cd", "race_code", "ethnic_code", "sex_code", "birth_year")


def enrich_votes(deduped: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join of voter-election rows to every registry row of the voter.

    A voter listed twice in the registry yields two rows; a voter missing
    from it keeps one row with NULL registry columns.  One snapshot serves
    every election.

    The left join is written as an inner join plus the anti join of the
    voters without a registry row.  The rows are the same, but adaptive
    execution can split a hot voter id on either side of an inner join,
    while a left outer join only lets it split the vote side.  The votes are
    shuffled once for both joins; the registry is read twice, the second time
    for its voter ids alone.
    """
    reg = registry.select("ncid", *REGISTRY_ATTRIBUTES)
    found = deduped.join(reg, "ncid", "inner")
    missing = deduped.join(reg, "ncid", "left_anti").select(
        *deduped.columns, *[F.lit(None).cast("string").alias(c) for c in REGISTRY_ATTRIBUTES]
    )
    return found.unionByName(missing)


def matched_voters(enriched: DataFrame, *also: str) -> DataFrame:
    """Voters with a registry county, placed in that county with an age band
    for the election year, and the columns ``also``."""
    return enriched.where(F.col("reg_county_desc").isNotNull()).select(
        F.col("election_date"),
        F.col("ncid"),
        F.col("reg_county_desc").alias("county_desc"),
        F.col("party_cd"),
        F.col("race_code"),
        F.col("ethnic_code"),
        F.col("sex_code"),
        age_group(F.col("birth_year"), F.col("election_year")).alias("age_group"),
        *also,
    )
