"""Queries over a published turnout table and the county map files.

``published_turnout`` holds turnout rows as text, the way a CSV export leaves
them; ``map_documents`` holds the map files whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.text import leading_integer_or_zero
from ballotlens.operators import facets, slices
from ballotlens.operators.map_report import map_report
from ballotlens.plans.build import CleanInputs, TurnoutBuild
from ballotlens.schemas import KEY
from ballotlens.sources.features import map_features
from ballotlens.sources.listing import discover_elections
from ballotlens.sources.tables import Tables, open_tables

COUNTS = ("registered", "voted")


def _published(tables: Tables) -> DataFrame:
    """Published rows with their counts as numbers; a cell without a leading integer counts 0."""
    counts = [leading_integer_or_zero(f"{c}_count").alias(f"{c}_count") for c in COUNTS]
    return tables.read("published_turnout").select(*KEY, *counts)


def map_document_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row for every feature of every map file."""
    return map_features(open_tables(spark, folder).read("map_documents"))


def turnout_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets that a fresh build adds to the published turnout table, removes from it or changes.

    Keys compare exactly, and NULL equals NULL.  Published rows with equal keys are
    summed.  Counts are NULL on the side that lacks the bucket.
    """
    tables = open_tables(spark, folder)
    fresh = TurnoutBuild(CleanInputs.from_raw(tables, discover_elections(tables.stats_files))).turnout
    sides = {"old": _published(tables), "new": fresh}
    rows = [df.select(*KEY, *(f"{c}_count" for c in COUNTS), F.lit(side).alias("side")) for side, df in sides.items()]

    def total(side: str, count: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col(f"{count}_count"))).cast("long").alias(f"{side}_{count}")

    both = rows[0].unionByName(rows[1]).groupBy(*KEY).agg(*[total(side, c) for side in sides for c in COUNTS])
    same = F.col("old_registered").eqNullSafe(F.col("new_registered")) & F.col("old_voted").eqNullSafe(F.col("new_voted"))
    status = F.when(F.col("old_voted").isNull(), "added").when(F.col("new_voted").isNull(), "removed").otherwise("changed")
    return both.where(~same).select(*KEY, status.alias("status"), *[f"{side}_{c}" for side in sides for c in COUNTS])


def dashboard_from_published_files(
    spark: SparkSession, folder: str, election_date: str | None = None, **filters: str
) -> DataFrame:
    """The county map of one slice, from the published table and the map files alone.

    An ``election_date`` that isn't in the table is replaced by the newest one there.
    ``filters`` are those of the other slice queries.
    """
    tables = open_tables(spark, folder)
    turnout = _published(tables).withColumn("election_date", F.trim("election_date"))
    shown = facets.choose_election(facets.election_list(turnout), election_date).first()["election_date"]
    counties = slices.county_rollup(slices.slice_rows(turnout, shown, filters))
    features = map_features(tables.read("map_documents"))
    report = map_report(features, counties, ("doc_id", "feature_no"))
    ids = ("doc_id", "feature_no")
    return report.select(
        *ids, F.lit(shown).cast("string").alias("election_date"), *[c for c in report.columns if c not in ids]
    )
