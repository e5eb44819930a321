"""County rollups for every slice at once.

Instead of recomputing a slice per dashboard selection, one grouping-sets
aggregation produces the county rollup of every combination of filters for
every election.  It runs on bucket rows (already aggregated), never on voters.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.measures import clamp01, ratio
from ballotlens.operators.slices import county_key, has_county, with_scale
from ballotlens.schemas import DIMS

SLICE_COLUMNS = ("election_date", "grouping_id") + DIMS
# What a stored cell adds up over its buckets.
CELL_SUMS = ("registered", "voted", "buckets")


def _grouping_sets() -> list[list[str]]:
    sets = []
    for mask in product((True, False), repeat=len(DIMS)):
        sets.append(["election_date", "county_desc"] + [d for d, keep in zip(DIMS, mask) if keep])
    return sets


def grouping_id_expr() -> F.Column:
    """16*party + 8*race + 4*ethnicity + 2*sex + age, a bit set for each
    rolled-up dimension.  It tells a rolled-up dimension from a NULL code."""
    expr = None
    for weight, dim in zip((16, 8, 4, 2, 1), DIMS):
        term = F.grouping(dim) * F.lit(weight)
        expr = term if expr is None else expr + term
    return expr.cast("int")


def turnout_cube(turnout: DataFrame) -> DataFrame:
    """County rollups for every election and subset of the five dimensions.

    Dimensions outside the subset are NULL; ``grouping_id`` says which.  The
    rate is clamped to [0, 1] and NULL when nobody is registered.
    """
    rows = turnout.where(has_county()).select(
        F.col("election_date"),
        county_key().alias("county_desc"),
        *[F.col(d) for d in DIMS],
        F.col("registered_count"),
        F.col("voted_count"),
    )
    cube = rows.groupingSets(_grouping_sets(), "election_date", "county_desc", *DIMS).agg(
        grouping_id_expr().alias("grouping_id"),
        F.sum("registered_count").cast("long").alias("registered"),
        F.sum("voted_count").cast("long").alias("voted"),
    )
    return cube.select(
        "election_date",
        "grouping_id",
        "county_desc",
        *DIMS,
        "registered",
        "voted",
        clamp01(ratio(F.col("voted"), F.col("registered"))).alias("turnout"),
    )


def slice_totals(cube: DataFrame) -> DataFrame:
    """Statewide total of every slice: sums over its counties, unclamped."""
    return (
        cube.groupBy(*SLICE_COLUMNS)
        .agg(
            F.sum("voted").cast("long").alias("voted"),
            F.sum("registered").cast("long").alias("registered"),
        )
        .withColumn("turnout", ratio(F.col("voted"), F.col("registered")))
    )


def scaled_cube(cube: DataFrame) -> DataFrame:
    """Each cube row with its slice's percentile bounds and scaled rate."""
    scaled = with_scale(cube, SLICE_COLUMNS)
    return scaled.select(
        "election_date",
        "grouping_id",
        "county_desc",
        *DIMS,
        "turnout",
        "lo",
        "hi",
        F.col("n").cast("long").alias("n"),
        "scaled",
    )


# -- keeping a stored cube current ---------------------------------------------


def bucket_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What must be added to each county bucket of one turnout table to get another.

    ``registered`` and ``voted`` are signed differences, and ``buckets`` is 1 for a bucket
    that is new, -1 for one that is gone and 0 for one that only changed.  Missing counts
    are 0, repeated buckets count each time, and unchanged buckets are left out.
    """

    def signed(turnout: DataFrame, sign: int) -> DataFrame:
        count = lambda name: (F.coalesce(F.col(name), F.lit(0)) * sign).cast("long")
        return turnout.where(has_county()).select(
            "election_date", county_key().alias("county_desc"), *DIMS, count("registered_count").alias("registered"),
            count("voted_count").alias("voted"), F.lit(sign).cast("long").alias("buckets"),
        )

    both = signed(after, 1).unionByName(signed(before, -1))
    changes = both.groupBy("election_date", "county_desc", *DIMS).agg(*[F.sum(c).alias(c) for c in CELL_SUMS])
    return changes.where(" or ".join(f"{c} <> 0" for c in CELL_SUMS))


def add_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored cube cells after :func:`bucket_changes`, each of which reaches 32 cells.

    A cell holds sums over its buckets and their number; one without buckets goes.
    """
    added = changes.groupingSets(_grouping_sets(), "election_date", "county_desc", *DIMS).agg(
        grouping_id_expr().alias("grouping_id"), *[F.sum(c).alias(c) for c in CELL_SUMS]
    )
    merged = cells.unionByName(added).groupBy(*SLICE_COLUMNS, "county_desc")
    return merged.agg(*[F.sum(c).alias(c) for c in CELL_SUMS]).where("buckets > 0")


def cells_as_cube(cells: DataFrame) -> DataFrame:
    """Stored cells in the form of :func:`turnout_cube`."""
    turnout = clamp01(ratio(F.col("voted"), F.col("registered"))).alias("turnout")
    return cells.select("election_date", "grouping_id", "county_desc", *DIMS, "registered", "voted", turnout)
