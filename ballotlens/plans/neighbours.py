"""Precincts that lie side by side, and how each votes beside its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.measures import ratio
from ballotlens.functions.text import clean_field, normalize_county
from ballotlens.plans.trends import precinct_turnout
from ballotlens.sources.tables import open_tables
from ballotlens.sources.workspace import checkpoint_root

PLACE = ("county_desc", "precinct")


def precinct_borders(shapes: DataFrame) -> DataFrame:
    """``county_desc, precinct, side``: every side of every precinct's outlines, once.

    A side is its two end points in a fixed order, so that it doesn't matter which way
    round an outline runs.  Sides without length or with a missing or non-finite
    coordinate are left out, as are shapes without county or precinct.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    # Adding zero turns -0.0 into 0.0, which sorts differently.
    point = lambda p: F.struct((p["x"] + 0.0).alias("x"), (p["y"] + 0.0).alias("y"))
    ring = F.col("boundary")
    sides = F.zip_with(
        F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))),
        lambda a, b: F.when(
            finite(a["x"]) & finite(a["y"]) & finite(b["x"]) & finite(b["y"]) & ((a["x"] != b["x"]) | (a["y"] != b["y"])),
            F.struct(F.least(point(a), point(b)).alias("a"), F.greatest(point(a), point(b)).alias("b")),
        ),
    )
    placed = shapes.select(normalize_county("county_desc").alias("county_desc"), clean_field("precinct_abbrv").alias("precinct"), F.explode(sides).alias("side"))
    return placed.where("county_desc is not null and precinct is not null and side is not null").distinct()


def neighbouring_precincts(borders: DataFrame) -> DataFrame:
    """``county_desc, precinct, next_county, next_precinct`` for precincts with a common side, both ways."""
    other = borders.select(F.col("county_desc").alias("next_county"), F.col("precinct").alias("next_precinct"), "side")
    pairs = borders.join(other, "side").where("county_desc <> next_county or precinct <> next_precinct")
    return pairs.select(*PLACE, "next_county", "next_precinct").distinct()


def precinct_vs_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Every mapped precinct's turnout beside that of all precincts around it, per election."""
    checkpoint_root(spark)
    shapes = open_tables(spark, folder).read("precinct_shapes")
    known = shapes.select(normalize_county("county_desc").alias("county_desc"), clean_field("precinct_abbrv").alias("precinct")).distinct()
    turnout = precinct_turnout(spark, folder).checkpoint()
    around = turnout.select(
        "election_date", F.col("county_desc").alias("next_county"), F.col("precinct").alias("next_precinct"),
        F.col("registered").alias("next_registered"), F.col("voted").alias("next_voted"),
    )
    around = neighbouring_precincts(precinct_borders(shapes)).join(around, ["next_county", "next_precinct"])
    around = around.groupBy("election_date", *PLACE).agg(
        F.count(F.lit(1)).alias("neighbours"), ratio(F.sum("next_voted"), F.sum("next_registered")).alias("neighbour_turnout")
    )
    beside = turnout.join(known, list(PLACE), "left_semi").join(around, ["election_date", *PLACE], "left")
    return beside.select(
        "election_date", *PLACE, "registered", "voted", "turnout", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"),
        "neighbour_turnout", (F.col("turnout") - F.col("neighbour_turnout")).alias("difference"),
    )
