"""Queries that follow turnout across elections, places and time.

Each function takes a Spark session and the folder of the raw tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.dates import date_to_label
from ballotlens.functions.measures import ratio
from ballotlens.functions.text import clean_field, is_present, normalize_county
from ballotlens.operators.cleaning import clean_history, clean_registry
from ballotlens.operators.slices import county_rollup
from ballotlens.operators.voters import match_elections, matched_voters
from ballotlens.plans.build import CleanInputs, TurnoutBuild
from ballotlens.schemas import DIMS
from ballotlens.sources.listing import discover_elections
from ballotlens.sources.tables import open_tables

PLACE = ("election_date", "county_desc", "precinct")


def _build(spark: SparkSession, folder: str, *dates: str) -> TurnoutBuild:
    """The build of every election, or only of those on ``dates``."""
    tables = open_tables(spark, folder)
    elections = discover_elections(tables.stats_files)
    if dates:
        elections = elections.where(F.col("election_date").isin(*dates))
    return TurnoutBuild(CleanInputs.from_raw(tables, elections))


def county_turnout_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per election, county, dimension and value (NULL included): summed counts and the clamped rate."""
    long = _build(spark, folder).turnout.unpivot(
        ["election_date", "county_desc", "registered_count", "voted_count"], list(DIMS), "dimension", "value"
    )
    return county_rollup(long, ("election_date", "dimension", "value")).select(
        "election_date", "county_desc", "dimension", "value", "registered", "voted", "turnout"
    )


def turnout_change_between_elections(
    spark: SparkSession, folder: str, from_election: str = "2020-11-03", to_election: str = "2024-11-05"
) -> DataFrame:
    """Each county and demographic bucket of two elections side by side, with the change of its rate.

    Figures of an election that lacks the bucket are NULL.  The two elections are
    brought together by grouping, so a NULL code meets a NULL code.
    """
    for date in (from_election, to_election):
        date_to_label(date)  # rejects a date that is not YYYY-MM-DD

    def figure(date: str, column: str) -> Column:
        return F.max(F.when(F.col("election_date") == date, F.col(column)))

    figures = {"registered": "registered_count", "voted": "voted_count", "turnout": "turnout_rate"}
    sides = {"from": from_election, "to": to_election}
    return (
        _build(spark, folder, from_election, to_election)
        .turnout.groupBy("county_desc", *DIMS)
        .agg(*[figure(date, c).alias(f"{side}_{name}") for side, date in sides.items() for name, c in figures.items()])
        .withColumn("turnout_change", F.col("to_turnout") - F.col("from_turnout"))
    )


def precinct_turnout(spark: SparkSession, folder: str) -> DataFrame:
    """Registered people, votes and unclamped rate of every precinct in every election.

    A vote counts in the county and precinct where the registry lists the voter,
    wherever it was cast, and only if the stats know that precinct.
    """
    build = _build(spark, folder)
    registered = build.selected_stats.groupBy(
        "election_date", "county_desc", F.col("precinct_abbrv").alias("precinct")
    ).agg(F.sum("total_voters").cast("long").alias("registered"))
    homes = open_tables(spark, folder).voter_registry.select(
        clean_field("ncid").alias("ncid"),
        normalize_county("county_desc").alias("county_desc"),
        clean_field("precinct_abbrv").alias("precinct"),
    ).where(is_present(F.col("ncid"), "ncid"))
    votes = build.deduped.select("election_date", "ncid").join(homes, "ncid")
    votes = votes.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("votes"))
    return (
        registered.join(votes, list(PLACE), "left")
        .select(*PLACE, "registered", F.coalesce("votes", F.lit(0)).cast("long").alias("voted"))
        .withColumn("turnout", ratio(F.col("voted"), F.col("registered")))
    )


def voter_return_between_elections(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of elections, how many voters of the earlier one voted in the later one too.

    Voters are first counted by the set of elections they took part in.  Pairs of
    elections are formed from these few sets, never from voters.
    """
    tables = open_tables(spark, folder)
    votes = match_elections(clean_history(tables.vote_history), discover_elections(tables.stats_files))
    careers = votes.groupBy("ncid").agg(F.sort_array(F.collect_set("election_date")).alias("elections"))
    careers = careers.groupBy("elections").agg(F.count(F.lit(1)).alias("people"))

    each = careers.select("people", "elections", F.posexplode("elections").alias("place", "election_date"))
    totals = each.groupBy("election_date").agg(F.sum("people").alias("voters"))
    # One row an election, so one task can order them.
    after = Window.orderBy("election_date").rowsBetween(1, Window.unboundedFollowing)
    later = F.collect_list(F.struct("election_date", "voters")).over(after)
    pairs = totals.withColumn("later", later).select("election_date", "voters", F.explode("later").alias("later")).select(
        "election_date", F.col("later.election_date").alias("later_election_date"), "voters",
        F.col("later.voters").alias("later_voters"),
    )
    rest = F.slice("elections", F.col("place") + 2, F.size("elections"))
    both = each.select("people", "election_date", F.explode(rest).alias("later_election_date"))
    both = both.groupBy("election_date", "later_election_date").agg(F.sum("people").alias("people"))
    return (
        pairs.join(both, ["election_date", "later_election_date"], "left")
        .withColumn("returned", F.coalesce("people", F.lit(0)).cast("long"))
        .drop("people")
        .withColumn("return_rate", ratio(F.col("returned"), F.col("voters")))
    )


def history_arrival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per election and day of an extract, the voters it first brought and the share known by then."""
    tables = open_tables(spark, folder)
    history = clean_history(tables.vote_history, "extract_ts")
    votes = match_elections(history, discover_elections(tables.stats_files))
    seen = votes.groupBy("election_date", "ncid").agg(F.collect_set(F.to_date("extract_ts")).alias("days"))
    seen = seen.select("election_date", F.array_min("days").alias("first"), F.explode("days").alias("day"))
    days = seen.groupBy("election_date", F.date_format("day", "yyyy-MM-dd").alias("extract_date")).agg(
        F.count_if(F.col("day") == F.col("first")).alias("new_voters")
    )
    election = Window.partitionBy("election_date")
    return days.withColumn("voters_so_far", F.sum("new_voters").over(election.orderBy("extract_date"))).withColumn(
        "share", ratio(F.col("voters_so_far"), F.sum("new_voters").over(election))
    )


def precinct_turnout_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Turnout of every precinct for each value of each dimension that its registrations hold.

    Votes count where the registry lists the voter, with the voter's own value; a NULL
    value has registrations but no votes.
    """
    build = _build(spark, folder)
    stats = build.selected_stats.select(
        "election_date", "county_desc", F.col("precinct_abbrv").alias("precinct"), *DIMS, "total_voters"
    )
    split = ("dimension", "value")
    registered = stats.unpivot([*PLACE, "total_voters"], list(DIMS), *split).groupBy(*PLACE, *split).agg(
        F.sum("total_voters").cast("long").alias("registered")
    )
    homes = clean_registry(open_tables(spark, folder).voter_registry, clean_field("precinct_abbrv").alias("precinct"))
    voters = matched_voters(build.deduped.join(homes, "ncid"), "precinct")
    # Counted by all dimensions first, so that few rows are repeated for each of them.
    votes = voters.groupBy(*PLACE, *DIMS).agg(F.count(F.lit(1)).alias("votes"))
    votes = votes.unpivot([*PLACE, "votes"], list(DIMS), *split).groupBy(*PLACE, *split).agg(F.sum("votes").alias("votes"))
    return (
        registered.join(votes, [*PLACE, *split], "left")
        .select(*PLACE, *split, "registered", F.coalesce("votes", F.lit(0)).cast("long").alias("voted"))
        .withColumn("turnout", ratio(F.col("voted"), F.col("registered")))
    )


def voting_method_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """How the voters of each demographic group cast their votes, per election.

    A voter with several records of one election counts once, under the first method in
    binary order.
    """
    tables = open_tables(spark, folder)
    history = clean_history(tables.vote_history, clean_field("voting_method").alias("voting_method"))
    votes = match_elections(history, discover_elections(tables.stats_files)).groupBy("election_date", "election_year", "ncid").agg(
        F.min("voting_method").alias("voting_method")
    )
    voters = matched_voters(votes.join(clean_registry(tables.voter_registry), "ncid"), "voting_method")
    groups = voters.groupBy("election_date", *DIMS, "voting_method").agg(F.count(F.lit(1)).alias("people"))
    by_value = ["election_date", "dimension", "value"]
    counts = groups.unpivot(["election_date", "voting_method", "people"], list(DIMS), "dimension", "value")
    counts = counts.groupBy(*by_value, "voting_method").agg(F.sum("people").cast("long").alias("voters"))
    return counts.withColumn("share", ratio(F.col("voters"), F.sum("voters").over(Window.partitionBy(*by_value))))
