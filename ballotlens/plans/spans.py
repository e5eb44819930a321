"""How many different people voted between any two elections, from stored sketches.

Each day's extract is reduced to one sketch of voter ids for every election and
county.  Sketches can be merged, and a person who occurs in several of them counts once,
so any span of elections is estimated from what is stored; earlier extracts
are never read again, and the work depends on elections and counties, not on voters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.dates import loose_label_to_date
from ballotlens.operators.cleaning import clean_history
from ballotlens.plans.rolls import FULL_LABEL
from ballotlens.schemas import ALL
from ballotlens.sources.tables import open_tables
from ballotlens.sources.workspace import work_folder

# A sketch has 2 ** 14 registers: a standard error of 0.8%, and 16 kB at most.
SKETCH_BITS = 14


def summarise_extracts(history: DataFrame) -> DataFrame:
    """``extract_date, election_date, county_desc, voters``: a sketch of the voter ids that each day's extract names."""
    votes = clean_history(history, F.to_date("extract_ts").alias("extract_date")).where(F.col("election_lbl").rlike(FULL_LABEL))
    dated = votes.withColumn("election_date", loose_label_to_date(F.col("election_lbl")))
    return dated.groupBy("extract_date", "election_date", "county_desc").agg(F.hll_sketch_agg("ncid", F.lit(SKETCH_BITS)).alias("voters"))


def add_extracts(history: DataFrame, summaries: str) -> None:
    """Add the summaries of newly arrived history rows to the table at ``summaries``.

    Adding rows again changes no estimate, so a failed run can simply be repeated.
    """
    summarise_extracts(history).write.mode("append").parquet(summaries)


def voters_by_span(summaries: DataFrame) -> DataFrame:
    """Estimated voters of each county, and of the whole state, between any two elections.

    There is a row for each pair of elections in order, equal ones included, and each
    county with votes in between; ``All`` stands for the state and counts each person once.
    """
    merged = F.hll_union_agg("voters").alias("voters")
    counties = summaries.groupBy("election_date", "county_desc").agg(merged)
    state = counties.groupBy("election_date").agg(merged).withColumn("county_desc", F.lit(ALL))
    sketches = counties.where("county_desc is not null").unionByName(state)
    # One entry for each election.
    dates = sorted(row["election_date"] for row in summaries.select("election_date").distinct().collect())
    date = lambda place: F.element_at(F.array(*map(F.lit, dates)) if dates else F.array().cast("array<string>"), F.col(place))
    place = F.array_position(F.array(*map(F.lit, dates)) if dates else F.array().cast("array<string>"), F.col("election_date")).cast("int")
    starts = sketches.withColumn("place", place).withColumn("from", F.explode(F.sequence(F.lit(1), "place")))
    span = Window.partitionBy("county_desc", "from").orderBy("place")
    growing = starts.select(
        "county_desc", "from", "place", F.lead("place", 1, len(dates) + 1).over(span).alias("next"),
        F.hll_sketch_estimate(F.hll_union_agg("voters").over(span.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("people"),
    )
    # An estimate holds until the county's next election with votes.
    ends = growing.withColumn("to", F.explode(F.sequence("place", F.col("next") - 1)))
    return ends.select(
        "county_desc", date("from").alias("from_election"), date("to").alias("to_election"), F.col("people").cast("double").alias("estimated_voters")
    )


def distinct_voters_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the vote history by extract day, store that, and estimate every span from what is stored."""
    summaries = work_folder(spark, "voter_summaries")
    add_extracts(open_tables(spark, folder).vote_history, summaries)
    return voters_by_span(spark.read.parquet(summaries))
