"""Queries over archived registry snapshots: who was on the rolls, and when.

``registry_snapshots`` holds the whole registry as it was on some days.  An
election's roll is the newest archive that isn't younger than the election, so a
voter who later moved or changed party counts where they were registered then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.dates import loose_label_to_date
from ballotlens.functions.measures import age_group, ratio
from ballotlens.operators.cleaning import clean_history, clean_registry
from ballotlens.schemas import KEY, TURNOUT_COLUMNS
from ballotlens.sources.csv_io import CSV_WRITE_OPTIONS, write_csv
from ballotlens.sources.tables import open_tables
from ballotlens.sources.workspace import new_run_id, run_path, work_folder

CODES = ("party_cd", "race_code", "ethnic_code", "sex_code")
# Archived rows that one task puts in order by person.
ROWS_IN_TASK = 200_000
FULL_LABEL = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Archived registry rows with cleaned attributes, ``county_desc`` for the county, and their ``snapshot_dt``."""
    return clean_registry(snapshots, "snapshot_dt", sex="sex_code").withColumnRenamed("reg_county_desc", "county_desc")


def dated_votes(history: DataFrame) -> DataFrame:
    """One row for each voter and election named by a full ``MM/DD/YYYY`` label: ``election_date, ncid``."""
    votes = clean_history(history).where(F.col("election_lbl").rlike(FULL_LABEL))
    return votes.select(loose_label_to_date(F.col("election_lbl")).alias("election_date"), "ncid").distinct()


def rolls_of_elections(elections: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``election_date, snapshot_dt``: for each election the greatest ``snapshot_dt``, as text, up to its date.

    Elections before the first snapshot are left out.  Both inputs are cut down to their
    distinct days first, so one task can put them in order.
    """
    days = elections.select("election_date").distinct().select(F.col("election_date").alias("day"), F.lit(1).alias("vote"))
    archived = snapshots.select("snapshot_dt").distinct().select(F.col("snapshot_dt").alias("day"), F.lit(0).alias("vote"))
    newest = F.last(F.when(F.col("vote") == 0, F.col("day")), ignorenulls=True).over(Window.orderBy("day", "vote"))
    matched = days.unionByName(archived).withColumn("snapshot_dt", newest).where("vote = 1 and snapshot_dt is not null")
    return matched.select(F.col("day").alias("election_date"), "snapshot_dt")


def turnout_by_roll(votes: DataFrame, snapshots: DataFrame, rolls: DataFrame) -> DataFrame:
    """Registered people, voters and rate of every bucket on each election's roll.

    NULL is a value of its own.  Rolls are first counted by what decides a bucket, birth
    year included, and only these counts are repeated for the elections that share a
    roll.  Votes meet roll rows by voter id, so a person listed twice counts twice on
    both sides.
    """
    def bucket(rows: DataFrame, registered: F.Column, voted: F.Column) -> DataFrame:
        year = F.substring("election_date", 1, 4).cast("int")
        columns = [age_group(F.col("birth_year"), year).alias(c) if c == "age_group" else F.col(c) for c in KEY]
        return rows.select(*columns, registered.alias("registered"), voted.alias("voted"))

    traits = ("county_desc", *CODES, "birth_year")
    people = snapshots.groupBy("snapshot_dt", *traits).agg(F.count(F.lit(1)).alias("people"))
    registered = bucket(people.join(F.broadcast(rolls), "snapshot_dt"), F.col("people"), F.lit(0))
    present = votes.join(F.broadcast(rolls), "election_date").join(snapshots, ["snapshot_dt", "ncid"])
    voted = bucket(present, F.lit(0), F.lit(1))
    counts = registered.unionByName(voted).groupBy(*KEY).agg(
        F.sum("registered").cast("long").alias("registered_count"), F.sum("voted").cast("long").alias("voted_count")
    )
    return counts.withColumn("turnout_rate", ratio(F.col("voted_count"), F.col("registered_count"))).select(*TURNOUT_COLUMNS)


def turnout_as_of_election_day(spark: SparkSession, folder: str) -> DataFrame:
    """Turnout of every election in the history, with people where and as what they were registered then.

    Also writes the table as CSV in key order, and for each election with a roll the
    voters who are not on it.
    """
    tables = open_tables(spark, folder)
    votes, snapshots = dated_votes(tables.vote_history), clean_snapshots(tables.read("registry_snapshots"))
    out, run_id = work_folder(spark, "turnout_by_roll"), new_run_id()
    # A few rows, one for each election day; written so that the inputs are not searched for it again.
    path = run_path(f"{out}/rolls", run_id)
    rolls_of_elections(votes, snapshots).coalesce(1).write.parquet(path)
    rolls = spark.read.parquet(path)

    path = run_path(f"{out}/turnout", run_id)
    turnout_by_roll(votes, snapshots, rolls).write.parquet(path)
    turnout = spark.read.parquet(path)
    write_csv(turnout, run_path(f"{out}/turnout_csv", run_id), order_by=KEY)
    absent = votes.join(F.broadcast(rolls), "election_date").join(snapshots, ["snapshot_dt", "ncid"], "left_anti")
    absent.select("election_date", "ncid").hint("rebalance", "election_date").write.partitionBy("election_date").options(
        **CSV_WRITE_OPTIONS
    ).csv(run_path(f"{out}/voters_not_on_roll", run_id))
    return turnout


def registration_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How many people joined, left or stayed between each two archives in a row, by county and party before and after.

    Each person's row stands once for the archive it is in and once as the earlier state of
    the next one; both are brought together by grouping, without joining archives.  Rows
    are shuffled once, by person, into tasks of bounded size.
    """
    archive = open_tables(spark, folder).read("registry_snapshots")
    snapshots, tasks = clean_snapshots(archive), archive.count() // ROWS_IN_TASK + 1
    order = lambda c: (F.col(c).isNull().alias(f"no_{c}"), F.col(c))
    people = snapshots.repartition(tasks, "ncid").groupBy("snapshot_dt", "ncid").agg(F.min(F.struct(*order("county_desc"), *order("party_cd"))).alias("held"))
    # One row a snapshot, so one task can order them.
    days = snapshots.select("snapshot_dt").distinct()
    in_order = Window.orderBy("snapshot_dt")
    days = days.select("snapshot_dt", F.lag("snapshot_dt").over(in_order).alias("before"), F.lead("snapshot_dt").over(in_order).alias("after"))
    none = F.lit(None).cast(people.schema["held"].dataType)
    sides = F.array(
        F.struct(F.col("before").alias("earlier"), F.col("snapshot_dt").alias("later"), none.alias("was"), F.col("held").alias("is")),
        F.struct(F.col("snapshot_dt").alias("earlier"), F.col("after").alias("later"), F.col("held").alias("was"), none.alias("is")),
    )
    states = people.join(F.broadcast(days), "snapshot_dt").select("ncid", F.inline(sides)).where("earlier is not null and later is not null")
    states = states.groupBy("earlier", "later", "ncid").agg(F.max("was").alias("was"), F.max("is").alias("is"))
    status = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("stayed")
    flows = states.select(
        F.col("earlier").alias("previous_snapshot_dt"), F.col("later").alias("snapshot_dt"), status.alias("status"),
        F.col("was.county_desc").alias("from_county"), F.col("was.party_cd").alias("from_party"),
        F.col("is.county_desc").alias("to_county"), F.col("is.party_cd").alias("to_party"),
    )
    return flows.groupBy(*flows.columns).agg(F.count(F.lit(1)).alias("people"))
