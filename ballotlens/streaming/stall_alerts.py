"""Noticing that an election's vote history has stopped growing.

The stream keeps one row of state for each voter and election and passes on
only voters it meets for the first time.  From these it maintains a small table:
how many new voters each election had on each extract day.  Stalls are read off
that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotlens.operators.cleaning import clean_history
from ballotlens.sources.workspace import newest_complete
from ballotlens.streaming.history_stream import new_attempt_id

ARRIVALS_SCHEMA = "election_date string, day date, new_voters long"
ALERTS_SCHEMA = "election_date string, last_new_voter_date string, alert_date string, voters long"


def _newest(spark: SparkSession, folder: str, schema: str, before: str | None = None) -> DataFrame:
    """The newest complete version of a small table, or no rows."""
    name = newest_complete(spark, folder, before)
    return spark.createDataFrame([], schema) if name is None else spark.read.schema(schema).parquet(f"{folder}/{name}")


def run_arrival_counts(
    history_stream: DataFrame, elections: DataFrame, table_dir: str, checkpoint_dir: str, *, available_now: bool = True
) -> StreamingQuery:
    """Count each election's new voters by extract day, from history files that arrive in the order of their days.

    A voter is new on the day of their first row for the election.  Each batch writes
    the counts anew under ``table_dir``; a repeated batch starts from the one before it, so
    restarts neither lose nor repeat voters.  Days are counted even if they bring no listed
    election a voter; they stand in rows without ``election_date``.
    """
    listed = elections.select("election_lbl", "election_date")
    day = F.to_date("extract_ts").alias("day")
    votes = clean_history(history_stream, day).join(listed, "election_lbl").select("election_date", "ncid", "day")
    days = history_stream.select(F.lit(None).cast("string").alias("election_date"), F.lit("").alias("ncid"), day)
    # Every extract day is a key of its own among the rows without election.
    seen = votes.unionByName(days).withColumn("own_day", F.when(F.col("election_date").isNull(), F.col("day")))
    # The time is the same for all rows of a batch, also when the batch is repeated.
    seen = seen.withColumn("batch_time", F.current_timestamp()).groupBy("election_date", "ncid", "own_day").agg(
        F.min("day").alias("day"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch")
    )

    def add(changed: DataFrame, batch_id: int) -> None:
        spark, name = changed.sparkSession, f"{batch_id:012d}"
        new = changed.where("first_batch = last_batch").groupBy("election_date", "day").agg(F.count(F.lit(1)).alias("new_voters"))
        counts = _newest(spark, table_dir, ARRIVALS_SCHEMA, before=name).unionByName(new)
        counts = counts.groupBy("election_date", "day").agg(F.sum("new_voters").alias("new_voters"))
        # A shuffle into one file, since coalesce would leave all counting to one task.
        counts.repartition(1).write.parquet(f"{table_dir}/{name}{new_attempt_id()}")

    writer = seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stalled_elections(arrivals: DataFrame, quiet_days: int) -> DataFrame:
    """Each election's first extract day without new voters that lies ``quiet_days`` or more after its latest new voter."""
    days = sorted(row["day"] for row in arrivals.where("election_date is null").select("day").distinct().collect())
    election = Window.partitionBy("election_date").orderBy("day")
    grown = arrivals.where("election_date is not null and new_voters > 0").select(
        "election_date", "day", F.lead("day").over(election).alias("next"), F.sum("new_voters").over(election).alias("voters")
    )
    quiet = F.filter(
        F.array(*map(F.lit, days)) if days else F.array().cast("array<date>"),
        lambda d: (F.datediff(d, F.col("day")) >= quiet_days) & (F.col("next").isNull() | (d < F.col("next"))) & (d > F.col("day")),
    )
    found = grown.select("election_date", "day", "voters", F.array_min(quiet).alias("alert")).where("alert is not null")
    first = found.groupBy("election_date").agg(F.min(F.struct("alert", "day", "voters")).alias("first"))
    text = lambda c: F.date_format(f"first.{c}", "yyyy-MM-dd")
    return first.select("election_date", text("day").alias("last_new_voter_date"), text("alert").alias("alert_date"), "first.voters")


def report_stalls(spark: SparkSession, table_dir: str, alerts_dir: str, quiet_days: int = 14) -> DataFrame:
    """Alerts that haven't been reported yet; they are added to the stored ones and never given again.

    Run it when the day's extracts have arrived and been counted.  Voters who turn up
    after an alert don't change or withdraw it.
    """
    known = _newest(spark, alerts_dir, ALERTS_SCHEMA)
    found = stalled_elections(_newest(spark, table_dir, ARRIVALS_SCHEMA), quiet_days)
    new = found.join(known, "election_date", "left_anti").collect()  # one row an election at most
    new = spark.createDataFrame(new, ALERTS_SCHEMA)
    known.unionByName(new).coalesce(1).write.parquet(f"{alerts_dir}/{new_attempt_id()}")
    return new


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts reported so far, one row an election."""
    return _newest(spark, alerts_dir, ALERTS_SCHEMA)
