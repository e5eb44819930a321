"""How likely is each person on the rolls to vote in a coming election?

A logistic model learns from the last election of the same kind: who voted then, given
what was known of each person's voting record the day before.  Besides the record it
uses the age band alone; party, race, ethnicity and sex say nothing in favour of a
contact.  Nothing that arrived on election day or later has any influence, so a score
can be computed again at any time.

People with the same record have the same score, so the model learns from counts of
records.  Their number depends on how many elections there were, not on how many people.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.dates import date_to_label, loose_label_to_date
from ballotlens.functions.measures import age_group
from ballotlens.operators.cleaning import clean_history
from ballotlens.plans.rolls import FULL_LABEL, clean_snapshots
from ballotlens.schemas import AGE_BANDS
from ballotlens.sources.tables import open_tables
from ballotlens.sources.workspace import work_folder

# A date with fewer votes than this share of the best attended election's is a typing error.
LEAST_SHARE = 0.01
# A day on which nobody is on a roll.
BEFORE_ALL = "0000-01-01"
KINDS = ("general", "primary", "local")
RECORD = tuple(f"{kind}_{part}" for kind in KINDS for part in ("cast", "missed"))


def election_kind(date: str) -> str:
    """General elections fall on November of even years, primaries on their other months, local ones on odd years."""
    if int(date[:4]) % 2:
        return "local"
    return "general" if date[5:7] == "11" else "primary"


def voter_records(history: DataFrame, snapshots: DataFrame, day: str) -> DataFrame:
    """Everyone on a roll before ``day``: ``ncid, birth_year``, the days of these rolls and the votes known before ``day``.

    Each vote holds its election and the day of the first extract that named it.  Both
    lists are bounded by the number of archives and elections.
    """
    known = F.to_date("extract_ts").cast("string").alias("known")
    votes = clean_history(history, known).where(F.col("election_lbl").rlike(FULL_LABEL) & (F.col("known") < day))
    votes = votes.withColumn("election_date", loose_label_to_date(F.col("election_lbl"))).where(F.col("election_date") < day)
    votes = votes.groupBy("ncid", "election_date").agg(F.min("known").alias("known"))
    votes = votes.groupBy("ncid").agg(F.collect_list(F.struct("election_date", "known")).alias("votes"))
    people = clean_snapshots(snapshots).where(F.col("snapshot_dt") < day)
    people = people.groupBy("ncid").agg(F.collect_set("snapshot_dt").alias("rolls"), F.max("birth_year").alias("birth_year"))
    return people.join(votes, "ncid", "left").withColumn("votes", F.coalesce("votes", F.array().cast(votes.schema["votes"].dataType)))


def held_elections(records: DataFrame) -> list[str]:
    """Dates of the elections that the records name, in order, without typing errors."""
    dates = records.select(F.explode("votes.election_date").alias("date")).groupBy("date").count().collect()
    least = LEAST_SHARE * max((row["count"] for row in dates), default=0)
    return sorted(row["date"] for row in dates if row["count"] >= least)


def records_before(records: DataFrame, elections: Sequence[str], roll: str, day: str) -> DataFrame:
    """The people on ``roll`` with the elections they had voted in and missed by ``day``, and their age band.

    Only elections since a person's first roll can be missed.
    """
    first = F.array_min("rolls")

    def counts(kind: str) -> list[Column]:
        dates = [date for date in elections if date < day and election_kind(date) == kind]
        voted = F.filter("votes", lambda vote: vote["election_date"].isin(dates) & (vote["known"] < day))
        held = sum((F.when(first <= date, 1).otherwise(0) for date in dates), F.lit(0))
        since = F.size(F.filter(voted, lambda vote: vote["election_date"] >= first))
        return [F.size(voted).alias(f"{kind}_cast"), F.greatest(held - since, F.lit(0)).alias(f"{kind}_missed")]

    age = age_group(F.col("birth_year"), F.lit(int(day[:4]))).alias("age_group")
    columns = [column for kind in KINDS for column in counts(kind)]
    return records.where(F.array_contains("rolls", roll)).select("ncid", "votes", *columns, age)


def model_inputs() -> dict[str, Column]:
    """The model's numbers: log-odds of having voted for each kind of election, and one flag for each age band but the first."""
    odds = {kind: F.log((F.col(f"{kind}_cast") + 0.5) / (F.col(f"{kind}_missed") + 0.5)) for kind in KINDS}
    ages = {f"age_{band}": (F.col("age_group") == band).cast("double") for band, low, _ in AGE_BANDS[1:] if low is not None}
    return odds | ages


def fit_chance(examples: DataFrame, path: str) -> Column:
    """The chance to vote as an expression over a record, learned from ``examples`` with their ``voted`` flag.

    The counts of equal records are written to ``path`` in a fixed order, so the same
    examples always give the same figures, however the inputs are partitioned.
    """
    record = [*RECORD, "age_group", "voted"]
    examples.groupBy(*record).count().repartition(1).sortWithinPartitions(*record).write.parquet(path)
    inputs = model_inputs()
    counts = examples.sparkSession.read.parquet(path).select(F.col("voted").cast("double").alias("voted"), "count", *(c.alias(n) for n, c in inputs.items()))
    rows = VectorAssembler(inputCols=list(inputs), outputCol="inputs").transform(counts)
    model = LogisticRegression(featuresCol="inputs", labelCol="voted", weightCol="count", regParam=0.0001).fit(rows)
    weighed = (column * float(weight) for column, weight in zip(inputs.values(), model.coefficients))
    return 1 / (1 + F.exp(-sum(weighed, F.lit(float(model.intercept)))))


@dataclass(frozen=True)
class Evidence:
    """What was known before a day: voting records, and the days of elections and archived rolls, in order."""

    records: DataFrame
    elections: list[str]
    rolls: list[str]
    folder: str

    def roll_before(self, day: str) -> str:
        """The newest roll older than ``day``; blank without one."""
        return max((roll for roll in self.rolls if roll < day), default="")

    def similar_before(self, day: str) -> list[str]:
        """Earlier elections that have a roll: those of the same kind, or all where there is none.

        A year's later primaries are run-offs with few voters, so they are a kind of their own.
        """
        def kind(date: str) -> tuple[str, bool]:
            same = [e for e in self.elections if e[:4] == date[:4] and election_kind(e) == election_kind(date)]
            return election_kind(date), any(e < date for e in same)

        earlier = [date for date in self.elections if date < day and self.roll_before(date)]
        return [date for date in earlier if kind(date) == kind(day)] or earlier


def gather_evidence(history: DataFrame, snapshots: DataFrame, day: str) -> Evidence:
    """Store the records that can be known before ``day``, an ISO date, in a new work folder."""
    date_to_label(day)  # refuses dates of another form
    folder = work_folder(history.sparkSession, "voter_scores")
    voter_records(history, snapshots, day).write.parquet(f"{folder}/records")
    records = history.sparkSession.read.parquet(f"{folder}/records")
    # One value for each archive.
    rolls = snapshots.where(F.col("snapshot_dt") < day).select("snapshot_dt").distinct().collect()
    return Evidence(records, held_elections(records), sorted(row["snapshot_dt"] for row in rolls), folder)


def score_voters(evidence: Evidence, day: str, like: Sequence[str] | None = None) -> DataFrame:
    """``ncid, score, earlier_votes, voted`` for everyone on the newest roll before ``day``.

    ``like`` names the earlier elections to learn from, as ISO dates; the default is the last
    similar one.  Without any, the score is the share of earlier elections that the person
    voted in, drawn towards one half.  ``voted`` tells whether the evidence, which may be
    younger than ``day``, holds a vote of that day; it has no influence on the score.
    """
    def voted(date: str, known_before: str | None = None) -> Column:
        return F.exists("votes", lambda vote: (vote["election_date"] == date) & (vote["known"] < (known_before or "9999")))

    people = records_before(evidence.records, evidence.elections, evidence.roll_before(day), day)
    cast, missed = (sum((F.col(f"{kind}_{part}") for kind in KINDS), F.lit(0)) for part in ("cast", "missed"))
    dates = evidence.similar_before(day)[-1:] if like is None else like
    if dates:
        unusable = [date for date in dates if date >= day or not evidence.roll_before(date)]
        if unusable:
            raise ValueError(f"can't learn from {unusable}: not before {day}, or no roll is older")
        examples = [
            records_before(evidence.records, evidence.elections, evidence.roll_before(date), date).withColumn("voted", voted(date, day))
            for date in dates
        ]
        chance = fit_chance(reduce(DataFrame.unionByName, examples), f"{evidence.folder}/examples_{day}")
    else:
        chance = (cast + 0.5) / (cast + missed + 1.0)
    return people.select("ncid", chance.cast("double").alias("score"), cast.cast("long").alias("earlier_votes"), voted(day).alias("voted"))


def ranking(scored: DataFrame, by: str) -> float | None:
    """How often ``by`` ranks someone who ``voted`` above someone who didn't, ties counting half; None unless there are both.

    Equal values are counted first, so what is put in order is as long as there are different records.
    """
    counts = scored.groupBy(by).agg(F.count_if("voted").alias("voters"), F.count_if(~F.col("voted")).alias("others"))
    below = F.sum("others").over(Window.orderBy(by)) - F.col("others") / 2
    won = counts.select("voters", "others", (F.col("voters") * below).alias("won"))
    return won.agg(F.try_divide(F.sum("won"), F.sum("voters").cast("double") * F.sum("others"))).first()[0]


def score_quality(scored: DataFrame) -> DataFrame:
    """Tenths of the people in order of ``score``: their number, the mean score and the share who ``voted``.

    People with equal scores stay together, in the tenth that their middle falls into.
    """
    counts = scored.groupBy("score").agg(F.count(F.lit(1)).alias("people"), F.count_if("voted").alias("voters"))
    middle = F.sum("people").over(Window.orderBy("score")) - F.col("people") / 2
    tenth = F.ceil(10 * middle / F.sum("people").over(Window.partitionBy())).cast("int").alias("tenth")
    tenths = counts.select(tenth, "people", "voters", (F.col("score") * F.col("people")).alias("expected"))
    people = F.sum("people")
    return tenths.groupBy("tenth").agg(
        people.alias("people"), (F.sum("expected") / people).alias("mean_score"), (F.sum("voters") / people).alias("share_voted")
    )


def earlier_quality(evidence: Evidence, day: str) -> DataFrame:
    """Quality of the scores for the last similar election before ``day``, made as they would have been then.

    Each row also holds how well the scores rank people, and how well the number of their earlier
    votes does.  There are no rows without such an election.
    """
    date = max(evidence.similar_before(day), default=BEFORE_ALL)
    path = f"{evidence.folder}/scored_{date}"
    score_voters(evidence, date).write.parquet(path)
    scored = evidence.records.sparkSession.read.parquet(path)
    rankings = [F.lit(ranking(scored, by)).cast("double").alias(name) for by, name in (("score", "ranking"), ("earlier_votes", "ranking_by_votes"))]
    return score_quality(scored).select(F.lit(date).alias("election_date"), "*", *rankings)


def voter_score_quality(spark: SparkSession, folder: str, day: str = "2024-11-05") -> DataFrame:
    """How far scores for ``day`` can be trusted: those for the last similar election, held against who voted in it."""
    tables = open_tables(spark, folder)
    return earlier_quality(gather_evidence(tables.vote_history, tables.read("registry_snapshots"), day), day)


def voter_turnout_scores(spark: SparkSession, folder: str, day: str = "2024-11-05") -> DataFrame:
    """The chance that each person on the rolls votes in the election of ``day``.

    The quality that such scores reached for the last similar election is written beside them.
    """
    tables = open_tables(spark, folder)
    evidence = gather_evidence(tables.vote_history, tables.read("registry_snapshots"), day)
    earlier_quality(evidence, day).write.parquet(f"{evidence.folder}/quality")
    return score_voters(evidence, day).select("ncid", "score")
