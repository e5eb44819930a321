"""The turnout build as one lazy plan over any number of elections.

``TurnoutBuild`` wires the operators together.  Each attribute is a lazy
DataFrame; nothing runs until an action or a write.  The election is a
column throughout, so one plan covers every election: the history is scanned
once, deduplicated once, and joined to the registry once, whatever the number
of elections.

Data flow::

    history --match elections--> voter rows --dedupe--> voter-election rows
        --left join registry--> enriched --has county, age band--> voters
        --count--> voted buckets
    stats --select by file, label, type--> --sum--> registered buckets
    registered LEFT JOIN voted ON KEY -> turnout
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.measures import ratio
from ballotlens.operators import buckets, quality, voters
from ballotlens.operators.cleaning import clean_history, clean_registry, clean_stats
from ballotlens.schemas import DIMS
from ballotlens.sources.tables import Tables


@dataclass(frozen=True)
class CleanInputs:
    """Cleaned inputs of the build and the elections to compute.

    ``history``: ``(election_lbl, ncid, county_desc)``; ``registry``: the
    seven cleaned registry attributes; ``stats``: cleaned stats rows;
    ``elections``: ``(file_name, election_lbl, election_date, election_year)``.
    """

    history: DataFrame
    registry: DataFrame
    stats: DataFrame
    elections: DataFrame

    @classmethod
    def from_staged(cls, staged: dict[str, DataFrame], elections: DataFrame) -> CleanInputs:
        """Inputs read from tables staged by the staging job (see
        ``plans.jobs.read_staged``).  The history is partitioned by election
        label there, so joining it to a few elections reads only their
        folders."""
        return cls(history=staged["history"], registry=staged["registry"], stats=staged["stats"], elections=elections)

    @classmethod
    def from_raw(cls, tables: Tables, elections: DataFrame) -> CleanInputs:
        return cls(
            history=clean_history(tables.vote_history),
            registry=clean_registry(tables.voter_registry),
            stats=clean_stats(tables.voter_stats),
            elections=elections,
        )


class TurnoutBuild:
    """All intermediate and final tables of the turnout build.

    ``enriched`` may be given when the voter-registry join has already been
    materialized (for instance written once by a publishing job), so that the
    turnout and the quality reports both start from it.
    """

    def __init__(self, inputs: CleanInputs, enriched: DataFrame | None = None):
        self.inputs = inputs
        if enriched is not None:
            self.__dict__["enriched"] = enriched

    @property
    def elections(self) -> DataFrame:
        return self.inputs.elections

    # -- votes ---------------------------------------------------------------

    @cached_property
    def election_history(self) -> DataFrame:
        """Cleaned history rows whose label names a listed election."""
        return voters.match_elections(self.inputs.history, self.elections)

    @cached_property
    def votes_per_voter(self) -> DataFrame:
        return voters.voter_votes(self.election_history)

    @cached_property
    def deduped(self) -> DataFrame:
        return voters.dedupe_votes(self.election_history)

    @cached_property
    def enriched(self) -> DataFrame:
        return voters.enrich_votes(self.deduped, self.inputs.registry)

    @cached_property
    def voters(self) -> DataFrame:
        return voters.matched_voters(self.enriched)

    @cached_property
    def voted(self) -> DataFrame:
        return buckets.voted_buckets(self.voters)

    # -- registrations -------------------------------------------------------

    @cached_property
    def selected_stats(self) -> DataFrame:
        return buckets.select_stats(self.inputs.stats, self.elections)

    @cached_property
    def registered(self) -> DataFrame:
        return buckets.registered_buckets(self.selected_stats)

    # -- turnout -------------------------------------------------------------

    @cached_property
    def turnout(self) -> DataFrame:
        return buckets.turnout_buckets(self.registered, self.voted)

    @cached_property
    def pairs(self) -> DataFrame:
        return buckets.bucket_pairs(self.registered, self.voted)

    @cached_property
    def orphans(self) -> DataFrame:
        return buckets.orphan_buckets(self.registered, self.voted)

    # -- quality -------------------------------------------------------------

    @cached_property
    def qa(self) -> DataFrame:
        return quality.qa_summary(self.enriched, self.elections)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return quality.reconciliation(self.pairs, self.elections)

    @cached_property
    def conservation(self) -> DataFrame:
        return quality.conservation(self.qa, self.reconciliation)

    @cached_property
    def unmatched(self) -> DataFrame:
        return quality.unmatched_voters(self.enriched)

    @cached_property
    def mismatches(self) -> DataFrame:
        return quality.county_mismatches(self.enriched)

    @cached_property
    def repeats(self) -> DataFrame:
        return quality.repeat_vote_records(self.votes_per_voter)


def deduped_output(build: TurnoutBuild) -> DataFrame:
    return build.deduped.select("election_date", "ncid", "voted_county_desc")


def enriched_output(build: TurnoutBuild) -> DataFrame:
    return build.enriched.select(
        "election_date",
        "ncid",
        "voted_county_desc",
        "reg_county_desc",
        "party_cd",
        "race_code",
        "ethnic_code",
        "sex_code",
        "birth_year",
    )


def statewide_turnout(turnout: DataFrame) -> DataFrame:
    """Per election: summed votes over summed registrations, unclamped."""
    return (
        turnout.groupBy("election_date")
        .agg(
            F.sum("voted_count").cast("long").alias("voted"),
            F.sum("registered_count").cast("long").alias("registered"),
        )
        .withColumn("turnout", ratio(F.col("voted"), F.col("registered")))
    )


def turnout_by_dimension(turnout: DataFrame) -> DataFrame:
    """Per election, dimension and value (NULL included): summed counts and
    their unclamped ratio."""
    long = turnout.select("election_date", *DIMS, "registered_count", "voted_count").unpivot(
        ["election_date", "registered_count", "voted_count"], list(DIMS), "dimension", "value"
    )
    return (
        long.groupBy("election_date", "dimension", "value")
        .agg(
            F.sum("registered_count").cast("long").alias("registered"),
            F.sum("voted_count").cast("long").alias("voted"),
        )
        .withColumn("turnout", ratio(F.col("voted"), F.col("registered")))
    )
