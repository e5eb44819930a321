"""Jobs that write: staging, the all-elections publish and the one-election build.

Every job writes a new version of each of its outputs (see
:mod:`ballotlens.sources.workspace`): a rerun publishes newer versions and a
stopped run leaves nothing that readers pick up.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators import quality
from ballotlens.operators.catalogue import election_catalogue
from ballotlens.operators.cleaning import clean_history, clean_registry, clean_stats
from ballotlens.plans.build import CleanInputs, TurnoutBuild
from ballotlens.schemas import KEY, TURNOUT_COLUMNS
from ballotlens.sources.csv_io import CSV_WRITE_OPTIONS, write_csv
from ballotlens.sources.listing import discover_elections, election_from_label
from ballotlens.sources.tables import Tables
from ballotlens.sources.workspace import complete_run, latest_run_path, new_run_id, run_path, write_parquet_version

log = logging.getLogger(__name__)

STAGED = ("history", "registry", "stats")

# Staged tables are read back with their schemas: the history's partition
# column must stay text whatever its labels look like.
STAGED_SCHEMAS = {
    "history": "ncid string, county_desc string, election_lbl string",
    "registry": "ncid string, reg_county_desc string, party_cd string, race_code string, ethnic_code string, "
    "sex_code string, birth_year string",
    "stats": "source_file string, county_desc string, election_date_raw string, stats_type string, "
    "precinct_abbrv string, vtd_abbrv string, party_cd string, race_code string, ethnic_code string, "
    "sex_code string, age_group string, total_voters long, update_date_raw string",
}


# The published turnout table, partitioned by election: readers that select
# one election (every dashboard slice does) read only its folder.
TURNOUT_SCHEMA = (
    "county_desc string, party_cd string, race_code string, ethnic_code string, sex_code string, "
    "age_group string, registered_count long, voted_count long, turnout_rate double, election_date string"
)


def write_turnout(turnout: DataFrame, out_dir: str, run_id: str) -> str:
    """Write this run's turnout table partitioned by election date."""
    balanced = turnout.hint("rebalance", "election_date")
    return write_parquet_version(balanced, f"{out_dir}/turnout", run_id, ("election_date",))


def read_turnout(spark: SparkSession, path: str) -> DataFrame:
    """A turnout table written by :func:`write_turnout`, columns in order."""
    return spark.read.schema(TURNOUT_SCHEMA).parquet(path).select(*TURNOUT_COLUMNS)


def read_staged_version(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One staged table as written by :func:`stage_cleaned_inputs`."""
    return spark.read.schema(STAGED_SCHEMAS[name]).parquet(path)


@dataclass
class Published:
    """Paths written by one run of a job, by output name."""

    run_id: str
    paths: dict[str, str] = field(default_factory=dict)


def stage_cleaned_inputs(tables: Tables, out_dir: str, run_id: str | None = None) -> Published:
    """Parse and clean the three raw extracts once, for all elections.

    The history is written partitioned by its exact election label, so a
    later read of some elections prunes the others.  ``rebalance`` lets
    adaptive execution split a label that holds a large share of the rows
    and merge small ones, so files come out evenly sized.
    """
    run_id = run_id or new_run_id()
    out = Published(run_id)
    history = clean_history(tables.vote_history).hint("rebalance", "election_lbl")
    out.paths["history"] = write_parquet_version(history, f"{out_dir}/history", run_id, ("election_lbl",))
    registry = clean_registry(tables.voter_registry).hint("rebalance")
    out.paths["registry"] = write_parquet_version(registry, f"{out_dir}/registry", run_id)
    stats = clean_stats(tables.voter_stats).hint("rebalance")
    out.paths["stats"] = write_parquet_version(stats, f"{out_dir}/stats", run_id)
    complete_run(tables.spark, out_dir, run_id)
    return out


def read_staged(spark: SparkSession, staged_dir: str) -> dict[str, DataFrame]:
    """The newest staged version of each cleaned input."""
    return {name: read_staged_version(spark, name, latest_run_path(spark, staged_dir, name)) for name in STAGED}


def publish_all_elections(tables: Tables, out_dir: str, run_id: str | None = None) -> Published:
    """The all-elections build: stage, compute, publish.

    Lists the elections from the stats folder listing (failing when it holds
    no stats file), stages the cleaned inputs once, then writes the turnout
    table (Parquet, and one CSV sorted on the seven key columns) and the QA
    summary (one CSV in election order).
    """
    spark = tables.spark
    run_id = run_id or new_run_id()
    elections = discover_elections(tables.stats_files)
    staged = stage_cleaned_inputs(tables, f"{out_dir}/staged", run_id)
    clean = {name: read_staged_version(spark, name, path) for name, path in staged.paths.items()}
    inputs = CleanInputs(clean["history"], clean["registry"], clean["stats"], elections)
    out = Published(run_id, staged.paths | write_build(inputs, spark, out_dir, run_id))
    complete_run(spark, out_dir, run_id)
    return out


def write_build(inputs: CleanInputs, spark: SparkSession, out_dir: str, run_id: str) -> dict[str, str]:
    """Write this run's turnout (Parquet, and one CSV in key order) and QA summary; returns their paths."""
    # The voter-registry join feeds both the turnout and the QA summary:
    # write it once so neither recomputes the dedupe and the join.
    build = with_written_votes(TurnoutBuild(inputs), spark, out_dir, run_id)
    paths = {"enriched": run_path(f"{out_dir}/enriched", run_id), "turnout": write_turnout(build.turnout, out_dir, run_id)}
    turnout = read_turnout(spark, paths["turnout"])
    paths["turnout_csv"] = write_csv(turnout, run_path(f"{out_dir}/turnout_csv", run_id), order_by=KEY)
    paths["qa_summary_csv"] = write_csv(
        build.qa, run_path(f"{out_dir}/qa_summary_csv", run_id), order_by=("election_date",), single_file=True
    )
    return paths


def read_published_turnout(spark: SparkSession, out_dir: str) -> DataFrame:
    """The turnout table of the newest complete publish under ``out_dir``."""
    return read_turnout(spark, latest_run_path(spark, out_dir, "turnout"))


def with_written_votes(build: TurnoutBuild, spark: SparkSession, out_dir: str, run_id: str) -> TurnoutBuild:
    """The same build over its voter-registry join as written once, so that several outputs share it."""
    path = write_parquet_version(build.enriched, f"{out_dir}/enriched", run_id)
    return TurnoutBuild(build.inputs, enriched=spark.read.parquet(path))


EXCEPTION_LISTS = {"unmatched_voters": "unmatched", "county_mismatches": "mismatches"}


def write_exception_lists(
    build: TurnoutBuild, out_dir: str, run_id: str, names: tuple[str, ...] = tuple(EXCEPTION_LISTS)
) -> dict[str, str]:
    """Unmatched-voter and county-mismatch lists, one CSV per election.

    Each list is written once, partitioned by ISO election date
    (``election_date=YYYY-MM-DD`` folders); an election without rows still
    gets a header-only CSV, written from the elections table.
    """
    paths = {}
    lists = {name: getattr(build, EXCEPTION_LISTS[name]) for name in names}
    for name, rows in lists.items():
        base = run_path(f"{out_dir}/{name}", run_id)
        rows.hint("rebalance", "election_date").write.mode("errorifexists").partitionBy("election_date").options(
            **CSV_WRITE_OPTIONS
        ).csv(base)
        paths[name] = base
    empties = _elections_without_rows(build)
    for name, rows in lists.items():
        header_only = rows.limit(0)
        for election_date in empties[name]:
            write_csv(header_only.drop("election_date"), f"{paths[name]}/election_date={election_date}")
    return paths


def _elections_without_rows(build: TurnoutBuild) -> dict[str, list[str]]:
    """Elections (one per stats file) lacking rows in each exception list."""
    flags = (
        build.elections.select("election_date")
        .join(
            build.enriched.groupBy("election_date").agg(
                F.count_if(F.col("reg_county_desc").isNull()).alias("unmatched"),
                F.count_if(quality.is_county_mismatch()).alias("mismatched"),
            ),
            "election_date",
            "left",
        )
        .collect()
    )
    return {
        "unmatched_voters": sorted(r["election_date"] for r in flags if not r["unmatched"]),
        "county_mismatches": sorted(r["election_date"] for r in flags if not r["mismatched"]),
    }


def build_one_election(
    tables: Tables, label: str, out_dir: str, run_id: str | None = None, match_text: str = "2025"
) -> Published:
    """One election given by its ``MM/DD/YYYY`` label, with all QA outputs.

    Writes the turnout CSV, the one-row QA summary, the unmatched-voter and
    county-mismatch lists named by ISO date, the history label reports (the
    15 last labels in text order, and rows whose label contains
    ``match_text``) and the reconciliation figures.
    """
    spark = tables.spark
    run_id = run_id or new_run_id()
    elections = election_from_label(spark, label)
    build = with_written_votes(TurnoutBuild(CleanInputs.from_raw(tables, elections)), spark, out_dir, run_id)
    history = clean_history(tables.vote_history)
    out = Published(run_id)
    out.paths["turnout"] = write_turnout(build.turnout, out_dir, run_id)
    turnout = read_turnout(spark, out.paths["turnout"])
    out.paths["turnout_csv"] = write_csv(turnout, run_path(f"{out_dir}/turnout_csv", run_id))
    out.paths["qa_summary_csv"] = write_csv(build.qa, run_path(f"{out_dir}/qa_summary_csv", run_id), single_file=True)
    out.paths.update(write_exception_lists(build, out_dir, run_id))
    profile = quality.label_profile(history)
    top = profile.orderBy(F.col("election_lbl").desc()).limit(15)
    out.paths["top_labels_csv"] = write_csv(
        top, run_path(f"{out_dir}/top_labels_csv", run_id), single_file=True
    )
    out.paths["label_match_csv"] = write_csv(
        quality.label_contains_count(history, match_text),
        run_path(f"{out_dir}/label_match_csv", run_id),
        single_file=True,
    )
    out.paths["reconciliation_csv"] = write_csv(
        build.reconciliation, run_path(f"{out_dir}/reconciliation_csv", run_id), single_file=True
    )
    for row in spark.read.options(header="true").csv(out.paths["reconciliation_csv"]).collect():
        log.info("reconciliation %s", row.asDict())
    complete_run(spark, out_dir, run_id)
    return out


def write_catalogue(tables: Tables, out_dir: str, run_id: str | None = None) -> str:
    """The election catalogue as a CSV sorted by date then description."""
    run_id = run_id or new_run_id()
    return write_csv(
        election_catalogue(tables.vote_history),
        run_path(f"{out_dir}/election_catalogue_csv", run_id),
        order_by=("election_date", "election_desc"),
    )


__all__ = [
    "Published",
    "build_one_election",
    "publish_all_elections",
    "read_published_turnout",
    "read_staged",
    "stage_cleaned_inputs",
    "write_catalogue",
    "with_written_votes",
    "write_exception_lists",
]

