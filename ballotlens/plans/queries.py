"""Named queries over a folder of raw tables.

Each function takes a Spark session and the folder holding the raw tables
(``vote_history``, ``voter_registry``, ``voter_stats``, ``stats_files``,
``extract_lines``, ``county_shapes``, ``code_labels``) and returns a
DataFrame.  Most are lazy plans; the ones whose job is to write (staging,
publishing, exports) run their writes into a fresh folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.dates import date_to_label
from ballotlens.operators import cube as cube_ops
from ballotlens.operators import facets, quality, slices
from ballotlens.operators.cleaning import clean_history, clean_registry, clean_stats
from ballotlens.operators.map_report import map_report
from ballotlens.operators.ordering import with_position
from ballotlens.plans import jobs
from ballotlens.plans.build import (
    CleanInputs,
    TurnoutBuild,
    deduped_output,
    enriched_output,
    statewide_turnout,
)
from ballotlens.plans.build import turnout_by_dimension as by_dimension
from ballotlens.schemas import KEY, TURNOUT_COLUMNS
from ballotlens.sources.csv_io import read_csv_text, read_turnout_csv, write_csv
from ballotlens.sources.extract_lines import scan_history_lines as scan_history
from ballotlens.sources.extract_lines import scan_registry_lines as scan_registry
from ballotlens.sources.extract_lines import scan_stats_lines as scan_stats
from ballotlens.sources.features import county_features
from ballotlens.sources.listing import discover_elections, election_from_label
from ballotlens.sources.tables import open_tables
from ballotlens.sources.workspace import new_run_id, run_path, work_folder

DEFAULT_ELECTION_DATE = "2024-11-05"
DEFAULT_ELECTION_LABEL = "11/05/2024"
DELTA_ELECTION_LABEL = "11/04/2025"
DEFAULT_MATCH_TEXT = "2025"
TOP_LABELS = 15


def _build(spark: SparkSession, folder: str) -> TurnoutBuild:
    tables = open_tables(spark, folder)
    return TurnoutBuild(CleanInputs.from_raw(tables, discover_elections(tables.stats_files)))


def _turnout(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).turnout


# -- elections and inputs ------------------------------------------------------


def discover_stats_elections(spark: SparkSession, folder: str) -> DataFrame:
    """One election per dated stats file name; warns about other names and
    fails when the listing holds no stats file."""
    return discover_elections(open_tables(spark, folder).stats_files)


def clean_voter_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry reduced to the seven cleaned join attributes."""
    return clean_registry(open_tables(spark, folder).voter_registry)


def clean_registration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stats rows with cleaned fields and a whole-number count."""
    return clean_stats(open_tables(spark, folder).voter_stats)


def stage_cleaned_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Stage cleaned history, registry and stats once; returns the staged
    history as written."""
    tables = open_tables(spark, folder)
    staged = jobs.stage_cleaned_inputs(tables, work_folder(spark, "staged"))
    history = jobs.read_staged_version(spark, "history", staged.paths["history"])
    return history.select("election_lbl", "ncid", "county_desc")


def county_features_scan(spark: SparkSession, folder: str) -> DataFrame:
    """County map features as a county dimension with opaque geometry."""
    return county_features(open_tables(spark, folder).county_shapes)


# -- raw text lines ------------------------------------------------------------


def scan_stats_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Strict read of raw stats lines; fails on a malformed line."""
    return scan_stats(open_tables(spark, folder).extract_lines)


def scan_history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient read of raw vote-history lines."""
    return scan_history(open_tables(spark, folder).extract_lines)


def scan_registry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient read of raw registry lines."""
    return scan_registry(open_tables(spark, folder).extract_lines)


def turnout_from_delta_lines(spark: SparkSession, folder: str, label: str = DELTA_ELECTION_LABEL) -> DataFrame:
    """Turnout of one election from raw weekly delta lines of stats and
    history, joined to the registry snapshot."""
    tables = open_tables(spark, folder)
    lines = tables.extract_lines
    stats = scan_stats(lines).withColumnRenamed("file_name", "source_file")
    history = scan_history(lines).select("election_lbl", "ncid", "county_desc")
    inputs = CleanInputs(
        history=history,
        registry=clean_registry(tables.voter_registry),
        stats=stats,
        elections=election_from_label(spark, label),
    )
    return TurnoutBuild(inputs).turnout


# -- the turnout build ---------------------------------------------------------


def registered_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Registered people per election and bucket, summed from the election's own stats rows."""
    return _build(spark, folder).registered


def voter_election_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per voter and election with the alphabetically first county voted in."""
    return deduped_output(_build(spark, folder))


def enriched_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Voter-election rows joined to every registry row of the voter (NULLs when missing)."""
    return enriched_output(_build(spark, folder))


def matched_voters_with_age(spark: SparkSession, folder: str) -> DataFrame:
    """Voters with a registry county, placed in it with the election year's age band."""
    return _build(spark, folder).voters


def voted_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Matched voters counted per election and bucket."""
    return _build(spark, folder).voted


def turnout_all_elections(spark: SparkSession, folder: str) -> DataFrame:
    """Run the all-elections publish job and return the published turnout."""
    tables = open_tables(spark, folder)
    published = jobs.publish_all_elections(tables, work_folder(spark, "turnout_all"))
    return jobs.read_turnout(spark, published.paths["turnout"])


def turnout_one_election(spark: SparkSession, folder: str, label: str = DEFAULT_ELECTION_LABEL) -> DataFrame:
    """Run the one-election build with its QA outputs; return its turnout."""
    tables = open_tables(spark, folder)
    published = jobs.build_one_election(tables, label, work_folder(spark, "turnout_one"))
    return jobs.read_turnout(spark, published.paths["turnout"])


def orphan_vote_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Voted buckets with no equal denominator bucket; their votes are left out of turnout."""
    return _build(spark, folder).orphans


def zero_denominator_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Turnout buckets with nobody registered, where the rate is undefined."""
    return _turnout(spark, folder).where(F.col("registered_count") == 0).select(*KEY, "voted_count")


def rate_above_one_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Turnout buckets with more voters than registrants (attributes come from a later snapshot)."""
    return _turnout(spark, folder).where(F.col("turnout_rate") > 1.0)


def statewide_turnout_by_election(spark: SparkSession, folder: str) -> DataFrame:
    """Per election, summed votes over summed registrations, unclamped."""
    return statewide_turnout(_turnout(spark, folder))


def turnout_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per election, dimension and value, summed counts and their unclamped ratio."""
    return by_dimension(_turnout(spark, folder))


def ordered_turnout(spark: SparkSession, folder: str) -> DataFrame:
    """Turnout in published order with an explicit position; also written as
    a CSV in that order.

    The positioned rows are already range-partitioned and sorted, partition
    by partition, so writing them as they are gives part files in position
    order without sorting again.
    """
    positioned = with_position(_turnout(spark, folder), KEY).select("position", *TURNOUT_COLUMNS)
    write_csv(positioned, run_path(work_folder(spark, "ordered_turnout"), new_run_id()))
    return positioned


def published_turnout_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Write the turnout CSV, then read it back by header as the dashboard
    does."""
    path = run_path(work_folder(spark, "turnout_csv"), new_run_id())
    write_csv(_turnout(spark, folder), path, order_by=KEY)
    return read_turnout_csv(spark, path)


# -- quality -------------------------------------------------------------------


def qa_summary_all_elections(spark: SparkSession, folder: str) -> DataFrame:
    """QA summary per election; also written as one CSV in election order."""
    qa = _build(spark, folder).qa
    path = run_path(work_folder(spark, "qa_summary"), new_run_id())
    write_csv(qa, path, order_by=("election_date",), single_file=True)
    return read_csv_text(spark, path, tuple(qa.columns)).select(
        "election_date",
        "election_lbl",
        F.col("total_voted_ncids").cast("long").alias("total_voted_ncids"),
        F.col("join_mismatches_dropped").cast("long").alias("join_mismatches_dropped"),
        F.col("join_mismatch_rate").cast("double").alias("join_mismatch_rate"),
        F.col("county_mismatches_kept").cast("long").alias("county_mismatches_kept"),
        F.col("county_mismatch_rate").cast("double").alias("county_mismatch_rate"),
    )


def build_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-election cross-checks: totals, bucket overlap, zero denominators and orphan votes."""
    return _build(spark, folder).reconciliation


def vote_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per election, whether every counted voter row is dropped, counted or an orphan vote."""
    build = jobs.with_written_votes(_build(spark, folder), spark, work_folder(spark, "conservation"), new_run_id())
    return build.conservation


def _exception_list(spark: SparkSession, folder: str, name: str) -> TurnoutBuild:
    """Write one exception list; returns the build over the votes as written for it."""
    out_dir, run_id = work_folder(spark, "exceptions"), new_run_id()
    build = jobs.with_written_votes(_build(spark, folder), spark, out_dir, run_id)
    jobs.write_exception_lists(build, out_dir, run_id, (name,))
    return build


def unmatched_voter_list(spark: SparkSession, folder: str) -> DataFrame:
    """Voters without a registry county, per election; also written as one CSV per election."""
    return _exception_list(spark, folder, "unmatched_voters").unmatched


def county_mismatch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Voters who voted outside their registry county, per election; also written as one CSV per election."""
    return _exception_list(spark, folder, "county_mismatches").mismatches


def repeat_vote_records(spark: SparkSession, folder: str) -> DataFrame:
    """History rows per election that repeat a voter, and voters seen in several counties."""
    return _build(spark, folder).repeats


def registry_repeated_ncids(spark: SparkSession, folder: str) -> DataFrame:
    """Voter ids listed more than once in the registry, with their number of counties."""
    return quality.registry_repeats(clean_registry(open_tables(spark, folder).voter_registry))


def history_label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact election label of the cleaned history, all elections."""
    return quality.label_profile(clean_history(open_tables(spark, folder).vote_history))


def top_history_labels(spark: SparkSession, folder: str, k: int = TOP_LABELS) -> DataFrame:
    """The ``k`` labels last in binary text order, with their row counts."""
    profile = history_label_profile(spark, folder)
    top = profile.orderBy(F.col("election_lbl").desc()).limit(k)
    w = Window.orderBy(F.col("election_lbl").desc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "election_lbl", "rows")


def label_contains_count(spark: SparkSession, folder: str, match_text: str = DEFAULT_MATCH_TEXT) -> DataFrame:
    """Cleaned history rows whose label contains ``match_text``, all elections."""
    return quality.label_contains_count(clean_history(open_tables(spark, folder).vote_history), match_text)


def history_rows_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """One-row report: history rows dropped by cleaning, unmatched to an election, and used."""
    tables = open_tables(spark, folder)
    return quality.history_rejects(tables.vote_history, discover_elections(tables.stats_files))


def stats_rows_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Per stats file: rows used and why the others were not."""
    tables = open_tables(spark, folder)
    return quality.stats_rejects(tables.voter_stats, discover_elections(tables.stats_files))


def election_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (date, contest) pairs of the history; also written as one
    sorted CSV."""
    tables = open_tables(spark, folder)
    path = jobs.write_catalogue(tables, work_folder(spark, "catalogue"))
    return read_csv_text(spark, path, ("election_date", "election_desc"))


def approx_distinct_voters_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct voters per election and voted county.

    The deduplicated rows hold one row per voter and election, so counting
    them gives the distinct count exactly, with the same partial aggregation
    a sketch would need.  A HyperLogLog sketch was tried and dropped: on
    groups of a few voters a register collision already misses by more than
    5%.
    """
    deduped = _build(spark, folder).deduped
    return (
        deduped.where(F.col("voted_county_desc").isNotNull())
        .groupBy("election_date", "voted_county_desc")
        .agg(F.count(F.lit(1)).cast("double").alias("estimated_voters"))
    )


# -- dashboard -----------------------------------------------------------------


def election_list(spark: SparkSession, folder: str) -> DataFrame:
    """Elections offered for selection, newest first; the newest is the default."""
    return facets.election_list(_turnout(spark, folder))


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per election and dimension, the selectable trimmed codes in ascending order."""
    return facets.facet_values(_turnout(spark, folder))


def facet_choices_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Filter menus per election: ``All`` first, then each code with its display name."""
    tables = open_tables(spark, folder)
    return facets.facet_choices(_turnout(spark, folder), tables.code_labels)


def turnout_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Turnout rows with a display-name column for each dimension."""
    tables = open_tables(spark, folder)
    return facets.with_labels(_turnout(spark, folder), tables.code_labels)


def _slice_counties(
    spark: SparkSession, folder: str, election_date: str, published: str | None, filters: Mapping[str, str]
) -> DataFrame:
    date_to_label(election_date)  # rejects a date that is not YYYY-MM-DD
    turnout = jobs.read_published_turnout(spark, published) if published else _turnout(spark, folder)
    rows = slices.slice_rows(turnout, election_date, filters)
    return slices.county_rollup(rows)


def county_turnout_slice(
    spark: SparkSession, folder: str, election_date: str = DEFAULT_ELECTION_DATE,
    published: str | None = None, **filters: str
) -> DataFrame:
    """County rollup of one slice: ``filters`` map dimensions (``party``,
    ``race``, ``ethnicity``, ``sex``, ``age``, or their columns) to a code or
    ``All``.

    This and the other slice queries build turnout from the raw tables.  Given
    ``published``, the output folder of a publishing job, they read its newest
    turnout table instead, and of that only the election asked for.
    """
    counties = _slice_counties(spark, folder, election_date, published, filters)
    return counties.select("county_desc", "registered", "voted", "turnout")


def slice_statewide_total(
    spark: SparkSession, folder: str, election_date: str = DEFAULT_ELECTION_DATE,
    published: str | None = None, **filters: str
) -> DataFrame:
    """Statewide total of one slice: summed votes and registrations, rate unclamped."""
    return slices.slice_total(_slice_counties(spark, folder, election_date, published, filters))


def county_percentile_bounds(
    spark: SparkSession, folder: str, election_date: str = DEFAULT_ELECTION_DATE,
    published: str | None = None, **filters: str
) -> DataFrame:
    """The slice's colour-scale bounds: 5th and 95th percentile of its county rates."""
    scaled = slices.with_scale(_slice_counties(spark, folder, election_date, published, filters), ("election_date",))
    return slices.slice_bounds(scaled)


def county_scaled_turnout(
    spark: SparkSession, folder: str, election_date: str = DEFAULT_ELECTION_DATE,
    published: str | None = None, **filters: str
) -> DataFrame:
    """County rates of one slice rescaled between the slice's percentile bounds."""
    scaled = slices.with_scale(_slice_counties(spark, folder, election_date, published, filters), ("election_date",))
    return scaled.select("county_desc", "registered", "voted", "turnout", "lo", "hi", "scaled")


def county_map_report(
    spark: SparkSession, folder: str, election_date: str = DEFAULT_ELECTION_DATE,
    published: str | None = None, **filters: str
) -> DataFrame:
    """The table behind the county map: every feature with its county's
    figures (NULL when the county has no data), the slice's bounds and its
    statewide total."""
    counties = _slice_counties(spark, folder, election_date, published, filters)
    return map_report(county_features(open_tables(spark, folder).county_shapes), counties, ("feature_id",))


def county_turnout_by_election(spark: SparkSession, folder: str) -> DataFrame:
    """Unfiltered county rollup of every election."""
    return slices.county_rollup(_turnout(spark, folder)).select(
        "election_date", "county_desc", "registered", "voted", "turnout"
    )


def county_turnout_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per election and county, the clamped rate, the previous election's
    rate for the county and the change between them."""
    counties = slices.county_rollup(_turnout(spark, folder))
    return slices.turnout_change(counties)


def turnout_cube(spark: SparkSession, folder: str) -> DataFrame:
    """County rollups for every election and every combination of the five filters."""
    return cube_ops.turnout_cube(_turnout(spark, folder))


def slice_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    """Statewide total of every slice of every election."""
    return cube_ops.slice_totals(cube_ops.turnout_cube(_turnout(spark, folder)))


def scaled_county_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Every cube row with its slice's percentile bounds and scaled rate."""
    return cube_ops.scaled_cube(cube_ops.turnout_cube(_turnout(spark, folder)))

