"""The weekly run: merge delta files into the stored inputs, then rebuild turnout.

The stored history and stats are kept by the file their rows came from.  A run
writes only the rows of its delta files, together with a small table that names
the run holding each file's current rows; a file that is delivered again thereby
replaces its earlier rows without any stored history being rewritten.  The
registry holds one snapshot and is written whole, each listed voter with the
newest line.

A run counts once all its outputs are complete, turnout included.  Until then
readers and later runs see the inputs as the run before left them, all from the
same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators.cleaning import STATS_CLEAN_COLUMNS, clean_history, clean_registry, clean_stats
from ballotlens.operators.voters import REGISTRY_ATTRIBUTES
from ballotlens.plans.build import CleanInputs
from ballotlens.plans.jobs import STAGED_SCHEMAS, Published, read_turnout, write_build
from ballotlens.sources.extract_lines import scan_history_lines, scan_registry_lines, scan_stats_lines
from ballotlens.sources.listing import discover_elections
from ballotlens.sources.tables import Tables, open_tables
from ballotlens.sources.workspace import (
    RUN_COLUMN, complete_run, latest_run_path, new_run_id, run_path, work_folder, write_parquet_version,
)

SOURCE = "source_file"
# What the rows that the store began with count as having come from.
FIRST_EXTRACT = "first extract"
BY_SOURCE = {"history": (SOURCE, "election_lbl"), "stats": (SOURCE,)}
_SCHEMAS = {"history": f"{STAGED_SCHEMAS['history']}, {SOURCE} string", "stats": STAGED_SCHEMAS["stats"]}


def _current_sources(spark: SparkSession, store: str) -> dict[tuple[str, str], str]:
    """For each table and source file, the run that holds its current rows: one entry a delivered file."""
    rows = spark.read.parquet(latest_run_path(spark, store, "sources")).collect()
    return {(row["table"], row[SOURCE]): row["holder"] for row in rows}


def _rows_of(spark: SparkSession, store: str, table: str, sources: dict[tuple[str, str], str]) -> DataFrame:
    """The table's rows, each file's from the run that ``sources`` names; other folders are pruned."""
    current = [f"{run}/{source}" for (name, source), run in sources.items() if name == table]
    rows = spark.read.schema(f"{_SCHEMAS[table]}, {RUN_COLUMN} string").parquet(f"{store}/{table}")
    return rows.where(F.concat_ws("/", RUN_COLUMN, SOURCE).isin(current)).drop(RUN_COLUMN)


def _write_by_source(
    spark: SparkSession, store: str, run_id: str, rows: dict[str, DataFrame], sources: dict[tuple[str, str], str]
) -> dict[tuple[str, str], str]:
    """Write a run's rows of each table, and which run holds each file's rows from now on."""
    current = dict(sources)
    for table, own in rows.items():
        path = write_parquet_version(own.hint("rebalance", *BY_SOURCE[table]), f"{store}/{table}", run_id, BY_SOURCE[table])
        written = spark.read.schema(_SCHEMAS[table]).parquet(path).select(SOURCE).distinct().collect()
        current |= {(table, row[SOURCE]): run_id for row in written}
    named = [(table, source, run) for (table, source), run in sorted(current.items())]
    listed = spark.createDataFrame(named, f"table string, {SOURCE} string, holder string").coalesce(1)
    write_parquet_version(listed, f"{store}/sources", run_id)
    return current


def store_inputs(tables: Tables, store: str) -> str:
    """Begin a store with the cleaned raw extracts; returns the run's id."""
    run_id = new_run_id()
    history = clean_history(tables.vote_history).withColumn(SOURCE, F.lit(FIRST_EXTRACT))
    _write_by_source(tables.spark, store, run_id, {"history": history, "stats": clean_stats(tables.voter_stats)}, {})
    write_parquet_version(clean_registry(tables.voter_registry).hint("rebalance"), f"{store}/registry", run_id)
    complete_run(tables.spark, store, run_id)
    return run_id


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The stored ``history``, ``registry`` and ``stats`` as the newest complete run left them."""
    sources = _current_sources(spark, store)
    registry = spark.read.schema(STAGED_SCHEMAS["registry"]).parquet(latest_run_path(spark, store, "registry"))
    return {"registry": registry} | {table: _rows_of(spark, store, table, sources) for table in BY_SOURCE}


def merge_registry(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored registry in which every voter of ``lines`` has one row, taken whole from the last line."""
    newest = lines.groupBy("ncid").agg(F.max_by(F.struct(*REGISTRY_ATTRIBUTES), "line_id").alias("last"))
    newest = newest.select("ncid", "last.*")
    return stored.join(newest.select("ncid"), "ncid", "left_anti").unionByName(newest)


def refresh(lines: DataFrame, listing: DataFrame, store: str) -> Published:
    """Merge the delta files' raw ``lines`` into the store and publish every election's turnout.

    History lines are added, stats lines replace those of the same file, and registry
    lines replace their voters' rows.  ``listing`` names the stats files, which decide the
    elections.  A malformed stats line fails the run before any of it counts.
    """
    spark = lines.sparkSession
    run_id = new_run_id()
    elections = discover_elections(listing)
    before = _current_sources(spark, store)
    delta = {
        "stats": scan_stats_lines(lines).withColumnRenamed("file_name", SOURCE).select(*STATS_CLEAN_COLUMNS),
        "history": scan_history_lines(lines, "file_name").withColumnRenamed("file_name", SOURCE).drop("line_id"),
    }
    sources = _write_by_source(spark, store, run_id, delta, before)
    stored = spark.read.schema(STAGED_SCHEMAS["registry"]).parquet(latest_run_path(spark, store, "registry"))
    merged = merge_registry(stored, scan_registry_lines(lines)).hint("rebalance")
    path = write_parquet_version(merged, f"{store}/registry", run_id)
    inputs = CleanInputs(
        history=_rows_of(spark, store, "history", sources).drop(SOURCE),
        registry=spark.read.schema(STAGED_SCHEMAS["registry"]).parquet(path),
        stats=_rows_of(spark, store, "stats", sources),
        elections=elections,
    )
    out = Published(run_id, {"registry": path} | write_build(inputs, spark, store, run_id))
    complete_run(spark, store, run_id)
    return out


def weekly_extract_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw extracts, merge the folder's delta lines into them and return the new turnout."""
    tables = open_tables(spark, folder)
    store = run_path(work_folder(spark, "weekly"), "store")
    store_inputs(tables, store)
    return read_turnout(spark, refresh(tables.extract_lines, tables.stats_files, store).paths["turnout"])
