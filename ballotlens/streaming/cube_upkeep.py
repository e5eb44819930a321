"""The dashboard's cube, kept current by what changed in the turnout table.

The incremental turnout job writes new turnout rows for the elections that gain
voters.  ``refresh_cube`` compares the version of each election's rows that the
stored cube reflects with the current one, and adds the signed differences to the
stored cells.  A late vote thus touches 32 cells instead of having every bucket of
its election rolled up again.

It can run after every batch or after many.  Each refresh writes the cells of the
elections it changes into a folder of its own and then, last, a small table that
names the current folder of each election; a refresh that stopped part-way counts
for nothing.  One refresh runs at a time.  Operators that remove old turnout
versions must keep those that the cube still reflects.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators.cube import add_changes, bucket_changes, cells_as_cube
from ballotlens.schemas import DIMS
from ballotlens.sources.workspace import newest_complete
from ballotlens.streaming.history_stream import (
    ATTEMPT,
    BATCH,
    TURNOUT_VERSION_SCHEMA,
    UpsertTables,
    current_election_versions,
    new_attempt_id,
    read_election_versions,
)

CELL_SCHEMA = (
    "grouping_id int, county_desc string, " + "".join(f"{d} string, " for d in DIMS)
    + f"registered long, voted long, buckets long, {ATTEMPT} string, election_date string"
)
# Which turnout version an election's cells reflect, and which refresh wrote them.
STATE_SCHEMA = f"election_date string, {BATCH} long, {ATTEMPT} string, refresh string"


def _state(spark: SparkSession, cube_dir: str) -> dict[str, Row]:
    """One entry per election, so it is bounded by the elections listing."""
    name = newest_complete(spark, f"{cube_dir}/versions")
    if name is None:
        return {}
    return {r["election_date"]: r for r in spark.read.schema(STATE_SCHEMA).parquet(f"{cube_dir}/versions/{name}").collect()}


def _cells(spark: SparkSession, cube_dir: str, state: list[Row]) -> DataFrame:
    """The current cells of some elections; only their folders are listed and read."""
    if not state:
        return spark.createDataFrame([], CELL_SCHEMA).drop(ATTEMPT)
    folder = f"{cube_dir}/cells"
    paths = sorted({f"{folder}/{ATTEMPT}={r['refresh']}" for r in state})
    current = reduce(or_, [(F.col(ATTEMPT) == r["refresh"]) & (F.col("election_date") == r["election_date"]) for r in state])
    return spark.read.option("basePath", folder).schema(CELL_SCHEMA).parquet(*paths).where(current).drop(ATTEMPT)


def refresh_cube(spark: SparkSession, turnout: UpsertTables, cube_dir: str) -> str | None:
    """Bring the cube stored in ``cube_dir`` up to the newest completed turnout batch.

    Returns the name of the refresh, or None when no election has new turnout rows.
    """
    state = _state(spark, cube_dir)
    current = {e: (e, b, a) for e, b, a in current_election_versions(spark, turnout)}
    reflected = {e: (e, r[BATCH], r[ATTEMPT]) for e, r in state.items()}
    changed = sorted(e for e in current if current[e] != reflected.get(e))
    if not changed:
        return None
    known = [e for e in changed if e in state]
    after = read_election_versions(spark, turnout.turnout, [current[e] for e in changed])
    before = (
        read_election_versions(spark, turnout.turnout, [reflected[e] for e in known])
        if known else spark.createDataFrame([], TURNOUT_VERSION_SCHEMA)
    )
    refresh = new_attempt_id()
    cells = add_changes(_cells(spark, cube_dir, [state[e] for e in known]), bucket_changes(before, after))
    cells.write.mode("errorifexists").partitionBy("election_date").parquet(f"{cube_dir}/cells/{ATTEMPT}={refresh}")
    rows = [tuple(r) for e, r in state.items() if e not in changed] + [(*current[e], refresh) for e in changed]
    spark.createDataFrame(sorted(rows), STATE_SCHEMA).coalesce(1).write.parquet(f"{cube_dir}/versions/{refresh}")
    return refresh


def read_maintained_cube(spark: SparkSession, cube_dir: str) -> DataFrame:
    """The stored cube as the newest completed refresh left it, in the form of the cube computed afresh."""
    state = _state(spark, cube_dir)
    if not state:
        raise FileNotFoundError(f"no completed refresh under {cube_dir}")
    return cells_as_cube(_cells(spark, cube_dir, list(state.values())))
