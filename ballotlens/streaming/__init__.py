"""Structured Streaming jobs over arriving vote-history extracts."""

from ballotlens.streaming.cube_upkeep import read_maintained_cube, refresh_cube
from ballotlens.streaming.history_stream import (
    UpsertTables,
    compact_dedupe_table,
    read_dedupe_table,
    read_history_stream,
    read_upsert_qa,
    read_upsert_turnout,
    run_dedupe_stream,
    run_turnout_upsert,
)

__all__ = [
    "UpsertTables",
    "compact_dedupe_table",
    "read_dedupe_table",
    "read_history_stream",
    "read_maintained_cube",
    "read_upsert_qa",
    "read_upsert_turnout",
    "refresh_cube",
    "run_dedupe_stream",
    "run_turnout_upsert",
]
