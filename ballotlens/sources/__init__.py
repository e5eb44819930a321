"""Sources and sinks: raw tables, raw text lines, map features, CSV exports."""

from ballotlens.sources.csv_io import read_csv_text, read_turnout_csv, write_csv
from ballotlens.sources.extract_lines import (
    read_text_lines,
    scan_history_lines,
    scan_registry_lines,
    scan_stats_lines,
)
from ballotlens.sources.features import county_features, map_features, read_map_documents
from ballotlens.sources.listing import NoStatsFilesError, discover_elections, election_from_label, list_folder
from ballotlens.sources.tables import Tables, open_tables

__all__ = [
    "NoStatsFilesError",
    "Tables",
    "county_features",
    "discover_elections",
    "election_from_label",
    "list_folder",
    "map_features",
    "open_tables",
    "read_csv_text",
    "read_map_documents",
    "read_text_lines",
    "read_turnout_csv",
    "scan_history_lines",
    "scan_registry_lines",
    "scan_stats_lines",
    "write_csv",
]
