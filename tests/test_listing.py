"""Elections come from stats file names, not rows."""

import logging
from datetime import datetime

import pytest

from ballotlens.sources.listing import NoStatsFilesError, discover_elections, election_from_label


def listing(spark, names):
    return spark.createDataFrame([(n, datetime(2025, 1, 1)) for n in names], "file_name string, modified_ts timestamp")


def test_dated_names_give_elections(spark, caplog):
    names = ["voter_stats_20241105.txt", "voter_stats_2024.txt", "voter_stats_20231107.txt", "readme.md",
             "voter_stats_20241105.txt.bak"]
    with caplog.at_level(logging.WARNING):
        rows = discover_elections(listing(spark, names)).orderBy("file_name").collect()
    assert [tuple(r) for r in rows] == [
        ("voter_stats_20231107.txt", "11/07/2023", "2023-11-07", 2023),
        ("voter_stats_20241105.txt", "11/05/2024", "2024-11-05", 2024),
    ]
    for name in ("voter_stats_2024.txt", "readme.md", "voter_stats_20241105.txt.bak"):
        assert name in caplog.text


def test_no_stats_file_fails(spark):
    with pytest.raises(NoStatsFilesError):
        discover_elections(listing(spark, ["readme.md"]))
    with pytest.raises(NoStatsFilesError):
        discover_elections(listing(spark, []))


def test_any_eight_digits_pass(spark):
    rows = discover_elections(listing(spark, ["voter_stats_20241399.txt"])).collect()
    assert rows[0].election_date == "2024-13-99"


def test_election_from_label(spark):
    row = election_from_label(spark, "11/05/2024").first()
    assert tuple(row) == ("voter_stats_20241105.txt", "11/05/2024", "2024-11-05", 2024)
