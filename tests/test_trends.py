"""Turnout across elections, precincts and extracts, with results derived by hand.

The voters, ids and counts are made up for the test.
"""

from datetime import datetime

import pytest

from ballotlens.plans import trends
from helpers import history_rows, registry_rows, stats_rows, write_tables

F20, F22, F24 = (f"voter_stats_{d}.txt" for d in ("20201103", "20221108", "20241105"))
L20, L22, L24 = "11/03/2020", "11/08/2022", "11/05/2024"
BAND = "Age 41 - 65"


@pytest.fixture(scope="module")
def folder(spark):
    registry = registry_rows([(n, "WAKE", "DEM", "W", "NL", "F", "1970") for n in ("A1", "A2", "A3")]
                             + [("A4", "WAKE", None, "W", "NL", "F", "1970")])
    first = history_rows([(L20, "A1", "WAKE"), (L20, "A2", "WAKE"), (L24, "A1", "WAKE")], datetime(2025, 1, 1, 23, 59))
    second = history_rows([(L20, "A1", "DURHAM"), (L24, "A1", "WAKE"), (L24, "A3", "WAKE"), (L24, "A4", "WAKE"),
                           ("11/5/2024", "A2", "WAKE")], datetime(2025, 1, 3))
    third = history_rows([(L24, "A3", "WAKE"), (L22, "B9", "WAKE")], datetime(2025, 1, 4))
    stats = stats_rows([
        (F20, "WAKE", L20, "voter", "DEM", "W", "NL", "F", BAND, "4"),
        (F24, "WAKE", L24, "voter", "DEM", "W", "NL", "F", BAND, "1"),
        (F24, "WAKE", L24, "voter", None, "W", "NL", "F", BAND, "2"),
        (F20, "WAKE", L20, "voter", None, "W", "NL", "F", BAND, "8"),
        (F24, "DURHAM", L24, "voter", "DEM", "W", "NL", "F", BAND, "0"),
    ])
    path = write_tables(spark, history=first + second + third, registry=registry, stats=stats, stats_files=[F20, F22, F24])
    return path


def test_change_between_elections(spark, folder):
    rows = {(r["county_desc"], r["party_cd"]): tuple(r[6:]) for r in
            trends.turnout_change_between_elections(spark, folder).collect()}
    assert rows == {
        ("WAKE", "DEM"): (4, 2, 0.5, 1, 2, 2.0, 1.5),
        ("WAKE", None): (8, 0, 0.0, 2, 0, 0.0, 0.0),
        ("DURHAM", "DEM"): (None, None, None, 0, 0, None, None),
    }
    swapped = {(r["county_desc"], r["party_cd"]): r["turnout_change"] for r in
               trends.turnout_change_between_elections(spark, folder, "2024-11-05", "2020-11-03").collect()}
    assert swapped == {("WAKE", "DEM"): -1.5, ("WAKE", None): 0.0, ("DURHAM", "DEM"): None}


def test_voters_who_return(spark, folder):
    rows = sorted(tuple(r) for r in trends.voter_return_between_elections(spark, folder).collect())
    assert rows == [
        ("2020-11-03", "2022-11-08", 2, 1, 0, 0.0),
        ("2020-11-03", "2024-11-05", 2, 3, 1, 0.5),
        ("2022-11-08", "2024-11-05", 1, 3, 0, 0.0),
    ]


def test_arrival_of_voters(spark, folder):
    rows = sorted(tuple(r) for r in trends.history_arrival_curve(spark, folder).collect())
    assert rows == [
        ("2020-11-03", "2025-01-01", 2, 2, 1.0),
        ("2020-11-03", "2025-01-03", 0, 2, 1.0),
        ("2022-11-08", "2025-01-04", 1, 1, 1.0),
        ("2024-11-05", "2025-01-01", 1, 1, 1 / 3),
        ("2024-11-05", "2025-01-03", 2, 3, 1.0),
        ("2024-11-05", "2025-01-04", 0, 3, 1.0),
    ]


def test_county_rates_by_dimension(spark, folder):
    rows = {tuple(r[:4]): tuple(r[4:]) for r in trends.county_turnout_by_dimension(spark, folder).collect()}
    party = {k: v for k, v in rows.items() if k[0] == "2024-11-05" and k[2] == "party_cd"}
    assert party == {
        ("2024-11-05", "WAKE", "party_cd", "DEM"): (1, 2, 1.0),
        ("2024-11-05", "WAKE", "party_cd", None): (2, 0, 0.0),
        ("2024-11-05", "DURHAM", "party_cd", "DEM"): (0, 0, None),
    }
    assert rows["2020-11-03", "WAKE", "race_code", "W"] == (12, 2, 2 / 12)
