"""Registry fan-out, missing counties and elections without data.

The voters and counts are made up for the test.
"""

import pytest

from ballotlens.plans import queries as q
from helpers import history_rows, registry_rows, stats_rows, write_tables

F24 = "voter_stats_20241105.txt"
F23 = "voter_stats_20231107.txt"  # listed, but holds no rows
F22 = "voter_stats_20221108.txt"  # has rows, but nobody voted


@pytest.fixture(scope="module")
def folder(spark):
    registry = registry_rows([
        ("C1", "WAKE", "DEM", "W", "NL", "F", "1990"),
        ("C1", "DURHAM", "DEM", "W", "NL", "F", "1990"),
        ("C2", None, "REP", "B", "NL", "M", "1970"),
        ("C3", "WAKE", "dem", "W", "NL", "F", " 1990 "),
    ])
    history = history_rows([("11/05/2024", "C1", "WAKE"), ("11/05/2024", "C2", "WAKE"),
                            ("11/05/2024", "C3", None), ("11/05/2024", '"C3"', "WAKE")])
    stats = stats_rows([
        (F24, "WAKE", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "3"),
        (F24, "DURHAM", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "2"),
        (F22, "WAKE", "11/08/2022", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "7"),
    ])
    return write_tables(spark, history=history, registry=registry, stats=stats, stats_files=[F22, F23, F24])


def test_repeated_registry_id_counts_once_per_row(spark, folder):
    rows = {(r.county_desc, r.party_cd): r.voted_count for r in q.turnout_all_elections(spark, folder).collect()
            if r.election_date == "2024-11-05"}
    assert rows == {("WAKE", "DEM"): 1, ("DURHAM", "DEM"): 1}
    repeats = {r.ncid: (r.registry_rows, r.distinct_counties) for r in q.registry_repeated_ncids(spark, folder).collect()}
    assert repeats == {"C1": (2, 2)}


def test_registry_row_without_county_is_unmatched(spark, folder):
    unmatched = {(r.ncid, r.voted_county_desc) for r in q.unmatched_voter_list(spark, folder).collect()}
    assert unmatched == {("C2", "WAKE")}
    qa = {r.election_date: r for r in q.qa_summary_all_elections(spark, folder).collect()}
    r = qa["2024-11-05"]
    # C1 twice, C2 once, C3 once (a quoted id cleans to the same voter).
    assert (r.total_voted_ncids, r.join_mismatches_dropped, r.county_mismatches_kept) == (4, 1, 1)


def test_codes_keep_their_case(spark, folder):
    orphans = {r.party_cd for r in q.orphan_vote_buckets(spark, folder).collect()}
    assert orphans == {"dem"}


def test_elections_without_rows_keep_their_qa_row(spark, folder):
    qa = {r.election_date: tuple(r)[2:] for r in q.qa_summary_all_elections(spark, folder).collect()}
    assert qa["2023-11-07"] == (0, 0, 0.0, 0, 0.0)
    assert qa["2022-11-08"] == (0, 0, 0.0, 0, 0.0)
    rec = {r.election_date: r for r in q.build_reconciliation(spark, folder).collect()}
    empty = rec["2023-11-07"]
    assert (empty.bucket_count, empty.registered_total, empty.voted_total, empty.statewide_turnout,
            empty.orphan_votes) == (0, None, None, None, None)
    novotes = rec["2022-11-08"]
    assert (novotes.bucket_count, novotes.registered_total, novotes.voted_total, novotes.orphan_votes) == (1, 7, 0, None)
    assert "2023-11-07" not in {r.election_date for r in q.election_list(spark, folder).collect()}
