"""The whole build on a hand-sized input whose results were derived by hand.

The voters, ids and counts are made up for the test.

Elections 2022-11-08 and 2024-11-05.  The rows exercise each rule of the
build: a voter seen in two counties, a NULL county, a voter missing from the
registry, an unpadded label, an election without a stats file, a bucket
without a denominator, a NULL key, a zero denominator, another election's
row inside a stats file, a non-voter stats type and an invalid birth year.
"""

import pytest

from ballotlens.plans import queries as q
from helpers import history_rows, registry_rows, stats_rows, write_tables

F22 = "voter_stats_20221108.txt"
F24 = "voter_stats_20241105.txt"
BAND_INVALID = "Age < 18 Or Invalid Birth Dates"


@pytest.fixture(scope="module")
def folder(spark):
    registry = registry_rows([
        ("A1", "WAKE", "DEM", "W", "NL", "F", "2006"),
        ("A2", "WAKE", "DEM", "W", "NL", "F", "1999"),
        ("A3", "WAKE", "REP", "B", "NL", "M", "1998"),
        ("A4", "DURHAM", "UNA", "A", "HL", "F", "1959"),
        ("A5", "DURHAM", "UNA", "A", "HL", "F", "1958"),
        ("A6", "DURHAM", "LIB", "W", "UN", "U", "xxxx"),
        ("A7", "WAKE", "GRE", "W", "NL", "M", "1984"),
        ("A8", "WAKE", "DEM", "W", "NL", None, "1983"),
    ])
    history = history_rows(
        [("11/05/2024", n, c) for n, c in [
            ("A1", "WAKE"), ("A2", "WAKE"), ("A2", "DURHAM"), ("A3", "WAKE"), ("A3", "WAKE"), ("A4", "DURHAM"),
            ("A5", None), ("A5", "DURHAM"), ("A6", "DURHAM"), ("A7", "WAKE"), ("A8", "WAKE"), ("Z9", "WAKE")]]
        + [("11/08/2022", "A1", "WAKE"), ("11/08/2022", "A4", "DURHAM"), ("11/8/2022", "A3", "WAKE"),
           ("03/05/2024", "A1", "WAKE")]
    )
    stats = stats_rows([
        (F22, "DURHAM", "11/08/2022", "voter", "UNA", "A", "HL", "F", "Age 41 - 65", "2"),
        (F24, "DURHAM", "11/05/2024", "voter", "LIB", "W", "UN", "U", BAND_INVALID, "4"),
        (F24, "DURHAM", "11/05/2024", "voter", "UNA", "A", "HL", "F", "Age 41 - 65", "0"),
        (F24, "DURHAM", "11/08/2022", "voter", "UNA", "A", "HL", "F", "Age 41 - 65", "99"),
        (F24, "DURHAM", "11/05/2024", "VOTER", "UNA", "A", "HL", "F", "Age Over 66", "1"),
        (F24, "ORANGE", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 18 - 25", "10"),
        (F24, "WAKE", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 18 - 25", "3"),
        (F24, "WAKE", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 18 - 25", "1"),
        (F24, "WAKE", "11/05/2024", "history", "DEM", "W", "NL", "F", "Age 18 - 25", "99"),
        (F24, "WAKE", "11/05/2024", "voter", "DEM", "W", "NL", None, "Age 41 - 65", "5"),
        (F24, "WAKE", "11/05/2024", "voter", "REP", "B", "NL", "M", "Age 26 - 40", "2"),
    ])
    return write_tables(spark, history=history, registry=registry, stats=stats, stats_files=[F22, F24])


def by_key(rows, n=7):
    return {tuple(r[:n]): r for r in rows}


def test_turnout_buckets(spark, folder):
    rows = by_key(q.turnout_all_elections(spark, folder).collect())
    expected = {
        ("2022-11-08", "DURHAM", "UNA", "A", "HL", "F", "Age 41 - 65"): (2, 1, 0.5),
        ("2024-11-05", "DURHAM", "LIB", "W", "UN", "U", BAND_INVALID): (4, 1, 0.25),
        ("2024-11-05", "DURHAM", "UNA", "A", "HL", "F", "Age 41 - 65"): (0, 1, None),
        ("2024-11-05", "DURHAM", "UNA", "A", "HL", "F", "Age Over 66"): (1, 1, 1.0),
        ("2024-11-05", "ORANGE", "DEM", "W", "NL", "F", "Age 18 - 25"): (10, 0, 0.0),
        ("2024-11-05", "WAKE", "DEM", "W", "NL", "F", "Age 18 - 25"): (4, 2, 0.5),
        ("2024-11-05", "WAKE", "DEM", "W", "NL", None, "Age 41 - 65"): (5, 0, 0.0),
        ("2024-11-05", "WAKE", "REP", "B", "NL", "M", "Age 26 - 40"): (2, 1, 0.5),
    }
    assert {k: tuple(v[7:]) for k, v in rows.items()} == expected


def test_quality_summary(spark, folder):
    qa = {r.election_date: r for r in q.qa_summary_all_elections(spark, folder).collect()}
    assert (qa["2022-11-08"].total_voted_ncids, qa["2022-11-08"].join_mismatches_dropped,
            qa["2022-11-08"].county_mismatches_kept) == (2, 0, 0)
    r = qa["2024-11-05"]
    assert (r.total_voted_ncids, r.join_mismatches_dropped, r.county_mismatches_kept) == (9, 1, 1)
    assert r.join_mismatch_rate == pytest.approx(1 / 9)
    assert r.county_mismatch_rate == pytest.approx(1 / 8)
    assert r.election_lbl == "11/05/2024"


def test_reconciliation(spark, folder):
    rec = {r.election_date: r.asDict() for r in q.build_reconciliation(spark, folder).collect()}
    assert rec["2022-11-08"] == {
        "election_date": "2022-11-08", "bucket_count": 1, "registered_total": 2, "voted_total": 1,
        "statewide_turnout": 0.5, "voted_bucket_count": 2, "matched_bucket_count": 1,
        "zero_denominator_buckets": 0, "orphan_votes": 1,
    }
    r = rec["2024-11-05"]
    assert (r["bucket_count"], r["registered_total"], r["voted_total"], r["matched_bucket_count"],
            r["zero_denominator_buckets"], r["orphan_votes"]) == (7, 26, 6, 5, 1, 2)
    assert all(row.balanced for row in q.vote_conservation_check(spark, folder).collect())


def test_exception_lists(spark, folder):
    unmatched = {(r.election_date, r.ncid, r.voted_county_desc) for r in q.unmatched_voter_list(spark, folder).collect()}
    assert unmatched == {("2024-11-05", "Z9", "WAKE")}
    mism = {tuple(r) for r in q.county_mismatch_list(spark, folder).collect()}
    assert mism == {("2024-11-05", "A2", "DURHAM", "WAKE")}


def test_dedupe_keeps_smallest_county(spark, folder):
    rows = {(r.election_date, r.ncid): r.voted_county_desc for r in q.voter_election_dedup(spark, folder).collect()}
    assert rows[("2024-11-05", "A2")] == "DURHAM"
    assert rows[("2024-11-05", "A5")] == "DURHAM"
    # The unpadded label and the election without a stats file are ignored.
    assert ("2022-11-08", "A3") not in rows
    assert not any(d == "2024-03-05" for d, _ in rows)


def test_orphans(spark, folder):
    rows = {tuple(r[:7]): r.voted_count for r in q.orphan_vote_buckets(spark, folder).collect()}
    assert rows == {
        ("2022-11-08", "WAKE", "DEM", "W", "NL", "F", BAND_INVALID): 1,
        ("2024-11-05", "WAKE", "GRE", "W", "NL", "M", "Age 26 - 40"): 1,
        ("2024-11-05", "WAKE", "DEM", "W", "NL", None, "Age 41 - 65"): 1,
    }


def test_county_slices(spark, folder):
    counties = {r.county_desc: (r.registered, r.voted, r.turnout) for r in q.county_turnout_slice(spark, folder).collect()}
    assert counties == {"WAKE": (11, 3, 3 / 11), "DURHAM": (5, 3, 0.6), "ORANGE": (10, 0, 0.0)}
    bounds = q.county_percentile_bounds(spark, folder).first()
    assert (bounds.lo, bounds.hi, bounds.n) == (0.0, 1.0, 3)
    una = q.county_turnout_slice(spark, folder, party_cd="UNA").collect()
    assert [(r.county_desc, r.registered, r.voted, r.turnout) for r in una] == [("DURHAM", 1, 2, 1.0)]
    total = q.slice_statewide_total(spark, folder, party_cd="UNA").first()
    assert (total.voted, total.registered, total.turnout) == (2, 1, 2.0)
    gre = q.slice_statewide_total(spark, folder, party_cd="GRE").first()
    assert (gre.voted, gre.registered, gre.turnout) == (0, 0, None)
    assert q.county_turnout_slice(spark, folder, party_cd="GRE").count() == 0
    empty_bounds = q.county_percentile_bounds(spark, folder, party_cd="GRE").first()
    assert (empty_bounds.lo, empty_bounds.hi, empty_bounds.n) == (0.0, 1.0, 0)


def test_one_election_equals_all_elections_filtered(spark, folder):
    one = set(map(tuple, q.turnout_one_election(spark, folder, label="11/05/2024").collect()))
    every = {tuple(r) for r in q.turnout_all_elections(spark, folder).collect() if r.election_date == "2024-11-05"}
    assert one == every


def test_cube_cell_equals_direct_slice(spark, folder):
    cube = q.turnout_cube(spark, folder)
    cell = cube.where("election_date = '2024-11-05' AND grouping_id = 15 AND party_cd = 'UNA'").collect()
    assert [(r.county_desc, r.registered, r.voted, r.turnout) for r in cell] == [("DURHAM", 1, 2, 1.0)]
    everything = cube.where("election_date = '2024-11-05' AND grouping_id = 31").collect()
    assert {r.county_desc: (r.registered, r.voted) for r in everything} == {
        "WAKE": (11, 3), "DURHAM": (5, 3), "ORANGE": (10, 0)}


def test_county_turnout_change(spark, folder):
    rows = {(r.election_date, r.county_desc): r for r in q.county_turnout_change(spark, folder).collect()}
    durham = rows[("2024-11-05", "DURHAM")]
    assert (durham.previous_election_date, durham.previous_turnout) == ("2022-11-08", 0.5)
    assert durham.change == pytest.approx(0.1)
    wake = rows[("2024-11-05", "WAKE")]
    assert (wake.previous_election_date, wake.previous_turnout, wake.change) == (None, None, None)


def test_unknown_selection_falls_back_to_newest(spark, folder):
    from ballotlens.operators.facets import choose_election

    elections = q.election_list(spark, folder)
    assert [(r.election_date, r.position, r.is_default) for r in elections.orderBy("position").collect()] == [
        ("2024-11-05", 1, True), ("2022-11-08", 2, False)]
    assert choose_election(elections, "2022-11-08").first().election_date == "2022-11-08"
    assert choose_election(elections, "1999-01-01").first().election_date == "2024-11-05"
    assert choose_election(elections, None).first().election_date == "2024-11-05"
