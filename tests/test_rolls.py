"""Archived registries, precinct borders and stalled extracts, with results derived by hand.

The voters, places and counts are made up for the test.
"""

import datetime as dt
import re

from ballotlens.plans import rolls, trends
from ballotlens.plans.neighbours import neighbouring_precincts, precinct_borders
from ballotlens.streaming.stall_alerts import stalled_elections
from helpers import history_rows, stats_rows, write_tables

SNAPSHOT = "snapshot_dt string, county_desc string, ncid string, race_code string, ethnic_code string, party_cd string, sex_code string, birth_year string"


def archives(spark, folder, rows):
    full = [(day, county, ncid, "W", "NL", party, "F", "1990") for day, ncid, county, party in rows]
    spark.createDataFrame(full, SNAPSHOT).write.parquet(f"{folder}/registry_snapshots.parquet")


def test_voters_count_as_what_they_were_on_election_day(spark):
    votes = [("11/08/2022", "A1", "ASH"), ("11/05/2024", "A1", "ASH"), ("11/05/2024", "A1", "BAY"), ("11/05/2024", "A9", "ASH"),
             ("11/03/2015", "A1", "ASH"), ("11/5/2024", "A2", "ASH")]
    folder = write_tables(spark, history=history_rows(votes))
    archives(spark, folder, [
        ("2016-01-01", "A1", "ash", "DEM"), ("2016-01-01", "A2", "ASH", None),
        ("2024-01-01", "A1", "BAY", "REP"), ("2024-01-01", "A1", "BAY", "REP"), ("2024-01-01", "ncid", "county_desc", "party_cd"),
        ("2024-11-06", "A1", "ASH", "LIB"),
    ])
    found = {(r.election_date, r.county_desc, r.party_cd): (r.registered_count, r.voted_count) for r in
             rolls.turnout_as_of_election_day(spark, folder).collect()}
    assert found == {
        ("2022-11-08", "ASH", "DEM"): (1, 1), ("2022-11-08", "ASH", None): (1, 0), ("2024-11-05", "BAY", "REP"): (2, 2),
    }


def test_people_who_join_leave_and_return(spark):
    folder = write_tables(spark)
    archives(spark, folder, [
        ("2020-01-01", "A1", "ASH", "DEM"), ("2020-01-01", "A2", "ASH", "DEM"), ("2020-01-01", "A2", None, "AAA"),
        ("2021-01-01", "A1", "BAY", "DEM"), ("2022-01-01", "A1", "BAY", None), ("2022-01-01", "A2", "ASH", "REP"),
    ])
    found = {tuple(row)[1:] for row in rolls.registration_flows(spark, folder).collect()}
    assert found == {
        ("2021-01-01", "stayed", "ASH", "DEM", "BAY", "DEM", 1), ("2021-01-01", "removed", "ASH", "DEM", None, None, 1),
        ("2022-01-01", "stayed", "BAY", "DEM", "BAY", None, 1), ("2022-01-01", "added", None, None, "ASH", "REP", 1),
    }


def test_people_are_shuffled_once_into_tasks_of_bounded_size(spark, monkeypatch):
    folder = write_tables(spark)
    archives(spark, folder, [(f"202{k % 3}-01-01", f"A{k % 4}", "ASH", "DEM") for k in range(12)])
    monkeypatch.setattr(rolls, "ROWS_IN_TASK", 2)
    flows = rolls.registration_flows(spark, folder)
    by_person = re.findall(r"hashpartitioning\(([^)]*ncid[^)]*)\)", flows._jdf.queryExecution().executedPlan().toString())
    assert [re.sub(r"#\d+", "", keys) for keys in by_person] == ["ncid, 7"]
    assert {(r.snapshot_dt, r.status, r.people) for r in flows.collect()} == {("2021-01-01", "stayed", 4), ("2022-01-01", "stayed", 4)}


def test_only_a_common_side_makes_neighbours(spark):
    square = lambda x, y: [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
    rows = [
        (1, "ash", " 01", square(0.0, 0.0)), (2, "ASH", "02", square(1.0, 0.0)[::-1]), (3, "BAY", "01", square(2.0, 1.0)),
        (4, "BAY", "01", square(-1.0, 0.0)), (5, None, "WATER", square(0.0, 1.0)), (6, "BAY", "02", [(0.0, 0.0), (0.0, None), None]),
        (7, "BAY", "03", None), (8, "BAY", "04", []), (9, "ASH", "05", [(5.0, 5.0), (5.0, 5.0)]), (10, "ASH", "06", [(5.0, 5.0), (5.0, 5.0)]),
    ]
    shapes = spark.createDataFrame(rows, "shape_id long, county_desc string, precinct_abbrv string, boundary array<struct<x:double,y:double>>")
    pairs = {tuple(row) for row in neighbouring_precincts(precinct_borders(shapes)).collect()}
    one_way = {("ASH", "01", "ASH", "02"), ("ASH", "01", "BAY", "01")}
    assert pairs == one_way | {(c, d, a, b) for a, b, c, d in one_way}


def test_a_precinct_counts_votes_where_the_voter_is_registered(spark):
    label, file = "11/05/2024", "voter_stats_20241105.txt"
    folder = write_tables(
        spark, history=history_rows([(label, "A1", "BAY"), (label, "A2", "ASH"), (label, "A3", "ASH")]),
        stats=stats_rows([(file, "ASH", label, "voter", "DEM", "W", "NL", "F", "x", "4"), (file, "ASH", label, "VOTER", None, "W", "NL", "F", "x", "1"),
                          (file, "BAY", label, "voter", "DEM", "W", "NL", "F", "x", "0")]), stats_files=[file],
    )
    people = [("1", "ash", "1", "A1", "W", "NL", "DEM", "F", "1990", "01"), ("1", "ASH", "1", "A2", "W", "NL", None, "F", "1990", ' "01" '),
              ("1", "ASH", "1", "A3", "W", "NL", "DEM", "F", "1990", "99")]
    columns = [*spark.read.parquet(f"{folder}/voter_registry.parquet").columns, "precinct_abbrv"]
    schema = ", ".join(f"{c} string" for c in columns)
    spark.createDataFrame(people, schema).write.mode("overwrite").parquet(f"{folder}/voter_registry.parquet")
    assert {tuple(row)[1:] for row in trends.precinct_turnout(spark, folder).collect()} == {("ASH", "01", 5, 2, 0.4), ("BAY", "01", 0, 0, None)}
    party = {tuple(row)[1:] for row in trends.precinct_turnout_by_dimension(spark, folder).where("dimension = 'party_cd'").collect()}
    assert party == {("ASH", "01", "party_cd", "DEM", 4, 1, 0.25), ("ASH", "01", "party_cd", None, 1, 0, 0.0), ("BAY", "01", "party_cd", "DEM", 0, 0, None)}
    methods = {tuple(row)[1:] for row in trends.voting_method_by_group(spark, folder).where("dimension = 'party_cd'").collect()}
    assert methods == {("party_cd", "DEM", "IN-PERSON", 2, 1.0), ("party_cd", None, "IN-PERSON", 1, 1.0)}


def test_the_first_quiet_day_is_the_alert(spark):
    day = lambda n: dt.date(2025, 1, n)
    arrived = [("A", day(1), 5), ("A", day(4), 1), ("A", day(20), 7), ("B", day(1), 2), ("B", day(9), 1), *((None, day(n), 1) for n in (1, 4, 9, 13, 14, 20))]
    found = stalled_elections(spark.createDataFrame(arrived, "election_date string, day date, new_voters long"), 10)
    assert {tuple(row) for row in found.collect()} == {("A", "2025-01-04", "2025-01-14", 6), ("B", "2025-01-09", "2025-01-20", 3)}
