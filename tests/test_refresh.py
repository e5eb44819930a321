"""The weekly run on small made-up extracts and delta lines, with results derived by hand."""

import tempfile

import pytest

from ballotlens.plans import queries as q
from ballotlens.plans.jobs import read_turnout
from ballotlens.plans.refresh import read_store, refresh, store_inputs
from ballotlens.sources.tables import open_tables
from helpers import history_rows, registry_rows, stats_rows, write_tables

F24, F25 = "voter_stats_20241105.txt", "voter_stats_20251104.txt"
LINES = "line_id long, file_name string, line binary"
BAND = "Age 26 - 40"


def history_line(label, ncid, county):
    return "\t".join(["1", county, "1", label, "x", "x", "x", "x", "x", "x", ncid, "1", county, "x", "x"])


def registry_line(ncid, county, party):
    return "\t".join(["1", county, "1", ncid, *["x"] * 22, "W", "NL", party, "F", "1990", *["x"] * 36])


def stats_line(label, county, party, count):
    return "\t".join([county, label, "voter", "01", "01", party, "W", "NL", "F", BAND, count, "x"])


@pytest.fixture
def store(spark):
    people = [("A1", "ASH", "DEM"), ("A1", "BAY", "DEM"), ("A2", "ASH", "REP")]
    folder = write_tables(
        spark, history=history_rows([("11/05/2024", "A1", "ASH"), ("11/05/2024", "A2", "ASH")]),
        registry=registry_rows([(n, c, p, "W", "NL", "F", "1990") for n, c, p in people]),
        stats=stats_rows([(F24, "ASH", "11/05/2024", "voter", p, "W", "NL", "F", BAND, "10") for p in ("DEM", "REP")]),
        stats_files=[F24, F25],
    )
    path = tempfile.mkdtemp(prefix="store-")
    store_inputs(open_tables(spark, folder), path)
    return folder, path


def run(spark, store, *files):
    lines = [(f"{name}", text.encode()) for name, texts in files for text in texts]
    rows = [(k, name, line) for k, (name, line) in enumerate(lines)]
    folder, path = store
    published = refresh(spark.createDataFrame(rows, LINES), open_tables(spark, folder).stats_files, path)
    turnout = read_turnout(spark, published.paths["turnout"]).collect()
    return {(r.election_date, r.county_desc, r.party_cd): (r.registered_count, r.voted_count) for r in turnout}


def stored(spark, store):
    return {name: sorted(map(tuple, rows.collect()), key=repr) for name, rows in read_store(spark, store[1]).items()}


def test_nothing_new_gives_the_plain_build(spark, store):
    before = stored(spark, store)
    published = run(spark, store)
    plain = q.turnout_all_elections(spark, store[0]).collect()
    assert published == {(r.election_date, r.county_desc, r.party_cd): (r.registered_count, r.voted_count) for r in plain}
    assert published == {("2024-11-05", "ASH", "DEM"): (10, 1), ("2024-11-05", "ASH", "REP"): (10, 1)}
    assert stored(spark, store) == before


def test_deltas_replace_rows_by_voter_and_file(spark, store):
    week = (
        ("ncvhis_weekly_1.txt", [history_line("11/04/2025", "A1", "ASH"), history_line("11/04/2025", "A3", "ASH"), history_line("11/05/2024", "A3", "ASH")]),
        ("ncvoter_weekly_1.txt", [registry_line("A1", "ASH", "DEM"), registry_line("A3", "ASH", "DEM"), registry_line("A1", "ASH", "REP")]),
        (F24, [stats_line("11/05/2024", "ASH", "REP", "7"), stats_line("11/05/2024", "ASH", "REP", "1")]),
        (F25, [stats_line("11/04/2025", "ASH", "REP", "4"), stats_line("11/04/2025", "ASH", "DEM", "n/a")]),
    )
    merged = {("2024-11-05", "ASH", "REP"): (8, 2), ("2025-11-04", "ASH", "REP"): (4, 1)}
    assert run(spark, store, *week) == merged
    after = stored(spark, store)
    assert len(after["history"]) == 5 and len(after["registry"]) == 3 and len(after["stats"]) == 3
    assert run(spark, store, *week) == merged
    assert stored(spark, store) == after
    later = run(spark, store, ("ncvhis_weekly_2.txt", [history_line("11/04/2025", "A2", "ASH")]))
    assert later == merged | {("2025-11-04", "ASH", "REP"): (4, 2)}


def test_malformed_stats_leave_the_store_as_it_was(spark, store):
    before = stored(spark, store)
    with pytest.raises(Exception, match="12 fields"):
        run(spark, store, ("ncvhis_weekly_1.txt", [history_line("11/05/2024", "A9", "ASH")]), (F25, ["only\tthree\tfields"]))
    assert stored(spark, store) == before
