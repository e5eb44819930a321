"""Streaming dedupe and turnout upsert on small made-up extracts.

Extract files land in a folder in several steps; the stream is stopped and
restarted with the same checkpoint between steps.  The maintained tables
must equal the batch build over all rows.

The voters and counts are made up for the test.
"""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ballotlens.operators.buckets import registered_buckets, select_stats
from ballotlens.operators.cleaning import clean_registry, clean_stats
from ballotlens.operators.cube import add_changes, bucket_changes, turnout_cube
from ballotlens.plans import queries as q
from ballotlens.sources.listing import discover_elections
from ballotlens.sources.tables import open_tables
from ballotlens.streaming import (
    UpsertTables,
    compact_dedupe_table,
    read_dedupe_table,
    read_history_stream,
    read_maintained_cube,
    read_upsert_qa,
    read_upsert_turnout,
    refresh_cube,
    run_dedupe_stream,
    run_turnout_upsert,
)
from helpers import history_rows, registry_rows, stats_rows, write_tables

F24 = "voter_stats_20241105.txt"
F25 = "voter_stats_20251104.txt"

# Arrival order: B1 first votes in ZED, a later extract brings a smaller
# county for B1; B2's county is NULL until a late row names one; B3 repeats.
ARRIVALS = [
    [("11/05/2024", "B1", "ZED"), ("11/05/2024", "B2", None), ("11/05/2024", "B3", "ASH")],
    [("11/05/2024", "B1", "ASH"), ("11/05/2024", "B3", "ASH"), ("11/04/2025", "B1", "ASH"),
     ("11/5/2024", "B4", "ASH")],
    [("11/05/2024", "B2", "ASH"), ("11/05/2024", "B9", "ASH"), ("11/04/2025", "B3", None)],
]


@pytest.fixture(scope="module")
def folder(spark):
    registry = registry_rows([
        ("B1", "ASH", "DEM", "W", "NL", "F", "1990"),
        ("B2", "ASH", "REP", "B", "NL", "M", "1960"),
        ("B3", "ASH", "DEM", "W", "NL", "F", "1990"),
        ("B3", "BAY", "DEM", "W", "NL", "F", "1990"),
    ])
    stats = stats_rows([
        (F24, "ASH", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "5"),
        (F24, "ASH", "11/05/2024", "voter", "REP", "B", "NL", "M", "Age 41 - 65", "3"),
        (F24, "BAY", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "2"),
        (F25, "ASH", "11/04/2025", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "4"),
    ])
    history = [row for step in ARRIVALS for row in history_rows(step)]
    return write_tables(spark, history=history, registry=registry, stats=stats, stats_files=[F24, F25, "x.txt"])


def land(spark, landing, step, rows):
    schema = spark.read.parquet(f"{landing}/../schema.parquet").schema
    df = spark.createDataFrame(history_rows(rows, datetime(2025, 1, step + 1)), schema)
    df.coalesce(1).write.mode("append").parquet(landing)


def _setup(spark, folder):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    schema_df = open_tables(spark, folder).vote_history.limit(0)
    schema_df.write.parquet(f"{root}/schema.parquet")
    return root, landing, schema_df.schema


def test_dedupe_stream_survives_restarts(spark, folder):
    root, landing, schema = _setup(spark, folder)
    elections = discover_elections(open_tables(spark, folder).stats_files)
    for step, rows in enumerate(ARRIVALS):
        land(spark, landing, step, rows)
        stream = read_history_stream(spark, landing, schema, max_files_per_trigger=1)
        run_dedupe_stream(stream, elections, f"{root}/table", f"{root}/checkpoint").awaitTermination()
        if step == 1:
            # Fold the first two steps into a snapshot; the last step stays in the log.
            assert compact_dedupe_table(spark, f"{root}/table", f"{root}/snapshots") is not None
            assert compact_dedupe_table(spark, f"{root}/table", f"{root}/snapshots") is None
    got = {tuple(r) for r in read_dedupe_table(spark, f"{root}/table").collect()}
    want = {tuple(r) for r in q.voter_election_dedup(spark, folder).collect()}
    assert got == want
    compacted = {tuple(r) for r in read_dedupe_table(spark, f"{root}/table", f"{root}/snapshots").collect()}
    assert compacted == want
    assert ("2024-11-05", "B1", "ASH") in got and ("2024-11-05", "B2", "ASH") in got


def test_turnout_upsert_equals_batch_build(spark, folder):
    root, landing, schema = _setup(spark, folder)
    tables = open_tables(spark, folder)
    elections = discover_elections(tables.stats_files)
    registered = registered_buckets(select_stats(clean_stats(tables.voter_stats), elections))
    upsert = UpsertTables(f"{root}/tables")
    for step, rows in enumerate(ARRIVALS):
        land(spark, landing, step, rows)
        stream = read_history_stream(spark, landing, schema)
        run_turnout_upsert(stream, registered, clean_registry(tables.voter_registry), elections, upsert,
                           f"{root}/checkpoint").awaitTermination()
        # Buckets are updated, never added or removed.
        assert read_upsert_turnout(spark, upsert).count() == registered.count()
    turnout = {tuple(r) for r in read_upsert_turnout(spark, upsert).collect()}
    assert turnout == {tuple(r) for r in q.turnout_all_elections(spark, folder).collect()}
    qa = {tuple(r) for r in read_upsert_qa(spark, upsert).collect()}
    assert qa == {tuple(r) for r in q.qa_summary_all_elections(spark, folder).collect()}


def test_replayed_batch_is_not_counted_twice(spark, folder):
    """Running a batch's merge twice (as after a failure) leaves one result."""
    from ballotlens.streaming.history_stream import TurnoutUpsert

    root = tempfile.mkdtemp(prefix="replay-")
    tables = open_tables(spark, folder)
    elections = discover_elections(tables.stats_files)
    registered = registered_buckets(select_stats(clean_stats(tables.voter_stats), elections))
    upsert = TurnoutUpsert(spark, UpsertTables(root), registered, clean_registry(tables.voter_registry), elections)
    batch = tables.vote_history
    upsert(batch, 0)
    upsert(batch, 0)
    got = read_upsert_turnout(spark, UpsertTables(root)).agg(F.sum("voted_count")).first()[0]
    want = q.turnout_all_elections(spark, folder).agg(F.sum("voted_count")).first()[0]
    assert got == want


def test_batch_replayed_after_compaction_loses_no_voter(spark):
    """The newest batch was half written when the log was folded, and is completed afterwards."""
    from ballotlens.streaming.history_stream import _append_changes

    root = tempfile.mkdtemp(prefix="compact-")
    rows = lambda ids: spark.createDataFrame([("2024-11-05", i, "ASH") for i in ids], "election_date string, ncid string, voted_county_desc string")
    write = _append_changes(f"{root}/log")
    write(rows(["C1", "C2"]), 0)
    write(rows(["C3"]), 1)
    compact_dedupe_table(spark, f"{root}/log", f"{root}/snapshots")
    write(rows(["C3", "C4"]), 1)
    seen = {r.ncid for r in read_dedupe_table(spark, f"{root}/log", f"{root}/snapshots").collect()}
    assert seen == {"C1", "C2", "C3", "C4"}


def test_upsert_ignores_incomplete_batches_and_counts_new_elections(spark, folder):
    """A stopped attempt of the second batch counts for nothing; an election listed later gets its first votes."""
    from ballotlens.streaming.history_stream import TurnoutUpsert

    root = tempfile.mkdtemp(prefix="listed-")
    tables, where = open_tables(spark, folder), UpsertTables(root)
    elections = discover_elections(tables.stats_files)
    registered = registered_buckets(select_stats(clean_stats(tables.voter_stats), elections))
    registry = clean_registry(tables.voter_registry)
    older = elections.where("election_date < '2025-01-01'")
    votes = tables.vote_history
    TurnoutUpsert(spark, where, registered.join(older, "election_date", "left_semi"), registry, older)(
        votes.where("election_lbl <> '11/04/2025'"), 0)
    read_upsert_turnout(spark, where).limit(1).write.partitionBy("election_date").parquet(f"{where.turnout}/batch=1/attempt=stopped")
    compact_dedupe_table(spark, where.voters, where.voter_snapshots)
    TurnoutUpsert(spark, where, registered, registry, elections)(votes.where("election_lbl = '11/04/2025'"), 1)
    assert {tuple(r) for r in read_upsert_turnout(spark, where).collect()} == {
        tuple(r) for r in q.turnout_all_elections(spark, folder).collect()}
    assert {tuple(r) for r in read_upsert_qa(spark, where).collect()} == {
        tuple(r) for r in q.qa_summary_all_elections(spark, folder).collect()}


def test_votes_without_registrations_in_a_later_batch(spark):
    """The file of 2023 is listed but empty: its votes count in the quality table and make no turnout rows."""
    f23 = "voter_stats_20231107.txt"
    votes = [[("11/05/2024", "B1", "ASH"), ("11/07/2023", "B1", "ASH")], [("11/07/2023", "B2", "ASH")], [("11/05/2024", "B2", "ASH")]]
    path = write_tables(
        spark, history=[row for step in votes for row in history_rows(step)],
        registry=registry_rows([(n, "ASH", "DEM", "W", "NL", "F", "1990") for n in ("B1", "B2")]),
        stats=stats_rows([(F24, "ASH", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "5")]),
        stats_files=[f23, F24],
    )
    root, landing, schema = _setup(spark, path)
    tables, upsert = open_tables(spark, path), UpsertTables(f"{root}/tables")
    elections = discover_elections(tables.stats_files)
    registered = registered_buckets(select_stats(clean_stats(tables.voter_stats), elections))
    for step, rows in enumerate(votes):
        land(spark, landing, step, rows)
        stream = read_history_stream(spark, landing, schema)
        run_turnout_upsert(stream, registered, clean_registry(tables.voter_registry), elections, upsert,
                           f"{root}/checkpoint").awaitTermination()
        assert {(r.election_date, r.voted_count) for r in read_upsert_turnout(spark, upsert).collect()} == {("2024-11-05", 1 + step // 2)}
    assert {tuple(r) for r in read_upsert_qa(spark, upsert).collect()} == {
        tuple(r) for r in q.qa_summary_all_elections(spark, path).collect()}


def test_stopped_compaction_loses_no_voter(spark):
    """A compaction that ended while it moved its files left a part of them and no completion mark."""
    from ballotlens.streaming.history_stream import _append_changes

    root = tempfile.mkdtemp(prefix="stopped-")
    voter_rows = lambda ids: spark.createDataFrame([("2024-11-05", f"C{i}", "ASH") for i in ids], "election_date string, ncid string, voted_county_desc string")
    for batch in range(3):
        _append_changes(f"{root}/log")(voter_rows(range(10 * batch, 10 * batch + 10)), batch)
    voters = lambda: {r.ncid for r in read_dedupe_table(spark, f"{root}/log", f"{root}/snapshots").collect()}
    everyone = {f"C{i}" for i in range(30)}
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    voter_rows([1]).write.options(**unmarked).partitionBy("election_date").parquet(f"{root}/snapshots/000000000001t0")
    assert voters() == everyone
    path = compact_dedupe_table(spark, f"{root}/log", f"{root}/snapshots")
    assert path is not None and voters() == everyone
    assert spark.read.parquet(path).count() == 20


def test_stored_cube_equals_a_fresh_one_after_every_step(spark, folder):
    root, landing, schema = _setup(spark, folder)
    tables = open_tables(spark, folder)
    elections = discover_elections(tables.stats_files)
    registered = registered_buckets(select_stats(clean_stats(tables.voter_stats), elections))
    upsert, cube = UpsertTables(f"{root}/tables"), f"{root}/cube"
    assert refresh_cube(spark, upsert, cube) is None
    with pytest.raises(FileNotFoundError):
        read_maintained_cube(spark, cube)
    for step, rows in enumerate(ARRIVALS):
        land(spark, landing, step, rows)
        stream = read_history_stream(spark, landing, schema)
        run_turnout_upsert(stream, registered, clean_registry(tables.voter_registry), elections, upsert,
                           f"{root}/checkpoint").awaitTermination()
        if step == 1:
            # A refresh that stopped before its table of versions counts for nothing.
            spark.range(1).write.parquet(f"{cube}/cells/attempt=t9")
        assert refresh_cube(spark, upsert, cube) is not None
        # Nothing new has arrived since.
        assert refresh_cube(spark, upsert, cube) is None
        fresh = turnout_cube(read_upsert_turnout(spark, upsert))
        stored = read_maintained_cube(spark, cube)
        assert stored.columns == fresh.columns
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, fresh.collect()), key=repr)


def test_changes_of_buckets_reach_their_cells(spark):
    """Buckets can come, go and change; null codes, odd counties and repeated rows are kept apart."""
    schema = ("election_date string, county_desc string, party_cd string, race_code string, ethnic_code string, "
              "sex_code string, age_group string, registered_count long, voted_count long, turnout_rate double")
    row = lambda county, party, sex, registered, voted: ("2024-11-05", county, party, "W", "NL", sex, "a", registered, voted, None)
    before = spark.createDataFrame([row("ASH", "DEM", "F", 5, 2), row("ASH", "REP", None, 3, 1), row("BAY", "DEM", "F", 4, 4),
                                    row(None, "DEM", "F", 9, 9), row("ASH", "UNA", "M", 0, 0)], schema)
    after = spark.createDataFrame([row("ASH", "DEM", "F", 5, 3), row(" ash ", None, None, 3, 1), row("ASH", "UNA", "M", 0, 0),
                                   row("ASH", "LIB", "M", 0, 0), row("ASH", "LIB", "M", 0, 0), row(" ", "DEM", "F", 1, 1)], schema)
    nothing = before.limit(0)
    sums = ["election_date", "grouping_id", "county_desc", "party_cd", "sex_code", "registered", "voted"]
    cells = lambda df: sorted(map(tuple, df.select(*sums).collect()), key=repr)
    changes = bucket_changes(before, after)
    assert {(r.county_desc, r.party_cd, r.registered, r.voted, r.buckets) for r in changes.collect()} == {
        ("ASH", "DEM", 0, 1, 0), ("ASH", "REP", -3, -1, -1), ("ASH", None, 3, 1, 1), ("BAY", "DEM", -4, -4, -1),
        ("ASH", "LIB", 0, 0, 2)}
    empty = spark.createDataFrame([], "election_date string, grouping_id int, county_desc string, party_cd string, race_code string, "
                                  "ethnic_code string, sex_code string, age_group string, registered long, voted long, buckets long")
    stored = add_changes(empty, bucket_changes(nothing, before))
    assert cells(stored) == cells(turnout_cube(before))
    assert cells(add_changes(stored, changes)) == cells(turnout_cube(after))
    assert bucket_changes(after, after).count() == 0
    assert add_changes(stored, bucket_changes(before, nothing)).count() == 0


def test_a_small_batch_adds_few_files_to_the_voter_log(spark):
    """However many partitions a shuffle has, a few hundred voters of one election fill one file."""
    from ballotlens.streaming.history_stream import TurnoutUpsert

    path = write_tables(
        spark, history=history_rows([("11/05/2024", f"B{k}", "ASH") for k in range(300)]), stats_files=[F24],
        registry=registry_rows([(f"B{k}", "ASH", "DEM", "W", "NL", "F", "1990") for k in range(300)]),
        stats=stats_rows([(F24, "ASH", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "500")]))
    tables, where = open_tables(spark, path), UpsertTables(tempfile.mkdtemp(prefix="files-"))
    elections = discover_elections(tables.stats_files)
    registered = registered_buckets(select_stats(clean_stats(tables.voter_stats), elections))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        TurnoutUpsert(spark, where, registered, clean_registry(tables.voter_registry), elections)(tables.vote_history, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(spark.read.parquet(where.voters).inputFiles()) == 1
    assert [r.voted_count for r in read_upsert_turnout(spark, where).collect()] == [300]


def test_dedupe_stream_keeps_its_state_in_the_log(spark, folder):
    """No state is held in memory, and a batch logs only voters that are new or whose county got smaller."""
    root, landing, schema = _setup(spark, folder)
    elections = discover_elections(open_tables(spark, folder).stats_files)
    for step, rows in enumerate(ARRIVALS):
        land(spark, landing, step, rows)
        query = run_dedupe_stream(read_history_stream(spark, landing, schema), elections, f"{root}/table", f"{root}/checkpoint")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    logged = spark.read.parquet(f"{root}/table").groupBy("batch").agg(F.sort_array(F.collect_list("ncid"))).collect()
    assert {tuple(map(str, row)) for row in logged} == {
        ("0", "['B1', 'B2', 'B3']"), ("1", "['B1', 'B1']"), ("2", "['B2', 'B3', 'B9']")}
