"""Jobs that write: versions, reruns, stopped runs and the one-election outputs.

The voters and counts are made up for the test.
"""

import os
import re
import tempfile

from ballotlens.plans import jobs
from ballotlens.plans import queries as q
from ballotlens.sources.tables import open_tables
from ballotlens.sources.workspace import latest_run_path, local_path
from helpers import history_rows, registry_rows, stats_rows, write_tables

F24 = "voter_stats_20241105.txt"
F22 = "voter_stats_20221108.txt"


def small_tables(spark):
    registry = registry_rows([("D1", "WAKE", "DEM", "W", "NL", "F", "1990"), ("D2", "WAKE", "REP", "B", "NL", "M", "1980")])
    history = history_rows([("11/05/2024", "D1", "WAKE"), ("11/05/2024", "D2", "DURHAM"), ("11/05/2024", "D9", "WAKE")])
    stats = stats_rows([
        (F24, "WAKE", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "3"),
        (F22, "WAKE", "11/08/2022", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "4"),
    ])
    return write_tables(spark, history=history, registry=registry, stats=stats, stats_files=[F22, F24])


def csv_text(path):
    base = local_path(path)
    return "".join(open(os.path.join(base, n)).read() for n in sorted(os.listdir(base)) if n.endswith(".csv"))


def test_rerun_publishes_a_newer_version_and_stopped_runs_are_ignored(spark):
    folder = small_tables(spark)
    out = tempfile.mkdtemp(prefix="publish-")
    first = jobs.publish_all_elections(open_tables(spark, folder), out)
    second = jobs.publish_all_elections(open_tables(spark, folder), out)
    assert second.run_id > first.run_id
    assert latest_run_path(spark, out, "turnout").endswith(second.run_id)
    # A run that wrote its turnout table but stopped before its other outputs stays out of sight.
    stopped = jobs.read_turnout(spark, second.paths["turnout"]).limit(1)
    jobs.write_turnout(stopped, out, "99999999T999999999999999-stopped")
    assert latest_run_path(spark, out, "turnout").endswith(second.run_id)
    published = jobs.read_turnout(spark, latest_run_path(spark, out, "turnout"))
    rows = {tuple(r) for r in published.collect()}
    assert rows == {tuple(r) for r in q.turnout_all_elections(spark, folder).collect()}
    # Partitioned by election: selecting one election reads only its folder.
    one = published.where("election_date = '2024-11-05'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(election_date" in plan and "2024-11-05" in plan
    assert {r.election_date for r in one.collect()} == {"2024-11-05"}
    qa = csv_text(second.paths["qa_summary_csv"]).splitlines()
    assert qa[0].startswith("election_date,election_lbl,total_voted_ncids")
    assert [line.split(",")[0] for line in qa[1:]] == ["2022-11-08", "2024-11-05"]
    turnout_csv = csv_text(second.paths["turnout_csv"]).splitlines()
    assert turnout_csv[0].startswith("election_date,county_desc")


def test_one_election_writes_its_qa_outputs(spark):
    folder = small_tables(spark)
    out = tempfile.mkdtemp(prefix="one-")
    published = jobs.build_one_election(open_tables(spark, folder), "11/05/2024", out)
    unmatched = csv_text(f"{published.paths['unmatched_voters']}/election_date=2024-11-05").splitlines()
    assert unmatched == ["ncid,voted_county_desc", "D9,WAKE"]
    mismatched = csv_text(f"{published.paths['county_mismatches']}/election_date=2024-11-05").splitlines()
    assert mismatched == ["ncid,voted_county_desc,reg_county_desc", "D2,DURHAM,WAKE"]
    top = csv_text(published.paths["top_labels_csv"]).splitlines()
    assert top == ["election_lbl,rows", "11/05/2024,3"]
    assert csv_text(published.paths["label_match_csv"]).splitlines() == ["match_text,rows", "2025,0"]


def test_empty_exception_list_has_a_header(spark):
    registry = registry_rows([("E1", "WAKE", "DEM", "W", "NL", "F", "1990")])
    history = history_rows([("11/05/2024", "E1", "WAKE")])
    stats = stats_rows([(F24, "WAKE", "11/05/2024", "voter", "DEM", "W", "NL", "F", "Age 26 - 40", "3")])
    folder = write_tables(spark, history=history, registry=registry, stats=stats, stats_files=[F24])
    out = tempfile.mkdtemp(prefix="one-")
    published = jobs.build_one_election(open_tables(spark, folder), "11/05/2024", out)
    assert csv_text(f"{published.paths['unmatched_voters']}/election_date=2024-11-05").strip() == "ncid,voted_county_desc"
    assert csv_text(f"{published.paths['county_mismatches']}/election_date=2024-11-05").strip() == \
        "ncid,voted_county_desc,reg_county_desc"


def test_staged_tables_read_back_unchanged(spark):
    folder = small_tables(spark)
    out = tempfile.mkdtemp(prefix="stage-")
    jobs.stage_cleaned_inputs(open_tables(spark, folder), out)
    staged = jobs.read_staged(spark, out)
    assert dict(staged["history"].dtypes)["election_lbl"] == "string"
    assert sorted(map(tuple, staged["history"].select("election_lbl", "ncid", "county_desc").collect())) == sorted(
        map(tuple, q.stage_cleaned_inputs(spark, folder).collect()))
    assert staged["registry"].count() == 2 and staged["stats"].count() == 2


def test_build_from_staged_tables_prunes_other_elections(spark):
    from ballotlens.plans.build import CleanInputs, TurnoutBuild
    from ballotlens.sources.listing import election_from_label

    folder = small_tables(spark)
    out = tempfile.mkdtemp(prefix="stage-")
    jobs.stage_cleaned_inputs(open_tables(spark, folder), out)
    staged = jobs.read_staged(spark, out)
    one = TurnoutBuild(CleanInputs.from_staged(staged, election_from_label(spark, "11/05/2024"))).turnout
    raw = TurnoutBuild(CleanInputs.from_raw(open_tables(spark, folder), election_from_label(spark, "11/05/2024"))).turnout
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, raw.collect()))
    plan = one._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert any("election_lbl" in f and "= 11/05/2024" in f for f in filters), filters


def test_slices_by_name_from_published_turnout(spark):
    folder = small_tables(spark)
    out = tempfile.mkdtemp(prefix="publish-")
    jobs.publish_all_elections(open_tables(spark, folder), out)
    for name, right, wrong in (("party", "DEM", "REP"), ("race", "W", "B"), ("ethnicity", "NL", "HL"), ("sex", "F", "M"),
                               ("age", "Age 26 - 40", "Age 18 - 25")):
        for published in (None, out):
            rows = q.county_turnout_slice(spark, folder, published=published, **{name: right})
            assert [tuple(r) for r in rows.collect()] == [("WAKE", 3, 1, 1 / 3)]
            total = q.slice_statewide_total(spark, folder, published=published, **{name: right}).first()
            assert (total.registered, total.voted) == (3, 1)
            bounds = q.county_percentile_bounds(spark, folder, published=published, **{name: right}).first()
            assert tuple(bounds) == (0.0, 1.0, 1)
            assert q.county_scaled_turnout(spark, folder, published=published, **{name: right}).first().scaled == 1 / 3
            assert q.county_turnout_slice(spark, folder, published=published, **{name: wrong}).count() == 0
    plan = q.county_turnout_slice(spark, folder, published=out, party="DEM")._jdf.queryExecution().executedPlan().toString()
    assert "vote_history" not in plan and "PartitionFilters: [isnotnull(election_date" in plan
