"""Plan shape: one history scan for any number of elections, no Python
UDFs, filters and column pruning reaching the Parquet scans."""

import contextlib
import io
import re

from ballotlens.plans import queries as q
from ballotlens.plans.build import CleanInputs, TurnoutBuild
from ballotlens.sources.listing import discover_elections
from ballotlens.sources.tables import open_tables


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def final_plan(df):
    """The adaptive plan as executed: node list of the final plan only."""
    df.collect()
    text = plan_text(df)
    tree = text.split("+- == Initial Plan ==")[0]
    used = set(re.findall(r"\((\d+)\)", tree))
    details = re.split(r"\n(?=\(\d+\) )", text)
    return tree, [d for d in details if re.match(r"\((\d+)\) ", d) and re.match(r"\((\d+)\)", d).group(1) in used]


def test_turnout_scans_history_once(spark, data_dir):
    """However many elections, the history is read and deduplicated once."""
    folder = f"{data_dir}/sf0.01"
    tables = open_tables(spark, folder)
    build = TurnoutBuild(CleanInputs.from_raw(tables, discover_elections(tables.stats_files)))
    tree, nodes = final_plan(build.turnout)
    scans = [m for d in nodes for m in re.findall(r"Location: InMemoryFileIndex \[[^\]]*/([a-z_]+)\.parquet\]", d)]
    assert scans.count("vote_history") == 1
    assert scans.count("voter_stats") == 1
    assert scans.count("voter_registry") <= 2
    assert tree.count("Scan parquet") == len(scans)


def test_no_python_udf_in_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in (q.registered_buckets(spark, folder), q.turnout_cube(spark, folder), q.scaled_county_cube(spark, folder),
               q.turnout_with_labels(spark, folder), q.scan_history_lines(spark, folder)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_history_scan_reads_only_used_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    text = plan_text(q.voter_election_dedup(spark, folder))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    history_schema = [s for s in schemas if "ncid" in s and "election_lbl" in s]
    assert history_schema, text
    assert all("voter_reg_num" not in s and "election_desc" not in s for s in history_schema)


WRITING = {"turnout_all_elections", "turnout_one_election", "stage_cleaned_inputs", "ordered_turnout",
           "published_turnout_readback", "qa_summary_all_elections", "unmatched_voter_list",
           "county_mismatch_list", "election_catalogue"}


def test_no_query_pairs_rows_when_nothing_is_small(spark, data_dir):
    """With size-based broadcasting off, as for inputs too large to send
    whole, no plan falls back to a nested-loop or cartesian join."""
    import inspect

    folder = f"{data_dir}/sf0.001"
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, fn in vars(q).items():
            if not inspect.isfunction(fn) or fn.__module__ != q.__name__ or name.startswith("_") or name in WRITING:
                continue
            text = plan_text(fn(spark, folder))
            for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
                assert bad not in text, (name, bad)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _hinted(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcasts_follow_their_size_checks(spark, monkeypatch):
    from datetime import datetime

    from ballotlens.operators.sizing import broadcast_if_small
    from ballotlens.sources import listing

    small = spark.range(10)
    assert _hinted(broadcast_if_small(small, max_rows=10))
    assert not _hinted(broadcast_if_small(small, max_rows=9))
    names = spark.createDataFrame([("voter_stats_20241105.txt", datetime(2025, 1, 1)),
                                   ("voter_stats_20221108.txt", datetime(2025, 1, 1))],
                                  "file_name string, modified_ts timestamp")
    assert _hinted(listing.discover_elections(names))
    monkeypatch.setattr(listing, "MAX_BROADCAST_ELECTIONS", 1)
    assert not _hinted(listing.discover_elections(names))
    assert not _hinted(listing.discover_elections(names, validate=False))
