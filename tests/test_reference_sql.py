"""Every query with a reference statement returns what the statement says.

The reference SQL runs in DuckDB over the same raw tables; rows are
compared as multisets, doubles to nine decimals.  The smallest scale and
the odd-rows copy (nulls, repeats, repeated keys) are both checked.
"""

import math
import os

import duckdb
import pytest

from ballotlens.plans import neighbours, queries, refresh, releases, rolls, trends
from ballotlens.plans.reference_sql import reference_queries, reference_sql

TABLES = ("vote_history", "voter_registry", "voter_stats", "extract_lines", "stats_files", "county_shapes",
          "code_labels", "published_turnout", "map_documents", "registry_snapshots", "precinct_shapes")
# Queries that only run as streams are checked with their landing step elsewhere.
STREAM_ONLY = {"history_stream_dedupe", "turnout_incremental_upsert", "history_stall_alerts"}
BATCH_QUERIES = [n for n in reference_queries() if n not in STREAM_ONLY]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_reference(spark, folder, duck, name):
    modules = (queries, trends, neighbours, refresh, releases, rolls)
    module = next(m for m in modules if hasattr(m, name))
    df = getattr(module, name)(spark, folder)
    got = df.collect()
    res = duck.execute(reference_sql(name))
    cols = [c[0] for c in res.description]
    want = res.fetchall()
    assert df.columns == cols
    assert _rows(got) == _rows(want)
