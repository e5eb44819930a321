"""Estimated voters by span of elections against exact counts."""

import duckdb
import pytest

from ballotlens.plans.reference_sql import _read
from ballotlens.plans.spans import add_extracts, distinct_voters_by_span, voters_by_span

EXACT = """
, dated AS (
  SELECT DISTINCT election_lbl[7:10] || '-' || election_lbl[1:2] || '-' || election_lbl[4:5] AS election_date, ncid, county_desc
  FROM hist WHERE regexp_full_match(election_lbl, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
), placed AS (
  SELECT * FROM dated WHERE county_desc IS NOT NULL UNION ALL SELECT election_date, ncid, 'All' FROM dated
), dates AS (SELECT DISTINCT election_date FROM dated)
SELECT p.county_desc, a.election_date, b.election_date, count(DISTINCT p.ncid)
FROM dates a JOIN dates b ON a.election_date <= b.election_date JOIN placed p ON p.election_date BETWEEN a.election_date AND b.election_date
GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_span_is_within_five_percent(spark, data_dir, scale):
    con = duckdb.connect()
    for table in ("vote_history", "stats_files", "voter_registry", "voter_stats"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{table}.parquet')")
    exact = {row[:3]: row[3] for row in con.execute("WITH " + _read("common").strip() + EXACT).fetchall()}
    found = {tuple(row)[:3]: row["estimated_voters"] for row in distinct_voters_by_span(spark, f"{data_dir}/{scale}").collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - count) <= 0.05 * count for key, count in exact.items())


def test_extracts_added_again_change_nothing(spark, data_dir, tmp_path):
    history = spark.read.parquet(f"{data_dir}/sf0.001/vote_history.parquet")
    estimates = lambda: {tuple(row) for row in voters_by_span(spark.read.parquet(str(tmp_path / "s"))).collect()}
    add_extracts(history, str(tmp_path / "s"))
    once = estimates()
    add_extracts(history.where("extract_ts < '2021-01-01'"), str(tmp_path / "s"))
    assert estimates() == once
