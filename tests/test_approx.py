"""The distinct-voter estimate against the exact count it estimates."""

import os

import pytest
from pyspark.sql import functions as F

from ballotlens.plans import queries as q


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_estimates_within_five_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    estimates = {(r.election_date, r.voted_county_desc): r.estimated_voters
                 for r in q.approx_distinct_voters_by_county(spark, folder).collect()}
    exact = {(r.election_date, r.voted_county_desc): r.n
             for r in q.voter_election_dedup(spark, folder).where(F.col("voted_county_desc").isNotNull())
             .groupBy("election_date", "voted_county_desc").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(estimates) == set(exact)
    for key, n in exact.items():
        assert abs(estimates[key] - n) <= 0.05 * n, (key, estimates[key], n)
