"""Percentile bounds and the scaled map value."""

import random

import pytest
from pyspark.sql import functions as F

from ballotlens.operators.slices import slice_bounds, with_scale


def counties(spark, rates, slice_key="s"):
    return spark.createDataFrame([(slice_key, f"C{i}", r) for i, r in enumerate(rates)],
                                 "slice string, county_desc string, turnout double")


@pytest.mark.parametrize("n,lo_index,hi_index", [(5, 0, 3), (25, 1, 22), (100, 4, 94)])
def test_bounds_take_sorted_positions(spark, n, lo_index, hi_index):
    rates = [i / 1000 for i in range(n)]
    random.Random(n).shuffle(rates)
    b = slice_bounds(with_scale(counties(spark, rates), ["slice"])).first()
    assert (b.lo, b.hi, b.n) == (lo_index / 1000, hi_index / 1000, n)


def test_few_counties_pass_through(spark):
    scaled = with_scale(counties(spark, [0.2, 0.9, None, 0.4]), ["slice"]).orderBy("county_desc").collect()
    assert [r.scaled for r in scaled] == [0.2, 0.9, None, 0.4]
    assert {(r.lo, r.hi, r.n) for r in scaled} == {(0.0, 1.0, 3)}


def test_equal_rates_scale_to_half(spark):
    scaled = with_scale(counties(spark, [0.3] * 5), ["slice"]).collect()
    assert {r.scaled for r in scaled} == {0.5}


def test_ties_count_as_separate_values(spark):
    rates = [0.1, 0.1, 0.1, 0.5, 0.9, 0.9]
    b = slice_bounds(with_scale(counties(spark, rates), ["slice"])).first()
    assert (b.lo, b.hi) == (0.1, 0.9)


def test_scaled_is_clipped_and_slices_are_independent(spark):
    a = counties(spark, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0], "a")
    b = counties(spark, [0.5, 0.5, 0.5, 0.5, 0.5, None], "b")
    rows = with_scale(a.unionByName(b), ["slice"]).collect()
    for r in rows:
        assert r.scaled is None or 0.0 <= r.scaled <= 1.0
    got_b = [r for r in rows if r.slice == "b"]
    assert {r.scaled for r in got_b} == {0.5, None}
    assert {r.n for r in got_b} == {5}
    got_a = {r.turnout: r.scaled for r in rows if r.slice == "a"}
    assert got_a[0.0] == 0.0 and got_a[1.0] == 1.0
    assert got_a[0.5] == pytest.approx((0.5 - 0.0) / (0.9 - 0.0))


def test_empty_slice_bounds(spark):
    empty = counties(spark, [0.1]).where(F.lit(False))
    b = slice_bounds(with_scale(empty, ["slice"])).first()
    assert (b.lo, b.hi, b.n) == (0.0, 1.0, 0)
