"""Operators against brute-force Python versions on many random inputs.

Each test builds all its cases into one DataFrame, so one Spark job checks
hundreds of them.  The inputs are made up for the test.
"""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from ballotlens.functions import clean_field, leading_integer_or_zero, whole_number
from ballotlens.operators.slices import with_scale


def scale_by_hand(rates):
    present = sorted(r for r in rates if r is not None)
    n = len(present)
    if n < 5:
        lo, hi = 0.0, 1.0
    else:
        lo, hi = present[math.floor(0.05 * (n - 1))], present[math.floor(0.95 * (n - 1))]
    out = []
    for r in rates:
        if r is None:
            out.append(None)
        elif n < 5:
            out.append(r)
        elif hi == lo:
            out.append(0.5)
        else:
            out.append((min(max(r, lo), hi) - lo) / (hi - lo))
    return n, lo, hi, out


def test_scale_matches_brute_force(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for s in range(300):
        size = rng.choice([0, 1, 3, 4, 5, 6, 12, 25, 40, 100])
        pool = [0.0, 1.0, 0.5, 0.25] if rng.random() < 0.3 else None
        rates = [None if rng.random() < 0.1 else (rng.choice(pool) if pool else round(rng.random(), 4))
                 for _ in range(size)]
        n, lo, hi, scaled = scale_by_hand(rates)
        for i, (r, sc) in enumerate(zip(rates, scaled)):
            rows.append((f"s{s}", f"c{i}", r))
            expected[(f"s{s}", f"c{i}")] = (n, lo, hi, sc)
    df = spark.createDataFrame(rows, "slice string, county_desc string, turnout double")
    got = {(r.slice, r.county_desc): (r.n, r.lo, r.hi, r.scaled) for r in with_scale(df, ["slice"]).collect()}
    assert got.keys() == expected.keys()
    for key, (n, lo, hi, sc) in expected.items():
        g = got[key]
        assert (g[0], g[1], g[2]) == (n, lo, hi), key
        assert (g[3] is None and sc is None) or g[3] == pytest.approx(sc), key


ALPHABET = [" ", '"', "a", "B", "1", "2", "0", "+", "-", ".", "x", "\t", "é"]


def clean_by_hand(x):
    return None if x is None else x.strip(" ").replace('"', "")


def whole_by_hand(x):
    if x is None or not re.fullmatch(r"[+-]?[0-9]+", x):
        return None
    v = int(x)
    return v if -(2**63) <= v < 2**63 else None


def leading_by_hand(x):
    m = re.match(r"\s*([+-]?[0-9]+)", x or "")
    if not m:
        return 0
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else 0


def test_text_rules_match_brute_force(spark):
    rng = random.Random(5)
    values = [None, "", "99999999999999999999"] + [
        "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6))) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x string")
    got = df.select(
        "i", clean_field("x").alias("c"), whole_number(clean_field("x")).alias("w"),
        leading_integer_or_zero(F.col("x")).alias("l"),
    ).collect()
    for r in got:
        x = values[r.i]
        assert r.c == clean_by_hand(x), repr(x)
        assert r.w == whole_by_hand(clean_by_hand(x)), repr(x)
        assert r.l == leading_by_hand(x), repr(x)
