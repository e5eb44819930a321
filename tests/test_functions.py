"""Column expressions on single values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from ballotlens.functions import (
    age_group,
    clamp01,
    clean_field,
    leading_integer_or_zero,
    loose_label_to_date,
    normalize_county,
    ratio,
    ratio_or_zero,
    stamp_to_date,
    stamp_to_label,
    whole_number,
)


def values(spark, expr, rows, schema="x string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_trims_then_deletes_quotes(spark):
    assert values(spark, clean_field, [' " a " ', '""', None, '  x  ', 'a"b']) == [" a ", "", None, "x", "ab"]
    assert values(spark, normalize_county, [' "wake" ', " durham"]) == ["WAKE", "DURHAM"]


def test_whole_number(spark):
    got = values(spark, whole_number, ["12", "+7", "-3", "007", "12.5", "1e3", " 5", "n/a", "", None,
                                       "9223372036854775807", "9223372036854775808"])
    assert got == [12, 7, -3, 7, None, None, None, None, None, None, 9223372036854775807, None]


def test_leading_integer_or_zero(spark):
    assert values(spark, leading_integer_or_zero, ["12x", "3.9", "", None, "-4", " 8", "abc"]) == [12, 3, 0, 0, -4, 8, 0]


def test_age_bands(spark):
    df = spark.createDataFrame(
        [("0",), ("2999",), ("1984",), ("",), (None,), ("xxxx",), ("2006",), ("2007",), ("1999",), ("1998",),
         ("1959",), ("1958",), ("-99999999999",)],
        "b string",
    )
    got = [r[0] for r in df.select(age_group(F.col("b"), F.lit(2024))).collect()]
    assert got == [
        "Age Over 66", "Age < 18 Or Invalid Birth Dates", "Age 26 - 40", "Age < 18 Or Invalid Birth Dates",
        "Age < 18 Or Invalid Birth Dates", "Age < 18 Or Invalid Birth Dates", "Age 18 - 25",
        "Age < 18 Or Invalid Birth Dates", "Age 18 - 25", "Age 26 - 40", "Age 41 - 65", "Age Over 66",
        "Age Over 66",
    ]


def test_ratios_and_clamp(spark):
    df = spark.createDataFrame([(3, 4), (5, 0), (None, 2), (9, 3)], "n long, d long")
    assert [r[0] for r in df.select(ratio(F.col("n"), F.col("d"))).collect()] == [0.75, None, None, 3.0]
    assert [r[0] for r in df.select(ratio_or_zero(F.col("n"), F.col("d"))).collect()] == [0.75, 0.0, 0.0, 3.0]
    got = [r[0] for r in df.select(clamp01(ratio(F.col("n"), F.col("d")))).collect()]
    assert got == [0.75, None, None, 1.0]
    nan = spark.createDataFrame([(float("nan"),), (-0.5,)], "x double")
    assert [r[0] for r in nan.select(clamp01(F.col("x"))).collect()] == [None, 0.0]


def test_dates(spark):
    assert values(spark, stamp_to_label, ["20241105"]) == ["11/05/2024"]
    assert values(spark, stamp_to_date, ["20241105"]) == ["2024-11-05"]
    assert values(spark, loose_label_to_date, ["11/5/2024", "3/15/2016", "11/05/2024", "2024-11-05", "11/5/24"]) == [
        "2024-11-05", "2016-03-15", "2024-11-05", None, None]


def test_label_parameters():
    from ballotlens.functions import date_to_label, label_parts

    assert label_parts("11/05/2024") == ("11/05/2024", "2024-11-05", 2024)
    assert date_to_label("2024-11-05") == "11/05/2024"
    with pytest.raises(ValueError):
        label_parts("11/5/2024")


def test_trailing_line_end_is_not_a_number(spark):
    assert values(spark, whole_number, ["12\n", "12"]) == [None, 12]
    assert values(spark, loose_label_to_date, ["11/5/2024\n"]) == [None]
