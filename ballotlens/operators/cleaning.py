"""Cleaning of the three raw extracts.

Every raw text field may carry surrounding spaces and double quotes; the
rule everywhere is ``clean(x)``: trim spaces, then delete every double quote.
County names are also upper-cased; no other field is case-folded.  Header
lines of concatenated files show up as rows whose values equal their column
names and are removed by the key filters below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.text import clean_field, is_present, normalize_county, whole_number


def clean_history(history: DataFrame, *also: Column | str) -> DataFrame:
    """Vote history to ``(election_lbl, ncid, county_desc)`` and the columns ``also``, unchanged.

    Keeps every row whose cleaned label and voter id are present (not NULL,
    not blank, not their own column name).  Repeats are kept and labels keep
    their exact text, so ``11/5/2024`` stays distinct from ``11/05/2024``.
    """
    return history.select(
        clean_field("election_lbl").alias("election_lbl"),
        clean_field("ncid").alias("ncid"),
        normalize_county("county_desc").alias("county_desc"),
        *also,
    ).where(is_present(F.col("election_lbl"), "election_lbl") & is_present(F.col("ncid"), "ncid"))


def clean_registry(registry: DataFrame, *also: Column | str, sex: str = "gender_code") -> DataFrame:
    """Registry snapshot to the seven attributes the turnout build joins on, and the columns ``also``.

    Not deduplicated: a voter id listed twice keeps both rows.  Codes keep
    their case; the birth year stays text.
    """
    return registry.select(
        clean_field("ncid").alias("ncid"),
        normalize_county("county_desc").alias("reg_county_desc"),
        clean_field("party_cd").alias("party_cd"),
        clean_field("race_code").alias("race_code"),
        clean_field("ethnic_code").alias("ethnic_code"),
        clean_field(sex).alias("sex_code"),
        clean_field("birth_year").alias("birth_year"),
        *also,
    ).where(is_present(F.col("ncid"), "ncid"))


STATS_CLEAN_COLUMNS = (
    "source_file",
    "county_desc",
    "election_date_raw",
    "stats_type",
    "precinct_abbrv",
    "vtd_abbrv",
    "party_cd",
    "race_code",
    "ethnic_code",
    "sex_code",
    "age_group",
    "total_voters",
    "update_date_raw",
)


def clean_stats(stats: DataFrame) -> DataFrame:
    """Registration-stats rows with cleaned fields and an integer count.

    Rows whose count is not a whole number (headers, ``n/a``, blanks) are
    dropped; zero and negative counts stay.  No election or type filter.
    """
    return stats.select(
        F.col("source_file"),
        normalize_county("county_desc").alias("county_desc"),
        clean_field("election_date").alias("election_date_raw"),
        clean_field("stats_type").alias("stats_type"),
        clean_field("precinct_abbrv").alias("precinct_abbrv"),
        clean_field("vtd_abbrv").alias("vtd_abbrv"),
        clean_field("party_cd").alias("party_cd"),
        clean_field("race_code").alias("race_code"),
        clean_field("ethnic_code").alias("ethnic_code"),
        clean_field("sex_code").alias("sex_code"),
        clean_field("age_group").alias("age_group"),
        whole_number(clean_field("total_voters")).alias("total_voters"),
        clean_field("update_date").alias("update_date_raw"),
    ).where(F.col("total_voters").isNotNull())
