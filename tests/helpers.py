"""Builders for small raw tables written the way the jobs receive them."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import SparkSession

HISTORY_COLUMNS = (
    "county_id", "county_desc", "voter_reg_num", "election_lbl", "election_desc", "voting_method",
    "voted_party_cd", "voted_party_desc", "pct_label", "pct_description", "ncid", "voted_county_id",
    "voted_county_desc", "vtd_label", "vtd_description",
)
REGISTRY_COLUMNS = (
    "county_id", "county_desc", "voter_reg_num", "ncid", "race_code", "ethnic_code", "party_cd",
    "gender_code", "birth_year",
)
STATS_COLUMNS = (
    "source_file", "county_desc", "election_date", "stats_type", "precinct_abbrv", "vtd_abbrv", "party_cd",
    "race_code", "ethnic_code", "sex_code", "age_group", "total_voters", "update_date",
)


def history_rows(rows, extract_ts: datetime | None = None):
    """(label, ncid, county[, description]) tuples to full history rows."""
    out = []
    for r in rows:
        label, ncid, county = r[:3]
        desc = r[3] if len(r) > 3 else (f"{label} GENERAL" if label else None)
        out.append(("1", county, "0001", label, desc, "IN-PERSON", "DEM", "DEMOCRATIC", "01", "P01", ncid,
                    "1", county, "01", "V01", extract_ts or datetime(2025, 1, 1)))
    return out


def registry_rows(rows):
    """(ncid, county, party, race, ethnicity, sex, birth_year) to registry rows."""
    return [("1", county, "0001", ncid, race, eth, party, sex, born)
            for ncid, county, party, race, eth, sex, born in rows]


def stats_rows(rows):
    """(file, county, date, type, party, race, eth, sex, age, count) to stats rows."""
    return [(f, county, date, typ, "01", "01", party, race, eth, sex, age, count, "01/01/2025")
            for f, county, date, typ, party, race, eth, sex, age, count in rows]


def write_tables(spark: SparkSession, *, history=(), registry=(), stats=(), stats_files=(), folder=None) -> str:
    """Write raw tables as Parquet into a new folder and return it."""
    folder = folder or tempfile.mkdtemp(prefix="ballotlens-tables-")
    hist_schema = ", ".join(f"{c} string" for c in HISTORY_COLUMNS) + ", extract_ts timestamp"
    spark.createDataFrame(list(history), hist_schema).write.parquet(f"{folder}/vote_history.parquet")
    reg_schema = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
    spark.createDataFrame(list(registry), reg_schema).write.parquet(f"{folder}/voter_registry.parquet")
    stats_schema = ", ".join(f"{c} string" for c in STATS_COLUMNS)
    spark.createDataFrame(list(stats), stats_schema).write.parquet(f"{folder}/voter_stats.parquet")
    listing = [(name, datetime(2025, 1, 1)) for name in stats_files]
    spark.createDataFrame(listing, "file_name string, modified_ts timestamp").write.parquet(
        f"{folder}/stats_files.parquet"
    )
    return folder
