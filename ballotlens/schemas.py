"""Column names and fixed layouts shared by the turnout jobs.

A *bucket* is one value of ``KEY``: an election plus a county and five
demographic codes.  Every table the jobs produce is keyed by some prefix or
subset of these columns.
"""

from __future__ import annotations

# The five demographic dimensions, in the order the dashboard shows them.
DIMS = ("party_cd", "race_code", "ethnic_code", "sex_code", "age_group")

# Bucket key: election, county and the five dimensions.
KEY = ("election_date", "county_desc") + DIMS

# Turnout table columns in published order.
TURNOUT_COLUMNS = KEY + ("registered_count", "voted_count", "turnout_rate")

# Dimension column -> name used in the label dictionary (code_labels.dimension).
LABEL_DIMENSION = {
    "party_cd": "party",
    "race_code": "race",
    "ethnic_code": "ethnicity",
    "sex_code": "sex",
    "age_group": "age",
}

# Dimension column -> suffix of its label column in turnout_with_labels.
LABEL_COLUMN = {
    "party_cd": "party_label",
    "race_code": "race_label",
    "ethnic_code": "ethnicity_label",
    "sex_code": "sex_label",
    "age_group": "age_label",
}

# Value that disables a dashboard filter.
ALL = "All"

# Age bands, youngest first: (label, lowest age, highest age or None).
# The first band also takes invalid and missing birth years.
AGE_BANDS = (
    ("Age < 18 Or Invalid Birth Dates", None, 17),
    ("Age 18 - 25", 18, 25),
    ("Age 26 - 40", 26, 40),
    ("Age 41 - 65", 41, 65),
    ("Age Over 66", 66, None),
)
INVALID_AGE_BAND = AGE_BANDS[0][0]

# Percentiles of county turnout that bound the map colour scale, and the
# fewest counties for which the bounds are computed instead of (0, 1).
LOW_PERCENTILE = 0.05
HIGH_PERCENTILE = 0.95
MIN_COUNTIES_FOR_BOUNDS = 5

# Raw text layouts: zero-based field positions of the fields the jobs read.
STATS_FIELDS = (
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
STATS_FIELD_COUNT = 12

HISTORY_FIELD_COUNT = 15
HISTORY_POSITIONS = {"county_desc": 1, "election_lbl": 3, "ncid": 10}

REGISTRY_FIELD_COUNT = 67
REGISTRY_POSITIONS = {
    "reg_county_desc": 1,
    "ncid": 3,
    "race_code": 26,
    "ethnic_code": 27,
    "party_cd": 28,
    "sex_code": 29,
    "birth_year": 30,
}

# File name patterns of the raw extracts.
STATS_FILE_PATTERN = r"^voter_stats_([0-9]{8})\.txt\z"
STATS_FILE_PREFIX = "voter_stats_"
HISTORY_FILE_PATTERN = r"^ncvhis_.*\.txt\z"
REGISTRY_FILE_PATTERN = r"^ncvoter_.*\.txt\z"
