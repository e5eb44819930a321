"""Election turnout analytics on Spark.

Reads raw registration counts, vote histories and voter registries, cleans
and deduplicates them, and computes the share of registered people who voted
by county, party, race, ethnicity, sex and age band for any number of
elections in one distributed plan, with data-quality reports, dashboard
slices and percentile-scaled county tables for mapping.
"""

__version__ = "0.1.0"
