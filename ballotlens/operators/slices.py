"""Dashboard slices: county rollups, totals and the map colour scale.

A *slice* is one election plus up to five equality filters on the
demographic codes (``All`` disables a filter).  County figures are ratios of
sums over the slice's buckets and never read bucket rates.  County rates are
clamped to [0, 1]; statewide totals are not.

The colour scale takes the 5th and 95th percentile of a slice's non-NULL
county rates by position in the sorted list, index ``floor(p * (n - 1))``.
It is computed with window functions partitioned by the slice, so any number
of slices is handled in one distributed pass and no slice is gathered into an
array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions.measures import clamp01, ratio
from ballotlens.schemas import ALL, DIMS, HIGH_PERCENTILE, LOW_PERCENTILE, MIN_COUNTIES_FOR_BOUNDS


# Names of the dimensions as filters, next to their columns.
FILTER_NAMES = dict(zip(("party", "race", "ethnicity", "sex", "age"), DIMS))


def _zero() -> Column:
    return F.lit(0).cast("long")


def has_county() -> Column:
    """County present: not NULL and not blank after trimming."""
    return F.col("county_desc").isNotNull() & (F.length(F.trim(F.col("county_desc"))) > 0)


def county_key() -> Column:
    """The county a rollup groups by: trimmed and upper-cased."""
    return F.upper(F.trim(F.col("county_desc")))


def slice_filter(filters: Mapping[str, str] | None) -> Column:
    """Conjunction of the active equality filters on raw cells.

    ``filters`` maps dimensions, by display name (``party``) or column
    (``party_cd``), to a code or ``All``.  A padded cell never equals its
    trimmed code, and NULL never equals anything.
    """
    cond = F.lit(True)
    for name, value in (filters or {}).items():
        dim = FILTER_NAMES.get(name, name)
        if dim not in DIMS:
            raise ValueError(f"unknown dimension {name!r}; expected one of {(*FILTER_NAMES, *DIMS)}")
        if value is None or value == ALL:
            continue
        cond = cond & (F.col(dim) == F.lit(value))
    return cond


def slice_rows(turnout: DataFrame, election_date: str, filters: Mapping[str, str] | None = None) -> DataFrame:
    """Turnout rows of one slice with a present county."""
    return turnout.where((F.col("election_date") == F.lit(election_date)) & has_county() & slice_filter(filters))


def county_rollup(rows: DataFrame, by: Sequence[str] = ("election_date",)) -> DataFrame:
    """Sum registrations and votes per county (and ``by`` columns); the rate
    is clamped to [0, 1] and NULL when nobody is registered."""
    return (
        rows.where(has_county())
        .groupBy(*[F.col(c) for c in by], county_key().alias("county_desc"))
        .agg(
            F.sum("registered_count").cast("long").alias("registered"),
            F.sum("voted_count").cast("long").alias("voted"),
        )
        .withColumn("turnout", clamp01(ratio(F.col("voted"), F.col("registered"))))
    )


def slice_total(counties: DataFrame) -> DataFrame:
    """One row: votes and registrations over all counties of a slice (0 when
    it has none) and their unclamped ratio."""
    voted = F.coalesce(F.sum("voted"), _zero()).cast("long")
    registered = F.coalesce(F.sum("registered"), _zero()).cast("long")
    return counties.agg(voted.alias("voted"), registered.alias("registered")).withColumn(
        "turnout", ratio(F.col("voted"), F.col("registered"))
    )


def with_scale(counties: DataFrame, slice_cols: Sequence[str], rate: str = "turnout") -> DataFrame:
    """Attach the slice's percentile bounds and the scaled rate to each row.

    Adds ``n`` (non-NULL rates in the slice), ``lo``, ``hi`` (the sorted rates
    at indexes ``floor(0.05 (n-1))`` and ``floor(0.95 (n-1))``, or 0.0 and
    1.0 when ``n < 5``) and ``scaled``.  Ties count as separate values.
    """
    part = [F.col(c) for c in slice_cols]
    r = F.col(rate)
    # One ordering serves every window below, so the rows are sorted once:
    # row numbers use the running frame, counts and bounds the whole slice.
    w_sorted = Window.partitionBy(*part).orderBy(r.asc_nulls_last())
    w_all = w_sorted.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.col("n")
    idx = F.col("_idx")
    lo_idx = F.floor(F.lit(LOW_PERCENTILE).cast("double") * (n - 1).cast("double"))
    hi_idx = F.floor(F.lit(HIGH_PERCENTILE).cast("double") * (n - 1).cast("double"))
    enough = n >= MIN_COUNTIES_FOR_BOUNDS
    annotated = (
        counties.withColumn("n", F.count(r).over(w_all))
        .withColumn("_idx", F.row_number().over(w_sorted) - 1)
        .withColumn("_lo", F.max(F.when(r.isNotNull() & (idx == lo_idx), r)).over(w_all))
        .withColumn("_hi", F.max(F.when(r.isNotNull() & (idx == hi_idx), r)).over(w_all))
        .withColumn("lo", F.when(enough, F.col("_lo")).otherwise(F.lit(0.0)))
        .withColumn("hi", F.when(enough, F.col("_hi")).otherwise(F.lit(1.0)))
    )
    lo, hi = F.col("lo"), F.col("hi")
    scaled = (
        F.when(r.isNull(), F.lit(None).cast("double"))
        .when(~enough, r)
        .when(hi == lo, F.lit(0.5))
        .otherwise((F.least(F.greatest(r, lo), hi) - lo) / (hi - lo))
    )
    return annotated.withColumn("scaled", scaled).drop("_idx", "_lo", "_hi")


def slice_bounds(scaled_counties: DataFrame) -> DataFrame:
    """One row of ``(lo, hi, n)`` for a single slice annotated by
    :func:`with_scale`; an empty slice gives ``(0.0, 1.0, 0)``."""
    n = F.coalesce(F.max("n"), _zero())
    return scaled_counties.agg(
        F.coalesce(F.max("lo"), F.lit(0.0)).alias("lo"),
        F.coalesce(F.max("hi"), F.lit(1.0)).alias("hi"),
        n.cast("long").alias("n"),
    )


def slice_summary(scaled_counties: DataFrame) -> DataFrame:
    """One row for a single slice annotated by :func:`with_scale`: its bounds
    ``lo``, ``hi``, ``n`` and its statewide ``registered``, ``voted`` and
    unclamped ``turnout``.  An empty slice gives ``(0.0, 1.0, 0, 0, 0, NULL)``.
    """
    return scaled_counties.agg(
        F.coalesce(F.max("lo"), F.lit(0.0)).alias("lo"),
        F.coalesce(F.max("hi"), F.lit(1.0)).alias("hi"),
        F.coalesce(F.max("n"), _zero()).cast("long").alias("n"),
        F.coalesce(F.sum("registered"), _zero()).cast("long").alias("registered"),
        F.coalesce(F.sum("voted"), _zero()).cast("long").alias("voted"),
    ).withColumn("turnout", ratio(F.col("voted"), F.col("registered")))


def turnout_change(counties: DataFrame) -> DataFrame:
    """Each county's rate next to its rate in the previous election.

    ``counties`` is the unfiltered county rollup of every election
    (``election_date``, ``county_desc``, ``registered``, ``voted``,
    ``turnout``).  The previous election is the latest earlier one in which
    the county has a row; ``change`` is the difference of the two clamped
    rates, NULL when either is NULL or there is no earlier election.  The
    window is partitioned by county and holds one row per election.
    """
    by_county = Window.partitionBy("county_desc").orderBy("election_date")
    return counties.select(
        "election_date",
        "county_desc",
        "turnout",
        F.lag("election_date").over(by_county).alias("previous_election_date"),
        F.lag("turnout").over(by_county).alias("previous_turnout"),
    ).withColumn("change", F.col("turnout") - F.col("previous_turnout"))
