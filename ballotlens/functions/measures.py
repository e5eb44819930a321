"""Ratios, clamps and the age band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotlens.functions.text import whole_number
from ballotlens.schemas import AGE_BANDS, INVALID_AGE_BAND


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0 or
    NULL.  Not clamped."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Like :func:`ratio` but 0.0 on a zero divisor (quality rates)."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def clamp01(c: Column) -> Column:
    """Clip to [0, 1]; NULL and NaN give NULL.

    ``least``/``greatest`` skip NULLs, so the guard is needed: unguarded, a
    NULL rate would become 1.0.
    """
    return F.when(c.isNotNull() & ~F.isnan(c), F.greatest(F.lit(0.0), F.least(F.lit(1.0), c)))


def age_group(birth_year: Column, election_year: Column) -> Column:
    """Age band of a voter in an election year.

    Age is the difference of the years.  A birth year that is not a whole
    number, or an age under 18, gives the first band; from 66 up there is no
    upper limit.  The comparisons are made on the birth year against bounds
    derived from the election year, so no subtraction can overflow.
    """
    born = whole_number(birth_year)
    year = election_year.cast("long")
    expr = None
    for label, low, high in AGE_BANDS:
        if low is None:
            continue
        cond = born <= year - F.lit(low)
        if high is not None:
            cond = cond & (born >= year - F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(INVALID_AGE_BAND))
