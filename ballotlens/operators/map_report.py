"""The table behind the county map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.operators.slices import slice_summary, with_scale

FIGURES = ("registered", "voted", "turnout", "scaled")
SLICE_FIGURES = {"lo": "lo", "hi": "hi", "total_registered": "registered", "total_voted": "voted", "total_turnout": "turnout"}


def map_report(features: DataFrame, counties: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Every map feature with its county's figures (NULL when the county has
    no data), the slice's bounds and its statewide total.

    ``features`` has ``county_name`` and the columns ``ids``, of which the first
    is never NULL; ``counties`` is the county rollup of one slice.

    The bounds and the total are one row for the whole slice.  That row is
    appended to the feature rows and spread to them with a window over the
    report, which has one row per map feature; no row is paired with another.
    """
    scaled = with_scale(counties, ("election_date",))
    figures = scaled.select("county_desc", *FIGURES)
    own = [*ids, "county_name", *FIGURES]
    rows = features.join(figures, F.upper(features["county_name"]) == figures["county_desc"], "left").select(*own)
    summary = slice_summary(scaled).select(*[F.col(c).alias(name) for name, c in SLICE_FIGURES.items()])
    whole = Window.partitionBy(F.lit(0))
    spread = rows.unionByName(summary, allowMissingColumns=True).select(
        *own, *[F.max(c).over(whole).alias(c) for c in SLICE_FIGURES]
    )
    return spread.where(F.col(ids[0]).isNotNull())
