"""Catalogue of elections and contests seen in the vote history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.dates import loose_label_to_date
from ballotlens.functions.text import clean_field, is_present


def election_catalogue(raw_history: DataFrame) -> DataFrame:
    """Distinct (election date, contest description) pairs of the history.

    Rows are those kept by history cleaning.  The date comes from the label
    (``M/D/YYYY`` with one or two digit month and day), never from the
    description, which may hold typos; other label shapes and blank
    descriptions are left out.  Descriptions compare exactly.
    """
    label = clean_field("election_lbl")
    ncid = clean_field("ncid")
    desc = clean_field("election_desc")
    return (
        raw_history.where(is_present(label, "election_lbl") & is_present(ncid, "ncid"))
        .select(loose_label_to_date(label).alias("election_date"), desc.alias("election_desc"))
        .where(
            F.col("election_date").isNotNull()
            & F.col("election_desc").isNotNull()
            & (F.length(F.trim("election_desc")) > 0)
        )
        .distinct()
    )
