"""Election label and date conversions.

Elections are identified by text.  Labels are ``MM/DD/YYYY`` as the vote
history writes them; dates are ISO ``YYYY-MM-DD`` text.  No calendar check is
made anywhere: the conversions only move digits around.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A loose label: one or two digits, one or two digits, four digits.
LOOSE_LABEL = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def stamp_to_label(stamp: Column) -> Column:
    """``YYYYMMDD`` text to the ``MM/DD/YYYY`` label."""
    return F.concat_ws("/", F.substring(stamp, 5, 2), F.substring(stamp, 7, 2), F.substring(stamp, 1, 4))


def stamp_to_date(stamp: Column) -> Column:
    """``YYYYMMDD`` text to ISO ``YYYY-MM-DD`` text."""
    return F.concat_ws("-", F.substring(stamp, 1, 4), F.substring(stamp, 5, 2), F.substring(stamp, 7, 2))


def loose_label_to_date(label: Column) -> Column:
    """``M/D/YYYY`` (one or two digits each) to zero-padded ISO text; NULL when
    the label has another shape."""
    month = F.regexp_extract(label, LOOSE_LABEL, 1)
    day = F.regexp_extract(label, LOOSE_LABEL, 2)
    year = F.regexp_extract(label, LOOSE_LABEL, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(label.rlike(LOOSE_LABEL), iso)


def label_parts(label: str) -> tuple[str, str, int]:
    """Split a ``MM/DD/YYYY`` parameter into (label, ISO date, year).

    The label must be zero padded: history rows match it by exact text.
    """
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", label)
    if not m:
        raise ValueError(f"election label must be MM/DD/YYYY, got {label!r}")
    month, day, year = m.groups()
    return label, f"{year}-{month}-{day}", int(year)


def date_to_label(election_date: str) -> str:
    """ISO ``YYYY-MM-DD`` parameter to the ``MM/DD/YYYY`` label."""
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", election_date)
    if not m:
        raise ValueError(f"election date must be YYYY-MM-DD, got {election_date!r}")
    year, month, day = m.groups()
    return f"{month}/{day}/{year}"
