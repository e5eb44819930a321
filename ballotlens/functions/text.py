"""Column expressions for raw text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, then ASCII digits only.  Patterns end in
# \z, not $, which in Java also matches before a trailing line end.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# The leading integer of a cell, as a browser's parseInt reads it.
LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_field(c: Column | str) -> Column:
    """Trim spaces, then delete every double quote; NULL stays NULL.

    The order matters: ``' " a " '`` becomes ``' a '`` (inner spaces kept) and
    ``'""'`` becomes the empty string.
    """
    return F.replace(F.trim(_col(c)), F.lit('"'), F.lit(""))


def normalize_county(c: Column | str) -> Column:
    """Clean a county name and upper-case it."""
    return F.upper(clean_field(c))


def whole_number(c: Column | str) -> Column:
    """Parse text that is a whole number fitting 64 bits; NULL otherwise.

    Values such as ``'12.5'``, ``'1e3'``, ``' 5'`` or ``'n/a'`` give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("long"))


def leading_integer_or_zero(c: Column | str) -> Column:
    """Leading integer of a cell, else 0: ``'12x'`` is 12, ``'3.9'`` is 3."""
    digits = F.regexp_extract(_col(c), LEADING_INTEGER, 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("long"), F.lit(0).cast("long"))


def is_present(c: Column | str, header: str) -> Column:
    """True when a key is not NULL, not blank and, trimmed, not its own column name."""
    c = _col(c)
    return c.isNotNull() & (F.length(F.trim(c)) > 0) & (F.lower(F.trim(c)) != F.lit(header.lower()))


def empty_to_null(c: Column | str) -> Column:
    """Map an empty string to NULL, as a text reader does for an empty field."""
    return F.nullif(_col(c), F.lit(""))
