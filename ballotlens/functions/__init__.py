"""Column expressions used by the operators (all built-in Spark functions)."""

from ballotlens.functions.dates import (
    date_to_label,
    label_parts,
    loose_label_to_date,
    stamp_to_date,
    stamp_to_label,
)
from ballotlens.functions.measures import age_group, clamp01, ratio, ratio_or_zero
from ballotlens.functions.text import (
    clean_field,
    empty_to_null,
    is_present,
    leading_integer_or_zero,
    normalize_county,
    whole_number,
)

__all__ = [
    "age_group",
    "clamp01",
    "clean_field",
    "date_to_label",
    "empty_to_null",
    "is_present",
    "label_parts",
    "leading_integer_or_zero",
    "loose_label_to_date",
    "normalize_county",
    "ratio",
    "ratio_or_zero",
    "stamp_to_date",
    "stamp_to_label",
    "whole_number",
]
