"""Readers for raw tab-separated extract lines.

The input is a table of raw lines (``line_id``, ``file_name``, ``line`` as
bytes), as a text source yields them.  Lines are split on every tab with no
quoting: a double quote is data and a tab inside quotes still splits.  Spark's
CSV modes cannot express the rules below (a width check that survives column
pruning, padding short rows while skipping undecodable ones), so the lines
are split with ``split`` and fields picked by position with ``get``.

* Stats lines are read strictly: every non-empty line must be valid UTF-8
  and have exactly 12 fields, otherwise the job fails.
* History and registry lines are read leniently: empty and undecodable lines
  are skipped, missing trailing fields are NULL, extra fields are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.text import clean_field, empty_to_null, is_present, whole_number
from ballotlens.schemas import (
    HISTORY_FILE_PATTERN,
    HISTORY_POSITIONS,
    REGISTRY_FILE_PATTERN,
    REGISTRY_POSITIONS,
    STATS_FIELD_COUNT,
    STATS_FIELDS,
    STATS_FILE_PATTERN,
)


def _text(line: Column) -> Column:
    return line.cast("string")


def _field(fields: Column, position: int) -> Column:
    """Field at a zero-based position: NULL when missing or empty."""
    return empty_to_null(F.get(fields, position))


def _in_files(pattern: str) -> Column:
    """Lines of files whose name matches ``pattern``.

    The pattern's fixed beginning is tested on its own, because only that test
    reaches the scan and skips the other files' lines there.
    """
    start = re.match(r"\^(\w+)", pattern)[1]
    return F.col("file_name").startswith(start) & F.col("file_name").rlike(pattern)


def _lenient_fields(lines: DataFrame, file_pattern: str) -> DataFrame:
    """Non-empty, valid UTF-8 lines of matching files, split on tabs."""
    text = _text(F.col("line"))
    return (
        lines.where(_in_files(file_pattern))
        .where(F.length(F.col("line")) > 0)
        .where(F.is_valid_utf8(text))
        .select(F.col("line_id"), F.col("file_name"), F.split(text, "\t", -1).alias("fields"))
    )


def scan_history_lines(lines: DataFrame, *also: str) -> DataFrame:
    """Vote-history lines to cleaned ``(line_id, election_lbl, ncid, county_desc)`` and, if ``also`` names it, ``file_name``.

    Lines whose label or voter id is missing, blank or a header are dropped;
    repeated lines are kept.
    """
    f = F.col("fields")
    return (
        _lenient_fields(lines, HISTORY_FILE_PATTERN)
        .select(
            F.col("line_id"),
            clean_field(_field(f, HISTORY_POSITIONS["election_lbl"])).alias("election_lbl"),
            clean_field(_field(f, HISTORY_POSITIONS["ncid"])).alias("ncid"),
            F.upper(clean_field(_field(f, HISTORY_POSITIONS["county_desc"]))).alias("county_desc"),
            *also,
        )
        .where(is_present(F.col("election_lbl"), "election_lbl") & is_present(F.col("ncid"), "ncid"))
    )


def scan_registry_lines(lines: DataFrame) -> DataFrame:
    """Registry lines (67 declared fields) to the seven cleaned join fields.

    A line cut short keeps its row with NULL trailing fields.  Not
    deduplicated.
    """
    f = F.col("fields")
    p = REGISTRY_POSITIONS
    return (
        _lenient_fields(lines, REGISTRY_FILE_PATTERN)
        .select(
            F.col("line_id"),
            clean_field(_field(f, p["ncid"])).alias("ncid"),
            F.upper(clean_field(_field(f, p["reg_county_desc"]))).alias("reg_county_desc"),
            clean_field(_field(f, p["party_cd"])).alias("party_cd"),
            clean_field(_field(f, p["race_code"])).alias("race_code"),
            clean_field(_field(f, p["ethnic_code"])).alias("ethnic_code"),
            clean_field(_field(f, p["sex_code"])).alias("sex_code"),
            clean_field(_field(f, p["birth_year"])).alias("birth_year"),
        )
        .where(is_present(F.col("ncid"), "ncid"))
    )


def scan_stats_lines(lines: DataFrame) -> DataFrame:
    """Registration-stats lines, read strictly.

    Every non-empty line of a ``voter_stats_YYYYMMDD.txt`` file is checked:
    a line that is not valid UTF-8 or has other than 12 fields raises an
    error when the result is computed.  The check guards the column that all
    output fields and the count filter derive from, so column pruning cannot
    skip it.  Rows whose count is not a whole number (headers, ``n/a``) are
    dropped.
    """
    text = _text(F.col("line"))
    fields = F.split(text, "\t", -1)
    checked = F.when(
        ~F.is_valid_utf8(text),
        F.raise_error(F.concat(F.lit("stats line is not valid UTF-8: line_id="), F.col("line_id").cast("string"))),
    ).when(
        F.size(fields) != STATS_FIELD_COUNT,
        F.raise_error(
            F.concat(
                F.lit(f"stats line does not have {STATS_FIELD_COUNT} fields: line_id="),
                F.col("line_id").cast("string"),
                F.lit(", fields="),
                F.size(fields).cast("string"),
            )
        ),
    ).otherwise(fields)
    split = (
        lines.where(_in_files(STATS_FILE_PATTERN))
        .where(F.length(F.col("line")) > 0)
        .select(F.col("line_id"), F.col("file_name"), checked.alias("fields"))
    )
    f = F.col("fields")
    cols = [F.col("line_id"), F.col("file_name")]
    for i, name in enumerate(STATS_FIELDS):
        value = clean_field(_field(f, i))
        if name == "county_desc":
            value = F.upper(value)
        if name == "total_voters":
            value = whole_number(value)
        cols.append(value.alias(name))
    return split.select(*cols).where(F.col("total_voters").isNotNull())


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of tab-separated text files as ``(line_id, file_name, line)``.

    Lines are split on ``\n``, ``\r\n`` or ``\r`` by Spark's text reader,
    which keeps the bytes of each line as they are (invalid UTF-8 included),
    so the scans above can skip or reject them.  No string function touches
    the line before that check, since one would replace undecodable bytes.
    ``line_id`` is unique but not consecutive.
    """
    text = spark.read.text(paths)
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").cast("binary").alias("line"),
    )
