"""Election and filter choices, and display labels for codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.operators.sizing import broadcast_if_small
from ballotlens.schemas import ALL, DIMS, LABEL_COLUMN, LABEL_DIMENSION


def election_list(turnout: DataFrame) -> DataFrame:
    """Distinct elections newest first; the newest is the default choice.

    The distinct dates are few (one per stats file), so numbering them in one
    ordered window is cheap.
    """
    dates = (
        turnout.select("election_date")
        .where(F.col("election_date").isNotNull() & (F.length(F.trim("election_date")) > 0))
        .distinct()
    )
    w = Window.orderBy(F.col("election_date").desc())
    return dates.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "is_default", F.col("position") == 1
    )


def choose_election(elections: DataFrame, selection: str | None) -> DataFrame:
    """One row with the election to show for a selection: the selection when
    it is listed, else the default (newest) election.  ``elections`` is the
    output of :func:`election_list`; an empty list gives NULL."""
    picked = F.max(F.when(F.col("election_date") == F.lit(selection), F.col("election_date")))
    default = F.max(F.when(F.col("is_default"), F.col("election_date")))
    return elections.agg(F.coalesce(picked, default).alias("election_date"))


def facet_values(turnout: DataFrame) -> DataFrame:
    """Per election and dimension, the distinct trimmed non-blank codes,
    numbered in ascending binary order."""
    long = turnout.select("election_date", *DIMS).unpivot(
        ["election_date"], list(DIMS), "dimension", "raw_value"
    )
    values = (
        long.select("election_date", "dimension", F.trim("raw_value").alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
    )
    w = Window.partitionBy("election_date", "dimension").orderBy("value")
    return values.withColumn("position", F.row_number().over(w).cast("int"))


def unique_labels(code_labels: DataFrame) -> DataFrame:
    """The label dictionary with one label per (dimension, code), broadcast
    when its size allows (see :func:`broadcast_if_small`)."""
    return broadcast_if_small(code_labels.groupBy("dimension", "code").agg(F.min("label").alias("label")))


def facet_choices(turnout: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Filter menus: each facet value with its display name, plus ``All`` at
    position 0 for every election and dimension, also one without any code."""
    dim_name = F.create_map(*[x for d in DIMS for x in (F.lit(d), F.lit(LABEL_DIMENSION[d]))])
    labels = unique_labels(code_labels).select(
        F.col("dimension").alias("label_dimension"), F.col("code"), F.col("label")
    )
    named = facet_values(turnout).withColumn("label_dimension", dim_name[F.col("dimension")])
    labelled = named.join(
        labels,
        (named["label_dimension"] == labels["label_dimension"]) & (named["value"] == labels["code"]),
        "left",
    ).select(
        named["election_date"],
        named["dimension"],
        named["value"],
        named["position"],
        F.coalesce(labels["label"], named["value"]).alias("label"),
    )
    everything = (
        turnout.select("election_date")
        .distinct()
        .select("election_date", F.explode(F.array(*[F.lit(d) for d in DIMS])).alias("dimension"))
        .select(
            "election_date",
            "dimension",
            F.lit(ALL).alias("value"),
            F.lit(0).alias("position"),
            F.lit(ALL).alias("label"),
        )
    )
    return labelled.unionByName(everything)


def decode(code: Column, label: Column) -> Column:
    """Display name of a code: ``All`` for NULL, blank or ``All``; else the
    label when the trimmed code is listed, else the trimmed code."""
    trimmed = F.trim(code)
    return F.when(trimmed.isNull() | (trimmed == "") | (trimmed == ALL), F.lit(ALL)).otherwise(
        F.coalesce(label, trimmed)
    )


def with_labels(turnout: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Turnout rows with a display-name column for each dimension.

    The dictionary is small and measured before use, so each of the five
    lookups is a broadcast join and the turnout rows are not shuffled.
    """
    labels = unique_labels(code_labels)
    out = turnout
    for dim in DIMS:
        lab = labels.where(F.col("dimension") == LABEL_DIMENSION[dim]).select(
            F.col("code").alias(f"_code_{dim}"), F.col("label").alias(f"_label_{dim}")
        )
        out = out.join(lab, F.trim(out[dim]) == lab[f"_code_{dim}"], "left").withColumn(
            LABEL_COLUMN[dim], decode(F.col(dim), F.col(f"_label_{dim}"))
        ).drop(f"_code_{dim}", f"_label_{dim}")
    return out
