"""Vectors as whole numbers, so that sums and distances are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components must stay below this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 27


def on_grid(vectors: DataFrame, steps: int, length: int, vector: str, **columns: Column) -> DataFrame:
    """``columns`` and ``vector``, whose components x have become ``floor(steps * x)``.

    Rows are left out whose vector is null, has another ``length``, or holds null or
    non-finite components.  A component beyond the grid stops the job with an error.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce((F.size(values) == length) & finite, F.lit(False))
    beyond = F.exists(values, lambda x: F.abs(x) * steps >= LARGEST - 1)
    whole = F.transform(values, lambda x: F.floor(x * steps).cast("int"))
    # The optimizer may compute this before it filters, so only sound rows may raise the error.
    error = F.raise_error(F.lit("a vector component is too large for this grid"))
    checked = F.when(sound & beyond, error).when(sound, whole)
    return vectors.where(sound).select(*(c.alias(name) for name, c in columns.items()), checked.alias("vector"))


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column of whole vectors as rows of 64-bit numbers."""
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, length)


def floor_means(parts: DataFrame, keys: list[str], old: np.ndarray) -> np.ndarray:
    """``old`` with each vector replaced by the floor of the mean of its members.

    ``parts`` has one row for every task's share of a member group: ``keys`` (its place
    in ``old``), ``members`` and ``sums``.  Vectors without members stay as they were.
    """
    totals = parts.select(*keys, "members", F.posexplode("sums").alias("at", "value"))
    new = old.copy()
    for row in totals.groupBy(*keys, "at").agg(F.sum("members"), F.sum("value")).collect():
        *place, members, total = row
        new[tuple(place)] = total // members
    return new
