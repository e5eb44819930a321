"""Clustering around centroids with a vector approximation file.

Every vector is also kept as a few bits for each dimension, the number of the
cell that its component lies in; cells hold about equally many components.  For
each dimension, cell and centroid a table gives the least and the greatest
distance that a component in the cell can have from the centroid.  Their sums
bound the vector's distance from every centroid.  Mostly one centroid is nearest
by these bounds alone; only where the intervals of several overlap are the full
vectors looked up and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.grid import as_matrix, floor_means, on_grid
from ballotlens.sources.workspace import checkpoint_root

CELL_BITS = 4
# Vectors that are compared with all centroids in one step.
STEP = 2_000


@dataclass(frozen=True)
class Cells:
    """The least and greatest component of each dimension's cells, one row a dimension."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, length: int) -> Cells:
        """Cells between quantiles of each dimension over all rows."""
        cells = 1 << CELL_BITS
        shares = [k / cells for k in range(1, cells)]
        components = vectors.select(F.posexplode("vector").alias("at", "value"))
        found = components.groupBy("at").agg(F.min("value"), F.max("value"), F.percentile_approx("value", shares, 1_000)).collect()
        low, high = np.zeros((2, length, cells), np.int64)
        for at, least, greatest, cuts in found:
            low[at] = [least, *cuts]
            high[at] = [*(cut - 1 for cut in cuts), greatest]
        return cls(low, high)

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """Cell numbers of all components, two in a byte."""
        cells = np.stack([np.searchsorted(low[1:], column, "right") for low, column in zip(self.low, vectors.T)], axis=1)
        cells = np.pad(cells, ((0, 0), (0, cells.shape[1] % 2))).astype(np.uint8)
        return cells[:, ::2] | cells[:, 1::2] << CELL_BITS

    def distance_tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance by dimension, cell and centroid."""
        below = self.low[:, :, None] - centroids.T[:, None, :]
        above = centroids.T[:, None, :] - self.high[:, :, None]
        return np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(abs(below), abs(above)) ** 2


def nearest(cells: np.ndarray, look_up: Callable[[np.ndarray], np.ndarray], centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each vector, the one with the smaller number if several are.

    ``look_up`` gives the full vectors at some places; it is asked only for those that the cells don't decide.
    """
    codes = np.stack([cells & (1 << CELL_BITS) - 1, cells >> CELL_BITS], axis=2).reshape(len(cells), -1)
    least, greatest = np.zeros((2, len(cells), len(centroids)), np.int64)
    for code, low, high in zip(codes.T, *tables):
        least += low[code]
        greatest += high[code]
    possible = least <= greatest.min(axis=1, keepdims=True)
    cluster = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[open_rows])
    distance = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    distance[row, centroid] = ((look_up(open_rows)[row] - centroids[centroid]) ** 2).sum(axis=1)
    cluster[open_rows] = distance.argmin(axis=1)
    return cluster


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, steps: int, length: int, first: Column, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's rounds over whole-number vectors, exact whatever the order of rows.

    Components x become ``floor(steps * x)``; rows whose vector is null, hasn't
    ``length`` components or holds null or non-finite ones are left out.  The vectors
    smallest by ``first`` are the starting centroids, equal ones by their components;
    with fewer rows than ``clusters`` there are fewer centroids.  In each round
    every vector joins its nearest centroid, then centroids with members move to the
    floor of their mean.

    Returns the last assignment as ``vec_id, cluster, distance`` (squared), one row for
    each vector, and the final centroids.  Repeated rows count as often as they occur.
    """
    checkpoint_root(vectors.sparkSession)
    grid = on_grid(vectors, steps, length, vector, vec_id=F.col(key), first=first)
    start = grid.orderBy(F.asc_nulls_last("first"), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in start], np.int64).reshape(-1, length)
    if not len(centroids):
        return grid.selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    cells = Cells.fit(grid, length)

    def approximate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = cells.approximate(as_matrix(batch.column("vector"), length))
            yield batch.append_column("cells", pa.array([code.tobytes() for code in codes], pa.binary()))

    table = grid.select("vec_id", "vector").mapInArrow(approximate, f"vec_id {grid.schema['vec_id'].dataType.simpleString()}, vector array<int>, cells binary")
    table = table.checkpoint()

    def assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        tables = cells.distance_tables(centroids)
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                rows = batch.slice(start, STEP)
                codes = np.stack([np.frombuffer(code, np.uint8) for code in rows.column("cells").to_pylist()])
                look_up = lambda places: as_matrix(rows.column("vector").take(pa.array(places)), length)
                yield rows, nearest(codes, look_up, centroids, tables)[: rows.num_rows]

    def shares(centroids: np.ndarray) -> Callable:
        def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            members = np.zeros(len(centroids), np.int64)
            totals = np.zeros(centroids.shape, np.int64)
            for rows, cluster in assigned(batches, centroids):
                members += np.bincount(cluster, minlength=len(centroids))
                np.add.at(totals, cluster, as_matrix(rows.column("vector"), length))
            used = np.flatnonzero(members)
            columns = [used, members[used], list(totals[used])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.list_(pa.int64())))], ["cluster", "members", "sums"]
            )

        return sums

    for _ in range(rounds):
        parts = table.mapInArrow(shares(centroids), "cluster int, members long, sums array<long>")
        centroids = floor_means(parts, ["cluster"], centroids)

    def last(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cluster in assigned(batches, centroids):
            distance = ((as_matrix(rows.column("vector"), length) - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    result = table.mapInArrow(last, f"vec_id {table.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")
    return result, centroids
